"""Unpack and read dumps delivered as a table with one file per row."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace

from linkloom.sources.folders import make_folder
from linkloom.sources.text import read_page_dump, unescape_file_name

# Hadoop may interpret any other suffix as a compression codec or an in-progress copy.
SAFE_SUFFIXES = ("gz", "bz2", "html", "txt")


def unpack_archives(archives: DataFrame, folder: str) -> int:
    """Write each row's `file_bytes` unchanged to a file in `folder` and return the file count.

    Executors write each file to a temporary path and then rename it, so task retries and speculative
    execution are safe. Any `file_name` that Hadoop would misinterpret is percent-encoded.
    """
    location = make_folder(archives.sparkSession, folder).replace("s3a://", "s3://", 1)
    uri = quote(location, safe=":/@")

    def write_files(batches):
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch.column("file_name").to_pylist(), batch.column("file_bytes")
            ):
                if "/" in name:
                    raise ValueError(f"Not a bare file name: {name!r}")
                temp_path = f"{root}/.partial-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    escaped_df = archives.select(
        _escape_file_name(col("file_name")).alias("file_name"), "file_bytes"
    )
    return (
        escaped_df.mapInArrow(write_files, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def read_unpacked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `unpack_archives` as (file_name, line), restoring the original file names."""
    return read_page_dump(spark, folder).withColumn(
        "file_name", unescape_file_name("file_name")
    )


def _escape_file_name(name: Column) -> Column:
    """Percent-encode `%`, colons (invalid in Hadoop paths) and the dot of any suffix not in `SAFE_SUFFIXES`."""
    unsafe_dot_pattern = rf"(?<!\A)\.(?!(?:{'|'.join(SAFE_SUFFIXES)})\z)(?=[^.]*\z)"
    return regexp_replace(
        regexp_replace(regexp_replace(name, "%", "%25"), ":", "%3A"),
        unsafe_dot_pattern,
        "%2E",
    )
