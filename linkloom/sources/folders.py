"""Output folder helpers for any file system Spark can write to. They never delete or overwrite data."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# Spark's output committers create this file once all part files are committed.
SUCCESS_MARKER = "_SUCCESS"
METRICS_FILE = "_figures.json"
SETTINGS_FILE = "_settings.json"

log = logging.getLogger(__name__)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a success marker."""
    return has_marker(spark, folder, SUCCESS_MARKER)


def has_marker(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named marker file exists in the folder."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    return fs.exists(marker_path)


def create_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file in the folder if it does not already exist."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    fs.createNewFile(marker_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, or an empty list if the folder does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in fs.listStatus(path)
        if entry.isDirectory()
    )


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if needed and return its fully qualified path, including the scheme."""
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn(folder)` unless a previous write completed.

    Partial output from an interrupted write is quarantined for inspection in a sibling folder,
    under a name that Spark's readers ignore.
    """
    if is_write_complete(spark, folder):
        return
    fs, path = resolve_hadoop_path(spark, folder)
    if fs.exists(path):
        _, quarantine_path = resolve_hadoop_path(
            spark,
            f"{path.getParent()}/_unfinished-{path.getName()}-{uuid.uuid4().hex[:8]}",
        )
        if not fs.rename(path, quarantine_path):
            raise OSError(f"Could not set the unfinished folder {folder} aside.")
        log.warning("%s was unfinished and is kept as %s", folder, quarantine_path)
    write_fn(folder)
    # Some clusters disable the committer's success marker.
    create_marker(spark, folder, SUCCESS_MARKER)


def publish_table(df: DataFrame, folder: str, *partition_cols: str) -> DataFrame:
    """Write a Parquet table unless a previous write completed, then read it back."""
    spark = df.sparkSession
    write_once(
        spark,
        folder,
        lambda path: df.write.parquet(path, partitionBy=partition_cols or None),
    )
    return spark.read.schema(df.schema).parquet(folder)


def report_figures(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    """Log a job's metrics and write them as JSON to its output folder."""
    log.info("%s: %s", folder, json.dumps(metrics))
    _write_json_atomically(spark, f"{folder}/{METRICS_FILE}", metrics)


def record_or_verify_settings(
    spark: SparkSession, folder: str, **settings: float | bool
) -> None:
    """Save a working folder's settings on first use; afterwards, verify that they match the saved ones."""
    fs, path = resolve_hadoop_path(spark, f"{folder}/{SETTINGS_FILE}")
    if not fs.exists(path):
        _write_json_atomically(spark, f"{folder}/{SETTINGS_FILE}", settings)
        return
    with closing(fs.open(path)) as stream:
        saved_settings = json.loads(bytes(stream.readAllBytes()))
    if saved_settings != settings:
        raise ValueError(
            f"{folder} was started with {saved_settings}; use a new folder for {settings}."
        )


def _write_json_atomically(
    spark: SparkSession, target_path: str, payload: dict
) -> None:
    """Write a small JSON file atomically by renaming a temporary file."""
    fs, path = resolve_hadoop_path(spark, target_path)
    temp_path = path.suffix(f".{uuid.uuid4().hex[:8]}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(f"{json.dumps(payload)}\n".encode())
    if not fs.rename(temp_path, path):
        raise OSError(f"Could not write {target_path}.")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects from the JVM, since PySpark has no wrapper for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
