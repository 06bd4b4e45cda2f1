"""Materialise intermediate results so that they survive executor loss.

Everything is written under the shared folder configured in `spark.checkpoint.dir`. Row counts,
sizes and caller-defined totals are observed during the write, so later decisions (broadcast or
shuffle, stop or continue) need no extra job.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import urlparse

from pyspark import SparkFiles
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from linkloom.sources.folders import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
FIELD_BYTES = 8

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialised DataFrame with the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    column_bytes: Mapping[str, int]
    totals: Mapping[str, Any]
    # Deletes the checkpoint files. Call only when nothing will read them again.
    discard: Callable[[], None] = lambda: None

    @property
    def size_bytes(self) -> int:
        """Uncompressed size of the rows."""
        return FIELD_BYTES * self.rows + sum(self.column_bytes.values())

    def select(self, *kept: str, **aliases: str) -> MaterializedFrame:
        """Select columns, preserving their size metrics. `new="old"` selects a column under an alias."""
        source_columns = {name: name for name in kept} | aliases
        return MaterializedFrame(
            self.frame.selectExpr(
                *(f"`{old}` AS `{new}`" for new, old in source_columns.items())
            ),
            self.rows,
            {new: self.column_bytes[old] for new, old in source_columns.items()},
            self.totals,
        )


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, on storage that every executor can reach.

    In local mode with no folder configured, this falls back to Spark's session folder, which Spark
    deletes on shutdown.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = context.getCheckpointDir()
    if current_dir and (
        not configured_dir or urlparse(configured_dir).path.rstrip("/") in current_dir
    ):
        return current_dir
    if not configured_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(configured_dir or f"file:{SparkFiles.getRootDirectory()}")
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch folder."""
    return f"{get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Redirect `store` to a temporary folder inside the block, and delete that folder on exit.

    Intended for jobs that publish their results: nothing used after the block may read those tables.
    """
    temp_dir = new_scratch_path(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)


def store(frame: DataFrame, **totals: str) -> MaterializedFrame:
    """Write a Parquet table and read it back. Best for data that is large or read several times.

    Each keyword argument names a SQL aggregate to evaluate during the write.
    """
    spark = frame.sparkSession
    path = f"{_temporary_folder.get() or get_scratch_folder(spark)}/table-{uuid.uuid4().hex}"

    def write(observed: DataFrame) -> DataFrame:
        observed.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    return _measure(frame, write, totals)


def checkpoint(
    frame: DataFrame, columns: Sequence[str] = (), /, **totals: str
) -> MaterializedFrame:
    """Like `store`, but uses a reliable checkpoint, which starts faster and can preserve partitioning.

    If `columns` is given, only those are saved, though `totals` can still reference any column.
    """
    spark, checkpoint_dir = frame.sparkSession, None
    get_scratch_folder(spark)

    def write(observed: DataFrame) -> DataFrame:
        nonlocal checkpoint_dir
        # Aliasing gives the columns new expression ids, so the checkpoint can be joined to its source
        # plan. The aliases must differ from the original names, or Spark loses the partitioning.
        names = columns or frame.columns
        checkpointed = observed.selectExpr(
            *(f"`{name}` AS `saved_{name}`" for name in names)
        ).checkpoint()
        checkpoint_dir = (
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        return checkpointed.toDF(*names)

    def discard() -> None:
        fs, path = resolve_hadoop_path(spark, checkpoint_dir)
        fs.delete(path, True)

    return replace(_measure(frame, write, totals), discard=discard)


def _measure(
    frame: DataFrame, write: Callable[[DataFrame], DataFrame], totals: Mapping[str, str]
) -> MaterializedFrame:
    payload_exprs = {
        field.name: size_expr
        for field in frame.schema
        if (size_expr := _payload_bytes_expr(f"`{field.name}`", field.dataType))
    }
    aggregates = {
        "_rows": "count(*)",
        **{
            f"_bytes_{name}": f"sum({size_expr})"
            for name, size_expr in payload_exprs.items()
        },
    }
    metric_exprs = [
        expr(f"{sql} AS `{name}`") for name, sql in {**aggregates, **totals}.items()
    ]
    observation = Observation()
    materialized = write(frame.observe(observation, *metric_exprs))
    metrics = observation.get
    column_bytes = {
        name: FIELD_BYTES * metrics["_rows"] + (metrics.get(f"_bytes_{name}") or 0)
        for name in materialized.columns
    }
    return MaterializedFrame(
        materialized,
        metrics["_rows"],
        column_bytes,
        {name: metrics[name] for name in totals},
    )


def _payload_bytes_expr(value: str, kind: DataType, depth: int = 0) -> str | None:
    """Return a SQL expression for a value's size in bytes beyond its fixed-width slot, if it has any."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"nvl(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        field_exprs = (
            _payload_bytes_expr(f"{value}.`{field.name}`", field.dataType, depth)
            for field in kind
        )
        return " + ".join(
            [f"{FIELD_BYTES * (len(kind) + 1)}L", *filter(None, field_exprs)]
        )
    if isinstance(kind, ArrayType):
        slots_expr = f"{FIELD_BYTES}L * nvl(array_size({value}), 0)"
        element_expr = _payload_bytes_expr(f"item{depth}", kind.elementType, depth + 1)
        return (
            f"nvl(aggregate({value}, {slots_expr}, (bytes, item{depth}) -> bytes + {element_expr}), 0)"
            if element_expr
            else slots_expr
        )
    if isinstance(kind, MapType):
        return f"nvl(octet_length(string({value})), 0)"
    return None
