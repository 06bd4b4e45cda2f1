"""Parquet tables written incrementally in numbered batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linkloom.sources.folders import is_write_complete, list_subfolders, write_once

COMPACTION_THRESHOLD = 32


class _Segment(NamedTuple):
    """A folder containing batches `first` through `last`, inclusive."""

    name: str
    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> _Segment:
        """Parse a folder name: `<last>-batch`, `<last>-merged` (all batches so far) or `<last>-merged-<first>`."""
        last, kind, *first = name.split("-")
        return cls(name, int(last) if kind == "batch" else int(*first), int(last))


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch is written as a segment, and `merge` combines rows by key on read.

    Upsert cost therefore scales with the batch size, not the table size. When there are more than
    `compact_every` live segments, the newest are compacted into one. An older segment is included only
    once the newer ones span at least half as many batches as it does, so write amplification is
    logarithmic. Superseded segments are not read again and may be expired.

    Each batch ID is written once, so replays are idempotent. `merge` must be associative: merging
    already merged rows must give the same result as merging the originals. Without `merge`, the table
    is an append-only log. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = COMPACTION_THRESHOLD

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch under `batch_id`, which defaults to the next available ID, starting at 1."""
        if batch_id is None:
            batch_id = max(
                (segment.last + 1 for segment in self._live_parts()), default=1
            )
        write_once(self.spark, f"{self.folder}/{batch_id:010d}-batch", df.write.parquet)
        if len(segments := self._live_parts(before=batch_id + 1)) > self.compact_every:
            self._compact(segments)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the merged table, optionally limited to batch IDs less than `before`."""
        return self._merged(self._live_parts(before))

    def scan(self, before: float = math.inf) -> DataFrame:
        """Like `read`, but skip the merge, for callers that tolerate duplicate keys."""
        return self._rows(self._live_parts(before))

    def _rows(self, segments: list[_Segment]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{segment.name}" for segment in segments)
        )

    def _merged(self, segments: list[_Segment]) -> DataFrame:
        return self.merge(self._rows(segments)) if self.merge else self._rows(segments)

    def _compact(self, segments: list[_Segment]) -> None:
        last, selected = segments[0].last, segments[:2]
        for segment in segments[2:]:
            if segment.last - segment.first + 1 > 2 * (last - segment.last):
                break
            selected.append(segment)
        name = (
            f"{last:010d}-merged"
            if selected == segments
            else f"{last:010d}-merged-{selected[-1].first:010d}"
        )
        write_once(
            self.spark,
            f"{self.folder}/{name}",
            lambda path: self._merged(selected).write.parquet(path),
        )

    def _live_parts(self, before: float = math.inf) -> list[_Segment]:
        return _find_latest_segments(
            self.spark,
            self.folder,
            before,
            lambda path: is_write_complete(self.spark, path),
        )


@dataclass(frozen=True)
class DailySetTable:
    """A set of rows partitioned by an integer `day`. Each batch reads and writes only its own day partitions.

    A partition that would exceed `compact_every` segments is compacted together with the incoming batch.
    Batches must be added in order, and each must be retried until it succeeds. A replay may write
    duplicate rows, which is harmless under set semantics.
    """

    spark: SparkSession
    folder: str
    schema: str
    compact_every: int = COMPACTION_THRESHOLD

    def add(self, df: DataFrame, days: Collection[int], batch_id: int) -> None:
        """Append a batch. Every row's `day` must be in `days`."""
        days_to_compact = [
            day for day in days if len(self._paths(day, batch_id)) >= self.compact_every
        ]
        if days_to_compact:
            df = df.unionByName(self.scan(days_to_compact, batch_id)).distinct()
        segment_name = when(
            col("day").isin(days_to_compact), f"{batch_id:010d}-merged"
        ).otherwise(f"{batch_id:010d}-batch")
        df.withColumn("part", segment_name).write.parquet(
            self.folder, "append", ["day", "part"]
        )

    def scan(self, days: Collection[int], before: int) -> DataFrame:
        """Read the given days from batch IDs less than `before`. The result may contain duplicates."""
        reader = self.spark.read.schema(f"{self.schema}, day int, part string")
        if paths := [path for day in days for path in self._paths(day, before)]:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*paths).drop("part")

    def _paths(self, day: int, before: int) -> list[str]:
        folder = f"{self.folder}/day={day}"
        return [
            f"{folder}/part={segment.name}"
            for segment in _find_latest_segments(
                self.spark, folder, before, lambda path: True
            )
        ]


def _find_latest_segments(
    spark: SparkSession, folder: str, before: float, is_complete: Callable[[str], bool]
) -> list[_Segment]:
    """Return the fewest complete segments that cover all batch IDs less than `before`, newest first."""
    names = (
        name.removeprefix("part=") for name in reversed(list_subfolders(spark, folder))
    )
    segments = []
    for segment in (_Segment.named(name) for name in names if name[0].isdigit()):
        if segment.last < before and is_complete(f"{folder}/{segment.name}"):
            segments.append(segment)
            before = segment.first
    return segments
