"""Skew-resistant joins and top-k, for data where one key holds a large share of the rows."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit, pmod, row_number

from linkloom.plans.scratch import MaterializedFrame, checkpoint, store

HOT_KEY_ROWS_SETTING = "spark.linkloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# Caps the broadcast list of hot keys. Any key left out holds under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
SAMPLED_ROWS_PER_SLICE = 50
SLICE_COLUMN = "_slice"
MAX_HASH_TABLE_BYTES = 64 * 2**20
TOP_K_SLICES = 256
HOT_KEY_CACHE_SIZE = 32


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows a key may send to one task before it is salted."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def fits_broadcast(table: MaterializedFrame) -> bool:
    """Return whether the table's measured size is small enough to broadcast.

    The session's threshold is meant for compressed files, so up to 64 MiB the uncompressed size may
    be eight times the threshold. A threshold of -1 disables broadcasts.
    """
    setting = table.frame.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    threshold = int(number) * 1024 ** " kmgtp".index(unit or " ")
    return table.size_bytes <= max(threshold, min(8 * threshold, MAX_HASH_TABLE_BYTES))


def choose_join_hint(table: MaterializedFrame) -> str:
    """Choose a non-broadcast join hint: shuffle hash if each partition fits in memory, else sort-merge."""
    num_partitions = int(
        table.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        "shuffle_hash"
        if table.size_bytes <= MAX_HASH_TABLE_BYTES * num_partitions
        else "merge"
    )


class HotKeys:
    """The keys of a table that are too frequent for one task, each with its number of slices (salt buckets).

    Sampling only affects how rows are distributed. An inaccurate sample never drops rows.
    """

    _recent: deque[tuple[tuple, HotKeys]] = deque(maxlen=HOT_KEY_CACHE_SIZE)

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_slice: int,
        min_slices: int = 2,
    ):
        fraction = min(1.0, SAMPLED_ROWS_PER_SLICE / rows_per_slice)
        key_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        slice_counts = key_counts.selectExpr(
            *(f"{key} AS _hot_{key}" for key in keys),
            f"int(ceil(count / {fraction * rows_per_slice})) AS _slices",
        )
        sorted_hot_keys = slice_counts.filter(f"_slices >= {min_slices}").orderBy(
            desc("_slices")
        )
        self._keys = keys
        # Coalesce to drop the ordering. Spark matches a cached plan over an ordered checkpoint only once per
        # query, so every other step of a loop would reshuffle the edges.
        self._slices = checkpoint(sorted_hot_keys.limit(MAX_HOT_KEYS).coalesce(1))

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Return the hot keys of `rows`, reusing a cached result for the same key columns if available."""
        spark = rows.sparkSession
        # The optimised plan of the key columns alone does not depend on the other columns.
        key_plan = (
            rows.select(*keys)._jdf.queryExecution().optimizedPlan().canonicalized()
        )
        cache_key = (
            key_plan.hashCode(),
            spark,
            list(keys),
            get_hot_key_threshold(spark),
            key_plan,
        )
        for entry_key, hot_keys in tuple(cls._recent):
            if entry_key == cache_key:
                return hot_keys
        hot_keys = cls(rows, keys, get_hot_key_threshold(spark))
        cls._recent.append((cache_key, hot_keys))
        return hot_keys

    def __bool__(self) -> bool:
        return self._slices.rows > 0

    def scatter(self, rows: DataFrame, salt_columns: Sequence[str] = ()) -> DataFrame:
        """Salt each row into one slice of its key. The hash includes the partition id to spread duplicates.

        If `salt_columns` is given, rows with equal values in those columns share a slice instead.
        """
        hash_args = ", ".join(salt_columns or [*rows.columns, "spark_partition_id()"])
        return self._with_slice(rows, f"pmod(hash({hash_args}), nvl(_slices, 1))")

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its key."""
        return self._with_slice(rows, "explode(sequence(0, nvl(_slices, 1) - 1))")

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "inner",
        join_hint: str = "merge",
    ) -> DataFrame:
        """Join `rows` to `table` on the keys, salting the hot ones."""
        if not self:
            return rows.join(table.hint(join_hint), list(self._keys), how)
        return (
            self.scatter(rows)
            .join(
                self.replicate(table).hint(join_hint), [*self._keys, SLICE_COLUMN], how
            )
            .drop(SLICE_COLUMN)
        )

    def _with_slice(self, rows: DataFrame, slice_expr: str) -> DataFrame:
        join_condition = expr(
            " AND ".join(f"{key} <=> _hot_{key}" for key in self._keys)
        )
        joined = rows.join(broadcast(self._slices.frame), join_condition, "left")
        return joined.selectExpr(*rows.columns, f"{slice_expr} AS {SLICE_COLUMN}")


def skew_join(
    rows: DataFrame,
    table: MaterializedFrame | DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `rows`, whose keys may be skewed, to a `table` with few rows per key.

    The table is broadcast if its measured size allows; otherwise the hot keys of `rows` are salted.
    Detecting them the first time takes an extra scan of the key columns. Pass `keys_like` to scan a
    cheaper source of the same keys. `how` is inner, left, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table = table if isinstance(table, MaterializedFrame) else store(table)
    if fits_broadcast(table):
        return rows.join(broadcast(table.frame), keys, how)
    hot_keys = HotKeys.of(rows if keys_like is None else keys_like, keys)
    return hot_keys.join(rows, table.frame, how, choose_join_hint(table))


def join_endpoints(
    edges: DataFrame, table: MaterializedFrame, key: str = "id", how: str = "inner"
) -> DataFrame:
    """Join both `src` and `dst` to the table's `key`, prefixing its other columns with src_ and dst_."""
    joined = edges
    for endpoint in ("src", "dst"):
        aliases = {
            endpoint if name == key else f"{endpoint}_{name}": name
            for name in table.frame.columns
        }
        joined = skew_join(
            joined, table.select(**aliases), endpoint, how, keys_like=edges
        )
    return joined


def join_endpoints_distinct(
    edges: DataFrame,
    table: MaterializedFrame,
    key: str,
    kept: Sequence[str],
    **totals: str,
) -> DataFrame:
    """Like an inner `join_endpoints`, but merges duplicate edges into one row.

    The table must have one row per key. The result has the `kept` columns, which must identify both
    endpoints, and each column named in `totals`, aggregated by the given function: sum, min or max.
    The shuffles of the two joins co-locate duplicates, so deduplication needs no extra shuffle.
    """

    def merge_duplicates(rows: DataFrame) -> DataFrame:
        aggregates = [
            expr(f"{function}({name}) AS {name}") for name, function in totals.items()
        ]
        return (
            rows.groupBy(*rows.drop(*totals).columns).agg(*aggregates)
            if totals
            else rows.distinct()
        )

    rows = edges = edges.select("src", "dst", *totals)
    if fits_broadcast(table):
        return merge_duplicates(
            join_endpoints(edges, table, key).select(*kept, *totals)
        )
    salt_columns = []
    for endpoint in ("src", "dst"):
        hot_keys = HotKeys.of(edges, [endpoint])
        lookup = table.select(
            **{
                endpoint if name == key else f"{endpoint}_{name}": name
                for name in table.frame.columns
            }
        ).frame
        # The first join spreads even exact duplicates across slices. At most one per slice reaches the second.
        left, right, join_keys = (
            (
                hot_keys.scatter(rows, salt_columns),
                hot_keys.replicate(lookup),
                [endpoint, SLICE_COLUMN],
            )
            if hot_keys
            else (rows, lookup, [endpoint])
        )
        rows = merge_duplicates(
            left.join(right.hint(choose_join_hint(table)), join_keys)
        ).drop(SLICE_COLUMN, *{*lookup.columns} - {*kept})
        salt_columns = [name for name in lookup.columns if name in kept]
    return rows.select(*kept, *totals)


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few splits for the cluster. Use before expensive per-row work."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if 2 * scan.rdd.getNumPartitions() > num_cores
        else scan.repartition(num_cores)
    )


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side combine, so all duplicates of a row would reach one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema.toNullable())


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `position` column.

    For small `k`, Spark applies a window group limit before the shuffle, so a hot group sends only
    `k` rows per task. Beyond that optimisation's threshold, a salted partial top-k runs first.
    """

    def take_top_k(df: DataFrame, partition_by: Sequence[Column | str]) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return df.withColumn("position", position).filter(f"position <= {k}")

    if k >= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_k(rows, [*keys, pmod(F.hash(*rows.columns), lit(TOP_K_SLICES))])
    return take_top_k(rows, keys).withColumn("position", expr("bigint(position)"))
