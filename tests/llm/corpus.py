"""Shared test data, helpers and reference implementations for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Hashable, Iterable
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import brute_force as brute
from tests.support import assert_rows_equal, collect_rows

TEXT_SCHEMA = "doc_id bigint, text string"
LOWER_CASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


LONG_TEXT = random_text(0, 250_000)
# Null, empty, blank and very long texts, duplicate rows, a duplicate ID and a null ID.
EDGE_CASE_TEXTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "Émile, ÉMILE \U0001f600 <|endoftext|>\r\n\x00"),
    (-5, LONG_TEXT),
    (-6, f"{LONG_TEXT} more"),
    (-7, "Twice the same row"),
    (-7, "Twice the same row"),
    (-8, "TWICE THE SAME ROW"),
    (-8, "Another text under one id"),
    (None, "A text without an id"),
]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(
    data_dir: Path, name: str, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> str:
    pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: Path, name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(data_dir / f"{name}.parquet", columns=list(columns) or None)
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns, each holding its own name, to test for collisions with an operator's internal columns."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def assert_extra_columns(result: DataFrame, *names: str) -> None:
    assert set(collect_rows(result.select(*(f"`{name}`" for name in names)))) == {names}


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path) -> None:
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search("Python|InArrow|InPandas", get_executed_plan(df))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_shingles(text: str | None, size: int) -> frozenset[tuple[str, ...]]:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_CASE_TABLE))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def find_similar_pairs(sets: list[frozenset], threshold: str) -> set[tuple[int, int]]:
    """Return the index pairs of sets whose Jaccard similarity is at least `threshold`."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()

    def is_similar(a: frozenset, b: frozenset) -> bool:
        overlap = len(a & b)
        return overlap > 0 and denominator * overlap >= numerator * (
            len(a) + len(b) - overlap
        )

    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if is_similar(a, b)
    }


def find_connected_components(
    ids: list[Hashable], pairs: set[tuple[int, int]]
) -> list[tuple]:
    """Return, for each index, the smallest ID in its connected component and its degree."""
    neighbors = brute.group_by_key(pairs | brute.reverse_edges(pairs))
    rows = []
    for index in range(len(ids)):
        reachable_ids = {
            ids[other] for other in brute.bfs_distances(neighbors, index)
        } - {None}
        rows.append((min(reachable_ids, default=None), len(neighbors[index])))
    return rows
