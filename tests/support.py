"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import IndexedGraph
from linkloom.operators.cleaning import index_crawl
from linkloom.plans.scratch import get_scratch_folder
from linkloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def build_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))}
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(rows, schema))


def names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{index:04}" for index in range(count)]


def generate_random_edges(pages: list[str], count: int) -> set[tuple[str, str]]:
    rng = random.Random(0)
    return {tuple(rng.sample(pages, 2)) for _ in range(count)}


def get_edge_endpoints(edges: set[tuple[str, str]]) -> set[str]:
    return {page for edge in edges for page in edge}


def build_graph(
    spark: SparkSession,
    edges: Iterable[tuple[str, str]],
    extra_pages: Iterable[str] = (),
) -> IndexedGraph:
    edges = list(edges)
    pages = [
        (page,)
        for page in {*extra_pages, *(endpoint for edge in edges for endpoint in edge)}
    ]
    return index_crawl(
        frame(spark, pages, "page string"),
        frame(spark, edges, "src string, dst string"),
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""

    def sort_key(row: tuple) -> list:
        return sorted(
            ((value is None, value) for value in row),
            key=lambda cell: isinstance(cell[1], float),
        )

    actual = sorted(collect_rows(result), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-15)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
    assert len(actual) == len(expected)


def read_part_lines(folder: Path) -> list[str]:
    """Read the lines of all part files in a folder, ordered by file name."""
    return [
        line
        for part_file in sorted(folder.glob("part-*"))
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def read_metrics(folder: Path) -> dict:
    return json.loads((folder / "_figures.json").read_text())


def get_latest_output_dir(spark: SparkSession, label: str) -> Path:
    """Return the scratch directory created by the most recent query with this label."""
    return max(
        Path(urlparse(get_scratch_folder(spark)).path).glob(f"{label}-*"),
        key=lambda path: path.stat().st_mtime_ns,
    )


def write_text(folder: Path, lines: Iterable[str]) -> str:
    folder.mkdir(parents=True)
    (folder / "lines.txt").write_bytes("\n".join(lines).encode())
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@cache
def _read_rows(path: Path) -> list[tuple]:
    return collect_rows(pq.read_table(path))


@dataclass(frozen=True)
class InputTables:
    """A folder of input tables stored as Parquet files."""

    folder: Path

    @classmethod
    def write(cls, folder: Path, **rows: list[tuple]) -> InputTables:
        """Write the given rows to their tables, and write all other tables as empty."""
        for name, schema in SCHEMAS.items():
            pq.write_table(
                build_arrow_table(rows.get(name, []), schema),
                folder / f"{name}.parquet",
            )
        return cls(folder)

    def __str__(self) -> str:
        return str(self.folder)

    def rows(self, name: str) -> list[tuple]:
        return _read_rows(self.folder / f"{name}.parquet")

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(
                    str(self.folder / f"{name}.parquet")
                ).create_view(name)
            return connection.sql(statement).to_arrow_table()
