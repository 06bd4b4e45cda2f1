"""Load text lines into typed tables, quarantining invalid lines.

Each directory holds a single load. Jobs are idempotent: a rerun only writes the missing outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.records import classify_lines
from linkloom.sources.folders import publish_table
from linkloom.sources.text import split_snapshot_lines


def ingest_page_records(lines: DataFrame, output_dir: str) -> DataFrame:
    """Classify dump lines and write them partitioned by status, in a single pass. Returns each line's status.

    Use `read_accepted_records` and `read_quarantined_lines` to read the results from `output_dir`.
    """
    classified_df = classify_lines(lines).selectExpr(
        "line_id",
        "page",
        "bigint(length(html)) AS markup_chars",
        "if(status = 'accepted', html, line) AS text",
        "status",
    )
    return publish_table(classified_df, f"{output_dir}/lines", "status").select(
        "line_id", "status", "page", "markup_chars"
    )


def read_accepted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted records as (line_id, page, html)."""
    return (
        _read_ingested_lines(spark, folder)
        .filter("status = 'accepted'")
        .selectExpr("line_id", "page", "text AS html")
    )


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rejected, non-empty lines as (line_id, status, line)."""
    rejected_df = _read_ingested_lines(spark, folder).filter(
        "status NOT IN ('accepted', 'empty')"
    )
    return rejected_df.selectExpr("line_id", "status", "text AS line")


def load_snapshot(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load snapshot lines into `<output_dir>/ranked_graph` and `<output_dir>/quarantine`. Returns their union."""
    parsed_df = split_snapshot_lines(lines)
    valid_df = parsed_df.filter("status = 'ok'").select(
        "line_id", "page", "links", "rank"
    )
    invalid_df = parsed_df.filter("status <> 'ok'").select(
        "line_id", "status", "page", "line"
    )
    loaded_df = publish_table(valid_df, f"{output_dir}/ranked_graph").selectExpr(
        "*", "'ok' AS status"
    )
    quarantine_df = publish_table(invalid_df, f"{output_dir}/quarantine")
    return quarantine_df.drop("line").unionByName(loaded_df, allowMissingColumns=True)


def _read_ingested_lines(spark: SparkSession, folder: str) -> DataFrame:
    schema = "line_id bigint, page string, text string, status string"
    return spark.read.schema(schema).parquet(f"{folder}/lines")
