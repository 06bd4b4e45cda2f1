"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the
input table directory. All but the last preserve the columns of `docs`, including extra ones. Every stage
processes the full document text and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from linkloom.llm import queries
from linkloom.llm.jaccard_join import drop_near_duplicates
from linkloom.llm.line_dedup import dedup_lines
from linkloom.llm.pii import replace_pii
from linkloom.llm.quality import filter_by_quality
from linkloom.plans.scratch import new_scratch_path, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those whose text is null or has no words.

    Duplicate rows are kept or dropped together. With no trusted documents to train on, all texts with words are kept.
    """
    return filter_by_quality(docs, queries.train_quality_model(spark, docs, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more document ids, keeping them only under the largest id.

    No rows are dropped, and null text stays null.
    """
    return _unwrap_with_edited_text(docs, dedup_lines(_wrap_rows(docs)), "n_dropped")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (5-gram Jaccard threshold of 0.8).

    Texts that are null or have no words never match and are always kept.
    """
    return drop_near_duplicates(docs, shingle_size=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped; null and PII-free texts are unchanged."""
    return _unwrap_with_edited_text(
        docs,
        replace_pii(_wrap_rows(docs), queries.get_surrogate_key(spark)),
        "n_replaced",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences (sequence_id, token_ids, loss_mask, pieces, doc_ids). Null text counts as empty."""
    return queries.pack_documents(docs).withColumn("doc_ids", col("pieces.example_id"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_copies),
    ("pii_surrogates", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the rest in a struct to avoid collisions with an operator's output columns."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unwrap_with_edited_text(
    docs: DataFrame, edited_df: DataFrame, edit_count_col: str
) -> DataFrame:
    """Restore the original columns with the updated text, recomputing `n_chars` for edited rows."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(col(edit_count_col) > 0, length).otherwise(col("row.n_chars")),
        )
    return edited_df.select(row.alias("row")).select("row.*")
