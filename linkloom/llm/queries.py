"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are documents (doc_id, text), labels (doc_id, quality), embeddings (vec_id, embedding, label),
pages (page_id, url) and conversations (conv_id, turn, role, text).
Queries that can be expressed in SQL are followed by the equivalent DuckDB SQL.
"""

from __future__ import annotations

import logging
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, sha2

from linkloom.llm import (
    arrays,
    byte_bpe,
    chat,
    exact_dedup,
    line_dedup,
    packing,
    pii,
    quality,
    url_filter,
)
from linkloom.llm.columns import text_or_empty
from linkloom.llm.embedding_dedup import cluster_embeddings
from linkloom.llm.jaccard_join import cluster_by_jaccard
from linkloom.plans.scratch import store

log = logging.getLogger("linkloom")

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Keywords that flag a domain as gambling, adult content, drugs, advertising or spam.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
SEQUENCE_LIMITS = packing.PackingLimits(
    tokens=1024, segments=64, loss_tokens=1024, max_gap=8
)
END_OF_DOCUMENT_ID = 0
SURROGATE_SECRET_CONF_KEY = "spark.linkloom.surrogateSecret"
DEMO_SURROGATE_KEY = "linkloom trial key"

ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to a blocklist of domains that contain a blocked word."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    blocked_domains = url_filter.find_domains_with_words(pages, BLOCKED_WORDS)
    classified_df = url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES), blocked_domains
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_domain"
    )


URL_VERDICTS_SQL = f"""
WITH located AS (
    SELECT page_id,
           {ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(rule_host, rule_path, rule_verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}
), matched AS (
    SELECT *,
           (SELECT arg_max({{'rule': rule_host || rule_path, 'verdict': rule_verdict}}, length(rule_host || rule_path))
            FROM rules WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS best,
           nullif(regexp_extract(
               host, '(?s)(?:^|\\.)((?:[^.]*[^.a-z])?(?:{"|".join(BLOCKED_WORDS)})(?:[^a-z].*)?)$', 1
           ), '') AS blocked_domain
    FROM located
)
SELECT page_id, host, path, best.rule AS rule,
       coalesce(best.verdict, if(blocked_domain IS NULL, 'allow', 'block')) AS verdict, blocked_domain
FROM matched
"""


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the duplicate that is retained. Texts are hashed once; both passes read the digests."""
    digests_df = store(
        exact_dedup.with_text_digest(_read_texts(spark, tables_dir)).select(
            "doc_id", "text_sha256"
        )
    ).frame
    return exact_dedup.mark_exact_duplicates(digests_df).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, text_sha256
FROM (SELECT doc_id, sha256({ASCII_LOWER_SQL.format("coalesce(text, '')")}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of both results and the end offset of the last token."""
    tokenizer_path = byte_bpe.resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded_df = byte_bpe.encode_texts(
        _read_texts(spark, tables_dir), tokenizer_path, with_decoded=True
    )
    return decoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "bigint(nvl(try_element_at(token_ends, -1), 0)) AS n_characters",
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the sequence and offset of each piece."""
    return packing.explode_pieces(
        pack_documents(_read_texts(spark, tables_dir))
    ).select(
        col("example_id").alias("doc_id"),
        "start",
        "length",
        _crc32_of_ids("token_ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's number of dropped duplicate lines and a digest of the remaining text."""
    deduplicated_df = line_dedup.dedup_lines(_read_texts(spark, tables_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


DEDUPLICATED_LINES_SQL = f"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split
), keyed AS (
    SELECT *, {ASCII_LOWER_SQL.format("trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))")} AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT {{'id': doc_id}}) OVER holders >= 5
              AND doc_id IS DISTINCT FROM max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents whose word trigram sets have a Jaccard similarity of at least 0.9."""
    return cluster_by_jaccard(
        _read_texts(spark, tables_dir), shingle_size=3, threshold=0.9
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return cluster_embeddings(
        read_table(spark, tables_dir, "embeddings"), threshold=0.98
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels or texts of the 25% holdout set."""
    documents = _read_texts(spark, tables_dir)
    scored_df = quality.score_quality(
        documents, train_quality_model(spark, documents, tables_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format conversations as ChatML, dropping any that is a prefix of another."""
    return chat.format_conversations(read_table(spark, tables_dir, "conversations"))


def pseudonymized_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogates."""
    return pii.replace_pii(_read_texts(spark, tables_dir), get_surrogate_key(spark))


def train_quality_model(
    spark: SparkSession, documents: DataFrame, tables_dir: str
) -> quality.QualityModel:
    """Train on the documents outside the holdout set, using those with quality 1 in `labels` as positives."""
    trusted_df = read_table(spark, tables_dir, "labels").filter(
        (col("quality") == 1) & ~_is_held_out()
    )
    return quality.fit_quality_model(documents.filter(~_is_held_out()), trusted_df)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into 1024-token sequences, terminating each document with token id 0."""
    return packing.pack_texts(
        documents,
        byte_bpe.resolve_tokenizer_path("byte_bpe_50k.json"),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LIMITS,
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, falling back to a public key that is only suitable for demos."""
    key = spark.conf.get(SURROGATE_SECRET_CONF_KEY, None)
    if not key:
        log.warning(
            "%s is not set; anyone can test guesses against these surrogates.",
            SURROGATE_SECRET_CONF_KEY,
        )
    return key or DEMO_SURROGATE_KEY


def _read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return expr("crc32(binary(string(doc_id))) % 4 <=> 2")


def _crc32_of_ids(column: str) -> Column:
    @arrow_udf("bigint")
    def crc32(id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.values_and_offsets(id_lists)
        int32_ids = ids.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(int32_ids[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return crc32(column)
