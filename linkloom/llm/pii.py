"""Pseudonymize PII with realistic surrogates while preserving referential integrity.

Each distinct entity in the corpus gets a surrogate derived from a secret key. A candidate that collides
with a real entity or another entity's surrogate is rejected and regenerated, so the mapping is
one-to-one and consistent across documents. Only documents that contain a mention are shuffled.

The key is visible in query plans, and the tables in the shared directory contain the original values.
Protect both as you would the corpus itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from linkloom.llm import entities, surrogates
from linkloom.llm.bloom import attach
from linkloom.llm.columns import digest, unique_column_name, text_or_empty
from linkloom.plans.scratch import store
from linkloom.plans.skew import skew_join

MAX_ATTEMPTS = 8


def replace_pii(
    documents: DataFrame, key: str | bytes, text_column: str = "text"
) -> DataFrame:
    """Replace PII in each text, and add `n_replaced` and a sorted array of the `pii_kinds` found.

    Supported kinds are name, email, phone, card, ssn, ipv4, ipv6 and secret. Output is deterministic for
    a given key and corpus. Texts without mentions, including null and empty ones, are unchanged, and long
    texts are scanned in full. Duplicate rows get identical results, and empty input returns no rows.
    """
    text = text_or_empty(text_column)
    mentions = store(find_mentions(documents, text_column)).frame
    with_surrogates = skew_join(
        mentions, assign_surrogates(mentions, key), ["kind", "entity"]
    )
    formatted_surrogate = surrogates.match_format(
        col("kind"), col("value"), col("surrogate")
    )
    edits = with_surrogates.select(
        "key",
        struct(
            "index", "kind", concat("context", formatted_surrogate).alias("text")
        ).alias("edit"),
    )
    edit_lookup = store(
        edits.groupBy("key").agg(expr("sort_array(collect_set(edit)) AS value"))
    )

    edits_column = unique_column_name(documents, "edits")
    row_edits = col(edits_column)
    segments = split(text, entities.build_mention_pattern(text))
    rewritten = array_join(
        zip_with(
            segments,
            row_edits["text"],
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )
    output_columns = {
        text_column: when(row_edits.isNull(), col(text_column)).otherwise(rewritten),
        "n_replaced": coalesce(array_size(row_edits), lit(0)).cast("bigint"),
        "pii_kinds": coalesce(sort_array(array_distinct(row_edits["kind"])), array()),
    }
    return (
        attach(documents, digest(text), edit_lookup, edits_column)
        .withColumns(output_columns)
        .drop(edits_column)
    )


def find_mentions(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Return (key, index, kind, context, value, entity) for each PII mention, where `key` is the text's digest."""
    text = text_or_empty(text_column)
    texts = documents.select(digest(text).alias("key"), text.alias("text"))
    matches = regexp_extract_all("text", entities.build_mention_pattern(col("text")), 0)
    mentions = texts.select("key", posexplode(matches).alias("index", "mention"))
    classified = mentions.select(
        "*", inline(array(entities.classify_mention(col("mention"))))
    )
    return classified.select(
        "key",
        "index",
        "kind",
        expr("left(mention, length(mention) - length(value)) AS context"),
        "value",
        entities.canonicalize(col("kind"), col("value")).alias("entity"),
    )


def assign_surrogates(
    mentions: DataFrame, key: str | bytes, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Assign each distinct (kind, entity) a unique `surrogate` that matches no real entity of that kind.

    On a collision, the smallest entity keeps the value and the others retry. An entity that collides on
    every attempt, because its format's value space is nearly exhausted, falls back to a keyed placeholder
    such as `[ipv4:9f86...]`.
    """
    kind, entity = col("kind"), col("entity")
    pending = store(mentions.select("kind", "entity").distinct()).frame
    reserved = pending.selectExpr("kind", "entity AS surrogate")
    assignments = []
    for attempt in range(max_attempts):
        seeded = pending.withColumn(
            "seed",
            surrogates.hmac_sha256(key, concat_ws(":", lit(attempt), kind, entity)),
        )
        surrogate = surrogates.generate_surrogate(kind, entity, col("seed"), attempt)
        candidates = store(
            seeded.select("kind", "entity", surrogate.alias("surrogate"))
        ).frame
        # Reserved values get an empty entity, which sorts first, so no candidate can be assigned one of them.
        with_reserved = candidates.unionByName(reserved.withColumn("entity", lit("")))
        winners = with_reserved.groupBy("kind", "surrogate").agg(
            F.min("entity").alias("winner")
        )
        resolved = store(
            candidates.join(winners, ["kind", "surrogate"]),
            losers="count_if(entity <> winner)",
        )
        assignments.append(
            resolved.frame.filter("entity = winner").select(
                "kind", "entity", "surrogate"
            )
        )
        reserved = reserved.union(assignments[-1].select("kind", "surrogate"))
        pending = resolved.frame.filter("entity <> winner").select("kind", "entity")
        if not resolved.totals["losers"]:
            break
    fallback = surrogates.fallback_surrogate(
        kind, surrogates.hmac_sha256(key, concat_ws(":", kind, entity))
    )
    return reduce(
        DataFrame.union, assignments, pending.withColumn("surrogate", fallback)
    )
