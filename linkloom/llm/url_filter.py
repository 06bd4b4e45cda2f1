"""URL filtering by rules and blocklists, using a Bloom filter cascade.

The first filter contains the rule and blocklist keys. Probing it with every lookup key in the corpus
yields its false positives, which form the second filter. The listed keys that are false positives of the
second filter form the third, and so on until a level has none. Membership tests are then exact for this
corpus, at a few bytes per listed key, and pages are classified map-side, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from linkloom.llm.bloom import (
    MAX_FILTER_BYTES,
    WORD_BYTES,
    BloomFilter,
    attach,
    build_filter_from_keys,
    optimal_num_words,
)
from linkloom.llm.columns import ascii_lower, unique_column_name, text_or_empty
from linkloom.plans.scratch import MaterializedFrame, store
from linkloom.plans.skew import skew_join

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Kinds of lookup entries: the two rule verdicts, and blocklisted domains.
ALLOW, BLOCK, DOMAIN = "allow", "block", "domain"

KeyBuilder = Callable[[Column, Column], Column]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    url_column: str = "url",
    max_cascade_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `blocked_domain` and `verdict` (allow or block) columns to `pages`.

    A rule (host, path, verdict) matches its host and all subdomains when its path is a prefix of the page's
    path. The longest rule takes precedence; ties go to the longer host, then to block. A page with no
    matching rule is blocked if its host is a `domain` in `blocked_domains` or a subdomain of one.

    The host is ASCII-lowercased and keeps any port or user name. A URL that is null or has no `://` gets
    an empty host and path and is allowed. Duplicate pages get the same verdict, and URLs may be of any
    length. Rules and domains with a null or empty host, and rules with any other verdict, are ignored;
    a null rule path is treated as empty. Empty input produces an empty result.

    Falls back to an equivalent join if the cascade would exceed `max_cascade_bytes`.
    """
    parsed_df = with_host_and_path(pages, url_column)
    entries = store(
        _build_lookup_entries(rules, blocked_domains),
        shapes="collect_set(struct(kind, labels, path_length))",
    )
    build_keys = _make_key_builder(entries.totals["shapes"])
    keys = build_keys(col("host"), col("path"))
    hits_column = unique_column_name(parsed_df, "hits")

    cascade = build_cascade(
        entries.select("key"), parsed_df.select(inline(keys)), max_cascade_bytes
    )
    if cascade is None:
        matched_df = _match_by_join(
            parsed_df, build_keys, entries.select("key"), hits_column
        )
    else:
        matched_df = _match_by_cascade(parsed_df, keys, cascade, hits_column)

    rule = array_max(F.filter(hits_column, lambda hit: hit.kind != DOMAIN))
    domain = array_max(F.filter(hits_column, lambda hit: hit.kind == DOMAIN))
    verdict = coalesce(rule.kind, when(domain.isNull(), ALLOW).otherwise(BLOCK))
    return matched_df.withColumns(
        {"rule": rule.entry, "blocked_domain": domain.entry, "verdict": verdict}
    ).drop(hits_column)


def with_host_and_path(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Add `host` and `path` columns parsed from the URL."""
    host, path = (
        regexp_extract(text_or_empty(url_column), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": ascii_lower(host), "path": path})


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (host, path, verdict) rules."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        inline(rows.cast("array<struct<host string, path string, verdict string>>"))
    )


def find_domains_with_words(
    pages: DataFrame, words: Sequence[str], url_column: str = "url"
) -> DataFrame:
    """Build a blocklist of each `domain` in the corpus whose first label contains one of `words` as a whole word."""
    hosts_df = with_host_and_path(pages, url_column).select(
        split("host", r"\.").alias("labels")
    )
    labels_df = hosts_df.select(
        "labels", posexplode("labels").alias("position", "label")
    )
    matched_df = labels_df.filter(
        arrays_overlap(
            split("label", "[^a-z]+"), lit(list(words)).cast("array<string>")
        )
    )
    return matched_df.selectExpr(
        "array_join(slice(labels, position + 1, size(labels)), '.') AS domain"
    )


def build_cascade(
    members: MaterializedFrame, universe: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> list[BloomFilter] | None:
    """Build a cascade that tests exactly which `key`s of `universe` are in `members`, or None if it exceeds `max_bytes`."""
    levels: list[BloomFilter] = []
    included, excluded = members, None
    while included.rows:
        num_words = optimal_num_words(included.rows, math.inf)
        if WORD_BYTES * (num_words + sum(level.size for level in levels)) > max_bytes:
            return None
        levels.append(
            build_filter_from_keys(included.frame, num_words, salt=len(levels))
        )
        passes_filter = levels[-1].might_contain(col("key"))
        if excluded is None:
            false_positives = (
                universe.filter(passes_filter)
                .select("key")
                .distinct()
                .join(members.frame, "key", "left_anti")
            )
        else:
            false_positives = excluded.frame.filter(passes_filter)
        included, excluded = store(false_positives), included
    return levels


def in_cascade(key: Column, levels: Sequence[BloomFilter]) -> Column:
    """Test membership of a key from the cascade's universe. The first level that rejects it determines the result."""
    is_member = lit(len(levels) % 2 == 1)
    for depth, level in reversed(list(enumerate(levels))):
        is_member = when(level.might_contain(key), is_member).otherwise(depth % 2 == 1)
    return is_member


def _build_lookup_entries(
    rules: DataFrame, blocked_domains: DataFrame | None
) -> DataFrame:
    """Return the distinct rule and blocklist keys with their shape: kind, number of host labels and path length."""
    entries_df = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        ascii_lower(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        col("verdict").alias("kind"),
    )
    if blocked_domains is not None:
        entries_df = entries_df.union(
            blocked_domains.select(ascii_lower(col("domain")), lit(""), lit(DOMAIN))
        )
    keyed_df = entries_df.filter("host <> ''").select(
        _lookup_key(col("kind"), col("host"), col("path")).alias("key"),
        "kind",
        size(split("host", r"\.")).alias("labels"),
        length("path").alias("path_length"),
    )
    return keyed_df.distinct()


def _lookup_key(kind: Column, host: Column, path: Column) -> Column:
    return concat_ws("#", kind, host, path)


def _make_key_builder(shapes: Sequence[tuple[str, int, int]]) -> KeyBuilder:
    """Return a function that maps a host and path to candidate lookup keys, one per applicable entry shape.

    The keys are structs that sort by precedence.
    """
    shapes_array = array(*(struct(*map(lit, shape)) for shape in sorted(shapes)))
    shapes_array = shapes_array.cast(
        "array<struct<kind string, labels int, path_length int>>"
    )

    def build_keys(host: Column, path: Column) -> Column:
        def build_key(shape: Column) -> Column:
            host_suffix = call_function(
                "substring_index", host, lit("."), -shape.labels
            )
            path_prefix = left(path, shape.path_length)
            return struct(
                (length(host_suffix) + length(path_prefix)).alias("length"),
                length(host_suffix).alias("host_length"),
                shape.kind.alias("kind"),
                concat(host_suffix, path_prefix).alias("entry"),
                _lookup_key(shape.kind, host_suffix, path_prefix).alias("key"),
            )

        return transform(
            F.filter(shapes_array, lambda shape: shape.path_length <= length(path)),
            build_key,
        )

    return build_keys


def _match_by_cascade(
    parsed_df: DataFrame, keys: Column, cascade: Sequence[BloomFilter], hits_column: str
) -> DataFrame:
    # Spark does not allow subqueries in lambdas, so pass the filters as columns, which the optimiser inlines.
    level_columns = [
        unique_column_name(parsed_df, f"level_{depth}") for depth in range(len(cascade))
    ]
    levels = [
        replace(level, words=col(name)) for level, name in zip(cascade, level_columns)
    ]
    with_filters_df = parsed_df.select(
        "*", *(level.words.alias(name) for level, name in zip(cascade, level_columns))
    )
    return with_filters_df.withColumn(
        hits_column, F.filter(keys, lambda candidate: in_cascade(candidate.key, levels))
    ).drop(*level_columns)


def _match_by_join(
    parsed_df: DataFrame,
    build_keys: KeyBuilder,
    entry_keys: MaterializedFrame,
    hits_column: str,
) -> DataFrame:
    host_path = struct("host", "path")
    host_paths_df = parsed_df.select(host_path.alias("place")).distinct()
    candidates_df = host_paths_df.select(
        "place", explode(build_keys(col("place.host"), col("place.path"))).alias("hit")
    )
    matched_df = skew_join(
        candidates_df.withColumn("key", col("hit.key")), entry_keys, "key", "left_semi"
    )
    lookup_df = matched_df.groupBy(col("place").alias("key")).agg(
        collect_list("hit").alias("value")
    )
    return attach(parsed_df, host_path, store(lookup_df), hits_column)
