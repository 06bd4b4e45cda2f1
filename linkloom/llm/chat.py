"""Deduplicate cumulative chat log snapshots and render the conversations for training.

Chat logs often record a conversation once per request, each time with its full history. A rolling hash
over the turns identifies every prefix of every conversation. Anti-joining the full-conversation hashes
against the proper-prefix hashes leaves the maximal conversations, and only those are rendered.

Turns are split into parts by turn number range, so no task has to hold all of a very large conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from linkloom.llm.columns import digest, text_or_empty
from linkloom.plans.scratch import store

TURNS_PER_PART = 1024
PART_KEY_COLUMNS = ["conv_id", "span"]
HASH_COLUMNS = ["high", "low"]
WITHIN_PART_WINDOW = (
    "OVER (PARTITION BY conv_id, span ORDER BY turn, digest ROWS UNBOUNDED PRECEDING)"
)
PRECEDING_PARTS_WINDOW = "OVER (PARTITION BY conv_id ORDER BY span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening` + role + `separator` + text + `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations from (conv_id, turn, role, text) rows.

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `loss_spans`, the (start, stop) character
    ranges of the trained role's texts including `closing`. Each conversation is a single row (part 0)
    unless its turn numbers cross a multiple of `turns_per_part`, in which case it is split into ordered parts.

    Conversations are compared by their sequence of roles and texts, not by turn number. Among duplicate
    conversations the smallest id is kept, and `n_copies` is the group size. Duplicate rows count once.
    Distinct turns with the same number are all kept, ordered by digest. A null turn number defaults to -1,
    a null role to "unknown" and a null text to empty; text length is unlimited. Rows with a null `conv_id`
    are dropped. Other columns are ignored, and empty input yields empty output.
    """
    normalized_df = _normalize_turns(turns, turns_per_part)
    maximal_turns = normalized_df.join(
        store(_find_maximal_parts(normalized_df)).frame, PART_KEY_COLUMNS
    )
    parts = maximal_turns.groupBy(*PART_KEY_COLUMNS, "part", "n_copies").agg(
        expr("sort_array(collect_set(struct(turn, digest, role, text))) AS turns")
    )

    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn.role, lit(template.separator))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.stop + length(render_header(turn))
        stop = start + length(turn.text) + len(template.closing)
        appended_spans = array_append(
            acc.spans, struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(turn.role == template.trained_role, appended_spans).otherwise(
            acc.spans
        )
        return struct(stop.alias("stop"), spans.alias("spans"))

    rendered_turns = transform(
        "turns",
        lambda turn: concat(render_header(turn), turn.text, lit(template.closing)),
    )
    initial_acc = expr(
        "struct(0 AS stop, cast(array() AS array<struct<start: int, stop: int>>) AS spans)"
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        array_join(rendered_turns, "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans).spans.alias("loss_spans"),
    )


def _normalize_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    cleaned_df = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        expr("nvl(bigint(turn), -1) AS turn"),
        expr("nvl(role, 'unknown') AS role"),
        text_or_empty("text").alias("text"),
    )
    content = concat_ws(":", length("role"), "role", "text")
    return cleaned_df.withColumns(
        {"digest": digest(content), "span": expr(f"turn div {turns_per_part}")}
    )


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    """Return (conv_id, span, part, n_copies) for each part of the conversations that are not a prefix of another."""
    turn_digests = store(
        turns.select(*PART_KEY_COLUMNS, "turn", "digest").distinct()
    ).frame
    part_sizes = turn_digests.groupBy(*PART_KEY_COLUMNS).agg(expr("count(*) AS size"))
    parts = store(
        part_sizes.selectExpr(
            *PART_KEY_COLUMNS,
            f"count(*) {PRECEDING_PARTS_WINDOW} AS part",
            f"nvl(sum(size) {PRECEDING_PARTS_WINDOW}, 0) AS turns_before",
            "sum(size) OVER (PARTITION BY conv_id) AS all_turns",
        )
    ).frame
    prefixes = store(
        _compute_prefix_hashes(turn_digests.join(parts, PART_KEY_COLUMNS))
    ).frame

    grouped_by_hash = prefixes.filter("is_whole").groupBy(*HASH_COLUMNS)
    conversations = grouped_by_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter("NOT is_whole").select(*HASH_COLUMNS).distinct()
    maximal_df = conversations.join(proper_prefixes, HASH_COLUMNS, "left_anti")
    return parts.join(maximal_df, "conv_id").select(
        *PART_KEY_COLUMNS, "part", "n_copies"
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute the 128-bit hash (high, low) of the prefix ending at each turn. `is_whole` flags the last turn.

    The hash is a cumulative XOR of one term per turn, derived from the turn's content and position.
    """
    numbered_df = turns.withColumn(
        "position", expr(f"turns_before + row_number() {WITHIN_PART_WINDOW}")
    )
    terms = numbered_df.selectExpr(
        "*",
        "xxhash64(position, digest) high_term",
        "xxhash64(digest, position) low_term",
    )
    local_hashes = store(
        terms.selectExpr(
            *PART_KEY_COLUMNS,
            "position",
            "position = all_turns AS is_whole",
            *(
                f"bit_xor({name}_term) {WITHIN_PART_WINDOW} AS {name}"
                for name in HASH_COLUMNS
            ),
        )
    ).frame
    part_hashes = local_hashes.groupBy(*PART_KEY_COLUMNS).agg(
        *(max_by(name, "position").alias(name) for name in HASH_COLUMNS)
    )
    preceding_hashes = part_hashes.selectExpr(
        *PART_KEY_COLUMNS,
        *(
            f"nvl(bit_xor({name}) {PRECEDING_PARTS_WINDOW}, 0) {name}_before"
            for name in HASH_COLUMNS
        ),
    )
    hash_exprs = (f"{name} ^ {name}_before AS {name}" for name in HASH_COLUMNS)
    return local_hashes.join(preceding_hashes, PART_KEY_COLUMNS).selectExpr(
        "conv_id", "is_whole", *hash_exprs
    )
