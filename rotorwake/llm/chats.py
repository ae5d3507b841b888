"""Render chat logs as training text, dropping snapshots that are a prefix of a longer conversation.

A service that logs every request stores a new snapshot each time a conversation grows. A rolling hash
over the turns identifies every prefix of every conversation, and an anti-join drops conversations
whose full hash matches a proper prefix of another. Deduplication uses only digests; the text of the
remaining conversations is shuffled once, for rendering.

Conversations are split into parts by turn number, so a very long one cannot overload a single task.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwake.llm.corpus import materialise

TURNS_PER_PART = 4096
UNKNOWN_ROLE = "unknown"

# Equivalent DuckDB query. Assumes well-formed turns, where one rendered text is a prefix of another iff its turns are.
MAXIMAL_CHATS_SQL = """
    WITH rendered AS (
        SELECT conv_id, count(*) AS n_turns,
            string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY turn) AS text
        FROM conversations GROUP BY conv_id
    )
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies, n_turns, text
    FROM rendered
    GROUP BY n_turns, text
    QUALIFY NOT starts_with(lead(text, 1, '') OVER (ORDER BY text), text)
"""

_PART_KEY = ["conv_id", "part"]
_TURN_ORDER = ["unnumbered", "turn", "digest"]
_DIGEST_BYTES = 16


class ChatTemplate(NamedTuple):
    """Turn format: `opening`, the role, a newline, the text, `closing` and a newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def _prepare_turns(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    """Select `conv_id`, `part` and a `message` struct of turn, role and text."""
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part"),
        F.struct("turn", role.alias("role"), text.alias("text")).alias("message"),
    )


def _turn_sort_columns(message: Column) -> list[Column]:
    """Return the `_TURN_ORDER` sort columns for a message. The digest covers its role and text."""
    content = F.concat_ws(
        ":", F.length(message["role"]), message["role"], message["text"]
    )
    digest = F.substring(F.unhex(F.sha2(content, 256)), 1, _DIGEST_BYTES)
    return [
        message["turn"].isNull().alias("unnumbered"),
        message["turn"].alias("turn"),
        digest.alias("digest"),
    ]


def _with_running_sum(turns: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add a running sum of `value` per conversation, computed within each part and offset by earlier parts' totals."""
    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_totals = turns.groupBy(*_PART_KEY).agg(F.sum(value).alias("total"))
    offsets = part_totals.select(
        *_PART_KEY,
        F.coalesce(F.sum("total").over(preceding_parts), F.lit(0)).alias("carried"),
    )
    window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        turns.join(offsets, _PART_KEY)
        .withColumn(output_col, F.col("carried") + F.sum(value).over(window))
        .drop("carried")
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each distinct turn's `position` and `prefix`, the hash of its conversation up to and including that turn.

    The prefix hash is the sum of 94-bit hashes of each turn's position and digest.
    """
    digests = materialise(
        turns.select(*_PART_KEY, *_turn_sort_columns(F.col("message"))).distinct(),
        "turn-digests",
    )
    high_bits = F.xxhash64("position", "digest").cast("decimal(19,0)")
    low_bits = F.hash("position", "digest")
    turn_hash = high_bits * (1 << 30) + F.pmod(low_bits, F.lit(1 << 30))
    prefixes = _with_running_sum(
        _with_running_sum(digests, F.lit(1), "position"), turn_hash, "prefix"
    )
    return materialise(prefixes.select(*_PART_KEY, "position", "prefix"), "prefixes")


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    """Return the parts and `n_copies` of each distinct conversation that is not a proper prefix of another."""
    prefixes = _compute_prefix_hashes(turns)
    full_hashes = prefixes.groupBy("conv_id").agg(
        F.max_by("prefix", "position").alias("prefix")
    )
    deduplicated = full_hashes.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    # A prefix is a proper prefix if more conversations start with it than are equal to it.
    prefix_counts = prefixes.groupBy(F.col("prefix").alias("reached")).agg(
        F.count("*").alias("n_reaching")
    )
    is_proper_prefix = (F.col("prefix") == F.col("reached")) & (
        F.col("n_reaching") > F.col("n_copies")
    )
    maximal = deduplicated.join(prefix_counts, is_proper_prefix, "left_anti").drop(
        "prefix"
    )
    return materialise(
        prefixes.select(*_PART_KEY).distinct().join(maximal, "conv_id"), "maximal-parts"
    )


def _escape_template_markers(text: Column, template: ChatTemplate) -> Column:
    """Insert a space into each template marker in `text` so that it cannot inject a fake turn."""
    for marker in filter(None, (template.opening, template.closing)):
        text = F.regexp_replace(text, f"(?s)(?={re.escape(marker)}).", "$0 ")
    return text


def _render_turn(message: Column, template: ChatTemplate) -> Column:
    return F.struct(
        *_turn_sort_columns(message),
        F.concat(
            F.lit(template.opening),
            _escape_template_markers(message["role"], template),
            F.lit("\n"),
        ).alias("head"),
        F.concat(
            _escape_template_markers(message["text"], template), F.lit(template.closing)
        ).alias("body"),
        (message["role"] == template.trained_role).alias("trained"),
    )


def _compute_training_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        extended_spans = F.concat(
            acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial_value = F.struct(F.lit(0), F.array()).cast(
        "struct<length:long, spans:array<struct<start:long, end:long>>>"
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations in a (conv_id, turn, role, text) table, dropping duplicates and proper prefixes.

    Returns `conv_id`, `part`, `n_copies`, `n_turns`, `text` and `trained_spans`. The spans are zero-based,
    end-exclusive code point ranges of the trained role's messages, including the closing marker. Each
    conversation produces one row, with part 0, unless its turn numbers reach `turns_per_part`; in that
    case, concatenating its parts in order gives the full text.

    Conversations are compared by their sequence of roles and texts. Among duplicates the lowest id
    is kept, and `n_copies` counts them. Duplicate rows count once. Distinct turns with the same number
    are ordered by digest, and turns with a null number sort last in part 0. A null role becomes
    `unknown`, null text is treated as empty, and rows with a null `conv_id` are dropped.
    """
    turns = _prepare_turns(conversations, turns_per_part)
    rendered = F.transform(
        F.collect_set("message"), lambda message: _render_turn(message, template)
    )
    turns_by_part = turns.join(_find_maximal_parts(turns), _PART_KEY).groupBy(
        *_PART_KEY, "n_copies"
    )
    return turns_by_part.agg(F.sort_array(rendered).alias("turns")).select(
        *_PART_KEY,
        "n_copies",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))),
            "",
        ).alias("text"),
        _compute_training_spans(F.col("turns")).alias("trained_spans"),
    )
