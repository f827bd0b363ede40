r"""Build chat fine-tuning examples by prefix-target expansion, using only Spark SQL.

Each turn is formatted as ``### <role>:``, a newline, its text, ``</turn>`` and a newline. In roles and text, a
backslash is escaped as ``\b``, ``###`` as ``\h`` and ``</turn>`` as ``\e``; in roles, a newline is escaped as ``\n``.
The escaping is lossless and prevents text from injecting turn delimiters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

HEADER_START, HEADER_END, TURN_END = "### ", ":\n", "</turn>\n"

# Control strings and their escape sequences, applied in this order.
_TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", r"\n"))

_EXAMPLES_PER_BLOCK = 16


def build_prefix_examples(
    turns_df: DataFrame,
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply, with all preceding turns as context and a loss mask over the reply text only.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The output has
    ``conv_id``, ``n_turns``, the formatted ``text``, the mask as ``loss_start`` and ``loss_end`` (code point offsets,
    end exclusive), and ``is_whole``, which flags examples containing the full conversation. Turns after the last reply
    do not contribute to the loss; ``keep_unanswered`` keeps them in an extra example with an empty mask, making the
    output a lossless copy of the input.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then by role and text;
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped, text is never truncated, and
    empty input gives empty output. A conversation must fit in a single column value, as must its last example. Output
    size is quadratic in conversation length, so the examples of a long conversation are built across multiple tasks.
    """
    transcripts_df = _format_transcripts(turns_df, trainable_role, keep_unanswered)
    is_long = size("targets") > _EXAMPLES_PER_BLOCK
    block_starts = sequence(lit(1), size("targets"), lit(_EXAMPLES_PER_BLOCK))
    blocks_df = (
        transcripts_df.filter(is_long)
        .withColumn("first", explode(block_starts))
        .withColumn("targets", F.slice("targets", col("first"), _EXAMPLES_PER_BLOCK))
        .withColumn("transcript", left("transcript", array_max("targets.end")))
        .repartition("conv_id", "first")
        .drop("first")
    )
    examples_df = (
        transcripts_df.filter(~is_long)
        .unionByName(blocks_df)
        .select("conv_id", "transcript", inline("targets"))
    )
    loss_end = (col("end") - len(TURN_END)).cast("long")
    return examples_df.select(
        "conv_id",
        "n_turns",
        left("transcript", "end").alias("text"),
        (loss_end - col("loss_length")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, HEADER_END, 1)
        role = substr(header, lit(len(HEADER_START) + 1))
        text = substr(turn, length(header) + len(HEADER_END) + 1)
        return struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(text, _TEXT_ESCAPES).alias("text"),
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(
    formatted: Column, loss_start: Column, loss_end: Column
) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return _unescape(
        formatted.substr(
            (loss_start + 1).cast("int"), (loss_end - loss_start).cast("int")
        ),
        _TEXT_ESCAPES,
    )


def _format_transcripts(
    turns_df: DataFrame, trainable_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format one transcript per conversation, with ``targets`` marking where each of its examples ends."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    cleaned_df = turns_df.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", role, text
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )

    body = _escape(col("text"), _TEXT_ESCAPES)
    header = concat(
        lit(HEADER_START), _escape(col("role"), _ROLE_ESCAPES), lit(HEADER_END)
    )
    formatted = concat(header, body, lit(TURN_END))
    is_reply = col("role") == trainable_role
    indexed_df = cleaned_df.select(
        "conv_id",
        formatted.alias("formatted"),
        is_reply.alias("is_reply"),
        when(is_reply, length(body)).otherwise(0).alias("loss_length"),
        row_number().over(turn_window).cast("long").alias("n_turns"),
        F.sum(length(formatted))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
        .alias("end"),
        lead("conv_id").over(turn_window).isNull().alias("is_whole"),
    )
    ends_example = col("is_reply") | (col("is_whole") & lit(keep_unanswered))
    target = when(ends_example, struct("n_turns", "end", "loss_length", "is_whole"))
    sorted_turns = sort_array(collect_list(struct("n_turns", "formatted")))["formatted"]
    return indexed_df.groupBy("conv_id").agg(
        array_join(sorted_turns, "").alias("transcript"),
        sort_array(collect_list(target)).alias("targets"),
    )


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), escapes, text
    )


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(escaped, raw) for raw, escaped in reversed(escapes)])
