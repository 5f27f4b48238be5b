"""Convert logged conversations to training text using only DataFrame functions.

Logs often contain a snapshot of a conversation after every turn. Snapshots are detected with a
rolling hash of each turn prefix: a conversation is dropped if its full hash matches a proper prefix
of another. This runs on evenly partitioned digests, so it tolerates skewed conversation lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    max_by,
    md5,
    sort_array,
    struct,
    transform,
    when,
)

from tillscope.operators.joins import StagedTable
from tillscope.operators.ranking import with_position, with_preceding_aggregates
from tillscope.sources.scratch import materialize

PART_CHARS = 2**20
SLOT_BYTES = 128
# The 128-bit rolling hash is stored as two sums.
DIGEST_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `after_role`, text, `closing` and `separator`, in that order.

    Training spans cover the text and closing marker of each `trained_role` turn.
    """

    opening: str
    after_role: str
    closing: str
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, role: Column) -> Column:
        """Return the role header that precedes a turn's text."""
        role_name = coalesce(role, lit(self.missing_role))
        return concat(lit(self.opening), role_name, lit(self.after_role))

    def body(self, text: Column) -> Column:
        """Return a turn's text followed by the closing marker."""
        return concat(coalesce(text, lit("")), lit(self.closing))


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def _turn_sort_key() -> Column:
    """Build the key that identifies and orders turns in a conversation: number, then content hash."""
    role, text = col("role"), col("text")
    content = concat_ws(
        ":", coalesce(F.length(role), lit(-1)), text.isNull(), role, text
    )
    fields = col("turn").isNull().alias("unnumbered"), "turn", md5(content).alias("md5")
    return struct("conv_id", *fields).alias("slot")


def _prefixes(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each distinct turn's `offset` and the prefix hashes `before` and `through` it."""
    length = F.length(template.header(col("role"))) + F.length(
        template.body(col("text"))
    )
    turn_sizes = turns.select(
        "conv_id", _turn_sort_key(), (length + len(template.separator)).alias("chars")
    )
    numbered = with_position(materialize(turn_sizes.distinct()), ["slot"], ["conv_id"])
    # The rolling hash is a sum of terms that depend on both a turn's position and its content.
    terms = {
        half: expr(f"xxhash64('{half}', pos, slot.md5)::decimal(20)")
        for half in DIGEST_HALVES
    }
    prefix_sums = with_preceding_aggregates(
        numbered, ["conv_id"], ["pos"], {**terms, "offset": col("chars")}
    )
    before = struct(
        *[col(half).cast("decimal(38)").alias(half) for half in DIGEST_HALVES]
    )
    through = struct(
        *[(before[half] + terms[half]).alias(half) for half in DIGEST_HALVES]
    )
    return prefix_sums.select(
        "conv_id",
        "slot",
        "pos",
        "offset",
        before.alias("before"),
        through.alias("through"),
    )


class ChatLog:
    """Conversations built from a table of turns with `conv_id`, `turn`, `role` and `text`.

    Turns are ordered by number, nulls last, with ties broken by content digest. Duplicate rows
    count once. Conversations are compared on role and text, not on turn numbers, and null is
    distinct from the empty string. Rows with a null `conv_id` are dropped, other columns are
    ignored, and empty input produces empty results.
    """

    def __init__(self, turns: DataFrame, template: ChatTemplate = CHATML) -> None:
        self._turns = turns.select("conv_id", "turn", "role", "text").filter(
            "conv_id IS NOT NULL"
        )
        self._template = template
        self._prefixes = _prefixes(self._turns, template)

    def maximal(self) -> DataFrame:
        """Return `conv_id`, `n_turns` and `n_copies`, excluding prefixes of longer conversations.

        Identical conversations are deduplicated to the smallest `conv_id` and counted in `n_copies`.
        """
        conversation_hashes = self._prefixes.groupBy("conv_id").agg(
            max_by("through", "pos").alias("hash"), count("*").alias("n_turns")
        )
        deduplicated = conversation_hashes.groupBy("hash").agg(
            F.min("conv_id").alias("conv_id"),
            F.min("n_turns").alias("n_turns"),
            count("*").alias("n_copies"),
        )
        prefix_hashes = (
            self._prefixes.filter("pos > 0")
            .select(col("before").alias("hash"))
            .distinct()
        )
        return deduplicated.join(prefix_hashes, "hash", "left_anti").drop("hash")

    def render(self, part_chars: int = PART_CHARS) -> DataFrame:
        """Render maximal conversations as `text`, with half-open `trained_spans` in code points.

        Each conversation is one row (`part` 0) unless it exceeds `part_chars`. In that case each
        turn is assigned, unsplit, to the part it starts in, and concatenating the parts in order
        gives the full text. Null text renders as empty, and a null role as the template's
        `missing_role`.
        """
        maximal = StagedTable(self.maximal(), measure="octet_length(string(conv_id))")
        conversations = maximal.for_join(extra_bytes=maximal.total)
        parts = self._prefixes.withColumn("part", expr(f"offset div {part_chars}"))
        overflow = StagedTable(parts.filter("part > 0").select("slot", "part"))
        keyed_turns = self._turns.join(conversations, "conv_id").withColumn(
            "slot", _turn_sort_key()
        )
        with_parts = keyed_turns.join(
            overflow.for_join(extra_bytes=SLOT_BYTES * overflow.count), "slot", "left"
        )
        grouped = (
            with_parts.fillna({"part": 0})
            .groupBy("conv_id", "part", "n_turns", "n_copies")
            .agg(sort_array(collect_set(struct("slot", "role", "text"))).alias("turns"))
        )
        text = self._text(col("turns"))
        spans = self._trained_spans(col("turns"))
        return grouped.select(
            *["conv_id", "part", "n_turns", "n_copies"],
            text.alias("text"),
            spans.alias("trained_spans"),
        )

    def _text(self, turns: Column) -> Column:
        template = self._template

        def render_turn(turn: Column) -> Column:
            header = template.header(turn["role"])
            body = template.body(turn["text"])
            return concat(header, body, lit(template.separator))

        return array_join(transform(turns, render_turn), "")

    def _trained_spans(self, turns: Column) -> Column:
        template = self._template

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["at"] + F.length(template.header(turn["role"]))
            end = start + F.length(template.body(turn["text"]))
            span = struct(start.alias("start"), end.alias("end"))
            appended = array_append(acc["spans"], span)
            spans = when(turn["role"] == template.trained_role, appended).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(template.separator)).alias("at"), spans.alias("spans")
            )

        acc_type = "struct<at long, spans array<struct<start long, end long>>>"
        return aggregate(
            turns, struct(lit(0), array()).cast(acc_type), accumulate_spans
        )["spans"]
