"""Format preference pairs as a shared prompt and two loss-masked completions in pure Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import broadcast_if_small
from tidemark.storage import materialize

SIDES = ("chosen", "rejected")
TURN_TYPE = "struct<number: bigint, role: string, text: string>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``, ``after_turn``.

    The loss mask covers the text and closing marker of turns whose role is in ``trained_roles``.
    Defaults to the ChatML markers.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        return F.array_join(F.transform(turns, self._written), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as ``[start, end)`` character spans in ``render(turns)``."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            next_offset = acc["at"] + F.length(self._written(turn))
            end = next_offset - len(self.after_turn)
            start = end - len(self.closing) - F.length(turn["text"])
            span = F.struct(start.alias("start"), end.alias("end"))
            extended_spans = F.array_append(acc["spans"], span)
            spans = F.when(
                turn["role"].isin(*self.trained_roles), extended_spans
            ).otherwise(acc["spans"])
            return F.struct(next_offset.alias("at"), spans.alias("spans"))

        initial = F.struct(F.lit(0), F.array())
        initial = initial.cast(
            "struct<at: int, spans: array<struct<start: int, end: int>>>"
        )
        return F.aggregate(turns, initial, accumulate_spans)["spans"]

    def _written(self, turn: Column) -> Column:
        header = F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))
        return F.concat(header, turn["text"], F.lit(self.closing + self.after_turn))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_part: int = 2048,
) -> DataFrame:
    """Pair conversations from two DataFrames of turns by id and extract their shared prompt.

    Returns the id, ``part``, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``,
    ``chosen_mask`` and ``rejected_mask``. The prompt is the longest common prefix of turns,
    compared by role and text. Appending a completion to it gives the full conversation. Masks are
    0-based character spans within each completion; the prompt is always excluded from the loss.

    A pair produces one row if its turn numbers are below ``turns_per_part``. Longer pairs are split
    into parts of that many turn numbers, so no task collects the whole pair. Concatenating parts in
    order gives the full prompt and completions, provided shared turn numbers match on both sides.

    Turns are deduplicated and sorted by number (nulls first), role and text. A null role or text
    becomes an empty string, and turns with a null id are dropped. Identical sides produce empty
    completions. A missing side is treated as an empty conversation.
    """

    def normalize_turns(df: DataFrame, side: str) -> DataFrame:
        turn_number = F.col(turn).cast("bigint")
        role_and_text = (
            F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role, text)
        )
        return df.filter(F.isnotnull(id_column)).select(
            F.col(id_column).alias("id"),
            F.floor(F.greatest(turn_number, F.lit(0)) / turns_per_part).alias("part"),
            F.struct(turn_number, *role_and_text).cast(TURN_TYPE).alias(side),
        )

    all_turns = normalize_turns(chosen, "chosen").unionByName(
        normalize_turns(rejected, "rejected"), True
    )
    parts = all_turns.groupBy("id", "part").agg(
        *(F.sort_array(F.collect_set(side)).alias(side) for side in SIDES)
    )
    parts = parts.withColumn(
        "common", _common_prefix_length(F.col("chosen"), F.col("rejected"))
    )
    if not all_turns.filter("part > 0").isEmpty():
        parts = _end_prompt_at_divergence(parts)

    prefix_length = F.col("common")
    split_parts = parts.select(
        "id",
        "part",
        F.slice("chosen", 1, prefix_length).alias("prompt"),
        *(F.slice(side, prefix_length + 1, F.size(side)).alias(side) for side in SIDES),
    )
    return split_parts.select(
        F.col("id").alias(id_column),
        "part",
        F.size("prompt").alias("prompt_turns"),
        *(template.render(F.col(name)).alias(name) for name in ("prompt", *SIDES)),
        *(template.mask(F.col(side)).alias(f"{side}_mask") for side in SIDES),
    )


def _end_prompt_at_divergence(parts: DataFrame) -> DataFrame:
    """Set the common prefix length to 0 in all parts after the first one where the sides differ."""
    diverges = F.col("common") < F.greatest(*map(F.size, SIDES))
    first_divergence = F.min(F.when(diverges, F.col("part")))
    divergences = parts.groupBy("id").agg(
        first_divergence.alias("fork"), F.max("part").alias("last")
    )
    joined = parts.join(
        broadcast_if_small(materialize(divergences.filter("fork < last"))), "id", "left"
    )
    return joined.withColumn("common", F.expr("if(part > fork, 0, common)"))


def _common_prefix_length(left_turns: Column, right_turns: Column) -> Column:
    def turns_differ(left: Column, right: Column) -> Column:
        return ~(
            left["role"].eqNullSafe(right["role"])
            & left["text"].eqNullSafe(right["text"])
        )

    mismatches = F.array_append(F.zip_with(left_turns, right_turns, turns_differ), True)
    return (F.array_position(mismatches, True) - 1).cast("int")
