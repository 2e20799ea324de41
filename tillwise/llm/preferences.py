"""Format conversation pairs for preference training, using only Spark SQL expressions.

The common prefix of a chosen and a rejected conversation becomes the prompt. The remaining turns
become two completions, each with a character-level loss mask.

A single shuffle aggregates each pair into one row. The rare conversation that is too long for a
row, such as a very long bot log, is compared turn by turn across tasks and returned in multiple
parts, without truncation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import text_or_empty
from tillwise.llm.expressions import span
from tillwise.operators.ranking import with_running_totals
from tillwise.sources.scratch import materialize

TURNS_PER_PART = 4096
_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The format used to render a turn. Defaults to ChatML.

    The loss mask covers the text and the end marker of each ``trained_role`` turn, so that the
    model learns to stop. It excludes the header, which the model receives as input.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_mark: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        return F.array_join(
            F.transform(turns, lambda turn: F.concat(*self._parts(turn))), ""
        )

    def mask(self, turns: Column) -> Column:
        """Return loss mask spans in rendered code points, unaffected by markers inside a text."""

        def add_turn(acc: Column, turn: Column) -> Column:
            header_len, body_len, trailer_len = map(F.length, self._parts(turn))
            start = acc["length"] + header_len
            spans = acc["spans"]
            extended = F.array_append(spans, span(start, start + body_len))
            spans = F.when(turn["role"] == self.trained_role, extended).otherwise(spans)
            return F.struct(
                (start + body_len + trailer_len).alias("length"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, add_turn)["spans"]

    def _parts(self, turn: Column) -> list[Column]:
        header = F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))
        return [
            header,
            F.concat(turn["text"], F.lit(self.end_mark)),
            F.lit(self.after_turn),
        ]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build a preference pair per ``conv_id`` from two ``(conv_id, turn, role, text)`` tables.

    ``prompt`` renders the ``n_prompt_turns`` leading turns whose role and text match on both
    sides. ``chosen`` and ``rejected`` render the remaining turns, so the prompt followed by either
    is the full conversation, and ``chosen_mask`` and ``rejected_mask`` are spans within them. A
    pair ``is_trainable`` if both masks are non-empty, which excludes identical and one-sided pairs.

    A pair has one row per ``turns_per_part`` turns, so nearly always just ``part`` 0.
    Concatenating a text column in ``part`` order gives the full text. Masks are relative to their
    own row, whereas ``n_prompt_turns`` and ``is_trainable`` describe the whole pair.

    Turns are ordered by number, nulls first, with ties broken by role and then text. A null role
    or text is treated as empty, duplicate rows count once, and a null ``conv_id`` is a valid key.
    Texts are never truncated, other columns are ignored, and empty inputs return no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    turn = F.struct(
        "turn", *[text_or_empty(name).alias(name) for name in ("role", "text")]
    )
    # Wrap the id in a struct to make the join key null-safe.
    pair_key = F.struct("conv_id").alias("pair")
    turns = chosen.select(pair_key, turn.alias("chosen")).unionByName(
        rejected.select(pair_key, turn.alias("rejected")), allowMissingColumns=True
    )
    oversized = materialize(
        turns.groupBy("pair").count().filter(F.col("count") > turns_per_part)
    )
    if oversized.isEmpty():
        return _render_turns(_collect_conversations(turns, template), template)
    unsplit = _collect_conversations(
        turns.join(oversized, "pair", "left_anti"), template
    )
    parts = _collect_conversations_in_parts(
        turns.join(oversized, "pair", "left_semi"), template, turns_per_part
    )
    return _render_turns(unsplit, template).unionByName(_render_turns(parts, template))


def _collect_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def has_response(side: str) -> Column:
        completion = _skip_turns(side, F.col("n_prompt_turns"))
        return F.array_contains(completion["role"], template.trained_role)

    turn_matches = F.array_append(F.zip_with(*_SIDES, _turns_equal), False)
    return (
        _collect_turns(turns.withColumn("part", F.lit(0)))
        .withColumn("n_prompt_turns", F.array_position(turn_matches, False) - 1)
        .withColumn("n_shared", F.col("n_prompt_turns"))
        .withColumn("is_trainable", F.least(*map(has_response, _SIDES)))
    )


def _collect_conversations_in_parts(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Like ``_collect_conversations``, but each task holds only a range of a conversation."""
    distinct = turns.distinct().withColumn("is_chosen", F.isnotnull("chosen"))
    numbered = with_running_totals(
        distinct, _SIDES, {"place": F.lit(1)}, by=["pair", "is_chosen"]
    )
    aligned = materialize(
        numbered.groupBy("pair", (F.col("place") - 1).alias("place")).agg(
            *[F.max(side).alias(side) for side in _SIDES]
        )
    )
    index = F.col("place")
    prefix_len = F.coalesce(
        F.min(F.when(~_turns_equal(*map(F.col, _SIDES)), index)), F.count("*")
    )
    last_responses = [
        F.max(F.when(F.col(side)["role"] == template.trained_role, index).otherwise(-1))
        for side in _SIDES
    ]
    pair_stats = aligned.groupBy("pair").agg(
        prefix_len.alias("n_prompt_turns"),
        (F.least(*last_responses) >= prefix_len).alias("is_trainable"),
    )
    n_shared = F.col("n_prompt_turns") - F.col("part").cast("bigint") * turns_per_part
    parts = _collect_turns(
        aligned.withColumn("part", F.floor(index / turns_per_part).cast("int"))
    )
    return parts.join(materialize(pair_stats), "pair").withColumn(
        "n_shared", F.least(F.greatest(n_shared, F.lit(0)), F.lit(turns_per_part))
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = [F.sort_array(F.collect_set(side)).alias(side) for side in _SIDES]
    return turns.groupBy("pair", "part").agg(*sorted_turns)


def _render_turns(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each row's first ``n_shared`` turns as the prompt and the rest as completions."""
    n_shared = F.col("n_shared").cast("int")
    completions = {side: _skip_turns(side, n_shared) for side in _SIDES}
    return parts.select(
        "pair.conv_id",
        "part",
        "n_prompt_turns",
        template.render(F.slice("chosen", 1, n_shared)).alias("prompt"),
        *[template.render(turns).alias(side) for side, turns in completions.items()],
        *[
            template.mask(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ],
        "is_trainable",
    )


def _turns_equal(a: Column, b: Column) -> Column:
    return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])


def _skip_turns(side: str, n_turns: Column) -> Column:
    return F.slice(side, n_turns.cast("int") + 1, F.size(side))
