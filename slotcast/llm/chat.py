"""Chat formatting by prefix-target expansion. No Python runs on the executors.

Each assistant turn becomes a training example that contains all turns up to and including it, with the loss computed
only on that reply. Each turn is shuffled and rendered once, and an example concatenates a prefix of the rendered turns.
Output size is quadratic in conversation length, so the examples of long conversations are built across multiple tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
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

from slotcast.llm.columns import named, get_shuffle_partitions, sanitize_text

EXAMPLES_PER_BATCH = 32

_BACKSLASH = re.escape("\\")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, its role, ``text_start``, its text and ``turn_end``.

    These markers and the ``reserved`` strings are control strings. Within a role or text, a control string is escaped
    by inserting a backslash after its first character, in addition to any backslashes already there. All other text
    is unchanged.
    """

    turn_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "A control string has two or more characters, no backslash, and no other's start inside."
            )
        if sum(
            control.startswith(prefix) for control in controls for prefix in controls
        ) > len(controls):
            raise ValueError("No control string may begin with another.")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, none of which can appear in escaped text."""
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Break every control string in a text."""
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        return regexp_replace(
            text, f"[{first_chars}]{self._inside_control('')}", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text; the inverse of ``escape``."""
        return regexp_replace(text, _BACKSLASH + self._inside_control(_BACKSLASH), "")

    def header(self, role: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return concat(lit(self.turn_start), self.escape(role), lit(self.text_start))

    def render(self, turn: Column) -> Column:
        """Render a struct with ``role`` and ``text`` fields as a formatted turn."""
        return concat(
            self.header(turn["role"]), self.escape(turn["text"]), lit(self.turn_end)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse an example back into an array of ``(role, text)``."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                substring_index(turn, self.text_start, 1), lit(len(self.turn_start) + 1)
            )
            text = substring_index(turn, self.text_start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_target(
        self, formatted: Column, loss_start: Column, loss_end: Column
    ) -> Column:
        """Extract and unescape the text covered by an example's loss mask."""
        return self.unescape(substr(formatted, loss_start + 1, loss_end - loss_start))

    def _inside_control(self, consumed: str) -> str:
        """Matches, without width, after a control string's first character and ``passed``, before any backslashes.

        It follows one plain character in a pattern, so the alternatives are not tried at every place in a text.
        """
        lookarounds = (
            rf"(?<={re.escape(control[0])}{consumed})(?=\\*{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"(?:{'|'.join(lookarounds)})"


def expand_prefixes(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    target_role: str = "assistant",
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per ``target_role`` turn.

    The output columns are ``conv_id, n_turns, is_last, formatted, loss_start, loss_end, is_spread``.
    ``formatted`` holds the first ``n_turns`` turns, and ``is_last`` is true if that is the whole conversation.
    The loss mask is the zero-based code point range ``[loss_start, loss_end)``. It covers the escaped reply, plus its
    end marker if ``train_turn_end`` is set. With ``keep_unanswered``, a conversation that does not end in a reply also
    yields a final example with an empty mask, so no turn is dropped. ``is_spread`` flags the repartitioned examples of
    long conversations; the rest stay partitioned by ``conv_id``, so grouping only those by it needs no shuffle.

    A null role or text is treated as an empty string. Turns with a null ``order`` sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null conversation id form one conversation.
    Nothing is truncated, so each conversation must fit in a single column value, as must its last example.
    Other columns are ignored. Empty input gives empty output.
    """
    normalized_turns = turns.select(
        named(conversation).alias("conv_id"),
        named(order).alias("order"),
        sanitize_text(role).alias("role"),
        sanitize_text(text).alias("text"),
    )
    turn = struct(isnull("order").alias("is_unnumbered"), "order", "role", "text")
    conversations = normalized_turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns"),
        count_if(col("role") == target_role).alias("n_replies"),
    )
    projection = (
        "conv_id",
        transform("turns", template.render).alias("rendered"),
        _example_boundaries(col("turns"), target_role, keep_unanswered).alias(
            "examples"
        ),
    )
    is_long = col("n_replies") > EXAMPLES_PER_BATCH
    short_df = (
        conversations.filter(~is_long)
        .select(*projection)
        .withColumn("is_spread", lit(False))
    )
    long_df = _repartition_examples(
        conversations.filter(is_long).select(*projection)
    ).withColumn("is_spread", lit(True))

    formatted = array_join(F.slice("rendered", 1, col("n_turns")), "")
    examples = (
        short_df.union(long_df)
        .select("*", inline("examples"))
        .withColumn("formatted", formatted)
    )
    mask_cols = _loss_mask(template, target_role, train_turn_end)
    return examples.select(
        "conv_id", "n_turns", "is_last", "formatted", *mask_cols, "is_spread"
    )


def _example_boundaries(
    turns: Column, target_role: str, keep_unanswered: bool
) -> Column:
    """Return an ordered array of ``(n_turns, is_last, is_reply)``, one for each turn that ends an example."""

    def to_boundary(turn: Column, position: Column) -> Column:
        n_turns = position + 1
        is_reply = turn["role"] == target_role
        is_last = n_turns == size(turns)
        return struct(
            n_turns.alias("n_turns"),
            is_last.alias("is_last"),
            is_reply.alias("is_reply"),
        )

    return F.filter(
        transform(turns, to_boundary),
        lambda x: x["is_reply"] | (x["is_last"] & keep_unanswered),
    )


def _loss_mask(
    template: ChatTemplate, target_role: str, train_turn_end: bool
) -> tuple[Column, Column]:
    """Return the offsets of the last turn's text in ``formatted``, or an empty span at the end if it is not a reply."""
    total_length = length("formatted")
    is_reply = col("is_reply")
    last_turn = element_at("rendered", col("n_turns"))
    start = total_length - length(last_turn) + length(template.header(lit(target_role)))
    stop = total_length if train_turn_end else total_length - len(template.turn_end)
    return (
        when(is_reply, start).otherwise(total_length).alias("loss_start"),
        when(is_reply, stop).otherwise(total_length).alias("loss_end"),
    )


def _repartition_examples(conversations: DataFrame) -> DataFrame:
    """Repartition the examples in batches, each carrying only the rendered turns it needs."""
    batch_starts = explode(sequence(lit(1), size("examples"), lit(EXAMPLES_PER_BATCH)))
    return (
        conversations.withColumn("first", batch_starts)
        .withColumn("examples", F.slice("examples", col("first"), EXAMPLES_PER_BATCH))
        .withColumn(
            "rendered", F.slice("rendered", 1, element_at("examples", -1)["n_turns"])
        )
        .repartition(get_shuffle_partitions(conversations), "conv_id", "first")
        .drop("first")
    )
