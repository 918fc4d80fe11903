"""Format conversations for training with a declarative chat template, using only DataFrame operations.

A finite-state machine, whose state is the previous turn's role, validates the turn order. Each turn
is then rendered as three segments (header, content and end marker), each with a loss flag that says
whether a model should be trained on it.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions.columns import any_of
from docklens.llm.frames import text_or_empty
from docklens.llm.timelines import add_position_and_previous

# Initial state of the state machine, before the first turn.
START = None


@dataclass(frozen=True)
class Role:
    """A chat role: its header title, the states it may follow, and whether its content counts toward the loss."""

    title: str
    follows: tuple[str | None, ...]
    trained: bool = False
    may_close: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role title, ``separator``, text and ``ending``.

    Within the text, the escape character and each of the ``controls`` are replaced by the escape
    character plus one digit, which prevents marker injection and is fully reversible. The title
    of an unknown role is the escape character followed by its hex-encoded name.
    """

    roles: Mapping[str, Role]
    opening: str
    separator: str
    ending: str
    controls: tuple[str, ...]
    escape_character: str = "\\"
    train_on_ending: bool = False

    def __post_init__(self) -> None:
        if (
            len(self.escape_character) != 1
            or len(self.controls) > 9
            or self.escape_character.isdigit()
        ):
            raise ValueError(
                "a template takes one escape character, which is no digit, and at most nine controls"
            )
        if any(
            not control or self.escape_character in control or control[0].isdigit()
            for control in self.controls
        ):
            raise ValueError(
                "a control may not be empty, hold the escape character or begin with a digit"
            )
        if not all(
            any(control in marker for control in self.controls)
            for marker in (self.opening, self.ending)
        ):
            raise ValueError("the opening and the ending must each hold a control")

    def escape(self, text: Column) -> Column:
        """Escape ``text`` so that it contains no control strings."""
        return functools.reduce(
            lambda acc, pair: F.replace(acc, *pair), self._codes(), text
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing ``escape``."""
        return functools.reduce(
            lambda acc, pair: F.replace(acc, *pair[::-1]), self._codes()[::-1], text
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is valid."""
        transitions = [
            (prev_role, name)
            for name, spec in self.roles.items()
            for prev_role in spec.follows
        ]
        return any_of(
            state.eqNullSafe(prev_role) & (role == name)
            for prev_role, name in transitions
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of segment structs with ``part``, ``text`` and ``loss`` fields."""
        known_title = _map_lookup(
            {name: spec.title for name, spec in self.roles.items()}, role
        )
        title = F.coalesce(
            known_title, F.concat(F.lit(self.escape_character), F.hex(role))
        )
        is_trained = role.isin(
            [name for name, spec in self.roles.items() if spec.trained]
        )
        parts = [
            (
                "header",
                F.concat(F.lit(self.opening), title, F.lit(self.separator)),
                F.lit(False),
            ),
            ("content", self.escape(text), is_trained),
            ("ending", F.lit(self.ending), is_trained & F.lit(self.train_on_ending)),
        ]
        return F.array(
            *(
                F.struct(
                    F.lit(part).alias("part"), value.alias("text"), loss.alias("loss")
                )
                for part, value, loss in parts
            )
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of structs with ``role`` and ``text`` fields."""
        role_by_title = {spec.title: name for name, spec in self.roles.items()}

        def parse_turn(turn: Column) -> Column:
            title = F.substring_index(
                F.substr(turn, F.lit(len(self.opening) + 1)), self.separator, 1
            )
            role = F.coalesce(
                _map_lookup(role_by_title, title),
                F.unhex(F.substr(title, F.lit(2))).cast("string"),
            )
            text = F.substr(
                turn, F.length(title) + len(self.opening + self.separator) + 1
            )
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.ending)), ""), parse_turn
        )

    def _codes(self) -> list[tuple[Column, Column]]:
        reserved = enumerate((self.escape_character, *self.controls))
        return [
            (F.lit(literal), F.lit(f"{self.escape_character}{digit}"))
            for digit, literal in reserved
        ]


DEFAULT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("System", follows=(START,)),
        "user": Role("User", follows=(START, "system", "assistant")),
        "assistant": Role(
            "Assistant", follows=("user", "tool"), trained=True, may_close=True
        ),
        "tool": Role("Tool", follows=("assistant", "tool")),
    },
    opening="### ",
    separator=": ",
    ending="</turn>\n",
    controls=("###", "</turn>"),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return one row per input turn, with ``conv_id``, ``position``, ``role``, ``in_order`` and ``segments``.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. An invalid transition
    sets ``in_order`` to false; validation then continues from that turn's role, and no rows are dropped.
    A duplicate row therefore counts as a second, out-of-order turn. A null role or text is treated as
    empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored. Conversations
    and texts are never truncated; a very long conversation is spread across multiple tasks.
    """
    normalized_df = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    ordered_df = add_position_and_previous(
        normalized_df,
        "conv_id",
        [F.asc_nulls_last("turn"), "role", "text"],
        F.col("role"),
    )
    return ordered_df.select(
        "conv_id",
        "position",
        "role",
        template.allows(F.col("previous"), F.col("role")).alias("in_order"),
        template.segments(F.col("role"), F.col("text")).alias("segments"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_row: int | None = 10_000,
) -> DataFrame:
    """Aggregate the output of ``format_turns`` into training examples.

    Each conversation produces one row, or several numbered by ``piece`` if it has more than
    ``turns_per_row`` turns; pass None to disable splitting. Each row holds its ``segments``, their
    concatenation in ``formatted``, the position of its ``first_violation`` (null if none), and a
    ``complete`` flag that is true if its last role may close a conversation.
    """
    piece_index = (
        F.floor(F.col("position") / turns_per_row)
        if turns_per_row
        else F.lit(0).cast("bigint")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    terminal_roles = [name for name, spec in template.roles.items() if spec.may_close]
    conversations_df = (
        format_turns(turns, template)
        .groupBy("conv_id", piece_index.alias("piece"))
        .agg(
            F.flatten(sorted_turns["segments"]).alias("segments"),
            F.min(F.when(~F.col("in_order"), F.col("position"))).alias(
                "first_violation"
            ),
            F.max_by("role", "position").isin(terminal_roles).alias("complete"),
        )
    )
    return conversations_df.withColumn("formatted", F.array_join("segments.text", ""))


def audit_formatting(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format and re-parse each conversation to audit for data loss, marker injection and loss mask errors.

    ``turns_sha256`` hashes the newline-terminated role and text of each turn parsed from the
    formatted text. ``loss_sha256`` hashes the unescaped text selected by the loss mask. Hashing needs
    the full input in one value, so unlike regular formatting this keeps each conversation in a single row.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = format_conversations(turns, template, turns_per_row=None).withColumns(
        {
            "turns": template.read_turns(F.col("formatted")),
            "learned": template.unescape(F.array_join(loss_texts, "")),
        }
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "first_violation",
        "complete",
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )
