"""Format conversations for training, in built-in functions alone.

A template declares a finite-state machine whose states are the roles. The machine reads the turns
in order, counts those that the template doesn't allow at their place, and emits segments of text,
each flagged with whether the loss covers it.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lag,
    lead,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

START_STATE = "(start)"

_OTHER_STATE = "(other)"
_SEGMENTS_TYPE = "array<struct<text: string, loss: boolean>>"
_UNNUMBERED_PART = 2**63 - 1


@dataclass(frozen=True)
class Role:
    """A state of the machine: how its turns are marked, and which states it may come ``after``."""

    opening: str
    closing: str
    after: tuple[str, ...]
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class Template:
    """The marker that begins a conversation, and the roles.

    A turn of any other role is written with the three markers ``other``, around its name and its
    text. Markers may not hold backslashes, nor overlap one another.
    """

    begin: str
    roles: Mapping[str, Role]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self):
        openings = [self.other[0], *(role.opening for role in self.roles.values())]
        if len(set(openings)) < len(openings):
            raise ValueError("each role needs an opening of its own")
        for a, b in product(self.markers, repeat=2):
            runs_into = any(b.startswith(a[cut:]) for cut in range(1, len(a)))
            if len(a) < 2 or "\\" in a or runs_into or (a != b and a in b):
                raise ValueError(
                    f"the marker {a!r} can't be told apart from text or from {b!r}"
                )

    @property
    def markers(self) -> list[str]:
        of_roles = (
            m for role in self.roles.values() for m in (role.opening, role.closing)
        )
        return sorted({*filter(None, [self.begin]), *self.other, *of_roles})

    def escape(self, text: Column) -> Column:
        """Double each backslash, and put one behind the first character of each marker."""
        return regexp_replace(
            text, rf"(?s)(?=\\|{_build_alternation_regex(self.markers)}).", r"$0\\"
        )


INSTRUCT = Template(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", after=(START_STATE,)),
        "user": Role("[INST]", "[/INST]", after=(START_STATE, "system", "assistant")),
        "assistant": Role(
            "[REPLY]", "</s>", after=("user", "tool"), may_end=True, loss_on_text=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", after=("assistant", "tool")),
    },
)


def format_conversations(
    turns: DataFrame, template: Template = INSTRUCT, turns_per_part: int = 256
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is cut into parts by ``turn`` divided by ``turns_per_part``, so an ordinary one
    is a single row and an endless one spreads over many tasks. A part has ``conv_id``, ``part``,
    ``n_turns``, its ``segments`` of ``text`` and ``loss``, ``n_misplaced`` (turns that may not come
    after the one before), ``unfinished`` (the conversation ends here, but may not) and ``is_whole``
    (it has no other part). Nothing is dropped for being out of order.

    A null text or role is an empty one, and an unknown role is always misplaced. Turns without a
    number come last, turns of one number are ordered by role and text, and repeated rows stay
    repeated. Rows without ``conv_id`` form one conversation.
    """
    part = coalesce(expr(f"turn div {int(turns_per_part)}"), lit(_UNNUMBERED_PART))
    filled = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns = turns.select(
        struct("conv_id", part.alias("part")).alias("key"), "turn", *filled
    )

    # All that a part needs from the others is the state in which the one before left the machine.
    in_order = Window.partitionBy("key.conv_id").orderBy("key.part")
    exits = turns.groupBy("key").agg(
        F.max(struct("turn", "role"))["role"].alias("role")
    )
    entries = exits.select(
        "key",
        lag(_role_to_state(col("role"), template), 1, START_STATE)
        .over(in_order)
        .alias("entry"),
        lead("role").over(in_order).isNull().alias("is_last"),
    )

    ordered = sort_array(collect_list(struct("turn", "role", "text")))
    parts = turns.groupBy("key").agg(ordered.alias("turns")).join(entries, "key")
    reading = col("turns"), col("entry"), template
    parts = parts.withColumns(
        {"machine": _run_state_machine(*reading), "segments": _emit_segments(*reading)}
    )
    may_end = col("machine.state").isin(
        [n for n, role in template.roles.items() if role.may_end]
    )
    return parts.select(
        "key.*",
        size("turns").cast("long").alias("n_turns"),
        "segments",
        "machine.n_misplaced",
        (col("is_last") & ~may_end).alias("unfinished"),
        (col("is_last") & (col("entry") == START_STATE)).alias("is_whole"),
    )


def join_parts(parts: DataFrame) -> DataFrame:
    """One row per conversation, for readers that need each whole and can hold it in memory.

    Only conversations of several parts are shuffled again.
    """
    whole = parts.filter("is_whole")
    cut = parts.filter(~col("is_whole"))
    in_order = sort_array(collect_list(struct("part", "segments")))["segments"]
    joined = cut.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        flatten(in_order).alias("segments"),
        F.sum("n_misplaced").alias("n_misplaced"),
        F.max("unfinished").alias("unfinished"),
    )
    return whole.select(*joined.columns).union(joined)


def formatted_text(segments: Column) -> Column:
    """What the model reads."""
    return array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return unescape(formatted_text(F.filter(segments, lambda segment: segment["loss"])))


def unescape(text: Column) -> Column:
    """Undo :meth:`Template.escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_conversation(formatted: Column, template: Template = INSTRUCT) -> Column:
    """Read a formatted text back into a list of ``role`` and ``text``."""
    opening, separator, closing = template.other
    openings = _build_alternation_regex(
        [opening, *(role.opening for role in template.roles.values())]
    )
    closings = _build_alternation_regex(
        [closing, *(role.closing for role in template.roles.values())]
    )
    pattern = lit(f"(?s)({openings})(.*?)(?:{closings})")

    def turn(marker: Column, body: Column) -> Column:
        names = {role.opening: lit(name) for name, role in template.roles.items()}
        role = _case_when(marker, names, unescape(substring_index(body, separator, 1)))
        text = _case_when(marker, {opening: substring_index(body, separator, -1)}, body)
        return struct(role.alias("role"), unescape(text).alias("text"))

    return zip_with(*(regexp_extract_all(formatted, pattern, n) for n in (1, 2)), turn)


def _run_state_machine(turns: Column, entry: Column, template: Template) -> Column:
    """Fold the machine over turns, from the state ``entry``."""

    def machine(state: Column, n_misplaced: Column) -> Column:
        return struct(
            state.alias("state"), n_misplaced.cast("long").alias("n_misplaced")
        )

    def step(before: Column, turn: Column) -> Column:
        moves = {
            name: before["state"].isin(*role.after)
            for name, role in template.roles.items()
        }
        misplaced = (~_case_when(turn["role"], moves, lit(False))).cast("long")
        return machine(
            _role_to_state(turn["role"], template), before["n_misplaced"] + misplaced
        )

    return aggregate(turns, machine(entry, lit(0)), step)


def _emit_segments(turns: Column, entry: Column, template: Template) -> Column:
    """The machine's output. It follows from the state entered, so the fold needn't carry it."""
    begin = _case_when(
        entry, {START_STATE: array(_build_segment(template.begin))}, array()
    )
    of_turns = transform(turns, lambda turn: _build_turn_segments(turn, template))
    return concat(begin, flatten(of_turns)).cast(_SEGMENTS_TYPE)


def _build_turn_segments(turn: Column, template: Template) -> Column:
    text = template.escape(turn["text"])
    declared = {
        name: array(
            _build_segment(role.opening),
            _build_segment(text, role.loss_on_text),
            _build_segment(role.closing, role.loss_on_closing),
        )
        for name, role in template.roles.items()
    }
    opening, separator, closing = template.other
    other = (opening, template.escape(turn["role"]), separator, text, closing)
    return _case_when(turn["role"], declared, array(*map(_build_segment, other)))


def _build_segment(text: Column | str, loss: bool = False) -> Column:
    return struct(lit(text).alias("text"), lit(loss).alias("loss"))


def _role_to_state(role: Column, template: Template) -> Column:
    return when(role.isin(*template.roles), role).otherwise(_OTHER_STATE)


def _case_when(key: Column, cases: Mapping[str, Column], otherwise: Column) -> Column:
    return reduce(
        lambda rest, k: when(key == k, cases[k]).otherwise(rest), cases, otherwise
    )


def _build_alternation_regex(markers: list[str]) -> str:
    return "|".join(map(re.escape, markers))
