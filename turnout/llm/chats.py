"""Conversations as text for training a chat model.

A template says how the turns of each role are marked, which of them the model
learns to write, and which role may follow which. The roles are the states of a
machine that reads a conversation turn by turn; a turn that its state doesn't allow
is marked as out of order, not dropped.

Markers that occur in a text are escaped: each gets a backslash after its first
character, and one that has backslashes there gets one more. So no text can end its
own turn, and taking one away gives the text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.neighbours import with_previous


@dataclass(frozen=True)
class Role:
    """What stands before and after a text of this role, and whether the model learns the text."""

    before: str
    after: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """The markers, the roles, and the roles that may follow each (None: at the start).

    A role without an entry is written out between `other` and its end, and is
    out of order wherever it occurs. Markers have at least two characters, and
    none holds the first character of another further on.
    """

    markers: tuple[str, ...]
    roles: dict[str, Role]
    follows: dict[str | None, tuple[str, ...]]
    other: tuple[str, str, str]

    def __post_init__(self) -> None:
        if any(m[0] in other[1:] for m in self.markers for other in self.markers):
            raise ValueError("a marker holds the first character of a marker")

    def _marker(self, between: str) -> str:
        firsts = "".join(re.escape(m[0]) for m in self.markers)
        return f"([{firsts}]){between}({'|'.join(re.escape(m[1:]) for m in self.markers)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._marker(r"(\\*)"), r"$1\\$2$3")

    def unescape(self, text: str) -> str:
        return re.sub(self._marker(r"\\(\\*)"), r"\1\2\3", text)

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The role and the text of each turn of a formatted conversation, or of a part of it."""
        kinds = [(re.escape(role.before), re.escape(role.after)) for role in self.roles.values()]
        start, middle, end = map(re.escape, self.other)
        # The longest opening first, as a role may have none of its own.
        each = sorted([*(f"{a}(?P<r{k}>.*?){b}" for k, (a, b) in enumerate(kinds)), f"{start}(?P<other>.*?){middle}(?P<text>.*?){end}"],
                      key=len, reverse=True)
        names, turns, at = list(self.roles), [], 0
        pattern = re.compile("|".join(each), re.DOTALL)
        while at < len(formatted):
            found = pattern.match(formatted, at)
            if found is None:
                raise ValueError(f"no turn begins at character {at}")
            group = found.lastgroup
            role = self.unescape(found["other"]) if group == "text" else names[int(group[1:])]
            turns.append((role, self.unescape(found[group])))
            at = found.end()
        return turns


#: Instructions in brackets, answers that end the sequence; only answers are learned.
INSTRUCTIONS = Template(
    markers=("[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE]", "<s>", "</s>"),
    roles={"system": Role("[SYS] ", " [/SYS]"), "user": Role("[INST] ", " [/INST]"), "assistant": Role(" ", "</s>", learned=True)},
    follows={None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    other=("[ROLE] ", " [/ROLE] ", "</s>"),
)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Segments of text: conv_id, turn, place, part, text, learned, in_order.

    `turns` has conv_id, turn, role and text; other columns are left aside. A
    conversation's segments end to end, by `place` and `part`, are its formatted
    text. `learned` marks those that count in the loss; `in_order` says whether
    the role may follow the one before it. Turns are ordered by `turn`, null last,
    equal ones by role and text; repeated rows are turns of their own. A null
    role or text is empty, rows with a null conv_id are one conversation, and an
    empty table gives no segments. A long conversation is dealt to several tasks.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_previous(rows, ["conv_id"], [F.asc_nulls_last("turn"), "role", "text"], ["role"])

    def by_role(values: dict[str, Column], other: Column) -> Column:
        chosen = other
        for name, value in values.items():
            chosen = F.when(F.col("role") == name, value).otherwise(chosen)
        return chosen

    start, middle, end = template.other
    before = by_role({k: F.lit(r.before) for k, r in template.roles.items()},
                     F.concat(F.lit(start), template.escape(F.col("role")), F.lit(middle)))
    after = by_role({k: F.lit(r.after) for k, r in template.roles.items()}, F.lit(end))
    learned = F.col("role").isin(*[k for k, r in template.roles.items() if r.learned])
    allowed = F.lit(False)
    for state, names in template.follows.items():
        allowed = allowed | (F.col("previous.role").eqNullSafe(F.lit(state)) & F.col("role").isin(*names))
    parts = F.array(*[F.struct(text.alias("text"), use.alias("learned")) for text, use in
                      ((before, F.lit(False)), (template.escape(F.col("text")), learned), (after, F.lit(False)))])
    return (rows.select("conv_id", "turn", "place", allowed.alias("in_order"), F.posexplode(parts).alias("part", "segment"))
            .select("conv_id", "turn", "place", "part", "segment.text", "segment.learned", "in_order"))


def read_conversations(segments: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """What the formatted text of each conversation says when it is read back.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each
    turn), loss_chars and loss_sha256 (what is learned, without escapes),
    formatted_chars and in_order (all turns are). A digest needs the text in
    order, so a conversation is read by one task, a turn at a time.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, state, turn = [], None, None

        def end_turn() -> None:
            for role, text in template.read("".join(turn[1])):
                state["n_turns"] += 1
                state["turns"].update(f"{role}\n{text}\n".encode())

        def end_conversation() -> None:
            end_turn()
            done.append((state["conv_id"], state["n_turns"], state["turns"].hexdigest(), state["loss_chars"],
                         state["loss"].hexdigest(), state["formatted_chars"], state["in_order"]))

        def result() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()))]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for conv_id, place, text, learned, in_order in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "text", "learned", "in_order"))):
                if state is None or state["conv_id"] != conv_id:
                    if state is not None:
                        end_conversation()
                    state = {"conv_id": conv_id, "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(),
                             "formatted_chars": 0, "in_order": True}
                    turn = (place, [])
                if turn[0] != place:
                    end_turn()
                    turn = (place, [])
                turn[1].append(text)
                state["formatted_chars"] += len(text)
                state["in_order"] &= in_order
                if learned:
                    said = template.unescape(text)
                    state["loss_chars"] += len(said)
                    state["loss"].update(said.encode())
            if done:
                yield result()
        if state is not None:
            end_conversation()
            yield result()

    return (segments.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"))
