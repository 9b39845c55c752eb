"""Conversations as training texts: turns between marks, and which parts of them a model learns.

A declarative template says how a turn of each role is written and whether its text is learned. A
finite-state machine over the roles says where a conversation first leaves the order of turns. Texts may
hold the template's own marks: those get a backslash, which reading takes away again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks before and after the text of each role; any other role is named between ``other``'s first two marks.

    A mark starts with ``<`` or ``[``, ends with ``>`` or ``]`` and holds none of these between, so that no mark can arise where two
    texts meet. The ``turns`` are a state machine: for each state, named after the role read last, the roles that may follow.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("[OUT]", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learned: tuple[str, ...] = ("assistant",)
    turns: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def _any(self, marks) -> str:
        return "|".join(re.escape(m) for m in marks)

    def escaped(self, text: Column) -> Column:
        """``text`` with a backslash more inside every mark, with or without backslashes already."""
        return F.regexp_replace(text, self._inside(r"\\*"), r"$1\\$2")

    def unescaped(self, text: Column) -> Column:
        """The inverse of ``escaped``."""
        return F.regexp_replace(text, self._inside(r"\\*", r"\\"), "$1$2")

    def _inside(self, more: str, one: str = "") -> str:
        marks = [m for pair in self.marks.values() for m in pair] + list(self.other)
        return rf"([<\[]){one}({more}(?:{self._any(sorted({m[1:] for m in marks}))}))"

    def segments(self, role: Column, text: Column) -> Column:
        """``array<struct<text, learned>>`` that writes one turn."""
        part = lambda t, learned=False: F.struct(t.alias("text"), F.lit(learned).alias("learned"))
        written, name = self.escaped(text), self.escaped(F.coalesce(role, F.lit("")))
        first, between, last = map(F.lit, self.other)
        out = F.array(part(F.concat(first, name, between, written, last)))
        for known, (before, after) in self.marks.items():
            whole = (F.array(part(F.lit(before)), part(written, True), part(F.lit(after))) if known in self.learned
                     else F.array(part(F.concat(F.lit(before), written, F.lit(after)))))
            out = F.when(role == known, whole).otherwise(out)
        return out

    def first_fault(self, roles: Column) -> Column:
        """Place, from 0, of the first role that the order of turns doesn't allow; null if there is none."""
        step = F.create_map(*[F.lit(x) for state, after in self.turns.items() for role in after for x in (f"{state} {role}", True)])
        start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("fault"))

        def read(machine: Column, role: Column) -> Column:
            allowed = F.coalesce(F.try_element_at(step, F.concat_ws(" ", machine["state"], role)), F.lit(False))
            return F.struct(F.coalesce(role, F.lit("")).alias("state"), (machine["at"] + 1).alias("at"),
                            F.coalesce(machine["fault"], F.when(~allowed, machine["at"])).alias("fault"))

        return F.aggregate(roles, start, read, lambda machine: machine["fault"])

    def read_turns(self, text: Column) -> Column:
        """``array<struct<role, text>>`` read from a formatted text."""
        roles = {before: role for role, (before, _) in self.marks.items()}
        ends = self._any([after for _, after in self.marks.values()] + [self.other[2]])
        turn = f"(?s)({self._any(list(roles) + [self.other[0]])})(.*?)(?:{ends})"
        role_of = F.create_map(*[F.lit(x) for pair in roles.items() for x in pair])

        def read(mark: Column, body: Column) -> Column:
            at = F.when(mark == self.other[0], F.instr(body, self.other[1])).otherwise(F.lit(0))
            name = F.when(at > 0, self.unescaped(F.substring(body, F.lit(1), at - 1))).otherwise(F.try_element_at(role_of, mark))
            rest = F.when(at > 0, F.substring(body, at + len(self.other[1]), F.length(body))).otherwise(body)
            return F.struct(name.alias("role"), self.unescaped(rest).alias("text"))

        return F.zip_with(F.regexp_extract_all(text, F.lit(turn), F.lit(1)), F.regexp_extract_all(text, F.lit(turn), F.lit(2)), read)


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, segments, first_fault``: one formatted text for each conversation, as segments in order.

    ``segments`` is ``array<struct<text, learned>>``; joined, their texts are the formatted conversation, and ``learned`` is its loss
    mask. Turns are taken by ``turn``, then by role and text. ``first_fault`` is the place of the first turn out of order, from 0, null if all
    are in order; such conversations are formatted like all others.

    Null texts count as empty. A null role is written as one without a name, a null ``turn`` comes first, repeated rows are turns of their own, and rows with a
    null ``conv_id`` make up one conversation. An empty table gives no rows. Other columns are ignored. As a conversation is one training text,
    it is gathered into one row and must stay below two gigabytes.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "written")))
    rows = conversations.select("conv_id", "turn", "role", template.segments(F.col("role"), F.coalesce("text", F.lit(""))).alias("written"))
    return (rows.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.flatten("turns.written").alias("segments"), template.first_fault(F.col("turns.role")).alias("first_fault")))


def digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What can be read back from formatted conversations, in short form, to compare with their source.

    ``turns_sha256`` is over role, line feed, text, line feed of each turn; ``loss_sha256`` over the learned texts.
    """
    texts = formatted.select("conv_id", "first_fault", F.array_join("segments.text", "").alias("text"),
                             F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: template.unescaped(s["text"])), "").alias("loss"))
    read = texts.withColumn("turns", template.read_turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("text").cast("bigint").alias("formatted_chars"), "first_fault")
