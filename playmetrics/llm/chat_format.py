"""Conversations written as training text by a declarative chat template, with a loss flag for each segment.

A template names the marks around each role's turns, says which roles are learnt from, and holds the
transitions of a finite-state machine over roles that tells whether the turns come in a valid order. Texts
may contain the template's own marks: those get a guard character inside, which reading back removes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class TurnMarks:
    """What stands before and after a turn, and whether its text is under the loss."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks for each role, and the machine ``order``: for each state the roles allowed next and where they lead.

    ``named`` wraps the name of a role that ``roles`` lacks; the text and ``named_after`` follow. No mark may
    contain another one or overlap with it, so that texts with guarded marks can be told from marks.
    """

    roles: dict[str, TurnMarks]
    order: dict[str, dict[str, str]]
    ends: frozenset[str]
    named: TurnMarks
    named_after: str
    guard: str = "~"
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        marks = [m for turn in (*self.roles.values(), self.named) for m in (turn.before, turn.after)]
        controls = tuple(dict.fromkeys(m.strip() for m in (*marks, self.named_after) if m.strip()))
        for a in controls:
            if len(a) < 2 or self.guard in a:
                raise ValueError(f"{a!r} can't be guarded")
            for b in controls:
                if (a != b and a in b) or any(a[k:] == b[:len(a) - k] for k in range(1, len(a))):
                    raise ValueError(f"{a!r} overlaps with {b!r}")
        if any(not turn.after.strip() for turn in self.roles.values()):
            raise ValueError("every turn needs a mark after it")
        object.__setattr__(self, "controls", controls)

    def _guarded(self, guards: str) -> str:
        """Pattern for the place after a control's first character, which ``guards`` and the rest follow."""
        g = re.escape(self.guard)
        return "|".join(f"(?<={re.escape(c[0])}){guards}(?={g}*{re.escape(c[1:])})" for c in self.controls)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._guarded(""), self.guard)

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._guarded(re.escape(self.guard)), "")


_AFTER_USER = {"assistant": "answered"}
INSTRUCTIONS = ChatTemplate(
    roles={"system": TurnMarks("<<SYS>> ", " <</SYS>>"), "user": TurnMarks("[INST] ", " [/INST]"),
           "assistant": TurnMarks("", "</s>", loss=True)},
    order={START: {"system": "briefed", "user": "asked"}, "briefed": {"user": "asked"}, "asked": _AFTER_USER,
           "answered": {"user": "asked"}},
    ends=frozenset({"answered"}), named=TurnMarks("[ROLE] ", " [/ROLE]"), named_after=" [/TURN]")


def _by_role(template: ChatTemplate, role: Column, value, other: Column) -> Column:
    """``value(marks)`` of the turn's role as a constant, ``other`` for roles the template lacks."""
    cases = reduce(lambda w, item: w.when(role == item[0], F.lit(value(item[1]))), template.roles.items(), F)
    return cases.otherwise(other)


def _order_error(template: ChatTemplate, turns: Column) -> Column:
    """Number of the first turn that the machine refuses; the number of turns if it can't end there."""
    pairs = [F.lit(x) for state, nexts in template.order.items() for role, to in nexts.items()
             for x in (f"{state}>{role}", to)]
    moves = F.create_map(*pairs)
    begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("turn"))

    def move(at: Column, turn: Column) -> Column:
        to = F.try_element_at(moves, F.concat(at.state, F.lit(">"), turn.role))
        # Without a state the machine stands still, at the turn that it refused.
        return F.struct(to.alias("state"), F.when(to.isNull(), at.turn).otherwise(at.turn + 1).alias("turn"))

    return F.aggregate(turns, begin, move, lambda at: F.when(
        at.state.isNull() | ~at.state.isin(*sorted(template.ends)), at.turn))


def format_conversations(rows: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: its turns as marked text.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``n_turns``, ``segments``
    (an array of ``text`` and ``loss``, which joined give the training text) and ``order_error``: null if the
    roles come in a valid order, else the number of the first turn that may not stand there, or the number of
    turns if the conversation stops too early.

    Turns are taken in order of ``turn``, nulls first, and those with the same number by role and text; each
    repeated row is a turn. Null roles and texts are empty. Invalid conversations are formatted too. Rows
    with a null ``conv_id`` make one conversation. Other columns are ignored; an empty table gives no rows. A
    conversation is one row of the result, so it must fit in memory; there is no other limit.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        named = F.concat(F.lit(template.named.before), template.escape(t.role), F.lit(template.named.after))
        parts = ((_by_role(template, t.role, lambda m: m.before, named), F.lit(False)),
                 (template.escape(t.text), _by_role(template, t.role, lambda m: m.loss, F.lit(False))),
                 (_by_role(template, t.role, lambda m: m.after, F.lit(template.named_after)), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return talks.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.flatten(F.transform("turns", segments)).alias("segments"),
                        _order_error(template, F.col("turns")).alias("order_error"))


def joined_text(segments: str | Column) -> Column:
    """The training text: all segments one after the other."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def loss_text(segments: str | Column, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """The text under the loss as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: template.unescape(s.text)), "")


def read_turns(formatted: str | Column, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """The turns of a formatted text, an array of ``role`` and ``text``: the reverse of formatting."""
    named = template.named
    marks = [(re.escape(named.before), re.escape(template.named_after))]
    # Roles without a mark before their turns come last: their pattern fits any turn.
    roles = sorted(template.roles.items(), key=lambda item: -len(item[1].before))
    marks += [(re.escape(m.before), re.escape(m.after)) for _, m in roles]
    turns = F.regexp_extract_all(formatted, F.lit("(?s)" + "|".join(f"{a}.*?{b}" for a, b in marks)), F.lit(0))

    def between(turn: Column, before: int, after: int) -> Column:
        return template.unescape(turn.substr(F.lit(before + 1), F.length(turn) - before - after))

    def read(turn: Column) -> Column:
        name_end = F.locate(named.after, turn) - 1
        text_at = name_end + len(named.after)
        result = F.when(turn.startswith(named.before), F.struct(
            template.unescape(turn.substr(F.lit(len(named.before) + 1), name_end - len(named.before))).alias("role"),
            template.unescape(turn.substr(text_at + 1, F.length(turn) - text_at - len(template.named_after)))
            .alias("text")))
        for role, m in roles:
            result = result.when(turn.startswith(m.before), F.struct(
                F.lit(role).alias("role"), between(turn, len(m.before), len(m.after)).alias("text")))
        return result

    return F.transform(turns, read)
