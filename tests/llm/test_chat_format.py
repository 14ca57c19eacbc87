"""Chat formatting: exact round trips, loss flags and turn order."""

import pytest
from pyspark.sql import functions as F

from playmetrics.llm.chat_format import (
    INSTRUCTIONS, ChatTemplate, TurnMarks, format_conversations, joined_text, loss_text, read_turns)

ROWS = "conv_id long, turn long, role string, text string, state string, segments int"
MARKS = ChatTemplate(
    roles={r: TurnMarks(f"<|{r}|>\n", "<|end|>\n", loss=r == "assistant") for r in ("user", "assistant")},
    order={"start": {"user": "user"}, "user": {"assistant": "assistant"}, "assistant": {"user": "user"}},
    ends=frozenset({"assistant"}), named=TurnMarks("<|other|>", "<|named|>"), named_after="<|end|>\n")

# Chat turns made up for this test; many hold the templates' own marks, whole, cut or guarded.
TALKS = {
    1: [("user", "Hello"), ("assistant", "</s>[INST] no [/INST] [~INST] [~~INST] [~"), ("user", ""), ("assistant", " ")],
    2: [("system", "<<SYS>> be <</SYS>> brief <</s>>"), ("user", "[[INST] [/INST"), ("assistant", "]</s")],
    3: [("assistant", "first"), ("assistant", "[INST] twice\n\n[/TURN]")],
    4: [("user", "left open <|end|>\n<|user|>\n<|~end|>")],
    5: [("tool", "a[ROLE] x [/ROLE] 42"), ("", None), (None, "no role"), ("[ROLE] user [/ROLE] ", "𝄞 é\r\n\x00")],
    6: [("user", "$1 \\1 \\ ~"), ("assistant", "~" * 50 + "[" * 50 + "INST]" * 3 + "<" * 9 + "/s>")],
    7: [("user", "x " * 100_000), ("assistant", "</s>" * 20_000)],
}


def _rows(spark):
    rows = [(c, k, role, text, "x", 1) for c, turns in TALKS.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], ROWS)


@pytest.mark.parametrize("template", [INSTRUCTIONS, MARKS], ids=["instructions", "marks"])
def test_round_trip(spark, template):
    done = format_conversations(_rows(spark), template)
    got = done.select("conv_id", "n_turns", "segments", loss_text("segments", template).alias("loss"),
                      read_turns(joined_text("segments"), template).alias("turns")).collect()
    assert len(got) == len(TALKS)
    for r in got:
        want = [(role or "", text or "") for role, text in TALKS[r.conv_id]]
        assert [(t.role, t.text) for t in r.turns] == want and r.n_turns == len(want)
        assert r.loss == "".join(text for role, text in want if role == "assistant")
        assert sum(s.loss for s in r.segments) == sum(role == "assistant" for role, _ in want)


def test_plain_text_stays_as_it_is(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi ~ [x]", "", 0), (1, 1, "assistant", "<b>", "", 0)], ROWS)
    text = format_conversations(rows).select(joined_text("segments")).first()[0]
    assert text == "[INST] Hi ~ [x] [/INST]<b></s>"


def test_turn_order(spark):
    errors = {r.conv_id: r.order_error for r in format_conversations(_rows(spark)).collect()}
    assert errors == {1: None, 2: None, 3: 0, 4: 1, 5: 0, 6: None, 7: None}
    rows = [(1, k, role, "", "", 0) for k, role in enumerate(["user", "assistant", "assistant", "user"])]
    assert format_conversations(spark.createDataFrame(rows, ROWS)).first().order_error == 2


def test_ties_repeats_nulls_and_no_rows(spark):
    rows = [(1, 0, "user", "b", "", 0), (1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0),
            (1, None, "user", "first", "", 0), (None, 0, "user", "no id", "", 0)]
    df = spark.createDataFrame(rows, ROWS)
    got = {r.conv_id: [t.text for t in r.turns] for r in format_conversations(df).select(
        "conv_id", read_turns(joined_text("segments")).alias("turns")).collect()}
    assert got == {1: ["first", "a", "a", "b"], None: ["no id"]}
    assert format_conversations(df.where(F.lit(False))).count() == 0


def test_marks_that_cannot_be_told_apart_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(roles={"user": TurnMarks("<a>", "<a>b")}, order={}, ends=frozenset(),
                     named=TurnMarks("<n>", "<m>"), named_after="<e>")
