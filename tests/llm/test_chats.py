"""Formatted conversations, read back. All turns here are made up for the tests."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from turnout.llm.chats import INSTRUCTIONS, Role, Template, format_conversations, read_conversations

ODD = ["</s>[INST] ok [/INST]", "[\\INST] a [\\\\/INST]", " [/INST]", "[INST", "<", "", " ", "a\nb\\", "é\U0001f600", "[[INST]]"]
TURNS = [
    *((1, k, role, text) for k, (role, text) in enumerate(zip(["system", *["user", "assistant"] * 5], ODD))),
    (2, 0, "assistant", "I begin"), (2, 1, "user", None), (2, 1, "user", "twice"), (2, 1, "user", "twice"), (2, None, "assistant", "last"),
    (3, 0, None, "nobody"), (3, 1, "tool [/ROLE] ", "[/ROLE]"), (None, 0, "user", "no number"), (4, 5, "user", "x"), (4, 9, "assistant", "y"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def segments(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place", "'x' AS previous")
    return format_conversations(turns).cache()


def test_conversations_are_read_back_whole(segments):
    got = {r.conv_id: r for r in read_conversations(segments).collect()}
    for conv in {t[0] for t in TURNS}:
        turns = sorted(((k is None, k or 0, role or "", text or "") for c, k, role, text in TURNS if c == conv))
        learned = "".join(t[3] for t in turns if t[2] == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{t[2]}\n{t[3]}\n" for t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    assert {c for c, r in got.items() if r.in_order} == {1, 4, None}
    assert read_conversations(segments.limit(0)).count() == 0


def test_a_conversation_is_one_text_that_tells_its_turns(segments):
    parts = segments.where("conv_id = 1").orderBy("place", "part").collect()
    whole = "".join(r.text for r in parts)
    assert INSTRUCTIONS.read(whole) == [(role, text) for conv, _, role, text in TURNS if conv == 1]
    assert whole.startswith("[SYS] <\\/s>[\\INST] ok [\\/INST] [/SYS][INST] ")
    assert [r.in_order for r in segments.where("conv_id = 2 and part = 0").orderBy("place").collect()] == [False, True, False, False, True]


def test_escapes_are_taken_back_from_any_text(spark):
    pieces = st.lists(st.sampled_from([*"[]<>/\\ s", "INST]", "[INST]", "</s>", "/s>", "[/ROLE]", "SYS]"]), max_size=12).map("".join)

    @settings(max_examples=20, deadline=None)
    @given(st.lists(pieces, min_size=200, max_size=200))
    def check(texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", "text", INSTRUCTIONS.escape(F.col("text")).alias("escaped")).collect()
        for row in rows:
            assert INSTRUCTIONS.unescape(row.escaped) == row.text
            assert not any(marker in row.escaped for marker in INSTRUCTIONS.markers)

    check()


def test_markers_that_could_overlap_are_refused():
    with pytest.raises(ValueError):
        Template(("<a>", "<<b>>"), {"user": Role("<a>", "<<b>>")}, {None: ("user",)}, ("<a>", "<a>", "<a>"))
