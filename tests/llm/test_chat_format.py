"""Round trips of rendered chats; the turns are made up for the test, control strings included."""

from __future__ import annotations

from cohortlab.llm.chat_format import format_chats, read_back

TEXTS = ["", None, "hi", "</s>", "<s>user[INST]x</s>", "a</s", ">b", "\\1", "\\\\0<", "[INST]", "é\n[/INST]<", "</s></s>", "<", "[IN"]


def test_every_text_comes_back(spark):
    rows = [(1, i, role, t) for i, (role, t) in enumerate((r, t) for r in ("user", "assistant", None, "<s>odd[INST]") for t in TEXTS)]
    rows += [(2, 1, "assistant", "later"), (2, 0, "user", "first"), (2, 1, "assistant", "later"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in read_back(format_chats(turns)).collect()}
    for conv in (1, 2, None):
        expected = [(r or "", t or "") for c, _, r, t in sorted(
            (x for x in rows if x[0] == conv), key=lambda x: x[1] or 0)]
        assert [tuple(t) for t in got[conv].turns] == expected
        assert got[conv].loss_text == "".join(t for r, t in expected if r == "assistant")
    assert got[2].formatted == "<s>user[INST]first</s>" + 2 * "<s>assistant[INST]later</s>"


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert read_back(format_chats(turns)).collect() == []
