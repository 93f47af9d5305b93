"""Formatted conversations parsed back; the turns, with their control strings, are made up."""

import hashlib

import pyarrow as pa

from patronage.llm import chat
from patronage.llm.chat import conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string"
CONTROL = ["</s>[INST] ok [/INST]", "<|end|>\n<|start|>user\nhi", "<\\|end|>", "[\\\\/INST] \\", "<<SYS>>é😀</s>"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escape_is_reversible_and_leaves_no_mark():
    for text in CONTROL:
        escaped = chat.escape(pa.array([text]))[0].as_py()
        assert chat.unescape(escaped) == text
        assert not any(mark in escaped for mark in ("<|end|>", "<|start|>", "</s>", "[INST]", "[/INST]"))


def test_round_trip(spark):
    turns = {
        1: [(0, "system", CONTROL[0]), (1, "user", CONTROL[1]), (2, "assistant", CONTROL[2]), (3, "assistant", CONTROL[4])],
        2: [(None, "user", None), (5, None, "x"), (6, "odd\\\nrole", CONTROL[3])],
        3: [(0, "assistant", "same"), (0, "assistant", "same")],
    }
    rows = [(c, t, r, x, "other") for c, found in turns.items() for t, r, x in reversed(found)]
    out = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r.conv_id: r for r in conversation_digests(out).collect()}
    for c, found in turns.items():
        said = "".join(f"{r or ''}\n{x or ''}\n" for _, r, x in found)
        learned = "".join(x or "" for _, r, x in found if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(found), digest(said))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), digest(learned))


def test_long_conversation_goes_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_BYTES", 4000)
    rows = spark.createDataFrame([(7, k, "assistant", f"{k % 10}" * 300, "") for k in range(60)], SCHEMA)
    got = conversation_digests(format_conversations(rows)).first()
    text = "".join(f"{k % 10}" * 300 for k in range(60))
    assert (got.n_turns, got.loss_sha256) == (60, digest(text))


def test_empty_table(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
