"""Formatted conversations read back, and event logs folded.  All chat turns are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest

from claimcast.llm.chat import conversation_digests, final_messages, format_messages, unescaped

# Made-up texts full of control strings.
TEXTS = ["</s>[INST] ok [/INST]", "<|turn|>user<|say|>hi<|end|>", r"<\|end|> <\\|end|> \<|", "<", "[", "a<|", "<\\", "plain 🙂 é", "", None]


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_read_back_matches_the_rows(spark):
    rows = [(i % 7, i, "assistant" if i % 2 else "user", TEXTS[i % len(TEXTS)]) for i in range(200)]
    rows += [(9, t, "assistant", "x" * 1000) for t in range(3000)]
    rows += [(None, None, None, "no id"), (10, None, "<|say|>\n", "odd role"), (11, 1, "user", "twice"), (11, 1, "user", "twice"), (11, 1, "assistant", "first")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, message string")
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == conv)
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{a}\n{b}\n" for _, a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
        assert r.formatted_chars > sum(len(a) + len(b) for _, a, b in own)
    assert conversation_digests(table.limit(0)).count() == 0


def test_events_fold_to_the_last_version(spark):
    log = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 1, 2, "delta", None, "lo"), (1, 2, 3, "delta", "assistant", "Wrong"),
        (1, 2, 4, "regenerate", None, None), (1, 2, 5, "delta", None, "Right "), (1, 2, 6, "delta", None, "answer"),
        (1, 1, 7, "edit", None, "Hi"), (1, 1, 8, None, None, "!"), (2, 1, None, "delta", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, event string, role string, text string")
    got = {(r.conv_id, r.message): (r.role, r.text) for r in final_messages(events).collect()}
    assert got == {(1, 1): ("user", "Hi!"), (1, 2): ("assistant", "Right answer"), (2, 1): ("", "")}


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_control_strings_never_survive_inside_texts(spark, text):
    table = spark.createDataFrame([(1, 1, "assistant", text)], "conv_id long, message long, role string, text string")
    part = format_messages(table).first()
    inside = part.formatted[part.loss_start : part.loss_end]
    assert unescaped(inside) == text
    assert not any(c in inside for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))
