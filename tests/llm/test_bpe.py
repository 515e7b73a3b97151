"""Token ids against encoding each text in one piece, and the way back."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_rows import make_docs
from claimcast.llm.bpe import PATTERN, RANKS_FILE, Tokenizer, decode_ids, encode_texts

with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
    RANKS = file.read()
WHOLE = tiktoken.Encoding(
    "whole",
    pat_str=PATTERN,
    mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.splitlines())},
    special_tokens={},
)
PIECES = ["a", "'", "r", "e", "l", "don't", " ", "  ", "\n", "\t", " ", "　", "!", "?!", "12", "É", "日本", "🙂", "é", "<|endoftext|>"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=60), st.integers(1, 9))
def test_joined_pieces_equal_the_whole(pieces, leaf):
    text = "".join(pieces)
    tokenizer = Tokenizer(RANKS, leaf)
    ids = tokenizer.encode(text)
    assert ids.tolist() == WHOLE.encode_ordinary(text)
    assert tokenizer.decode(ids) == text.encode()


def test_table_round_trip(make_docs):
    rows = [(1, "Hello there's a text"), (2, None), (3, ""), (None, "x"), (5, "no-break" * 30_000), (6, "word and " * 40_000), (6, "again")]
    got = decode_ids(encode_texts(make_docs(rows))).collect()
    assert len(got) == len(rows)
    for (i, text), r in zip(rows, sorted(got, key=lambda r: [(i, (t or "").encode()) for i, t in rows].index((r.doc_id, bytes(r.decoded))))):
        assert np.frombuffer(r.ids, "<u4").tolist() == WHOLE.encode_ordinary(text or "")
        assert r.n_tokens == len(r.ids) // 4 and bytes(r.decoded) == (text or "").encode()
    assert encode_texts(make_docs([])).count() == 0
