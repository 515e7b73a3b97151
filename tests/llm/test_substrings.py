"""Repeated passages against looking up every window in a set."""

from __future__ import annotations

import random

import pytest

from corpus_rows import make_docs
from claimcast.llm import substrings
from claimcast.llm.substrings import remove_repeated_passages


def brute(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            window = data[s : s + length]
            if window in seen:
                gone[s : s + length] = b"\1" * length
            seen.add(window)
        out[doc] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("length", [20, 100])
def test_matches_brute_force(make_docs, length):
    rng = random.Random(length)
    words = ["über", "the", "and", "stone", "ß", "river", "of", "light", "日本"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 200))) for _ in range(60)]
    for _ in range(120):
        a, b = rng.choice(texts), rng.choice(texts)
        i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
        texts.append(b[:j] + a[i : i + rng.randint(50, 400)] + b[j:])
    texts += ["a" * 3000, "b" + "a" * 2500, "ab" * 900, None, "", "x" * length, "x" * length, "y" * (length - 1)] + ["same " * 50] * 30
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = remove_repeated_passages(make_docs(rows), length).collect()
    assert len(got) == len(rows)
    expected = brute(rows, length)
    for r in got:
        removed = sum(s.end - s.start for s in r.spans)
        assert (r.n_bytes, removed, bytes(r.kept)) == expected[r.doc_id]
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_null_and_repeated_ids(make_docs):
    text = " ".join(map(str, range(100)))
    got = remove_repeated_passages(make_docs([(1, text), (1, text), (None, text)])).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, len(text)), (1, 0), (1, 0)]
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_texts_made_to_collide_stay_whole(make_docs):
    """Made up: two texts whose polynomial hashes agree but which share their last 36 bytes only."""
    texts = [
        "cbcyvgjugytriyb glrlhlinffjpgteyszizlkfsznlesvwzmut bpomedypigwxatryntcsjzxxujiccrxthcllybepvgwfhyns",
        "dyiczx  jlbwudjccrptzdfq yjyjwwgqoepggbqspqnarowohoyvgfsgfyxt reatryntcsjzxxujiccrxthcllybepvgwfhyns",
    ]
    got = remove_repeated_passages(make_docs(list(enumerate(texts, 1)))).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == dict(enumerate(texts, 1))


def test_text_longer_than_a_block(make_docs):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(4000)]
    text = " ".join(rng.choices(words, k=110_000))
    text += text[300_000:300_150] + "end" + text[520_000:528_600]
    rows = [(1, text), (2, text[100:700])]
    expected = brute(rows, 100)
    for r in remove_repeated_passages(make_docs(rows)).collect():
        removed = sum(s.end - s.start for s in r.spans)
        assert (r.n_bytes, removed, bytes(r.kept)) == expected[r.doc_id]


def test_line_in_every_document(make_docs, monkeypatch):
    """A line held by all documents, each time in other surroundings, has a common anchor."""
    monkeypatch.setattr(substrings, "SAMPLE", 1.0)
    rng = random.Random(4)
    line = " ".join(str(rng.random()) for _ in range(8))

    def prose():
        return "".join(rng.choices("abcdefgh ", k=rng.randint(0, 500)))

    rows = [(i, prose() + line + prose()) for i in range(150)]
    # Some surroundings are copied too, in part or as a whole.
    rows += [(200 + i, prose() + rows[i][1][rng.randint(0, 300) :]) for i in range(0, 60, 3)] + [(300 + i, rows[i][1]) for i in range(9)]
    docs = make_docs(rows)
    texts = docs.selectExpr("doc_id as doc", "cast(text as binary) as text")
    assert len(substrings._common_anchors(texts, 100, 20, b"key"))
    expected = brute(rows, 100)
    for r in remove_repeated_passages(docs).collect():
        removed = sum(s.end - s.start for s in r.spans)
        assert (r.n_bytes, removed, bytes(r.kept)) == expected[r.doc_id]
