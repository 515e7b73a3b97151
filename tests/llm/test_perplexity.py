"""Quality rules: counts against a plain version, the model against hand-worked figures."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_rows import make_docs
from claimcast.llm.perplexity import ORDER, character_model, rate_texts


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside), failed


@pytest.fixture()
def texts():
    rng = random.Random(5)
    words = ["über", "the", "a b", "of", "<b>", "日本語", "stone", "river", "light", "#1", "\x00"]
    out = [rng.choice([" ", "\n", " \t"]).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    return out + [None, "", " \n \n", "same line\nsame line\n\nsame line ", "the of " * 3000, "x" * 200_000, "a b c d e f g h i j a b c d e"]


def test_counts_match_a_plain_version(make_docs, texts):
    docs = make_docs([*enumerate(texts), (None, "a b"), (0, texts[0])]).withColumn("cost", F.lit("own")).withColumn("kept", F.lit(1))
    got = rate_texts(docs).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = "a b" if r.doc_id is None else texts[r.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute(text)
        assert not (r.base_failed and r.kept) and (r.perplexity is None) == (r.n_words == 0)


def test_probabilities_add_up_and_follow_the_formula(make_docs):
    texts = ["the then there other", "the thaw of a theme", None, "breathe bathe"]
    docs = make_docs(list(enumerate(texts))).select("lang", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    model = {r.gram: r for r in character_model(docs).collect()}
    counts = Counter()
    for word in " ".join(t or "" for t in texts).split():
        padded = " " * (ORDER - 1) + word + " "
        counts.update(padded[i : i + ORDER] for i in range(len(word) + 1))
    assert {g: r.n for g, r in model.items()} == counts

    levels = {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):
        levels[size] = Counter(g[1:] for g in levels[size + 1])

    def probability(gram):
        """Interpolated from all shorter contexts, with discounts from counts of counts."""
        if not gram:
            return 1 / len(levels[1])
        level = levels[len(gram)]
        of = Counter(level.values())
        share = of[1] / (of[1] + 2 * of[2])
        off = {}
        for i in (1, 2, 3):
            value = i - (i + 1) * share * of[i + 1] / of[i] if of[i] else 0
            off[i] = value if 0 < value < i else 0.5
        same = {g: n for g, n in level.items() if g[:-1] == gram[:-1]}
        spare = sum(off[min(n, 3)] for n in same.values())
        return (max(0, level[gram] - off[min(level[gram], 3)] if gram in level else 0) + spare * probability(gram[1:])) / sum(same.values())

    for gram, row in model.items():
        assert row.p == pytest.approx(probability(gram))
    start = " " * (ORDER - 1)
    assert sum(probability(start + c) for c in levels[1]) == pytest.approx(1)


def test_noise_falls_outside_its_language_band(make_docs):
    rng = random.Random(9)
    parts = ["ti", "on", "er", "the", "an", "re", "ing", "ly"]
    plain = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(15, 200))) for _ in range(300)]
    noise = [" ".join("".join(rng.choices("qxzjkvwyb0123", k=6)) for _ in range(60)) for _ in range(5)]
    got = {r.doc_id: r for r in rate_texts(make_docs(enumerate(plain + noise))).collect()}
    assert sum(got[i].kept for i in range(300)) >= 297
    assert not any(got[i].kept for i in range(300, 305))


def test_empty_table(make_docs):
    assert rate_texts(make_docs([])).count() == 0
