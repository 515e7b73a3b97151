"""Source distances against summing the differences term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from claimcast.llm.divergence import source_divergence

DOCS = "doc_id long, text string, lang string, source string, value string"


def brute(rows, min_docs, top):
    counts, groups = defaultdict(Counter), set()
    docs = defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for of, s in groups if of == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(whole)
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("memory", [3, 500_000])
def test_matches_term_by_term_sums(spark, monkeypatch, memory):
    monkeypatch.setattr("claimcast.llm.divergence.MEMORY", memory)
    rng = random.Random(3)
    words = ["The", "über", "ÜBER", "don't", "x1y", "日本", "river", "a_b", "stone", "light", "é", "z"]
    rows = []
    for i in range(400):
        source = rng.choice(["hot"] * 5 + ["a", "b", "c", "é", None, "", "hot2"])
        lang = rng.choice(["en", "en", "fr", None])
        liked = words[: rng.randint(2, 12)] if source != "a" else words[6:]
        rows.append((i, " ".join(rng.choices(liked, k=rng.randint(0, 15))), lang, source, "own"))
    rows += [(900, None, "en", "none", None), (901, "!!", "xx", "a", None), (902, None, "xx", "b", None), (903, "river " * 5000, "fr", "long", None), rows[0], rows[0]]
    got = source_divergence(spark.createDataFrame(rows, DOCS), min_docs=20, top_terms=4)
    assert sorted(map(tuple, got.collect())) == brute(rows, 20, 4)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0
