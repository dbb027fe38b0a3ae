"""Ranked documents against scores worked out text by text and term by term."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from alertlens.llm import lexical

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    split = [(i, terms(text)) for i, text in docs]
    texts, total = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    asked = {}
    for item, text in items:
        if item is not None and text is not None:
            asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in sorted(asked.items()):
        scores = []
        for i, found in split:
            size = 50 + 50 * len(found) * texts // max(total, 1)
            score = 0
            for term in own & set(found):
                holding = sum(term in other for _, other in split)
                weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * holding + 1)))
                times = found.count(term)
                score += weight * (1000000000 * times // (1000 * times + 20 * size))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("at_once", [1024, 4])
def test_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical, "BLOCK_ROWS", 16)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "é", "Straße", "naïve", "x1"]

    def text(size):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "_", "\n", "\x7f"]) for _ in range(size))

    docs = [(i, text(rng.randrange(30))) for i in range(150)] + [(300 + i, "W1 w2 w3") for i in range(12)]
    docs += [(5, "w1 w1"), (5, "w1 w1"), (None, "w1 w2"), (400, None), (401, ""), (402, text(3000))]
    items = [(i, text(rng.randrange(1, 12))) for i in range(12)]
    items += [(20, items[0][1] + " w5"), (21, items[0][1]), (3, "w7 x1"), (None, "w1"), (22, None), (23, "--"), (24, "unseen")]
    d = spark.createDataFrame([(*r, 0, "s") for r in docs], "doc_id long, text string, id int, query string").repartition(3)
    q = spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, query int")
    got = lexical.rank_documents(d, q, k=7)
    assert sorted(map(tuple, got.collect())) == brute(docs, items, 7)
    assert lexical.rank_documents(d.limit(0), q).collect() == []
    assert lexical.rank_documents(d, q.limit(0)).collect() == []


def test_shared_sums_are_added_once():
    rng = np.random.default_rng(1)
    common = rng.permutation(60)[:20]
    queries = [np.unique(np.concatenate([common[: rng.integers(5, 20)], rng.integers(0, 60, 8)])) for _ in range(40)]
    sums = lexical.share_sums(queries, 60)
    gains = rng.integers(0, 1000, (60, 9))
    term, place = np.divmod(np.arange(60 * 9), 9)
    got = sums.scores(gains.ravel(), term, place, 9)
    assert (got == [gains[own].sum(axis=0) for own in queries]).all()
    additions = len(sums.merged) + sum(len(own) - 1 for own in sums.parts)
    assert additions < 0.8 * sum(len(own) - 1 for own in queries)
