"""Benchmark leaks: whole, reordered and partial passages, against a plain tiling."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from alertlens.llm import decontaminate, words


def slow_cover(item, text, least):
    """Greedy string tiling straight from its definition."""
    used_a, used_b, covered = set(), set(), 0
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in used_a and j + n not in used_b:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        if best[0] < least:
            return covered
        n, i, j = best
        used_a |= set(range(i, i + n))
        used_b |= set(range(j, j + n))
        covered += n


def test_tiling_equals_definition():
    rng = random.Random(8)
    for _ in range(60):
        item = [rng.randrange(1, 40) for _ in range(rng.randrange(3, 30))]
        text = [rng.randrange(1, 40) for _ in range(10)]
        for _ in range(3):
            at = rng.randrange(len(item))
            text += item[at : at + rng.randrange(12)] + [rng.randrange(1, 40)]
        got = decontaminate.covered_words(np.array(item, np.uint64), np.array(text, np.uint64), 3)
        assert got == slow_cover(item, text, 3)


def test_word_hashes_follow_words():
    texts = ["One two, one", None, "", "two", "é-é x", "  a", "b"]
    hashes, first = words.hashed_words(pa.array([t and t.lower() for t in texts]))
    found = [w for t in texts for w in re.findall(r"[^\W_]+", (t or "").lower())]
    assert np.diff(first).tolist() == [3, 0, 0, 1, 3, 1, 1]
    assert len(set(zip(found, hashes.tolist()))) == len(set(found)) == len(set(hashes.tolist()))


def test_finds_leaks_only(spark):
    rng = random.Random(6)
    make = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [make(40) for _ in range(6)]
    halves = items[1][20:] + make(9) + items[1][:20]
    docs = {
        1: make(50) + items[0] + make(50),
        2: halves,
        3: make(30) + items[2][:20] + make(30),
        4: make(200),
        5: items[3][:18] + ["changed"] + items[3][19:],
        6: items[4] + items[5],
        7: make(30_000) + items[0],
    }
    rows = [(i, " ".join(t).upper(), 1, "s") for i, t in docs.items()] + [(8, None, 1, ""), (9, "", 1, ""), (None, " ".join(items[0]), 1, "")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, words int, item_id string")
    bench = spark.createDataFrame(
        [(i, ", ".join(t)) for i, t in enumerate(items)] + [(50, "too short"), (51, None), (None, " ".join(items[4]))], "item_id long, text string"
    )
    found = {(r.id, r.item_id): r.share for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {(1, 0): 1, (2, 1): 1, (5, 3): 39 / 40, (6, 4): 1, (6, 5): 1, (6, None): 1, (7, 0): 1, (None, 0): 1}
    kept = decontaminate.without_leaks(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 8, 9, None}
    assert decontaminate.find_leaks(docs.limit(0), bench).collect() == []
    assert decontaminate.find_leaks(docs, bench.limit(0)).collect() == []
