"""SimHash fingerprints and near-duplicate components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from alertlens.llm import simhash


def slow_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    if not words:
        return 0
    out = 0
    for bit in range(64):
        ones = sum(xxhash.xxh64(run, seed=42).intdigest() >> bit & 1 for run in runs)
        out |= (2 * ones > len(runs)) << bit
    return out


def slow_components(rows, max_bits=3):
    fps = [slow_fingerprint(text) for _, text in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if bin(fps[i] ^ fps[j]).count("1") <= max_bits:
                root[top(i)] = top(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[top(i)] = min(doc, ids.get(top(i), doc))
    return sorted(
        (str(doc), f"{fps[i]:016x}", str(ids.get(top(i)))) for i, (doc, _) in enumerate(rows)
    )


def texts(count=260):
    """Invented word lists: originals, copies with one word changed, and repeats."""
    rng = random.Random(5)
    out = []
    for _ in range(count):
        if out and rng.random() < 0.6:
            words = rng.choice(out).split(" ")
            if rng.random() < 0.8:
                words[rng.randrange(len(words))] = f"w{rng.randrange(900)}"
            out.append(" ".join(words))
        else:
            out.append(" ".join(f"w{rng.randrange(900)}" for _ in range(rng.choice((40, 200, 400)))))
    return out


@pytest.mark.parametrize("cell_rows", [8192, 8])
def test_components_equal_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)  # 8: common values need many cells
    odd = [None, "", " \t\n", "One", "one two", "É é", "ONE", "x " * 30_000]
    rows = [(3 * i + 1, text) for i, text in enumerate(texts() + odd)]
    rows += [(None, "one"), (5, "five six seven eight"), (5, "five six seven eight")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, fp int, id string")
    found = simhash.near_duplicates(docs)
    got = sorted((str(r.id), r.fingerprint, str(r.component_id)) for r in found.collect())
    assert got == slow_components(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []


@pytest.mark.parametrize("parts", [1, 2, 3, 4])
def test_allocation_is_cheapest_plan(parts):
    total = 3 - parts + 1
    plans = simhash.threshold_plans(parts, total)
    costs = np.random.default_rng(parts).random((50, parts, total + parts + 1)).cumsum(axis=2)
    costs[:, :, 0] = 0
    chosen = simhash.allocate(costs, total)
    assert (chosen.sum(axis=1) == total).all()
    for row, plan in zip(costs, chosen):
        price = lambda p: sum(row[part, t + 1] for part, t in enumerate(p))
        assert price(plan) == pytest.approx(min(map(price, plans)))


def test_every_part_count_finds_all_links(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40)
    near = [int(c) ^ sum(1 << int(b) for b in rng.choice(63, 3, replace=False)) for c in centres for _ in range(3)]
    fps = [int(c) for c in centres] + near
    frame = spark.createDataFrame([(f,) for f in sorted(set(fps))], "fp long")
    for parts in (2, 3, 4):
        rows = simhash._lookup_rows(frame, simhash.bit_groups(frame, parts), 3).toPandas()
        linked = set()
        for _, cell in rows.groupby("cell"):
            a, b = simhash.cell_links(
                cell["value"].to_numpy().view(np.uint64), cell["fp"].to_numpy().view(np.uint64), cell["probe"].to_numpy(), 3
            )
            linked |= {int(x) for x in a} | {int(x) for x in b}
        assert linked == set(fps)
