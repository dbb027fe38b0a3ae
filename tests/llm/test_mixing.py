"""The compression model: exact word counts, and true probabilities that beat letter counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from alertlens.llm import mixing


def corpus():
    rng = random.Random(4)
    parts = ["ba", "no", "ri", "tel", "ko", "sé"]
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.choice((1, 2, 2, 5))))
    return [" ".join(word() for _ in range(rng.randrange(5, 150))) for _ in range(250)] + [None, "", " A\t\nb ", "x" * 70_000]


@pytest.mark.parametrize("common", [1 << 17, 3])
def test_scores(spark, monkeypatch, common):
    monkeypatch.setattr(mixing, "COMMON_WORDS", common)  # 3: most words are joined
    texts = corpus()
    rows = [(i, t, i % 5 == 1, 1, "s") for i, t in enumerate(texts)] + [(None, "ba", None, 1, ""), (7, texts[7], False, 1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, aside boolean, row int, word string")
    counts, split = Counter(), {}
    for i, t, aside, *_ in rows:
        tokens = [*(t or "").encode().lower().split(), b"\n"]
        split[i] = tokens
        if aside is False:
            counts.update(tokens)
    total, below = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    found = mixing.score_texts(docs, F.col("aside")).collect()
    assert len(found) == len(rows)
    for r in found:
        tokens = split[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / below) for t in tokens))
        assert r.held_out == (r.id is None or r.id % 5 == 1) and r.score < 0
    unseen = [(r, b" ".join(split[r.id][:-1])) for r in found if r.held_out and r.n_tokens > 30]
    letters = Counter(b"".join(text for _, text in unseen))
    alone = sum(n * math.log10(n / letters.total()) for n in letters.values())
    assert sum(r.score for r, _ in unseen) > 0.6 * alone  # far better than letter by letter


def made_up_strings(texts):
    """The distinct strings of ``texts``, how often they occur, the counts of byte pairs and a code."""
    own = mixing.PartStrings(mixing.normalised(pa.array(texts)), 1)
    times = np.bincount(own.place, minlength=len(own.keys))
    pairs = np.bincount((own.keys >> np.uint64(56) << np.uint64(8) | own.keys & mixing.BYTE).astype(int), times, 1 << 16)
    order = np.argsort(own.keys)
    return own.keys[order], times[order], pairs, mixing.ByteCode(pairs.reshape(256, 256).sum(axis=0))


def test_strings_of_texts(monkeypatch):
    """Each place has its byte and the six before it in the same text, also where texts are read in slices."""
    monkeypatch.setattr(mixing, "STRINGS_AT_ONCE", 11)
    texts = mixing.normalised(pa.array(["", "abc abc abc abcdefghi", None, "é x", "abc abc"]))
    want = []
    for text in texts.to_pylist():
        padded = bytes(6) + text.encode()
        want += [padded[i : i + 7] for i in range(len(padded) - 6)]
    for buckets in (1, 3):
        own = mixing.PartStrings(texts, buckets)
        keys = [int(key).to_bytes(8, "big") for key in own.keys]
        assert [keys[at][5::-1] + keys[at][7:] for at in own.place] == want
        assert len(set(keys)) == len(keys) and (np.diff(own.bucket.astype(int)) >= 0).all()
    assert (mixing.from_planes(mixing.to_planes(own.keys), np.uint64) == own.keys).all()


def test_bits_are_probabilities():
    """After any context, the probabilities of all bytes add up to one."""
    keys, times, pairs, code = made_up_strings(corpus()[:40])
    contexts = np.unique(keys & ~mixing.BYTE)
    every = (contexts[:, None] | np.arange(256, dtype=np.uint64)).ravel()
    seen = np.zeros(len(every))
    seen[np.searchsorted(every, keys)] = times
    costs = mixing.string_costs(every, seen, pairs, code) / mixing.PARTS_OF_BIT
    assert (2.0**-costs).reshape(-1, 256).sum(axis=1) == pytest.approx(1, abs=1e-3)


def test_same_as_plain_loops():
    """The mixer against one that goes decision by decision through dictionaries."""
    keys, times, pairs, code = made_up_strings(corpus()[:12])
    times[::5] = 0  # strings that only texts outside training have
    path = [[(int(code.node[i]), int(code.bit[i])) for i in range(code.start[b], code.start[b] + code.length[b])] for b in range(256)]
    counts = Counter()
    for pair in np.flatnonzero(pairs):
        for node, bit in path[pair & 255]:
            counts[1, bytes([pair >> 8]), node, bit] += pairs[pair]
    before = [int(key).to_bytes(8, "big")[:6] for key in keys]
    for key, context, n in zip(keys, before, times):
        for node, bit in path[int(key) & 255]:
            for order in mixing.ORDERS[1:]:
                counts[order, context[:order], node, bit] += n

    def inputs(context, node, bit, own):
        odds, gate = [], 0
        for k, order in enumerate(mixing.ORDERS, 1):
            n = [counts[order, context[:order], node, side] - own * (side == bit) for side in (0, 1)]
            odds.append(math.log((n[1] + mixing.UNSEEN) / (n[0] + mixing.UNSEEN)))
            if sum(n):
                gate = 16 * k + 2 * min(int(math.log2(sum(n))), 7) + (0 in n)
        return np.array(odds), gate

    weights = {gate: np.array(mixing.START_WEIGHTS) for gate in range(mixing.Mixer.GATES)}
    order = sorted(np.flatnonzero(times), key=lambda i: int(keys[i]) * 0x9E3779B97F4A7C15 % 2**64)
    steps = np.array_split([(i, *step) for i in order for step in path[int(keys[i]) & 255]], mixing.STEPS)
    for step in steps:
        pull, curve = {}, {}
        for i, node, bit in step.tolist():
            x, gate = inputs(before[i], node, bit, 1)
            odds = min(max(weights[gate] @ x, -mixing.SUREST), mixing.SUREST)
            far = max(abs(odds), 0.01)
            pull[gate] = pull.get(gate, 0) + times[i] * (bit - 1 / (1 + math.exp(-odds))) * x
            curve[gate] = curve.get(gate, mixing.CAUTION * np.eye(len(x))) + times[i] * math.tanh(far / 2) / (2 * far) * np.outer(x, x)
        for gate in pull:
            weights[gate] = weights[gate] + np.linalg.solve(curve[gate], pull[gate])
    found = mixing.string_costs(keys, times, pairs, code) / mixing.PARTS_OF_BIT
    for i, key in enumerate(keys):
        want = 0
        for node, bit in path[int(key) & 255]:
            x, gate = inputs(before[i], node, bit, 0)
            odds = min(max(weights[gate] @ x, -mixing.SUREST), mixing.SUREST)
            want += math.log2(1 + math.exp(-odds if bit else odds))
        assert found[i] == pytest.approx(want, abs=0.01)


def test_empty(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert mixing.score_texts(docs.limit(0), F.lit(False)).collect() == []
    alone = mixing.score_texts(docs, F.lit(True)).first()
    assert (alone.n_tokens, alone.n_known, alone.train_tokens) == (3, 0, 0) and math.isfinite(alone.base_score)
