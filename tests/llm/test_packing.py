"""Packed sequences give back every document's tokens."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from alertlens.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(pieces, expected, window):
    """Every token lies in exactly one piece; sequences have no gaps and stay in the window."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length and zlib.crc32(p.ids) == p.ids_crc32
        docs[p.id].append((p.start, ids.tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert docs.keys() == expected.keys()
    for doc, parts in docs.items():
        whole = [token for _, ids, _ in sorted(parts) for token in ids]
        assert whole == expected[doc] and {total for *_, total in parts} == {len(whole)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
    return len(sequences) * window / sum(map(len, expected.values()))


def test_round_trip(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(("alpha", "beta", "é", "12", "!")) for _ in range(rng.randrange(700))) for _ in range(400)]
    texts += [None, "", "long " * 20_000, "<|endoftext|> inside"]
    tokenizer = Tokenizer.from_file(PATH)
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, start int, ids string")
    pieces = packing.pack(docs.repartition(4), PATH, window=256, open_windows=8).collect()
    assert check(pieces, expected, 256) < 1.03


def test_repeated_null_and_empty(spark):
    rows = [(None, "one"), (3, "one"), (3, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack(docs, PATH, with_ids=False).collect()
    assert sorted((str(p.id), p.length, p.ids) for p in pieces) == [("3", 2, None), ("3", 2, None), ("None", 2, None)]
    assert packing.pack(docs.limit(0), PATH).collect() == []
