"""Token counts against the tokenizer library, with an empty and a filled cache."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from alertlens.llm import token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", "One two", "One two", "one  TWO", "<|endoftext|> x", "é\n\n ñ", "word " * 30_000]


def counts(spark, texts, file, cache, **options):
    docs = spark.createDataFrame([(i, t, 1, "y") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, content string")
    found = token_counts.count_tokens(docs, os.path.join(FOLDER, file), cache, **options)
    return [(r.id, r.n_bytes, r.n_tokens) for r in found.orderBy("id").collect()]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_library(spark, scratch, file):
    path = os.path.join(FOLDER, file)
    if file.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        length = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    else:
        tokenizer = SentencePieceProcessor(model_file=path)
        length = lambda t: len(tokenizer.encode(t))
    expected = [(i, len((t or "").encode()), length(t or "")) for i, t in enumerate(TEXTS)]
    cache = f"{scratch}/cache"
    assert counts(spark, TEXTS, file, cache) == expected
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    assert counts(spark, [*TEXTS, "new"], file, cache) == [*expected, (len(TEXTS), 3, length("new"))]
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS}) + 1


def test_folded_content_is_stored_once(spark, scratch):
    folded = lambda text: F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))
    cache = f"{scratch}/cache"
    found = counts(spark, ["One two", "one  TWO "], "word_bpe_49k.json", cache, normalised=folded)
    assert [n for *_, n in found] == [2, 2]
    assert spark.read.parquet(cache).count() == 1


def test_empty_table(spark, scratch):
    assert counts(spark, [], "byte_bpe_50k.json", f"{scratch}/cache") == []
