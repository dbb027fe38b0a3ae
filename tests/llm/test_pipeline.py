"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from alertlens.llm import queries

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, score double"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    words = {
        "en": "the house stands near a river where old trees grow and people walk with their children every quiet evening".split(),
        "de": "das Haus steht nahe am Fluss wo alte Bäume wachsen und viele Leute abends mit ihren Kindern spazieren gehen".split(),
    }

    def text(lang):
        return " ".join(rng.choice(words[lang]) for _ in range(60)) + "."

    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    item = "seven green lanterns swing above an empty harbour while nobody counts the slow bells of midnight"
    rows += [
        (200, rows[4][1], "en"),  # copies of document 4
        (201, rows[4][1].upper(), "en"),
        (202, f"{text('en')} {item} {text('en')}", "en"),
        (203, f"{text('en')} Write to ann.smith@mail.example.com today.", "en"),
        (204, None, "en"),
        (205, "12 34 -- 56", "en"),
        (206, "", None),
    ]
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, text, lang, "s", len(text or ""), "own", 0.5) for i, text, lang in rows], COLUMNS)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages(spark, folder):
    docs = queries.table(spark, folder, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    gone = {"language": {204, 205, 206}, "near_duplicates": {200, 201}, "benchmark_leaks": {202}, "personal_data": set()}
    left = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.storage.stored(stage(spark, docs, folder), name)
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in queries.table(spark, folder, "documents").schema]
        rows = docs.collect()
        left -= gone[name]
        assert sorted(r.doc_id for r in rows) == sorted(left), name
        assert all((r.lang_pred, r.score) == ("own", 0.5) for r in rows)
    changed = {r.doc_id for r in rows if r.text != texts[r.doc_id]}
    assert changed == {203}


def test_whole_run(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs tokenizer files")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {*range(120), 203}
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())
