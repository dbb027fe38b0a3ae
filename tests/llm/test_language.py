"""Language labels: exact forward-backward, and accuracy on texts set aside."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from alertlens.llm import language, queries, words


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(2)
    scores, change = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    first = np.array([0, 4, 4, 5, 9])
    found, pairs = language.probabilities(scores, first, change)
    expected, moves = np.zeros_like(scores), np.zeros_like(change)
    for low, high in zip(first, first[1:]):
        paths = list(itertools.product(range(3), repeat=high - low)) if high > low else []
        weights = [np.exp(sum(scores[low + i, k] for i, k in enumerate(p)) + sum(change[a, b] for a, b in zip(p, p[1:]))) for p in paths]
        for path, weight in zip(paths, weights):
            for i, k in enumerate(path):
                expected[low + i, k] += weight / sum(weights)
            for a, b in zip(path, path[1:]):
                moves[a, b] += weight / sum(weights)
    assert np.allclose(found, expected) and np.allclose(pairs, moves)


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = queries.table(spark, root, "documents").select("doc_id", "lang")
    found = queries.document_languages(spark, root).join(docs, "doc_id").where("held_out")
    right, count = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 100 and right > 0.97


def test_words_switch_and_odd_rows(spark):
    # Invented texts: languages that differ in their endings.
    texts = [("xx", " ".join(f"{a}{b}ung" for a in "bdfgk" for b in "aeiou")), ("yy", " ".join(f"{a}{b}ción" for a in "bdfgk" for b in "aeiou"))]
    model = language.fit([t for _, t in texts] * 20, [k for k, _ in texts] * 20)
    rows = [(1, "maung tiung loung neción"), (2, None), (3, ""), (4, "123 !!"), (5, "moción " * 30_000), (None, "Maung Tiung")]
    docs = spark.createDataFrame([(*r, 5, "s") for r in rows], "doc_id long, text string, score int, words string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert [found[i][0] for i in (1, 2, 3, 4, 5, None)] == ["xx", "und", "und", "und", "yy", "xx"]
    assert 0.5 < found[1][1] < 0.9 and found[2][1] == found[4][1] == 0 and found[5][1] > 0.9
    assert language.identify(docs.limit(0), model).collect() == []
    labelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.identify(docs, language.train(labelled)).collect()} == {"und"}


def test_languages_of_long_texts_are_learned(spark):
    # Invented texts: one language has only long texts, most rows of the other have no text.
    rows = [(i, "maung tiung loung " * 2000, "xx") for i in range(5)]
    rows += [(i, "neción loción moción" if i % 10 == 0 else (None, "", "12")[i % 3], "yy") for i in range(100, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language.labelled_sample(docs, "doc_id", "text", "lang", 5, 1 << 14).collect()
    assert sorted(r.label for r in sample) == ["xx"] * 5 + ["yy"] * 5
    assert all(0 < len(r.text.encode()) <= 1 << 14 for r in sample)
    assert language.train(docs).languages == ["xx", "yy"]


def test_stretches_agree_with_the_whole_text(monkeypatch):
    rng = np.random.default_rng(6)
    sizes = [0, 3, 700, 40, 41, 0, 1999]
    first = np.cumsum([0, *sizes])
    scores, change = 2 * rng.normal(size=(first[-1], 4)), np.eye(4)
    monkeypatch.setattr(language, "STRETCH", 40)
    whole, _ = language.probabilities(scores, first, change)
    assert np.abs(language.word_languages(scores, first, change) - whole).max() < 1e-9


def test_pieces_of_a_long_text(monkeypatch):
    texts = ["maung tiung loung " * 900, "neción loción moción " * 900]
    model = language.fit(texts * 3, ["xx", "yy"] * 3)
    mixed = pa.array([texts[0] * 2 + "9" * 5000 + texts[1]])
    whole = language.text_languages(mixed, model)
    monkeypatch.setattr(language, "PIECE", 1000)
    assert "".join(language.pieces(mixed[0].as_py())) == mixed[0].as_py()
    names, shares = language.text_languages(mixed, model)
    assert names == whole[0] == pa.array(["xx"]) and abs(shares[0].as_py() - whole[1][0].as_py()) < 1e-3


def test_sample_of_many_languages_is_bounded(spark):
    docs = spark.createDataFrame([(i, f"text {'abcdefghij'[i % 10] * 3}", f"l{i % 10}") for i in range(200)], "doc_id long, text string, lang string")
    assert len(language.train(docs, most_texts=10).languages) == 10


def test_texts_without_bytes_come_first(monkeypatch):
    monkeypatch.setattr(words, "_powers", {})  # as in a new task
    assert len(words.find_words(pa.array(["", None])).start) == 0
