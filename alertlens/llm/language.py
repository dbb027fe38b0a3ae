"""Identify languages word by word with a linear-chain conditional random field.

Each word has a score per language from its prefixes, suffixes, inner letter
triples and the word itself; transitions say how likely the language changes
between words. Forward-backward gives every word's probabilities in the light
of the whole text, so short or shared words follow their surroundings and a
text may switch languages. All weights are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.words import Words, find_words, groups

UNKNOWN = "und"
#: Hash buckets for features; each has one weight per language.
BUCKETS = 1 << 17
#: Longest prefix and suffix, in bytes.
AFFIX = 4
#: Words of a text that are labelled in one run, and those on either side that are read along.
STRETCH = 512
OVERLAP = 64
#: Characters of a very long text that are read at once.
PIECE = 1 << 18
SPACE = re.compile(r"\s")
LETTERS = np.isin(np.arange(256), [c for c in range(128) if chr(c).isalpha()]) | (np.arange(256) > 127)


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words in order, and where each word's features start."""
    start, stop = words.start, words.stop
    size = stop - start
    triples = np.maximum(size - 2, 0)
    fixed = 2 * AFFIX + 1
    first = np.cumsum(triples + fixed) - triples - fixed
    out = np.empty(int((triples + fixed).sum()), dtype=np.int32)

    def put(at: np.ndarray, kind: int, low: np.ndarray, high: np.ndarray) -> None:
        mixed = (words.hashes(low, high) + np.uint64(kind)) * np.uint64(0xD6E8FEB86659FD93)
        out[at] = (mixed >> np.uint64(47)).astype(np.int32)

    put(first, 0, start, stop)
    for length in range(1, AFFIX + 1):
        put(first + length, length, start, np.minimum(start + length, stop))
        put(first + AFFIX + length, AFFIX + length, np.maximum(stop - length, start), stop)
    word = np.repeat(np.arange(len(start)), triples)
    place = np.arange(len(word)) - np.repeat(np.cumsum(triples) - triples, triples)
    put(first[word] + fixed + place, fixed, start[word] + place, start[word] + place + 3)
    return out, first


def probabilities(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities given its whole text, and expected transition counts.

    ``scores`` has a row per word, ``first`` the first word of each text. The
    texts advance side by side, one word per step.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    lengths = np.sort(sizes)
    steps = int(lengths[-1]) if len(lengths) else 0
    active = len(sizes) - np.searchsorted(lengths, np.arange(steps), "right")
    begin = np.concatenate([[0], np.cumsum(active)]).astype(np.int64)
    lane = np.arange(begin[-1]) - np.repeat(begin[:-1], active)
    place = first[order][lane] + np.repeat(np.arange(steps), active)
    local = np.exp(scores[place] - scores[place].max(axis=1, keepdims=True)) + 1e-30
    change = np.exp(transitions)
    ahead, back = np.empty_like(local), np.ones_like(local)
    message = np.ones((len(sizes), scores.shape[1]))
    for step in range(steps):
        now = slice(begin[step], begin[step + 1])
        message = local[now] * (message[: active[step]] @ change if step else 1.0)
        message /= message.sum(axis=1, keepdims=True)
        ahead[now] = message
    for step in range(steps - 2, -1, -1):
        after = slice(begin[step + 1], begin[step + 2])
        message = (local[after] * back[after]) @ change.T
        back[begin[step] : begin[step] + active[step + 1]] = message / message.sum(axis=1, keepdims=True)
    both = ahead * back
    both /= both.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(change)
    for step in range(steps - 1):
        after = slice(begin[step + 1], begin[step + 2])
        left = ahead[begin[step] : begin[step] + active[step + 1]]
        right = local[after] * back[after]
        scale = np.einsum("ni,ij,nj->n", left, change, right)
        pairs += change * ((left / scale[:, None]).T @ right)
    out = np.empty_like(both)
    out[place] = both
    return out, pairs


def fit(texts: list[str], labels: list[str], passes: int = 4, seed: int = 0) -> Model:
    """Learn weights from texts in one language each.

    Runs of words from different texts are strung together, so that training
    sequences switch languages and transitions can be learned.
    """
    languages = sorted(set(labels))
    words = find_words(pc.utf8_lower(pa.array(texts, pa.string())), LETTERS)
    features, starts = word_features(words)
    ends = np.r_[starts[1:], len(features)]
    label = np.repeat([languages.index(x) for x in labels], np.diff(words.first))
    weights = np.zeros((BUCKETS, len(languages)), dtype=np.float32)
    transitions = np.zeros((len(languages), len(languages)))
    seen, moved = np.full_like(weights, 1e-2), np.full_like(transitions, 1.0)
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        cuts, at = [], 0
        while at < len(label):
            cuts.append(at)
            at += int(rng.integers(2, 40))
        runs = np.split(np.arange(len(label)), cuts[1:])
        runs = [runs[i] for i in rng.permutation(len(runs))]
        for chunk in range(0, len(runs), 400):
            own = np.concatenate(runs[chunk : chunk + 400])
            sizes = ends[own] - starts[own]
            word = np.repeat(np.arange(len(own)), sizes)
            used = features[np.repeat(starts[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(word))]
            scores = np.add.reduceat(weights[used], np.cumsum(sizes) - sizes, axis=0)
            first = np.append(np.arange(0, len(own), 64), len(own))
            found, pairs = probabilities(scores.astype(float), first, transitions)
            gold = np.eye(len(languages))[label[own]]
            inner = np.setdiff1d(np.arange(len(own) - 1), first[1:] - 1)
            error = gold - found
            for k in range(len(languages)):
                slope = np.bincount(used, error[word, k], BUCKETS)
                seen[:, k] += slope**2
                weights[:, k] += 0.2 * slope / np.sqrt(seen[:, k])
            slope = gold[inner].T @ gold[inner + 1] - pairs
            moved += slope**2
            transitions += 0.2 * slope / np.sqrt(moved)
    return Model(languages, weights, transitions)


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, label_col: str, per_language: int, most_bytes: int) -> DataFrame:
    """Up to ``per_language`` texts of each language, those with the smallest id hashes.

    Only texts with letters count. Of a longer text, an excerpt of at most
    ``most_bytes`` from its first letter on is taken.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    rows = docs.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    rows = rows.where("label IS NOT NULL AND id IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    ids = rows.select("id", "label").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    # A character has at most four bytes.
    start = F.regexp_replace("text", r"^\P{L}+", "")
    excerpt = F.when(F.octet_length("text") <= most_bytes, F.col("text")).otherwise(F.substring(start, 1, most_bytes // 4))
    # The chosen ids are few by their definition, so they are sent to the texts.
    return rows.join(F.broadcast(ids.select("id", "label").distinct()), ["id", "label"]).select(excerpt.alias("text"), "label")


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = 400,
    most_bytes: int = 1 << 14,
    most_texts: int = 4000,
) -> Model:
    """Fit a model on a bounded sample of labelled rows.

    At most ``per_language`` texts of each language take part, each with at
    most ``most_bytes``, and fewer if all languages together would exceed
    ``most_texts``. Rows without a label, an id or letters take no part.
    """
    languages = docs.where(F.col(label_col).isNotNull()).select(label_col).distinct().count()
    per_language = min(per_language, max(1, most_texts // max(languages, 1)))
    sample = labelled_sample(docs, id_col, text_col, label_col, per_language, most_bytes).toArrow()
    rows = sorted(zip(sample["label"].to_pylist(), sample["text"].to_pylist()))
    return fit([text for _, text in rows], [label for label, _ in rows]) if rows else Model([], np.empty(0), np.empty(0))


def word_languages(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's language probabilities, with long texts read in stretches side by side.

    A stretch starts ``OVERLAP`` words early and ends as many late. What stands
    further away hardly changes a word's probabilities.
    """
    many = -(-np.diff(first) // STRETCH)
    text = np.repeat(np.arange(len(many)), many)
    low = first[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many))
    high = np.minimum(low + STRETCH, first[text + 1])
    early, late = np.maximum(low - OVERLAP, first[text]), np.minimum(high + OVERLAP, first[text + 1])
    begin = np.concatenate([[0], np.cumsum(late - early)])
    word = np.arange(begin[-1]) + np.repeat(early - begin[:-1], late - early)
    own = (word >= np.repeat(low, late - early)) & (word < np.repeat(high, late - early))
    return probabilities(scores[word], begin, transitions)[0][own]


def language_words(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """How many words each text has, and how many are expected to be in each language."""
    words = find_words(pc.utf8_lower(texts), LETTERS)
    counts = np.diff(words.first)
    if not len(words.start):
        return counts, np.zeros((len(texts), len(model.languages)))
    features, starts = word_features(words)
    scores = np.add.reduceat(model.weights[features], starts, axis=0).astype(float)
    found = word_languages(scores, words.first, model.transitions)
    sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(found, axis=0)])
    return counts, np.diff(sums[words.first], axis=0)


def pieces(text: str) -> Iterator[str]:
    """``text`` cut at white space into pieces of about ``PIECE`` characters."""
    at = 0
    while at < len(text):
        space = SPACE.search(text, at + PIECE, at + 2 * PIECE)
        end = space.start() if space else at + 2 * PIECE
        yield text[at:end]
        at = end


def text_languages(texts: pa.Array, model: Model) -> tuple[pa.Array, pa.Array]:
    """The language that most words of each text are in, and their expected share.

    A text too long to be read with others is read piece by piece.
    """
    names, shares = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if model.languages:
        if len(texts) == 1 and texts[0].is_valid and texts.nbytes > 4 * PIECE:
            found = [language_words(pa.array([piece]), model) for piece in pieces(texts[0].as_py())]
            counts, expected = (sum(part) for part in zip(*found))
        else:
            counts, expected = language_words(texts, model)
        share = expected / np.maximum(counts, 1)[:, None]
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(lettered):
            names[row] = model.languages[share[row].argmax()]
        shares = np.where(lettered, share.max(axis=1).clip(0, 1), 0.0)
    return pa.array(names, pa.string()), pa.array(shares)


def identify(docs: DataFrame, model: Model, text_col: str = "text", name_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Return ``docs`` with the language of each text and its score from 0 to 1.

    A null text, or one without letters, is ``und`` with score 0; so is every
    text if the model knows no language. Columns of ``docs`` that have the
    names of the new ones are replaced. An empty table gives an empty result.
    """
    docs = docs.drop(name_col, score_col)
    schema = docs.withColumn(name_col, F.lit("")).withColumn(score_col, F.lit(0.0)).schema
    place = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in groups(batch.column(place)):
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *text_languages(texts, shared.value)], schema.names)

    return docs.mapInArrow(named, schema)
