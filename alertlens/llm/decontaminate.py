"""Find documents that contain benchmark items, also when their parts are reordered.

Documents and items that share runs of words are joined. Greedy string tiling
then covers each such pair with matching runs, longest first, so that no word
is used twice. The share of the item's words that end up covered decides; the
order of the runs doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm.storage import stored
from alertlens.llm.words import groups, hashed_words, run_hashes

#: Bits of the map that says which seeds may occur in an item; it takes 2 MB whatever the input.
MAP_BITS = 24


def longest_matches(own: np.ndarray, other: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """All longest runs of ``least`` words or more that both have, as starts and length.

    Zeros match nothing. Windows of ``least`` words are compared by their
    Karp-Rabin hashes; windows that follow each other on both sides form a run.
    """
    a, b = run_hashes(own, least), run_hashes(other, least)
    whole = lambda words: np.lib.stride_tricks.sliding_window_view(words != 0, least).all(axis=1)
    if not len(a) or not len(b):
        return []
    left, right = np.flatnonzero(whole(own)), np.flatnonzero(whole(other))
    right = right[np.argsort(b[right], kind="stable")]
    low = np.searchsorted(b[right], a[left], "left")
    count = np.searchsorted(b[right], a[left], "right") - low
    i = np.repeat(left, count)
    if not len(i):
        return []
    j = right[np.repeat(low, count) + np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count)]
    order = np.lexsort((i, j - i))
    i, j = i[order], j[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(j - i) != 0) | (np.diff(i) != 1)])
    lengths = np.diff(np.r_[starts, len(i)]) + least - 1
    best = lengths == lengths.max()
    return [(int(i[s]), int(j[s]), int(lengths.max())) for s in starts[best]]


def covered_words(item: np.ndarray, text: np.ndarray, least: int) -> int:
    """Words of ``item`` that greedy string tiling covers with runs of ``text``."""
    item, text, covered = item.copy(), text.copy(), 0
    while found := longest_matches(item, text, least):
        for i, j, length in found:
            own, other = item[i : i + length], text[j : j + length]
            if own.all() and np.array_equal(own, other):
                covered += length
                own[:] = other[:] = 0  # used up
    return covered


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([np.empty(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _items(items: DataFrame, id_col: str, text_col: str, least: int) -> DataFrame:
    """``item_id, words, seeds`` of every item with at least ``least`` words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = hashed_words(pc.utf8_lower(batch.column(1)))
            own = [words[a:b] for a, b in zip(first, first[1:])]
            columns = [batch.column(0), _lists(own), _lists([run_hashes(w, least) for w in own])]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "words", "seeds"])

    rows = items.select(F.col(id_col).cast("long"), text_col)
    return rows.mapInArrow(hashed, "item_id long, words array<long>, seeds array<long>").where(F.size("seeds") > 0)


def _seeded(docs: DataFrame, id_col: str, text_col: str, least: int, seen: np.ndarray) -> DataFrame:
    """``id, words, seeds``: what each document may share with an item, per the map ``seen``.

    ``words`` holds only words inside possible matches, with a zero at each gap.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in groups(batch.column(1)):
                words, first = hashed_words(pc.utf8_lower(texts))
                runs = run_hashes(words, least)
                place = (runs >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                hits = np.flatnonzero(seen[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                doc = np.searchsorted(first, hits, "right") - 1
                inside = hits + least <= first[doc + 1]
                hits, doc = hits[inside], doc[inside]
                rows, kept, seeds = [], [], []
                edges = np.flatnonzero(np.diff(doc)) + 1
                for own in np.split(hits, edges) if len(hits) else []:
                    part = np.unique(own[:, None] + np.arange(least))
                    gaps = np.flatnonzero(np.diff(part) > 1) + 1
                    rows.append(int(np.searchsorted(first, own[0], "right") - 1 + start))
                    kept.append(np.insert(words[part], gaps, 0))
                    seeds.append(np.unique(runs[own]))
                ids = batch.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, _lists(kept), _lists(seeds)], ["id", "words", "seeds"])

    rows = docs.select(F.col(id_col).cast("long"), text_col)
    return rows.mapInArrow(hashed, "id long, words array<long>, seeds array<long>")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least_words: int = 5,
    least_share: float = 0.8,
) -> DataFrame:
    """Return ``id, item_id, item_words, covered_words, share`` of every leaked item.

    An item has leaked into a document when runs of ``least_words`` words or
    more that both have cover ``least_share`` of the item's words. Words are
    runs of letters and digits, compared in lower case.

    Null texts hold no words, and items shorter than ``least_words`` can't be
    found. Repeated rows give one result per pair of ids, the one with the
    largest share; null ids stay null. Empty inputs give an empty result.
    """
    own = stored(_items(items, item_id_col, item_text_col, least_words), "items")
    seeds = own.select("item_id", F.size("words").alias("item_words"), F.explode("seeds").alias("seed"))
    seeds = seeds.groupBy("item_id", "item_words", "seed").agg(F.count("*").alias("places"))
    place = F.shiftrightunsigned("seed", 64 - MAP_BITS)
    bits = seeds.groupBy(F.shiftright(place, 3).alias("byte")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(seed, {64 - MAP_BITS}) & 7 AS int))")).alias("bits")
    )
    bits, seen = bits.toArrow(), np.zeros(1 << (MAP_BITS - 3), dtype=np.uint8)
    seen[bits["byte"].to_numpy()] = bits["bits"].to_numpy()

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(2), batch.column(3))
            found = [
                covered_words(item.values.to_numpy().view(np.uint64), text.values.to_numpy().view(np.uint64), least_words)
                for item, text in pairs
            ]
            sizes = pc.list_value_length(batch.column(2)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), sizes, pa.array(found, pa.int64())],
                ["id", "item_id", "item_words", "covered_words"],
            )

    hits = _seeded(docs, id_col, text_col, least_words, seen)
    hits = stored(hits.withColumn("row", F.xxhash64("id", "words")), "hits")
    shared = hits.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed")
    shared = shared.groupBy("row", "item_id", "item_words").agg(F.sum("places").alias("places"))
    # A run of n words has n - least_words + 1 seeds, which is at least n / least_words.
    enough = F.col("places") * least_words >= least_share * F.col("item_words")
    pairs = shared.where(enough).select("row", "item_id")
    pairs = pairs.join(hits.select("row", "id", F.col("words").alias("text_words")), "row")
    pairs = pairs.join(own.select(F.col("item_id").alias("same"), "words"), F.col("item_id").eqNullSafe(F.col("same")))
    pairs = pairs.select("id", "item_id", "words", "text_words")
    found = pairs.mapInArrow(tiled, "id long, item_id long, item_words long, covered_words long")
    found = found.withColumn("share", F.col("covered_words") / F.col("item_words")).where(F.col("share") >= least_share)
    best = F.max(F.struct("share", "covered_words", "item_words")).alias("best")
    return found.groupBy("id", "item_id").agg(best).select(
        "id", "item_id", "best.item_words", "best.covered_words", "best.share"
    )


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that ``find_leaks`` reports; rows with null ids stay."""
    leaked = find_leaks(docs, items, id_col=id_col, **options).select(F.col("id").alias(id_col)).distinct()
    return docs.join(leaked, id_col, "left_anti").select(docs.columns)
