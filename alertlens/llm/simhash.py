"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two texts are linked when their fingerprints differ
in few bits. Links are found with the generalised pigeonhole principle: the
bits are split into m parts, and each fingerprint gets one threshold per part,
with the thresholds adding up to ``max_bits - m + 1``. A partner within
``max_bits`` must then lie within the threshold of at least one part, so
looking up each part's close values finds every partner. Bits that tend to
agree share a part, and the thresholds of a fingerprint are those for which
the counts of part values promise the fewest candidates: a part whose value is
very common gets threshold -1 and isn't looked up at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm.components import connected_components
from alertlens.llm.storage import stored

BITS = 64
HASH_SEED = 42
#: Leading bits of a part by which values are counted and dealt to tasks.
PREFIX_BITS = 16
#: Index rows that are searched together in one task.
CELL_ROWS = 8192
#: Candidate pairs that are compared at once.
PAIRS_AT_ONCE = 1 << 21


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    ASCII letters are lower-cased and words split at ASCII white space. A bit
    is set when more than half of the shingle hashes have it, repeats counted.
    A text shorter than a shingle counts as one; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in zip(*runs)]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, BITS)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Return ``id, fp`` for every row of ``docs``; fp is the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            fps = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], ["id", "fp"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(hashed, "id long, fp long")


def bit_groups(fps: DataFrame, parts: int) -> list[list[int]]:
    """Split the bit positions into equal parts so that correlated bits share one.

    Counts how often each pair of bits is set together over all rows; that
    table has 64 x 64 entries whatever the input size.
    """

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
            bits = np.column_stack([bits, np.ones(len(bits))]).astype(np.float32)
            total += bits.T @ bits
        rows, columns = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(columns), pa.array(total[rows, columns].astype(np.int64))],
            ["a", "b", "n"],
        )

    counts = fps.select("fp").mapInArrow(together, "a long, b long, n long")
    joint = np.zeros((BITS + 1, BITS + 1))
    for a, b, n in counts.groupBy("a", "b").agg(F.sum("n")).collect():
        joint[a, b] = n
    rows = max(joint[BITS, BITS], 1)
    share = joint[:BITS, BITS] / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(joint[:BITS, :BITS] / rows - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = BITS // parts + (part < BITS % parts)
        left = sorted(free)
        group = [max(left, key=lambda bit: related[bit, left].sum())]
        while len(group) < size:
            left = sorted(free - set(group))
            group.append(max(left, key=lambda bit: related[bit, group].sum()))
        free -= set(group)
        groups.append(sorted(group))
    return groups


def part_values(fps: np.ndarray, group: list[int]) -> np.ndarray:
    """The bits of ``group`` packed into one number per fingerprint."""
    out = np.zeros(len(fps), dtype=np.uint64)
    for place, bit in enumerate(group):
        out |= ((fps >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
    return out


def flips(width: int, distance: int) -> np.ndarray:
    """Every mask over ``width`` bits that changes exactly ``distance`` of them."""
    masks = [sum(1 << bit for bit in chosen) for chosen in combinations(range(width), distance)]
    return np.array(masks, dtype=np.uint64)


def threshold_plans(parts: int, total: int) -> list[tuple[int, ...]]:
    """All thresholds per part, from -1 (skip) up, that add up to ``total``."""
    if parts == 1:
        return [(total,)] if total >= -1 else []
    most = total + parts - 1
    return [
        (first, *rest)
        for first in range(-1, most + 1)
        for rest in threshold_plans(parts - 1, total - first)
    ]


def allocate(costs: np.ndarray, total: int) -> np.ndarray:
    """Cheapest thresholds per row by dynamic programming over the parts.

    ``costs[i, part, t + 1]`` estimates the work for row i when ``part`` has
    threshold t. Returns one threshold per row and part; each row adds up to
    ``total``.
    """
    rows, parts, choices = costs.shape
    room = total + parts + 1  # thresholds are counted from -1, so sums start at zero
    best = np.full((rows, room), np.inf)
    best[:, 0] = 0
    picks = []
    for part in range(parts):
        options = np.full((choices, rows, room), np.inf)
        for choice in range(min(choices, room)):
            options[choice, :, choice:] = best[:, : room - choice] + costs[:, part, choice, None]
        picks.append(options.argmin(axis=0))
        best = options.min(axis=0)
    left = np.full(rows, room - 1)
    out = np.zeros((rows, parts), dtype=np.int64)
    for part in reversed(range(parts)):
        choice = picks[part][np.arange(rows), left]
        out[:, part] = choice - 1
        left = left - choice
    return out


def part_count(rows: int, max_bits: int) -> int:
    """The number of parts with the least expected work for ``rows`` fingerprints."""

    def work(parts: int) -> float:
        width, extra = BITS // parts, max_bits - parts + 1
        near = [1.0]
        for distance in range(1, extra + 1):
            near.append(near[-1] * (width - distance + 1) / distance)
        lookups = parts * sum(near) / max(1, min(parts, extra + 1)) + parts
        return lookups * (1 + rows / 2.0**width)

    return min(range(1, max_bits + 2), key=work)


def _lookup_rows(fps: DataFrame, groups: list[list[int]], max_bits: int) -> DataFrame:
    """Rows ``cell, value, fp, probe``: what to search where.

    ``probe`` is false for an index row and true for a lookup. A cell holds
    neighbouring part values with about CELL_ROWS index rows. A value more
    common than that gets a grid of cells: its index rows are dealt over one
    side, its lookups over the other, and each pair of slices meets once.
    """
    parts, total = len(groups), max_bits - len(groups) + 1
    narrow = [max(0, len(group) - PREFIX_BITS) for group in groups]

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            own = [
                (part_values(values, group) >> np.uint64(cut)).astype(np.int64) + (part << PREFIX_BITS)
                for part, (group, cut) in enumerate(zip(groups, narrow))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own))], ["prefix"])

    counted = fps.select("fp").mapInArrow(prefixes, "prefix long").groupBy("prefix").count().toArrow()
    # One entry per part and prefix: at most parts * 2^16, whatever the input size.
    size = np.zeros(parts << PREFIX_BITS, dtype=np.int64)
    size[counted["prefix"].to_numpy()] = counted["count"].to_numpy()
    slices = np.maximum(1, -(-size // CELL_ROWS))
    starts = np.cumsum(size) // CELL_ROWS
    grid = np.where(slices > 1, slices * slices, 0)
    first_own = int(starts[-1]) + 1
    own_cell = first_own + np.cumsum(grid) - grid

    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(whole), 2048):
                yield from search_rows(whole[at : at + 2048])

    def search_rows(fps_now: np.ndarray) -> Iterator[pa.RecordBatch]:
        values = [part_values(fps_now, group) for group in groups]
        most = total + parts - 1
        masks = [[flips(len(group), t) for t in range(most + 1)] for group in groups]
        costs = np.zeros((len(fps_now), parts, most + 2))
        for part, (own, cut) in enumerate(zip(values, narrow)):
            work = np.zeros(len(fps_now))
            for t in range(most + 1):
                if t > max(1, total):  # dearer than any plan that spreads its thresholds
                    costs[:, part, t + 1] = np.inf
                    continue
                for mask in masks[part][t]:
                    near = ((own ^ mask) >> np.uint64(cut)).astype(np.int64) + (part << PREFIX_BITS)
                    work = work + 1 + size[near] / 2.0**cut
                costs[:, part, t + 1] = work
        thresholds = allocate(costs, total)
        for part, (own, cut) in enumerate(zip(values, narrow)):
            yield dealt(part, cut, own, fps_now, False)
            for t in range(int(thresholds[:, part].max()) + 1):
                asking = thresholds[:, part] >= t
                for mask in masks[part][t]:
                    yield dealt(part, cut, own[asking] ^ mask, fps_now[asking], True)

    def dealt(part: int, cut: int, value: np.ndarray, own: np.ndarray, probe: bool) -> pa.RecordBatch:
        prefix = (value >> np.uint64(cut)).astype(np.int64) + (part << PREFIX_BITS)
        if probe:
            some = size[prefix] > 0
            value, own, prefix = value[some], own[some], prefix[some]
        copies = slices[prefix]
        row = np.repeat(np.arange(len(value)), copies)
        other = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
        side, prefix = slices[prefix][row], prefix[row]
        mixed = own * np.uint64(0x9E3779B97F4A7C15)
        slice_of = ((mixed >> np.uint64(33)).astype(np.int64))[row] % side
        at = slice_of * side + other if not probe else other * side + slice_of
        cell = np.where(side > 1, own_cell[prefix] + at, starts[prefix])
        columns = [cell, value[row].view(np.int64), own[row].view(np.int64)]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c) for c in columns), pa.array(np.full(len(row), probe))],
            ["cell", "value", "fp", "probe"],
        )

    return fps.select("fp").mapInArrow(lookups, "cell long, value long, fp long, probe boolean")


class Forest:
    """Joins numbered items into trees and keeps only the links that join two."""

    def __init__(self, items: int):
        self.root = np.arange(items)
        self.links: list[np.ndarray] = []

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            high, low = self.root[a], self.root[b]
            apart = high != low
            if not apart.any():
                return
            a, b, high, low = a[apart], b[apart], high[apart], low[apart]
            high, low = np.maximum(high, low), np.minimum(high, low)
            roots, first = np.unique(high, return_index=True)
            self.links.append(np.column_stack([a[first], b[first]]))
            parent = np.arange(len(self.root))
            parent[roots] = low[first]
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            self.root = parent[self.root]


def cell_links(
    values: np.ndarray, fps: np.ndarray, probe: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare every lookup of a cell with the index rows of its value.

    Returns links that connect the same fingerprints as all links together
    would: a group of n near copies gives n - 1 links, not n * n.
    """
    known, place = np.unique(fps, return_inverse=True)
    index = np.flatnonzero(~probe)
    index = index[np.argsort(values[index], kind="stable")]
    asks = np.flatnonzero(probe)
    low = np.searchsorted(values[index], values[asks], "left")
    count = np.searchsorted(values[index], values[asks], "right") - low
    forest, ends, at = Forest(len(known)), np.cumsum(count), 0
    while at < len(asks):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        many = count[at:stop]
        left = np.repeat(asks[at:stop], many)
        offset = np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many)
        right = index[np.repeat(low[at:stop], many) + offset]
        near = np.bitwise_count(fps[left] ^ fps[right]) <= max_bits
        forest.join(place[left[near]], place[right[near]])
        at = stop
    links = np.concatenate([np.empty((0, 2), np.int64), *forest.links]).astype(np.int64)
    return known[links[:, 0]], known[links[:, 1]]


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """Return ``id, fingerprint, component_id`` for every row of ``docs``.

    Rows are linked when their fingerprints differ in ``max_bits`` bits or
    fewer, and ``component_id`` is the smallest id reachable over links.

    Null and blank texts have fingerprint zero and are linked like any other.
    A null id stays a row of its own and is never a component id unless the
    whole component has none. Repeated rows give repeated result rows. An
    empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    own = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(own.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct")
    groups = bit_groups(distinct, part_count(distinct.count(), max_bits))

    def compared(cell: pa.Table) -> pa.Table:
        a, b = cell_links(
            cell["value"].to_numpy().view(np.uint64),
            cell["fp"].to_numpy().view(np.uint64),
            cell["probe"].to_numpy(),
            max_bits,
        )
        return pa.table({"u": a.view(np.int64), "v": b.view(np.int64)})

    rows = _lookup_rows(distinct, groups, max_bits)
    links = rows.groupBy("cell").applyInArrow(compared, "u long, v long")
    roots = connected_components(links).withColumnRenamed("node", "fp")
    member = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = member.join(smallest, "root").select("fp", "component_id")
    return own.join(classes, "fp").select(
        "id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, that with the smallest id.

    Rows that repeat an id stay or go together. Rows without an id can't be
    told apart, so they stay. All columns are kept.
    """
    found = near_duplicates(docs, id_col, **options)
    extra = found.where("id <> component_id").select(F.col("id").alias(id_col)).distinct()
    return docs.join(extra, id_col, "left_anti").select(docs.columns)
