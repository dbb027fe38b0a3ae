"""Score texts with a compression model: bits predicted from several hashed contexts.

Every byte is coded as a few binary decisions. For each decision, the last one
to six bytes are contexts that look up how often either outcome followed them
in the training texts. A logistic mixer combines these predictions with weights
that depend on how well the contexts are known. It learns the weights online,
reading the training texts' decisions step by step, each without its own count.

The longest context with the byte after it determines all predictions. So
every distinct string of seven bytes is costed once, in the task that holds all
strings with the same last bytes, and the texts add up the costs of theirs.
The bits a text would take are its score.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlens.llm.storage import stored
from alertlens.llm.words import SPACED_WORDS, find_words, groups

#: Bytes before the current one that each context sees; counts of the first are small enough for every task.
ORDERS = (1, 3, 4, 6)
#: Words whose counts every task gets; the counts of all others are joined.
COMMON_WORDS = 1 << 17
#: Bytes of text that are read together, and that each task's share of all distinct strings stands for.
PART_BYTES = 1 << 23
#: The bits of a string that hold the current byte.
BYTE = np.uint64(255)
#: Word hashes that are counted at once, and decisions that are predicted at once.
COUNTED_AT_ONCE = 1 << 22
#: Places of a text whose strings are put together at once; few enough for a processor's cache.
STRINGS_AT_ONCE = 1 << 18

#: Added to the counts of both outcomes.
UNSEEN = 0.1
#: The mixer's weights before it has read anything, by context.
START_WEIGHTS = (0.1, 0.2, 0.3, 0.5)
#: Steps in which the mixer reads the training decisions; its weights change after each.
STEPS = 24
#: Keeps the weights of gates with few decisions near their start.
CAUTION = 20
#: No decision is taken for surer than these log odds.
SUREST = 12
#: Costs are whole parts of a bit, so that they add up alike in any order.
PARTS_OF_BIT = 1024


def normalised(texts: pa.Array) -> pa.Array:
    """Lower-cased words with single spaces and a line feed as the end; null counts as empty."""
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    spaced = pc.replace_substring_regex(lower, r"[ \t\n\v\f\r]+", " ")
    return pc.binary_join_element_wise(pc.ascii_trim(spaced, " "), "\n", "")


class ByteCode:
    """A Huffman code for bytes: the decisions that lead to each byte, as tree nodes and outcomes."""

    def __init__(self, counts: np.ndarray):
        weights = counts + counts.sum() * 1e-6 + 1
        heap = [(float(w), byte, [byte]) for byte, w in enumerate(weights)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        for node in range(255):
            a, b = heapq.heappop(heap), heapq.heappop(heap)
            for side, (_, _, members) in enumerate((a, b)):
                for byte in members:
                    paths[byte].append((node, side))
            heapq.heappush(heap, (a[0] + b[0], 256 + node, a[2] + b[2]))
        self.length = np.array([len(path) for path in paths])
        self.start = np.cumsum(self.length) - self.length
        flat = [step for path in paths for step in reversed(path)]
        self.node = np.array([node for node, _ in flat], dtype=np.uint64)
        self.bit = np.array([bit for _, bit in flat], dtype=np.int8)

    def decisions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every decision of ``data``: its byte's place, tree node and outcome."""
        many = self.length[data]
        place = np.repeat(np.arange(len(data), dtype=np.int32), many)
        step = np.arange(len(place)) - np.repeat(np.cumsum(many) - many - self.start[data], many)
        return place, self.node.take(step), self.bit.take(step)


def text_starts(texts: pa.Array) -> np.ndarray:
    """Where each text starts in their joined bytes, and where the last one ends."""
    return np.cumsum([0, *pc.binary_length(texts).to_pylist()])


def text_bytes(texts: pa.Array) -> np.ndarray:
    """The bytes of all texts, one after the other."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]


def context_mask(order: int) -> np.uint64:
    """The bits of a string that hold the last ``order`` bytes before the current one."""
    return np.uint64(((1 << 8 * order) - 1) << (64 - 8 * order))


def strings(data: np.ndarray, begin: np.ndarray, low: int, high: int) -> np.ndarray:
    """Each byte from ``low`` to ``high`` with those before it in its text, as one number.

    The byte itself is in the lowest 8 bits, the one before it in the highest;
    places before the text are zero.
    """
    found = data[low:high].astype(np.uint64)
    for back in range(1, ORDERS[-1] + 1):
        skip = max(0, back - low)
        found[skip:] |= data[low + skip - back : max(high - back, 0)].astype(np.uint64) << np.uint64(64 - 8 * back)
    for within in range(ORDERS[-1]):
        at = begin[:-1] + within
        at = at[(at < begin[1:]) & (low <= at) & (at < high)] - low
        found[at] &= context_mask(within) | BYTE
    return found


class PartStrings:
    """The distinct strings of some texts by ``bucket``, and which of them is at each ``place`` of the texts."""

    def __init__(self, texts: pa.Array, buckets: int):
        data, self.begin = text_bytes(texts), text_starts(texts)
        every = np.empty(len(data), np.uint64)
        for low in range(0, len(data), STRINGS_AT_ONCE):
            every[low : low + STRINGS_AT_ONCE] = strings(data, self.begin, low, min(len(data), low + STRINGS_AT_ONCE))
        found = pc.dictionary_encode(pa.array(every))
        keys = found.dictionary.to_numpy()
        mixed = (keys & context_mask(ORDERS[1])) * np.uint64(0x9E3779B97F4A7C15)
        bucket = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        order = np.argsort(keys)  # sorted strings take a third of the room on their way
        order = order[np.argsort(bucket[order], kind="stable")]
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        self.keys, self.bucket = keys[order], bucket[order]
        self.place = rank.take(found.indices.to_numpy())


def to_planes(values: np.ndarray) -> bytes:
    """The highest bytes of all values, then the next ones and so on; small or sorted numbers compress well this way."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T[::-1].tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes[::-1].T).view(kind).ravel()


class Mixer:
    """Predicts decisions from the counts of both outcomes in every context."""

    #: Per context, 8 sizes of its count, each for contexts with one outcome or both.
    GATES = 16 * (len(ORDERS) + 1)

    def __init__(self):
        self.weights = np.tile(np.array(START_WEIGHTS, dtype=np.float32), (self.GATES, 1))

    @staticmethod
    def inputs(ones: np.ndarray, zeros: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each context's log odds (0 if it's unknown), and the gate: how well the longest known one is known."""
        total = ones + zeros
        odds = np.log((ones + UNSEEN) / (zeros + UNSEEN), dtype=np.float32)
        size = np.minimum(np.frexp(np.maximum(total, 1))[1] - 1, 7)
        gates = 16 * np.arange(1, len(ORDERS) + 1) + 2 * size + ((ones == 0) | (zeros == 0))
        return odds, np.where(total > 0, gates, 0).max(axis=1)

    def odds(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.einsum("nk,nk->n", self.weights.take(gate, axis=0), x).clip(-SUREST, SUREST)

    def learn(self, x: np.ndarray, gate: np.ndarray, bit: np.ndarray, times: np.ndarray) -> None:
        """Move each gate's weights towards what would have predicted these decisions better.

        A Newton step with an upper bound of the loss's curvature, so it can't overshoot.
        """
        odds = self.odds(x, gate)
        error = times * (bit - 1 / (1 + np.exp(-odds)))
        far = np.maximum(np.abs(odds), 0.01)
        bend = times * np.tanh(far / 2) / (2 * far)
        pull = np.stack([np.bincount(gate, error * column, self.GATES) for column in x.T], axis=1)
        curve = np.stack([np.bincount(gate, bend * a * b, self.GATES) for a in x.T for b in x.T], axis=1)
        curve = curve.reshape(-1, len(ORDERS), len(ORDERS)) + CAUTION * np.eye(len(ORDERS))
        self.weights += np.linalg.solve(curve, pull[:, :, None])[:, :, 0].astype(np.float32)


def string_costs(keys: np.ndarray, times: np.ndarray, pairs: np.ndarray, code: ByteCode) -> np.ndarray:
    """What the last byte of each string costs after the others, in parts of a bit.

    ``keys`` are distinct and hold all strings with the same last bytes;
    ``times`` says how often each occurs in training, and ``pairs`` how often
    each byte follows each other one there.
    """
    place, node, bit = code.decisions((keys & BYTE).astype(np.uint8))
    own = times.take(place)
    ones, zeros = (np.empty((len(place), len(ORDERS)), np.float32) for _ in range(2))
    for k, order in enumerate(ORDERS):
        if order == 1:
            of, after, outcome = code.decisions(np.tile(np.arange(256), 256))
            cell, n = (of >> 8) * 256 + after.astype(np.int64), pairs.take(of)
            at, size = (keys >> np.uint64(56)).astype(np.int64).take(place) * 256 + node.astype(np.int64), 1 << 16
        else:
            found = pc.dictionary_encode(pa.array((keys & context_mask(order)).take(place) | node))
            cell = at = found.indices.to_numpy()
            n, outcome, size = own, bit, len(found.dictionary)
        first = np.bincount(cell, n * outcome, size)
        ones[:, k], zeros[:, k] = first.take(at), (np.bincount(cell, n, size) - first).take(at)
    mixer = Mixer()
    seen = np.flatnonzero(own)
    seen = seen[np.argsort((keys * np.uint64(0x9E3779B97F4A7C15)).take(place.take(seen)), kind="stable")]
    for step in np.array_split(seen, STEPS):
        side = bit[step, None]  # a decision mustn't be predicted from its own count
        mixer.learn(*mixer.inputs(ones[step] - side, zeros[step] - (1 - side)), bit[step], own[step])
    bits = np.empty(len(place))
    for low in range(0, len(place), COUNTED_AT_ONCE):
        part = slice(low, low + COUNTED_AT_ONCE)
        odds = mixer.odds(*mixer.inputs(ones[part], zeros[part]))
        bits[part] = np.log1p(np.exp(np.where(bit[part] == 1, -odds, odds).astype(float))) / np.log(2)
    return np.rint(np.bincount(place, bits, len(keys)) * PARTS_OF_BIT).astype(np.uint32)


def _count_words(texts: DataFrame) -> DataFrame:
    """``pair, word, n``: how often each word hash occurs, and (``pair`` true) each byte after each other one."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, seen = [], 0, np.zeros(1 << 16, np.int64)

        def rows(pair: bool, values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array(np.full(len(values), pair)), pa.array(values.view(np.int64)), pa.array(counts)]
            return pa.RecordBatch.from_arrays(columns, ["pair", "word", "n"])

        for batch in batches:
            for _, part in groups(normalised(batch.column(0))):
                words = find_words(part, SPACED_WORDS)
                pairs = words.data.astype(np.int32)
                pairs[1:] += words.data[:-1].astype(np.int32) << 8
                pairs[text_starts(part)[:-1]] &= 255
                seen += np.bincount(pairs, minlength=1 << 16)
                waiting.append(words.hashes(words.start, words.stop))
                held += len(words.start)
                if held >= COUNTED_AT_ONCE:
                    yield rows(False, *np.unique(np.concatenate(waiting), return_counts=True))
                    waiting, held = [], 0
        if held:
            yield rows(False, *np.unique(np.concatenate(waiting), return_counts=True))
        known = np.flatnonzero(seen)
        yield rows(True, known, seen[known])

    partial = texts.mapInArrow(counted, "pair boolean, word long, n long")
    return partial.groupBy("pair", "word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` with a model of those that aren't ``held_out``.

    Returns ``id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``. ``score`` is the log10 probability of the normalised text.
    ``base_score`` is that of its words by their training counts alone; every
    text has one more token, its end.

    A null text counts as empty. A row for which ``held_out`` is null isn't
    learned from. Repeated rows count and are scored as often as they occur.
    An empty table gives an empty result; without training texts all words are
    unknown and every decision costs one bit.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    counts = stored(_count_words(docs.where("NOT held_out").select("text")), "words")
    pairs = np.zeros(1 << 16)
    for pair, n in counts.where("pair").select("word", "n").collect():
        pairs[pair] = n
    words = counts.where("NOT pair").select("word", "n")
    ends = int(pairs.reshape(256, 256)[:, 10].sum())  # normalised texts have no other line feed
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, total = distinct + (ends > 0), total + ends
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow().sort_by("word")
    common = common["word"].to_numpy(), common["n"].to_numpy()
    context = docs.sparkSession.sparkContext
    model, bytes_model = context.broadcast(common), context.broadcast((pairs, ByteCode(pairs.reshape(256, 256).sum(axis=0))))
    below = np.log10(total + 0.5 * (distinct + 1))
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(3, "text", normalised(batch.column(3)))

    def found(texts: pa.Table) -> pa.Table:
        own = PartStrings(texts["text"].combine_chunks(), parts)
        learned = np.repeat(~texts["held_out"].to_numpy(), np.diff(own.begin))
        times = np.bincount(own.place[learned], minlength=len(own.keys)).astype(np.uint32)
        edges = [0, *(np.flatnonzero(np.diff(own.bucket)) + 1), len(own.keys)]
        spans = [slice(low, high) for low, high in zip(edges, edges[1:])]
        return pa.table(
            {
                "part": pa.array([texts["part"][0].as_py()] * len(spans), pa.int64()),
                "bucket": own.bucket[edges[:-1]].astype(np.int64),
                "keys": pa.array([to_planes(own.keys[span]) for span in spans], pa.binary()),
                "times": pa.array([to_planes(times[span]) for span in spans], pa.binary()),
            }
        )

    def costed(rows: pa.Table) -> pa.Table:
        keys = [from_planes(own, np.uint64) for own in rows["keys"].to_pylist()]
        times = np.concatenate([from_planes(own, np.uint32) for own in rows["times"].to_pylist()])
        found = pc.dictionary_encode(pa.array(np.concatenate(keys)))
        distinct, at = found.dictionary.to_numpy(), found.indices.to_numpy()
        order = np.argsort(distinct)  # the same, whichever part comes first
        costs = np.empty(len(distinct), np.uint32)
        costs[order] = string_costs(distinct[order], np.bincount(at, times, len(distinct))[order], *bytes_model.value)
        costs = costs.take(at)
        costs = np.split(costs, np.cumsum([len(own) for own in keys])[:-1])
        return pa.table({"part": rows["part"], "bucket": rows["bucket"], "costs": pa.array([to_planes(own) for own in costs], pa.binary())})

    def scored(texts: pa.Table, costs: pa.Table) -> pa.Table:
        known, times = model.value
        text = texts["text"].combine_chunks()
        own = PartStrings(text, parts)
        costs = np.concatenate([from_planes(cost, np.uint32) for cost in costs.sort_by("bucket")["costs"].to_pylist()])
        bits = np.add.reduceat(costs.take(own.place), own.begin[:-1], dtype=np.int64) / PARTS_OF_BIT
        tables, row = [], texts["part"][0].as_py() << 33
        for start, part in groups(text):
            words = find_words(part, SPACED_WORDS)
            hashes, of = words.hashes(words.start, words.stop), np.repeat(np.arange(len(part)), np.diff(words.first))
            at = np.searchsorted(known, hashes.view(np.int64)).clip(0, max(len(known) - 1, 0))
            common = known[at] == hashes.view(np.int64) if len(known) else np.zeros(len(hashes), bool)
            tokens = np.diff(words.first) + 1
            base = np.bincount(of[common], np.log10(times[at[common]] + 0.5), len(part)) + np.log10(ends + 0.5) - tokens * below
            first = np.cumsum([0, *np.bincount(of[~common], minlength=len(part))])
            columns = {
                "row": row + start + np.arange(len(part)),
                "n_tokens": tokens.astype(np.int64),
                "n_known": np.bincount(of[common], minlength=len(part)) + (ends > 0),
                "base": base,
                "bits": bits[start : start + len(part)],
                "bytes": pc.binary_length(part).cast(pa.int64()),
                "rare": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes[~common].view(np.int64))),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables).add_column(1, "id", texts["id"]).add_column(2, "held_out", texts["held_out"])

    # The text is part of the hash, so that rows without an id spread too.
    dealt = docs.select(F.pmod(F.xxhash64("id", "text"), F.lit(parts)).alias("part"), "id", "held_out", "text")
    texts = dealt.mapInArrow(prepared, "part long, id long, held_out boolean, text string").groupBy("part")
    costs = texts.applyInArrow(found, "part long, bucket long, keys binary, times binary")
    costs = costs.groupBy("bucket").applyInArrow(costed, "part long, bucket long, costs binary")
    schema = "row long, id long, held_out boolean, n_tokens long, n_known long, base double, bits double, bytes long, rare array<long>"
    rows = stored(texts.cogroup(costs.groupBy("part")).applyInArrow(scored, schema), "scores")
    rare = rows.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    rare = rare.groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
    )
    return rows.drop("rare").join(rare, "row", "left").select(
        "id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"),
        (F.col("bits") / F.col("bytes")).alias("bits_per_byte"),
    )
