"""Pack tokenised documents into fixed-length training sequences.

Each task packs its documents as they come and keeps a fixed number of open
windows. A document goes into the open window that it fills best. When it fits
none, the fullest window is closed, after being topped up with the start of the
document. What is still open when a task ends is merged over many tasks, so
that padding doesn't grow with the number of tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm.storage import stored
from alertlens.llm.tokenizer import encode

#: Tasks whose open windows are merged together.
TASKS_PER_MERGE = 64
#: Sequence numbers of a task or merge start this far apart.
ID_STEP = 1 << 32
MERGED = 1 << 62

SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
        ("task", pa.int64()),
    ]
)
COLUMNS = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, task long"

#: A piece: document id, first token, the document's token count, the piece's ids.
Piece = tuple[int | None, int, int, np.ndarray]


class Packer:
    """Places pieces into a bounded set of open windows; closed ones go to ``rows``."""

    def __init__(self, window: int, open_windows: int, least_piece: int, first_id: int, task: int, keep_ids: bool):
        self.window, self.limit, self.least = window, open_windows, least_piece
        self.next_id, self.task, self.keep_ids = first_id, task, keep_ids
        self.free: list[tuple[int, int]] = []  # free tokens and key of every open window, sorted
        self.open: dict[int, list[Piece]] = {}
        self.rows: list[tuple] = []

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= self.window:
            self.close([(doc, start, total, ids[start : start + self.window])])
            start += self.window
        if start == total:
            return
        best = bisect_left(self.free, (total - start, -1))
        if best == len(self.free) and len(self.free) == self.limit:
            space, key = self.free.pop(0)
            pieces = self.open.pop(key)
            if space >= self.least:
                pieces.append((doc, start, total, ids[start : start + space]))
                start += space
            self.close(pieces)
            best = bisect_left(self.free, (total - start, -1))
        if best < len(self.free):
            space, key = self.free.pop(best)
        else:
            space, key = self.window, self.next_id
            self.next_id += 1
            self.open[key] = []
        self.open[key].append((doc, start, total, ids[start:]))
        left = space - (total - start)
        if left:
            insort(self.free, (left, key))
        else:
            self.close(self.open.pop(key))

    def close(self, pieces: list[Piece], leftover: bool = False) -> None:
        offset, number = 0, None if leftover else self.next_id
        self.next_id += 1
        for doc, start, total, ids in pieces:
            raw = ids.astype("<u4").tobytes()
            kept = raw if leftover or self.keep_ids else None
            self.rows.append((doc, start, len(ids), zlib.crc32(raw), total, number, offset, kept, self.task))
            offset += len(ids)

    def taken(self) -> pa.RecordBatch:
        """The rows so far, which are then forgotten."""
        columns = zip(*self.rows) if self.rows else [[] for _ in SCHEMA]
        batch = pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(columns, SCHEMA)], schema=SCHEMA
        )
        self.rows = []
        return batch


def merge(leftovers: list[Piece], packer: Packer) -> None:
    """Lay leftover pieces end to end and cut them into windows; only the last has room."""
    current, space = [], packer.window
    for doc, start, total, ids in leftovers:
        while len(ids):
            current.append((doc, start, total, ids[:space]))
            start, ids, space = start + len(ids[:space]), ids[space:], space - len(ids[:space])
            if not space:
                packer.close(current)
                current, space = [], packer.window
    if current:
        packer.close(current)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 2048,
    open_windows: int = 64,
    least_piece: int = 16,
    end_id: int = 1,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per piece of a document in a sequence of ``window`` tokens.

    ``id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` say which
    tokens of which document lie where; ``ids`` holds them as little-endian
    unsigned 32-bit numbers, or null when ``with_ids`` is false. Every document
    ends with ``end_id``. A gap shorter than ``least_piece`` tokens is padded
    and not filled by cutting a document.

    A null text counts as empty and gives a piece with the end token alone. A
    null id stays null, repeated rows are packed as often as they occur, texts
    of any length are cut into windows, and an empty table gives no pieces.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        packer = Packer(window, open_windows, least_piece, task * ID_STEP, task, with_ids)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for doc, ids in zip(batch.column(0).to_pylist(), encode(tokenizer_path, texts)):
                packer.add(doc, np.append(ids, np.uint32(end_id)))
                if len(packer.rows) >= 4096:
                    yield packer.taken()
        for pieces in packer.open.values():
            packer.close(pieces, leftover=True)
        yield packer.taken()

    def merged(key: tuple, rows: pa.Table) -> pa.Table:
        first = MERGED + key[0].as_py() * ID_STEP
        packer = Packer(window, open_windows, least_piece, first, 0, with_ids)
        rows = rows.sort_by([(name, "ascending") for name in ("task", "id", "start", "ids_crc32")])
        merge(
            [
                (row["id"], row["start"], row["doc_tokens"], np.frombuffer(row["ids"], "<u4"))
                for row in rows.to_pylist()
            ],
            packer,
        )
        return pa.Table.from_batches([packer.taken()])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = stored(narrow.mapInArrow(packed, COLUMNS), "pieces")
    group = F.floor(F.col("task") / TASKS_PER_MERGE).alias("merge")
    rest = pieces.where("sequence_id IS NULL").groupBy(group).applyInArrow(merged, COLUMNS)
    return pieces.where("sequence_id IS NOT NULL").union(rest).drop("task")
