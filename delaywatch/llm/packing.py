"""Packs the token ids of documents into training sequences without padding.

Documents are cut into full sequences; what remains of each is dealt over
near-equal windows by Karmarkar-Karp differencing. Each task packs the
documents of its own partition, so nothing is shuffled and no group grows
with the corpus.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from delaywatch.llm.token_ids import worker_encoder
from delaywatch.session import ship_package

#: Windows that are balanced together.
WINDOWS = 32

#: Pieces that are returned together; they hold up to a few megabytes of ids, so that little waits in a task's memory.
PIECES = 256

PACKED = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def difference(lengths: list[int], parts: int) -> list[list[int]]:
    """Deal items over ``parts`` windows of near-equal sums; returns the items of each window.

    Karmarkar-Karp: of all partial partitions the two with the widest gap
    between their fullest and emptiest window are merged, the fullest of one
    onto the emptiest of the other, until one is left.
    """
    heap = []
    for i, n in enumerate(lengths):
        heap.append((-n, i, [n] + [0] * (parts - 1), [[i]] + [[] for _ in range(parts - 1)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, items = heapq.heappop(heap)
        _, i, others, more = heapq.heappop(heap)
        merged = [(a + b, x + y) for a, x, b, y in zip(sums, items, reversed(others), reversed(more))]
        merged.sort(key=lambda w: -w[0])
        sums, items = [w[0] for w in merged], [w[1] for w in merged]
        heapq.heappush(heap, (sums[-1] - sums[0], i, sums, items))
    return heap[0][3] if heap else [[] for _ in range(parts)]


def balance(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start, length) that hold every item whole or cut, none above ``capacity``.

    The number of windows is the least that can hold the items. Where a
    window exceeds its capacity after differencing, the end of its last piece
    moves to windows with room; if none has room, a further window opens.
    """
    parts = max(1, -(-sum(lengths) // capacity))
    windows, over = [], []
    for items in difference(lengths, parts):
        window, room = [], capacity
        for i in items:
            take = min(room, lengths[i])
            if take:
                window.append((i, 0, take))
            if take < lengths[i]:
                over.append((i, take, lengths[i] - take))
            room -= take
        windows.append((window, room))
    out = []
    for window, room in windows:
        while room and over:
            i, start, left = over.pop()
            take = min(room, left)
            window.append((i, start, take))
            if take < left:
                over.append((i, start + take, left - take))
            room -= take
        out.append(window)
    while over:  # only if lengths and capacity leave no room at all
        out.append([over.pop()])
    return out


class _Packer:
    """Packs one partition's documents; holds back at most WINDOWS windows of ids."""

    def __init__(self, capacity: int, partition: int):
        self.capacity = capacity
        self.next = partition << 33
        self.rests: list[tuple] = []  # (document, its ids, start, end) not yet packed
        self.held = 0
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, ids, start, end in pieces:
            self.rows.append((doc, start, end - start, len(ids), self.next, offset, ids[start:end].tobytes()))
            offset += end - start
        self.next += 1

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._emit([(doc, ids, start, start + self.capacity)])
        if whole < len(ids):
            self.rests.append((doc, ids, whole, len(ids)))
            self.held += len(ids) - whole
        if self.held >= WINDOWS * self.capacity:
            self._flush(WINDOWS * self.capacity)

    def _flush(self, total: int) -> None:
        """Pack exactly ``total`` ids; the documents beyond are held back, one of them cut."""
        items, self.rests, excess = self.rests, [], self.held - total
        while excess:
            doc, ids, start, end = items.pop()
            cut = max(start, end - excess)
            self.rests.insert(0, (doc, ids, cut, end))
            if cut > start:
                items.append((doc, ids, start, cut))
            excess -= end - cut
        self.held -= total
        for window in balance([e - s for _, _, s, e in items], self.capacity):
            self._emit([(items[i][0], items[i][1], items[i][2] + a, items[i][2] + a + n) for i, a, n in window])

    def finish(self) -> None:
        """Pack the rest: full windows, then sequences whose lengths are powers of two, which need no padding."""
        if full := self.held // self.capacity * self.capacity:
            self._flush(full)
        while self.held:
            size = 1 << (self.held.bit_length() - 1)
            pieces, left = [], size
            while left:
                doc, ids, start, end = self.rests.pop(0)
                cut = min(end, start + left)
                pieces.append((doc, ids, start, cut))
                left -= cut - start
                if cut < end:
                    self.rests.insert(0, (doc, ids, cut, end))
            self._emit(pieces)
            self.held -= size


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a packed sequence.

    Returns the id column and ``start`` (the document's ids before the
    piece), ``length``, ``doc_tokens`` (with the end id), ``sequence_id``,
    ``offset`` (place in the sequence) and ``ids`` (little-endian unsigned
    32-bit integers). Every id of every document is in exactly one piece.
    Null and empty texts are the end id alone; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    docs = docs.select(id_column, text_column)
    schema = f"`{id_column}` {docs.schema[0].dataType.simpleString()}, {PACKED}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, lower=True)
        packer = _Packer(capacity, TaskContext.get().partitionId())

        def rows(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [[]] * 7
            packer.rows = []
            types = [kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              [id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        kind = None
        for batch in batches:
            kind, names = batch.column(0).type, batch.column(0).to_pylist()
            for part in encoder.encode(batch.column(1)):
                ends = np.cumsum(part.counts)
                for k, (start, end) in enumerate(zip((ends - part.counts).tolist(), ends.tolist())):
                    packer.add(names[part.first + k], np.append(part.ids[start:end], np.uint32(end_id)))
                    if len(packer.rows) >= PIECES:
                        yield rows(kind)
        packer.finish()
        if packer.rows:
            yield rows(kind)

    return docs.mapInArrow(pack, schema)
