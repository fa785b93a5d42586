"""Pack tokenized documents into training sequences of equal length with little padding.

Whole windows are cut from long documents. What is left over is dealt to
windows by multiway differencing: the two partial partitions with the greatest
imbalance are merged so that the fullest window of one meets the emptiest of the
other, until one partition is left, whose windows are nearly equal. If its
fullest window is over capacity, one more window is opened.

Each task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.tokens import BYTE_LEVEL, byte_tokenizer, vocabulary_path

#: Windows dealt together. More of them come out more equal; they take 4 MB of tokens at 1024 each.
GROUP = 1024
#: Left-over ends are cut to at most this share of a window, since small pieces even out better.
PIECE = 2
#: Tokens of a window left free on average for what imbalance remains.
SLACK = 1

PIECES = ("start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def near_equal_parts(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part (from 0) of each item, so that the sums of the parts are nearly equal."""
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order]
    # A partial partition: imbalance (negative, so that the greatest comes first), age, falling sums, items, their parts.
    heap: list[tuple] = []
    taken = age = 0

    def opened(count: int) -> tuple:
        sums = np.zeros(parts, np.int64)
        sums[:count] = falling[taken:taken + count]
        return int(sums[-1] - sums[0]), age, sums, order[taken:taken + count], np.arange(count)

    while taken < len(sizes) or len(heap) > 1:
        age += 1
        greatest = -heap[0][0] if heap else -1
        if taken < len(sizes) and falling[taken] >= greatest:
            # Merging single items one by one only fills empty parts, so take as many at once as would come next.
            ahead = int(np.searchsorted(-falling[taken:taken + parts], -greatest, side="right"))
            heapq.heappush(heap, opened(ahead))
            taken += ahead
            continue
        one = heapq.heappop(heap)
        if heap and (taken == len(sizes) or -heap[0][0] >= falling[taken]):
            other = heapq.heappop(heap)
        else:
            other = opened(1)
            taken += 1
        sums = one[2] + other[2][::-1]
        rank = np.argsort(-sums, kind="stable")
        place = np.empty(parts, np.int64)
        place[rank] = np.arange(parts)
        sums = sums[rank]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), age, sums, np.concatenate([one[3], other[3]]),
                              np.concatenate([place[one[4]], place[parts - 1 - other[4]]])))
    found = np.zeros(len(sizes), np.int64)
    if heap:
        found[heap[0][3]] = heap[0][4]
    return found


def fitting_parts(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item: as few nearly equal windows as hold all items within ``capacity``."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        found = near_equal_parts(sizes, windows)
        if np.bincount(found, sizes).max() <= capacity:
            return found
        windows += 1


class _Packer:
    """Gathers the documents of one task and gives out packed pieces."""

    def __init__(self, window: int, first: int) -> None:
        self.window, self.next_sequence = window, first
        self.rows: list[tuple] = []
        self.ends: list[tuple] = []
        self.waiting = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self.rows.append((doc_id, start, ids[start:start + self.window], len(ids), self.next_sequence, 0))
            self.next_sequence += 1
        most = max(1, self.window // PIECE)
        full = GROUP * self.window - min(SLACK, self.window - 1) * GROUP
        start = whole
        while start < len(ids):
            end = min(start + most, len(ids), start + full - self.waiting)
            self.ends.append((doc_id, start, ids[start:end], len(ids)))
            self.waiting += end - start
            start = end
            if self.waiting == full:
                self.deal()

    def deal(self) -> None:
        """Deal the waiting ends to windows."""
        if not self.ends:
            return
        sizes = np.array([len(ids) for _, _, ids, _ in self.ends])
        sequence = fitting_parts(sizes, self.window)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.searchsorted(sequence[order], sequence[order])
        for at, offset in zip(order.tolist(), (before - before[first]).tolist()):
            self.rows.append((*self.ends[at], self.next_sequence + int(sequence[at]), offset))
        self.next_sequence += int(sequence.max()) + 1
        self.ends, self.waiting = [], 0

    def packed(self, doc_type: pa.DataType) -> pa.RecordBatch:
        doc_ids, starts, ids, totals, sequences, offsets = zip(*self.rows) if self.rows else [()] * 6
        self.rows = []
        long = lambda values: pa.array(values, pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, doc_type), long(starts), long([len(piece) for piece in ids]),
             pa.array([piece.tobytes() for piece in ids], pa.binary()), long(totals), long(sequences), long(offsets)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, window: int = 1024, end_id: int = 0, tokenizer_dir: str | None = None,
                   tokenizer: str = BYTE_LEVEL) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into pieces and pack these into sequences of at most ``window`` tokens.

    Each document's tokens, with ``end_id`` after them, lie in exactly one
    piece each. Returns a row per piece: doc_id, start (tokens of the document
    before it), length, ids (unsigned 32-bit numbers, lowest byte first),
    doc_tokens, sequence_id and offset (tokens of the sequence before it).

    A null or empty text is packed as ``end_id`` alone; repeated rows and null
    ids are packed like any others; other columns are ignored, and an empty
    table gives no pieces. ``docs`` should be a stored table, so that a task that
    is run again finds the same documents. The vocabulary file is looked up in
    ``tokenizer_dir`` or, without it, in the folder that ``TOKENIZER_DIR`` names
    on each machine.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(vocabulary_path(tokenizer_dir, tokenizer)).encode
        # Sequences of different tasks differ in the upper half of their number.
        packer, doc_type = _Packer(window, TaskContext.get().partitionId() << 33), None
        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, np.array([*encode(text.as_py()), end_id], "<u4"))
                if len(packer.rows) >= 4096:
                    yield packer.packed(doc_type)
        if doc_type is not None:
            packer.deal()
            yield packer.packed(doc_type)

    return docs.mapInArrow(pack, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECES}")
