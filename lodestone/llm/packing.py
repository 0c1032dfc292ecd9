"""Packing tokenised documents into fixed-size training sequences.

Each task packs the documents it reads, so no text is shuffled. Documents are
cut into whole sequences first. The pieces left over are balanced by
Karmarkar-Karp differencing: the two partial partitions with the widest spread
are merged again and again, the fullest window of one joined to the emptiest
of the other, until one partition with near-equal windows remains. If a window
would exceed the capacity, the group gets one window more.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.tokens import encoder, text_batches

END_ID = 2
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long, ids array<int>")


def balanced_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` in ``windows`` groups with near-equal sums."""
    if not sizes:
        return []
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    merges: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        _, a, sums_a = heapq.heappop(heap)
        _, b, sums_b = heapq.heappop(heap)
        sums = sums_a + sums_b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(heap, (-int(sums[0]), len(sizes) + len(merges), sums))
        merges.append((a, b, order))

    # From the last merge back to the first: the final window of each window of a partial partition.
    final = {heap[0][1]: np.arange(windows)}
    for node in reversed(range(len(merges))):
        a, b, order = merges[node]
        of_a = np.empty(windows, np.int64)
        of_a[order] = final.pop(len(sizes) + node)
        final[a], final[b] = of_a, of_a[::-1]
    found: list[list[int]] = [[] for _ in range(windows)]
    for i in range(len(sizes)):
        found[final[i][0]].append(i)
    return found


def windows_within(sizes: list[int], capacity: int) -> list[list[int]]:
    """Balanced windows, as few as keep every sum within ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        found = balanced_windows(sizes, windows)
        if max((sum(sizes[i] for i in w) for w in found), default=0) <= capacity:
            return [w for w in found if w]
        windows += 1


class _Packer:
    """Packs one task's documents; finished pieces are taken with ``rows``."""

    def __init__(self, capacity: int, group: int, first_sequence: int):
        self.capacity, self.group = capacity, group * capacity
        self.sequence = first_sequence
        self.open: list[tuple] = []  # pieces waiting for their group: (doc_id, start, ids, doc_tokens)
        self.waiting = 0
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        total, offset = sum(len(p[2]) for p in pieces), 0
        full = total if total & (total - 1) == 0 else self.capacity
        for doc_id, start, ids, doc_tokens in pieces:
            self.done.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()),
                              doc_tokens, self.sequence, offset, full, ids))
            offset += len(ids)
        self.sequence += 1

    def _close_group(self) -> None:
        sizes = [len(p[2]) for p in self.open]
        for window in windows_within(sizes, self.capacity):
            self._emit([self.open[i] for i in window])
        self.open, self.waiting = [], 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        tokens, at = len(ids), 0
        while tokens - at >= self.capacity:
            self._emit([(doc_id, at, ids[at:at + self.capacity], tokens)])
            at += self.capacity
        while at < tokens:
            take = min(tokens - at, self.group - self.waiting)
            self.open.append((doc_id, at, ids[at:at + take], tokens))
            self.waiting += take
            at += take
            if self.waiting == self.group:
                self._close_group()

    def finish(self) -> None:
        """Cut what exceeds whole sequences into lengths that are powers of two, then pack the rest."""
        spare = self.waiting % self.capacity
        while spare:
            size = 1 << (spare.bit_length() - 1)
            tail, need = [], size
            while need:
                doc_id, start, ids, tokens = self.open.pop()
                cut = max(0, len(ids) - need)
                tail.append((doc_id, start + cut, ids[cut:], tokens))
                need -= len(ids) - cut
                if cut:
                    self.open.append((doc_id, start, ids[:cut], tokens))
            self._emit(tail[::-1])
            spare -= size
        if self.open:
            self._close_group()

    def rows(self) -> pa.RecordBatch:
        """The finished pieces; all their ids lie in one array, so none is converted by itself."""
        names = [c.split()[0] for c in PIECES.split(", ")]
        *columns, ids = zip(*self.done) if self.done else [()] * len(names)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
        self.done = []
        return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns),
                                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, group: int = 64,
         end_id: int = END_ID) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``capacity`` ids.

    A null text counts as empty, so its document holds only ``end_id``; other
    columns than ``doc_id`` and ``text`` are ignored, and repeated rows are
    packed once each. ``capacity`` must be a power of two. One row per piece:
    where it starts in its document, its length and checksum, its sequence
    and offset there, and its ``ids``. ``sequence_length`` is the length after padding: a
    sequence whose ids count a power of two needs none. A task numbers its
    sequences from its partition number times 2^32. An empty table gives no rows.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_file)
        packer = _Packer(capacity, group, TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids_of, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for begin, end in text_batches(texts):
                for doc_id, ids in zip(ids_of[begin:end], tokenizer.encode(texts[begin:end])):
                    packer.add(doc_id, np.append(ids, np.uint32(end_id)))
                yield packer.rows()
        packer.finish()
        yield packer.rows()

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, PIECES))
