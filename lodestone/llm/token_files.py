"""Token ids of a corpus in compressed, searchable files.

The ids are written in ascending ``doc_id`` order as shards. A shard is a
wavelet matrix: one plane of bits for each binary digit of an id, highest
first; behind each plane the ids are rearranged, those with a 0 before those
with a 1. Counts of ones before every 512th bit make rank and select fast, so
an id can be read, counted or located without unpacking the shard. Each task
writes its shards to one compressed Parquet file, which any file system that
Spark writes to can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.tokens import encoder, text_batches

END_ID = 2
_BLOCK = 512
SHARD = ("part long, shard long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
         "planes array<binary>, zeros array<long>, ones_before array<binary>")


def _narrow(digits: int) -> type:
    return np.uint16 if digits <= 16 else np.uint32


class WaveletMatrix:
    """A sequence of ids below 2^32 with access, counting and lookup on its compressed form."""

    def __init__(self, length: int, planes: list[bytes], zeros: list[int], ones_before: list[bytes]):
        self.length, self.planes, self.zeros, self.ones_before = length, planes, zeros, ones_before
        self._bits = [np.frombuffer(p, np.uint8) for p in planes]
        self._before = [np.frombuffer(r, np.uint32) for r in ones_before]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        planes, zeros, before = [], [], []
        ids = ids.astype(_narrow(digits))
        for digit in reversed(range(digits)):
            ones = (ids & ids.dtype.type(1 << digit)) != 0
            counts = np.add.reduceat(ones, np.arange(0, len(ones), _BLOCK), dtype=np.uint32) if len(ones) else []
            before.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32).tobytes())
            planes.append(np.packbits(ones).tobytes())
            zeros.append(int(len(ones) - ones.sum()))
            ids = ids[np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)])]  # faster than by masks
        return cls(len(ids), planes, zeros, before)

    def _rank(self, plane: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block, rest = divmod(at, _BLOCK)
        count = int(self._before[plane][block])
        if rest:
            first = block * _BLOCK // 8
            count += int(np.unpackbits(self._bits[plane][first:first + (rest + 7) // 8])[:rest].sum())
        return count

    def _select(self, plane: int, bit: int, number: int) -> int:
        """Position of the ``number``-th (from 0) occurrence of ``bit`` in a plane."""
        ones = self._before[plane].astype(np.int64)
        before = ones if bit else np.minimum(np.arange(len(ones)) * _BLOCK, self.length) - ones
        block = int(np.searchsorted(before, number, side="right")) - 1
        bits = np.unpackbits(self._bits[plane][block * _BLOCK // 8:(block + 1) * _BLOCK // 8])
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[number - before[block]])

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self._bits[plane][at >> 3]) >> (7 - (at & 7)) & 1
            ones = self._rank(plane, at)
            at = zeros + ones if bit else at - ones
            value = 2 * value + bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie behind the last plane."""
        if value >> len(self.planes):
            return 0, 0
        begin = 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._rank(plane, begin), self._rank(plane, end)
            if value >> (len(self.planes) - 1 - plane) & 1:
                begin, end = zeros + a, zeros + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of an id before ``end`` (by default in all)."""
        begin, end = self._range(value, self.length if end is None else end)
        return end - begin

    def locate(self, value: int, number: int) -> int:
        """Position of the ``number``-th (from 0) occurrence of an id."""
        begin, end = self._range(value, self.length)
        if not 0 <= number < end - begin:
            raise IndexError(f"id {value} has no occurrence {number}")
        at = begin + number
        for plane in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - plane) & 1
            at = self._select(plane, bit, at - self.zeros[plane] if bit else at)
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        kind = _narrow(len(self.planes))
        out = np.zeros(self.length, kind)
        for plane in reversed(range(len(self.planes))):
            ones = np.unpackbits(self._bits[plane], count=self.length).astype(bool)
            behind, out = out, np.empty(self.length, kind)
            out[np.flatnonzero(~ones)] = behind[:self.zeros[plane]]
            out[np.flatnonzero(ones)] = behind[self.zeros[plane]:] | kind(1 << (len(self.planes) - 1 - plane))
        return out.astype(np.uint32)


def _shard(part: int, shard: int, doc_ids: list, texts_ids: list[np.ndarray]) -> pd.DataFrame:
    ids = np.concatenate(texts_ids)
    m = WaveletMatrix.build(ids)
    return pd.DataFrame({"part": [part], "shard": [shard], "n_ids": [len(ids)], "doc_ids": [doc_ids],
                         "doc_lengths": [[len(i) for i in texts_ids]], "planes": [m.planes],
                         "zeros": [m.zeros], "ones_before": [m.ones_before]})


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      shard_ids: int = 2_000_000) -> None:
    """Encode every text of ``docs`` and write its ids, then ``end_id``, to shards under ``path``.

    Documents are ordered by ``doc_id`` (nulls first; rows that repeat a
    ``doc_id`` follow each other by text); a null text counts as empty. A shard closes after the
    document that takes it to ``shard_ids`` ids, so a longer document has a
    shard of its own.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, part, shard = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].tolist()
            for begin, end in text_batches(texts):
                for doc_id, found in zip(ids[begin:end], tokenizer.encode(texts[begin:end])):
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    encoded.append(np.append(found, np.uint32(end_id)))
                    size += len(found) + 1
                    if size >= shard_ids:
                        yield _shard(part, shard, doc_ids, encoded)
                        doc_ids, encoded, size, shard = [], [], 0, shard + 1
        if encoded:
            yield _shard(part, shard, doc_ids, encoded)

    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(run, SHARD).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards under ``path``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all shards;
    ``ids_crc32`` is the unsigned checksum of its ids as little-endian unsigned
    32-bit integers. Only one row per written part is numbered in one task.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    starts = (shards.select("part", "shard", "n_ids")
              .withColumn("before", F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids"))
              .join(parts, "part").select("part", "shard", (F.col("before") + F.col("part_start")).alias("shard_start")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ids = WaveletMatrix(s.n_ids, s.planes, s.zeros, s.ones_before).ids().astype("<u4")
                lengths = np.array(s.doc_lengths, np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, lengths)]
                yield pd.DataFrame({"part": s.part, "shard": s.shard, "doc_id": pd.array(s.doc_ids, "Int64"),
                                    "within": ends - lengths, "n_tokens": lengths, "ids_crc32": sums})

    found = shards.mapInPandas(run, "part long, shard long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return (found.join(starts, ["part", "shard"])
            .select("doc_id", (F.col("shard_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
