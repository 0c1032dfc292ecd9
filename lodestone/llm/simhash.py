"""Near-duplicate documents by SimHash fingerprints and vantage-point search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.cells import block_pairs
from lodestone.llm.components import connected_components, spanning_links, written

_SPACE = b" \t\n\r\x0b\x0c"
_BLOCK = 4_000_000  # bytes of a text handled at once
_LEAF = 2_000       # fingerprints a leaf of the search tree should hold
_LEVELS = 40


def _word_blocks(data: bytes, shingle: int) -> Iterator[list[bytes]]:
    """Lower-cased words of a text in bounded blocks that overlap by ``shingle - 1`` words."""
    carried: list[bytes] = []
    at = 0
    while at < len(data):
        end = at + _BLOCK
        while end < len(data) and data[end] not in _SPACE:
            end += 1
        words = carried + data[at:end].lower().split()  # bytes: only A-Z and ASCII white space
        at = end
        if len(words) >= shingle or at >= len(data):
            yield words
        carried = words[len(words) - shingle + 1:] if len(words) >= shingle else words


def _shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())
    return np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64)


def fingerprint(data: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if over half the hashes have it.

    A text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    ones, total = np.zeros(64, np.int64), 0
    for words in _word_blocks(data, shingle):
        if len(words) >= shingle:
            hashes = _shingle_hashes(words, shingle)
        elif words and not total:
            hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)
        else:
            continue
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row of ``docs``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.fromiter((fingerprint(t or b"", shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": found.view(np.int64)})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInPandas(run, "doc_id long, fingerprint long"))


def vantage_point(level: int) -> int:
    """The vantage point of a tree level: bit j is the parity of the bits that level and j share.

    Any two of them differ in exactly 32 bits, so each level splits anew what
    the levels above it left together.
    """
    return sum((bin(level & j).count("1") & 1) << j for j in range(64))


def _distance(values: np.ndarray, point) -> np.ndarray:
    return np.bitwise_count(values ^ np.uint64(point)).astype(np.int64)


def tree_leaves(values: np.ndarray, medians: list[int], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and leaf numbers of all leaves that each fingerprint belongs to.

    On each level a fingerprint goes to the near side if its distance from the
    vantage point is at most the median, and to the far side if it is more
    than the median less ``bits``. By the triangle inequality two fingerprints
    within ``bits`` of each other then share at least one leaf.
    """
    rows, leaves = np.arange(len(values)), np.zeros(len(values), np.int64)
    for level, median in enumerate(medians, start=1):
        far = _distance(values[rows], vantage_point(level))
        near, far = far <= median, far > median - bits
        leaves = np.concatenate([2 * leaves[near], 2 * leaves[far] + 1])
        rows = np.concatenate([rows[near], rows[far]])
    return rows, leaves


def close_pairs(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs at most ``bits`` apart.

    The values are sorted into shells by distance from one of them; a shell is
    compared only with itself and the next ``bits`` shells.
    """
    distance = _distance(values, values[0])
    order = np.argsort(distance, kind="stable")
    distance, values = distance[order], values[order]
    ends = np.searchsorted(distance, distance + bits, side="right")
    left, right = [], []
    step = max(1, 4_000_000 // max(1, len(values)))
    for at in range(0, len(values), step):
        rows = slice(at, min(at + step, len(values)))
        others = slice(at, ends[rows.stop - 1])
        a, b = np.nonzero(np.bitwise_count(values[rows, None] ^ values[None, others]) <= bits)
        keep = a < b
        left.append(order[a[keep] + at])
        right.append(order[b[keep] + at])
    return np.concatenate(left), np.concatenate(right)


def near_duplicate_groups(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable over fingerprints ``bits`` apart or less.

    ``prints`` holds ``doc_id`` and ``fingerprint``. Equal fingerprints are
    searched once, whatever their number. A row whose ``doc_id`` is null keeps
    its place but never names a group; a group of such rows only has a null
    ``component_id``. An empty table gives no rows.
    """
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    searched = classes.where("first_id IS NOT NULL")
    levels = min(_LEVELS, max(0, int(np.ceil(np.log2(max(1, searched.count()) / _LEAF)))))
    medians: list[int] = []
    if levels:
        signed = [int(np.uint64(vantage_point(i)).astype(np.int64)) for i in range(1, levels + 1)]
        medians = list(searched.agg(*[
            F.percentile_approx(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(v))), 0.5) for v in signed
        ]).first())

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, leaves = tree_leaves(batch["fingerprint"].to_numpy().view(np.uint64), medians, bits)
            yield batch.iloc[rows].assign(cell=leaves)

    def search(leaf: pd.DataFrame) -> pd.DataFrame:
        left, right = close_pairs(leaf["fingerprint"].to_numpy().view(np.uint64), bits)
        ids = leaf["first_id"].to_numpy()
        a, b = spanning_links(ids[left], ids[right])
        return pd.DataFrame({"a": a, "b": b})

    members = searched.mapInPandas(route, "fingerprint long, first_id long, cell long")
    links = (block_pairs(members, members.select("cell"), 20 * _LEAF, "fingerprint")
             .groupBy("cell", "left", "right").applyInPandas(search, "a long, b long"))
    groups = connected_components(links)
    named = (classes.join(groups, classes.first_id == groups.node, "left")
             .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(named, "fingerprint")


def simhash_groups(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Fingerprint, and group by near fingerprints, every row of ``docs``.

    Only ``doc_id`` and ``text`` are read; a null text counts as empty. Returns
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    prints = written(fingerprints(docs, shingle), "simhash")
    return near_duplicate_groups(prints, bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one document left of each group: the one with the smallest ``doc_id``.

    Rows that repeat a kept ``doc_id``, and rows without one, stay.
    """
    surplus = (simhash_groups(docs, shingle, bits).where("doc_id <> component_id")
               .select("doc_id").distinct())
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
