"""Aligning the tokens that two tokenizers cut the same texts into.

Both tokenizers cover the same bytes, so every stretch between neighbouring
cuts belongs to one token of each: these two are linked. Equal texts are
tokenised once and counted as often as they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestone.llm.components import written
from lodestone.llm.tokens import encoder, text_batches

_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = ("text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
            "groups_sha256 string, a array<int>, b array<int>, links array<int>")
_SENT_PAIRS = 200_000  # most frequent pairs sent to all executors


class TokenBytes:
    """The bytes that each token id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._all = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """All bytes of a sequence of tokens."""
        n = self.lengths[ids]
        ends = np.cumsum(n)
        return self._all[np.repeat(self._starts[ids] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself, and the others as characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_tokens(path: str) -> TokenBytes:
    """Token bytes of a byte-level tokenizer file."""
    from tokenizers import Tokenizer

    vocabulary, byte_of = Tokenizer.from_file(path).get_vocab(), _byte_characters()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
    return TokenBytes(tokens)


@lru_cache(maxsize=2)
def piece_model(path: str):
    """A sentence-piece model and its token bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return model, TokenBytes([
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))])


def _digits(ids: np.ndarray, marks: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Ids in decimal, each after its mark, in one string, and where each one ends there."""
    width = len(str(int(ids.max(initial=0))))
    powers = 10 ** np.arange(width - 1, -1, -1)
    table = np.empty((len(ids), width + 1), np.uint8)
    table[:, 0] = marks
    table[:, 1:] = ids[:, None] // powers % 10 + ord("0")
    used = np.ones(table.shape, bool)
    used[:, 1:-1] = ids[:, None] >= powers[:-1]
    return table[used].tobytes(), np.cumsum(used.sum(axis=1))


class Alignment:
    """Groups and links of texts whose tokens of both kinds cover the same bytes.

    ``a`` and ``b`` hold each text's token ids, ``a_bytes`` and ``b_bytes``
    their lengths in bytes.
    """

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], a_bytes: np.ndarray, b_bytes: np.ndarray):
        self.n_a, self.n_b = (np.array([len(x) for x in side], np.int64) for side in (a, b))
        self._a, self._b = (np.concatenate([np.zeros(0, np.int64), *side]).astype(np.int64) for side in (a, b))
        self._a_ends, self._b_ends = np.cumsum(a_bytes[self._a]), np.cumsum(b_bytes[self._b])
        self._groups = np.intersect1d(self._a_ends, self._b_ends, assume_unique=True)
        text_ends = np.concatenate([[0], self._a_ends])[np.cumsum(self.n_a)]
        self._text_ends = text_ends
        self.n_groups = np.diff(np.searchsorted(self._groups, text_ends, side="right"), prepend=0)
        self.n_links = self.n_a + self.n_b - self.n_groups

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
        # Sides in the order in which they are written: group by group, A before B.
        side = np.concatenate([2 * np.searchsorted(self._groups, self._a_ends),
                               2 * np.searchsorted(self._groups, self._b_ends) + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        opens = np.diff(side, prepend=-1) != 0
        marks = np.where(opens, np.where(side & 1, ord("|"), ord(";")), ord(","))
        text, ends = _digits(np.concatenate([self._a, self._b])[order], marks)
        last = np.concatenate([[0], ends])[np.cumsum(self.n_a + self.n_b)].tolist()
        return [hashlib.sha256(text[begin + 1:end]).hexdigest() if end > begin else ""
                for begin, end in zip([0, *last], last)]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's different linked pairs: text numbers, A ids, B ids and how many links each has there."""
        cuts = np.union1d(self._a_ends, self._b_ends)
        owner = np.searchsorted(self._text_ends, cuts)
        pair = self._a[np.searchsorted(self._a_ends, cuts)] << 16 | self._b[np.searchsorted(self._b_ends, cuts)]
        found, links = np.unique(owner << 32 | pair, return_counts=True)
        return found >> 32, found >> 16 & 0xFFFF, found & 0xFFFF, links


def _aligned(texts: list[str], file_a: str, file_b: str) -> tuple[Alignment, np.ndarray]:
    """Alignment of texts, those without common bytes having no tokens."""
    tokens_a, (model, tokens_b) = byte_level_tokens(file_a), piece_model(file_b)
    spaced = [" " + t for t in texts]
    a = encoder(file_a).encode(spaced)
    b = [np.array(ids, np.int64) for ids in model.encode(texts, num_threads=1)]
    for i, text in enumerate(spaced):
        data = text.encode()
        if any(tokens.joined(ids).tobytes() != data for tokens, ids in ((tokens_a, a[i]), (tokens_b, b[i]))):
            a[i] = b[i] = np.zeros(0, np.int64)
    return Alignment(a, b, tokens_a.lengths, tokens_b.lengths)


def align_texts(texts: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Align every row of ``texts`` (``text_key``, ``text``, ``copies``); see ``_ALIGNED`` for the result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("text").to_pylist()
            for begin, end in text_batches(rows, 2_000_000):
                found = _aligned(rows[begin:end], file_a, file_b)
                owner, a, b, links = found.pairs()
                offsets = pa.array(np.searchsorted(owner, np.arange(end - begin + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(begin, end - begin) for c in ("text_key", "copies")]
                    + [pa.array(getattr(found, m), pa.int64()) for m in _MEASURES] + [pa.array(found.digests())]
                    + [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (a, b, links)],
                    names=[c.split()[0] for c in _ALIGNED.split(", ")])

    return texts.select("text_key", "copies", "text").mapInArrow(run, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` (A id times 65,536 plus B id), its ``count`` of links in all copies, and if it is its B id's ``best``."""
    counts = _links(aligned, "copies").groupBy("pair").agg(F.sum(F.col("links") * F.col("copies")).alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(
        Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFF)))))


def _links(aligned: DataFrame, kept: str) -> DataFrame:
    link = F.explode(F.arrays_zip("a", "b", "links"))
    return aligned.select(kept, link.alias("l")).select(
        kept, (F.shiftleft(F.col("l.a").cast("long"), 16).bitwiseOR(F.col("l.b").cast("long"))).alias("pair"), "l.links")


def _frequent_from(counts: DataFrame, most: int) -> int:
    """The smallest power of two such that at most ``most`` pairs have so many links."""
    sizes = counts.groupBy(F.length(F.bin("count")).alias("bits")).count().collect()  # 63 rows at most
    total, least = 0, 63
    for row in sorted(sizes, key=lambda r: -r["bits"]):
        total += row["count"]
        if total > most:
            break
        least = row["bits"]
    return 1 << (least - 1)


def link_sums(aligned: DataFrame, counts: DataFrame, sent_pairs: int = _SENT_PAIRS) -> DataFrame:
    """``count_sum`` and ``n_best`` over the links of each ``text_key``.

    The most frequent pairs, ``sent_pairs`` at most, go to all executors. Only
    links of the others are shuffled, and none of those is common enough to
    crowd a task.
    """
    least = _frequent_from(counts, sent_pairs)
    frequent, rare = F.broadcast(counts.where(F.col("count") >= least)), counts.where(F.col("count") < least)
    links = _links(aligned, "text_key")
    known = links.join(frequent, "pair")
    if not rare.isEmpty():
        known = known.unionByName(links.join(frequent.select("pair"), "pair", "left_anti").join(rare, "pair"))
    return known.groupBy("text_key").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"))


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Align the tokens of two tokenizers over every document.

    ``file_a`` is a byte-level tokenizer file, which reads each text after a
    space; ``file_b`` a sentence-piece model, which adds that space itself.
    Vocabularies have at most 65,536 ids. Returns per row of ``docs``:
    ``doc_id``; the tokens ``n_a`` and ``n_b``; ``n_groups``, the stretches
    between places where tokens of both end; ``n_links``, pairs of tokens that
    share bytes; ``n_best``, links whose pair of ids is the B id's most
    frequent one in all documents; ``count_sum``, the links in all documents
    that have the same ids, added up; and ``groups_sha256``. Null and empty
    texts have no tokens, nor have texts that a tokenizer doesn't give back
    byte by byte. Only ``doc_id`` and ``text`` are read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    full = F.coalesce(F.length("text") > 0, F.lit(False))
    key = F.unhex(F.sha2("text", 256))
    texts = (rows.where(full).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
             .select(key.alias("text_key"), "copies", "text"))
    aligned = written(align_texts(texts, file_a, file_b), "aligned")
    counts = written(pair_counts(aligned), "pairs")
    measures = aligned.select("text_key", *_MEASURES, "groups_sha256").join(
        link_sums(aligned, counts), "text_key", "left")
    names = [*_MEASURES, "n_best", "count_sum"]
    return (rows.where(full).select("doc_id", key.alias("text_key")).join(measures, "text_key")
            .select("doc_id", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in names], "groups_sha256")
            .unionByName(rows.where(~full).select(
                "doc_id", *[F.lit(0).cast("long").alias(m) for m in names], F.lit("").alias("groups_sha256"))))
