"""Buckets of words and word pairs by CRC-32, found with a dictionary of words.

The dictionary is an Aho-Corasick automaton over delimited words, each of which
carries its checksum and length. One scan of a text gives these for every word,
and the checksum of two neighbouring words together follows from theirs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np

_TABLE_LENGTHS = 64
_BLOCK = 2_000_000  # bytes scanned at once
# Everything but digits, letters and bytes beyond ASCII becomes a space; A-Z become lower case.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


@lru_cache(maxsize=1)
def _shift_tables() -> np.ndarray:
    """For 0 to 63 zero bytes: how each value of each of a checksum's four bytes moves on."""
    register = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        register = np.where(register & 1, (register >> 1) ^ np.uint32(0xEDB88320), register >> 1)
    tables = np.zeros((_TABLE_LENGTHS, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for length in range(1, _TABLE_LENGTHS):
        before = tables[length - 1]
        tables[length] = (before >> 8) ^ register[before & 255]
    return tables


def joined_crcs(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts joined in pairs, from both parts' own and the second part's length in bytes."""
    tables, moved, left = _shift_tables(), first.copy(), lengths.astype(np.int64)
    while True:
        step = np.minimum(left, _TABLE_LENGTHS - 1)
        out = np.zeros_like(moved)
        for k in range(4):
            out ^= tables[step, k, (moved >> np.uint32(8 * k)) & np.uint32(255)]
        moved, left = out, left - step
        if not left.any():
            return moved ^ second


class WordDictionary:
    """Checksums of the words of folded texts.

    Words that the automaton doesn't hold are summed up directly. Once half as
    many of them as it holds have turned up, they join it, until it has
    ``most`` words; that bounds the memory and changes no result.
    """

    def __init__(self, most: int = 400_000):
        self._automaton = ahocorasick.Automaton()  # its own integers have 32 bits only
        self._most, self._new = most, {}

    def _learn(self) -> None:
        for word in list(self._new)[:self._most - len(self._automaton)]:
            self._automaton.add_word(f" {word.decode('latin-1')} ", self._new[word])
        self._automaton.make_automaton()
        self._new = {}

    def scan(self, folded: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, checksum and length in bytes of every word."""
        inside = np.zeros(len(folded) + 2, np.int8)
        inside[1:-1] = np.frombuffer(folded, np.uint8) != 32
        steps = np.diff(inside)
        begins, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        payloads = np.zeros(len(folded) + 2, np.int64)
        if len(self._automaton):
            # Bytes as characters, so that places found are places in the bytes.
            found = dict(self._automaton.iter(f" {folded.decode('latin-1')} "))
            payloads[np.fromiter(found.keys(), np.int64, len(found))] = np.fromiter(found.values(), np.int64, len(found))
        payloads = payloads[ends + 1]
        for i in np.flatnonzero(payloads == 0).tolist():
            word = folded[begins[i]:ends[i]]
            payload = self._new.get(word)
            if payload is None:
                payload = len(word) << 32 | zlib.crc32(word)
                if len(self._automaton) + len(self._new) < self._most:
                    self._new[word] = payload
            payloads[i] = payload
        if self._new and 2 * len(self._new) >= len(self._automaton):
            self._learn()
        return begins, (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32


@lru_cache(maxsize=1)
def dictionary() -> WordDictionary:
    """This worker's dictionary; it keeps its words between tasks."""
    return WordDictionary()


def _blocks(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Folded texts joined to blocks, with each part's text number and start; long texts are cut between words."""
    parts: list[bytes] = []
    owners: list[int] = []

    def joined() -> tuple[bytes, np.ndarray, np.ndarray]:
        lengths = np.array([len(p) + 1 for p in parts])
        return b" ".join(parts), np.array(owners), np.cumsum(lengths) - lengths

    size = 0
    for owner, text in enumerate(texts):
        text, at = text.translate(_FOLDED), 0
        while at < len(text):
            end = text.find(b" ", at + _BLOCK - size)
            end = len(text) if end < 0 else end
            parts.append(text[at:end])
            owners.append(owner)
            size += end - at + 1
            at = end
            if size >= _BLOCK:
                yield joined()
                parts, owners, size = [], [], 0
    if parts:
        yield joined()


def feature_buckets(texts: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all words and pairs of neighbouring words of UTF-8 texts, block by block.

    Gives each word's text number, each feature's text number, and each
    feature's bucket: the CRC-32 of its bytes modulo ``buckets``.
    """
    space = np.uint32(zlib.crc32(b" "))
    last_owner, last_crc = np.array([-1]), np.zeros(1, np.uint32)
    for block, part_owners, starts in _blocks(texts):
        begins, crcs, lengths = dictionary().scan(block)
        if not len(begins):
            continue
        owners = part_owners[np.searchsorted(starts, begins, side="right") - 1]
        before = np.concatenate([last_owner, owners[:-1]]) == owners
        first = np.concatenate([last_crc, crcs[:-1]])[before]
        spaced = joined_crcs(first, space, np.ones(len(first), np.int64))
        pairs = joined_crcs(spaced, crcs[before], lengths[before])
        last_owner, last_crc = owners[-1:], crcs[-1:]
        yield (owners, np.concatenate([owners, owners[before]]),
               (np.concatenate([crcs, pairs]) % np.uint32(buckets)).astype(np.int64))
