"""A text classifier on averaged vectors of hashed words and character n-grams.

Every word and every character n-gram of a text is hashed to one of a fixed
number of buckets, and each bucket has a learned vector. A text is the mean of
its vectors; a softmax layer turns the mean into class probabilities. Vectors
and layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BLOCK = 1_000_000  # bytes hashed at once; longer texts are cut at white space
_GAP = b"\n"
_ODD = 0x9E3779B97F4A7C15
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP = _powers(_ODD, 2 * _BLOCK)
_DOWN = _powers(pow(_ODD, -1, 1 << 64), 2 * _BLOCK)


def _blocks(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to blocks: the bytes, whose text each part is, and where parts start and end."""
    parts, owners, size = [], [], 0
    for owner, text in enumerate(texts):
        at = 0
        while at < len(text) or at == 0:
            end = len(text)
            if end - at > _BLOCK:
                end = max(text.rfind(b" ", at + 1, at + _BLOCK), text.rfind(b"\n", at + 1, at + _BLOCK))
                end = end if end > at else at + _BLOCK
            if size + end - at > _BLOCK and parts:
                yield _joined(parts, owners)
                parts, owners, size = [], [], 0
            parts.append(text[at:end])
            owners.append(owner)
            size += end - at + 1
            at = max(end, 1)
    if parts:
        yield _joined(parts, owners)


def _joined(parts: list[bytes], owners: list[int]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in parts])
    starts = np.cumsum(lengths + 1) - lengths - 1
    return _GAP.join(parts), np.array(owners), starts, starts + lengths


def _features(block: bytes, starts: np.ndarray, ends: np.ndarray, orders: tuple[int, ...],
              bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature, all buckets of a block and the range of them that each part has.

    A word that repeats the one before it also counts in bucket 0.
    """
    b = np.frombuffer(block, np.uint8)
    sums = np.zeros(len(b) + 1, np.uint64)
    np.cumsum(b * _UP[:len(b)], out=sums[1:])

    def bucket(total: np.ndarray, begin, kind: int) -> np.ndarray:
        h = total * _DOWN[begin]  # the same bytes now hash alike wherever they stand
        h = (h ^ (h >> np.uint64(31))) * np.uint64(_ODD + 2 * kind)
        return (h >> np.uint64(64 - bits)).astype(np.int64)

    for n in orders:
        if len(b) >= n:
            grams = bucket(sums[n:] - sums[:-n], slice(0, len(b) + 1 - n), n)
            yield grams, np.minimum(starts, len(grams)), np.maximum(np.minimum(starts, len(grams)), ends + 1 - n)
    inside = np.zeros(len(b) + 2, bool)
    inside[1:-1] = ~_SPACES[b]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    words = bucket(sums[end] - sums[begin], begin, 0)
    yield words, np.searchsorted(begin, starts), np.searchsorted(begin, ends)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    again = again[~np.isin(again, np.searchsorted(begin, starts))]
    yield np.zeros(len(again), np.int64), np.searchsorted(begin[again], starts), np.searchsorted(begin[again], ends)


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier; ``weights`` holds each bucket's share in every class's score."""

    classes: list
    orders: tuple[int, ...]
    bits: int
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Scores before the softmax, one row per text; an empty text has the bias alone."""
        totals, counts = np.zeros((len(texts), len(self.classes))), np.zeros(len(texts))
        for block, owners, starts, ends in _blocks(texts):
            for buckets, low, high in _features(block, starts, ends, self.orders, self.bits):
                np.add.at(counts, owners, high - low)
                for c in range(len(self.classes)):
                    running = np.concatenate([[0.0], np.cumsum(self.weights[c][buckets], dtype=np.float64)])
                    np.add.at(totals[:, c], owners, running[high] - running[low])
        return totals / np.maximum(counts, 1)[:, None] + self.bias

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return softmax(self.scores(texts) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _histogram(text: bytes, orders: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and each one's share of its features."""
    counts = np.zeros(1 << bits, np.int64)
    for block, _, starts, ends in _blocks([text]):
        for buckets, low, high in _features(block, starts, ends, orders, bits):
            counts += np.bincount(buckets[low[0]:high[0]], minlength=1 << bits)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), (counts[found] / max(1, counts.sum())).astype(np.float32)


def train(texts: list[bytes], labels: list, classes: list | None = None, orders: tuple[int, ...] = (2, 3, 4),
          bits: int = 16, dimensions: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 1) -> SubwordModel:
    """Fit bucket vectors and softmax layer by stochastic gradient descent, one text at a time.

    ``classes`` defaults to the labels found. Without any text all classes stay equally likely.
    """
    classes = sorted(set(labels)) if classes is None else classes
    random = np.random.default_rng(seed)
    vectors = (random.standard_normal((1 << bits, dimensions)) * 0.1).astype(np.float32)
    layer = np.zeros((dimensions, len(classes)), np.float32)
    bias = np.zeros(len(classes), np.float32)
    known = [_histogram(t, orders, bits) for t in texts]
    target = [classes.index(y) for y in labels]
    steps, step = epochs * len(known), 0
    for _ in range(epochs):
        for i in random.permutation(len(known)):
            buckets, share = known[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[buckets]
            error = softmax(mean @ layer + bias)
            error[target[i]] -= 1
            if len(buckets):
                # Divided by the squared length of the shares, a step moves long and short texts alike.
                vectors[buckets] -= np.outer(share * (now / (share @ share)), layer @ error)
            layer -= now * np.outer(mean, error)
            bias -= now * 0.1 * error
    return SubwordModel(classes, orders, bits, np.ascontiguousarray((vectors @ layer).T), bias)
