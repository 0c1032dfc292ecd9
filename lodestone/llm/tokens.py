"""Fast exact encoding of many texts with a tokenizer file.

Texts are cut at single spaces, where the supported pre-tokenizers always cut
as well, and every distinct chunk is encoded once per worker.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_JOINED = 200


class ChunkEncoder:
    """Encodes texts to token ids, remembering the ids of chunks seen before.

    ``max_chunks`` bounds the memory; chunks met after that are encoded anew
    in every batch. Texts with runs of white space, or a space at the end, are encoded as a
    whole, because there a cut at a space could change the ids.
    """

    def __init__(self, path: str, max_chunks: int = 700_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._max_chunks = max_chunks
        # Bytes of text that each id stands for, spaces not counted.
        ending = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self._bytes[i] = len(token.removesuffix(ending).replace("\u0120", ""))
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _sizes(self, chunks: list[str]) -> np.ndarray:
        """Bytes of each chunk after normalisation, spaces not counted; fewer sizes if a chunk has the separator."""
        text = "\x1e".join(chunks)
        normalizer = self._tokenizer.normalizer
        data = np.frombuffer((normalizer.normalize_str(text) if normalizer else text).encode(), np.uint8)
        ends = np.append(np.flatnonzero(data == 0x1E), len(data))
        before = np.concatenate([[0], np.cumsum((data != 0x20) & (data != 0x1E))])
        return np.diff(before[ends], prepend=0)

    def _chunk_ids(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of chunks that each follow a space, one after another, and their counts."""
        joined = [" " + " ".join(chunks[i:i + _JOINED]) for i in range(0, len(chunks), _JOINED)]
        ids = np.concatenate(self._whole(joined))
        sizes, covered = self._sizes(chunks), self._bytes[ids]
        if len(sizes) != len(chunks) or not sizes.all() or sizes.sum() != covered.sum():
            alone = [self._whole([" " + c])[0] for c in chunks]  # where ids can't be told apart by length
            return np.concatenate(alone), np.array([len(i) for i in alone])
        begins = np.cumsum(covered) - covered
        owner = np.searchsorted(np.cumsum(sizes) - sizes, begins, side="right") - 1
        return ids, np.bincount(owner, minlength=len(chunks))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as ``Tokenizer.encode`` gives them without special tokens."""
        out: list[np.ndarray | None] = [None] * len(texts)
        simple = [i for i, t in enumerate(texts) if not _LOOSE_SPACE.search(t)]
        odd = sorted(set(range(len(texts))) - set(simple))
        for i, ids in zip(odd, self._whole([texts[i] for i in odd])):
            out[i] = ids
        if not simple:
            return out
        parts = pc.split_pattern(pa.array([texts[i] for i in simple], pa.large_string()), " ")
        edges, chunks = parts.offsets.to_numpy(), parts.flatten()
        first = self._whole(chunks.take(pa.array(edges[:-1])).to_pylist())
        later = np.ones(len(chunks), bool)
        later[edges[:-1]] = False
        rest = chunks.filter(pa.array(later)).dictionary_encode()
        names = rest.dictionary.to_pylist()  # each different chunk is looked up once
        place = np.fromiter(map(self._index.get, names, repeat(-1)), np.int64, len(names))
        missing = np.flatnonzero(place < 0)
        starts, lengths, known = self._starts, self._lengths, self._ids
        if len(missing):
            fresh = [names[i] for i in missing.tolist()]
            place[missing] = len(starts) + np.arange(len(fresh))
            ids, n = self._chunk_ids(fresh)
            starts = np.concatenate([starts, len(known) + np.cumsum(n) - n])
            lengths, known = np.concatenate([lengths, n]), np.concatenate([known, ids])
            if len(starts) <= self._max_chunks:
                self._index.update(zip(fresh, range(len(self._starts), len(starts))))
                self._starts, self._lengths, self._ids = starts, lengths, known
        at = place[rest.indices.to_numpy()]
        n = lengths[at]
        ends = np.cumsum(n)
        flat = known[np.repeat(starts[at] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]
        edges = np.concatenate([[0], ends])[edges - np.arange(len(edges))]  # without the first chunks
        for k, i in enumerate(simple):
            out[i] = np.concatenate([first[k], flat[edges[k]:edges[k + 1]]])
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file; it keeps its chunks between tasks."""
    return ChunkEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_batches(texts, limit: int = 4_000_000):
    """Row ranges (from, to) of consecutive texts with about ``limit`` characters each."""
    begin = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= limit:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)
