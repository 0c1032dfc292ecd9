"""Token ids, packing and token files: exact round trips on small made-up texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from lodestone.llm.packing import balanced_windows, pack, windows_within
from lodestone.llm.token_files import WaveletMatrix, read_token_files, write_token_files
from lodestone.llm.tokens import ChunkEncoder, tokenizer_path
from lodestone.session import run_dir

TEXTS = [None, "", " ", "One two, three.\nFour  five\n\n six \n seven", "it's 12 ’s É\tx <|endoftext|>", "word " * 3_000,
         " lead", "trail ", "a\r\n b", "   x", "One two, three."]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_equals_whole_encoding(name):
    encoder = ChunkEncoder(tokenizer_path(name), max_chunks=20)
    texts = [t or "" for t in TEXTS] + [f"new{i} words, {i}." for i in range(40)]
    for _ in range(2):
        assert all(np.array_equal(a, b) for a, b in zip(encoder.encode(texts), encoder._whole(texts)))


def test_each_different_chunk_of_a_batch_is_looked_up_once():
    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

    encoder = ChunkEncoder(tokenizer_path("byte_bpe_50k.json"))
    encoder._index = Counted()
    encoder.encode(["first" + " again" * 50 + " last", "other again"])
    assert encoder._index.asked == 2  # again, last


def test_windows_are_balanced_and_within_capacity():
    sizes = np.random.default_rng(1).integers(1, 900, 200).tolist()
    windows = balanced_windows(sizes, 10)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(200)) and max(sums) - min(sums) < 20
    assert len(windows_within([6, 6, 6], 10)) == 3  # two windows would do by size, but not without cutting
    assert balanced_windows([], 3) == []


def test_packing_places_every_id_once(spark):
    name = tokenizer_path("word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, length int")
    pieces = pack(docs, name, capacity=256, group=4).toPandas()
    encoder = ChunkEncoder(name)
    whole = {i: np.append(ids, np.uint32(2)) for i, ids in enumerate(encoder._whole([t or "" for t in TEXTS * 3]))}
    for doc_id, rows in pieces.sort_values("start").groupby("doc_id"):
        ids = whole.pop(doc_id)
        assert rows["start"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist()
        assert rows["length"].sum() == len(ids) and set(rows["doc_tokens"]) == {len(ids)}
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(rows["start"], rows["length"])] == rows["ids_crc32"].tolist()
    assert not whole
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        total = rows["length"].sum()
        assert rows["offset"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist() and total <= 256
        assert set(rows["sequence_length"]) == {total if total & (total - 1) == 0 else 256}
    assert pack(docs.limit(0), name).count() == 0


def test_wavelet_matrix_answers_like_the_plain_ids():
    ids = np.random.default_rng(0).integers(0, 50_000, 3_000).astype(np.uint32)
    ids[::5] = 13
    m = WaveletMatrix.build(ids)
    places = np.flatnonzero(ids == 13)
    assert np.array_equal(m.ids(), ids) and [m.access(i) for i in range(0, 3_000, 61)] == ids[::61].tolist()
    assert m.count(13) == len(places) and m.count(13, 1_234) == (places < 1_234).sum() and m.count(1 << 30) == 0
    assert [m.locate(13, k) for k in range(0, len(places), 17)] == places[::17].tolist()
    with pytest.raises(IndexError):
        m.locate(13, len(places))
    assert len(WaveletMatrix.build(np.zeros(0, np.uint32)).ids()) == 0


def test_token_files_round_trip(spark):
    name = tokenizer_path("byte_bpe_50k.json")
    docs = spark.createDataFrame([(100 - i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int").repartition(3)
    path = run_dir(spark, "token_files_test")
    write_token_files(docs, path, name, shard_ids=20)
    rows = read_token_files(spark, path).orderBy("doc_id").collect()
    ids = [np.append(i, np.uint32(2)) for i in ChunkEncoder(name)._whole([t or "" for t in reversed(TEXTS)])]
    assert [r["doc_id"] for r in rows] == [101 - len(TEXTS) + i for i in range(len(TEXTS))]
    assert [r["n_tokens"] for r in rows] == [len(i) for i in ids]
    assert [r["start"] for r in rows] == (np.cumsum([len(i) for i in ids]) - [len(i) for i in ids]).tolist()
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(i.tobytes()) for i in ids]
    empty = run_dir(spark, "token_files_test")
    write_token_files(docs.limit(0), empty, name)
    assert read_token_files(spark, empty).count() == 0
