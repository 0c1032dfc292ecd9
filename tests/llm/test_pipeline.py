"""All corpus stages together, from documents to packed sequences, on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

from lodestone.llm.tokens import ChunkEncoder, tokenizer_path
from lodestone.session import run_dir

corpus_pipeline = pytest.importorskip("corpus_pipeline")

GOOD = "the of and walking thing that house with river stone bridge market farmer winter".split()


def made_up(n: int) -> list[str]:
    random = np.random.default_rng(7)
    return [" ".join(random.choice(GOOD, 60)) for _ in range(n)]


def write(spark, texts):
    """Documents with good prose, shouting, a near copy, a benchmark passage and personal data, and columns with common names."""
    folder = run_dir(spark, "corpus")
    docs = [(i, t, "en", "a", None if t is None else len(t), 1, "x") for i, t in texts]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int, start int, ids string").repartition(
        3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int("!!" not in (t or "!!")), 0) for i, t in texts if i < 200],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", "one two three four five six seven eight nine ten eleven")],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_from_documents_to_token_ids(spark):
    prose = made_up(240)
    texts = [(i, t if i % 4 else t.upper().replace(" ", "!! ")) for i, t in enumerate(prose)]
    texts += [(300, prose[1]), (301, prose[2] + " one two three four five six seven eight nine ten " + prose[3]),
              (302, prose[5] + " ann.34@mail7.example.com " + prose[6]), (303, prose[7] + " " + " ".join(prose * 20))]
    found = corpus_pipeline.run(spark, write(spark, texts)).toPandas()
    kept = {i: np.concatenate(rows.sort_values("start")["ids"].tolist()) for i, rows in found.groupby("doc_id")}
    good = {i for i, _ in texts if i < 240 and i % 4}
    assert len(good - set(kept)) <= 2 and not {i for i, _ in texts if i < 240 and i % 4 == 0} & set(kept)
    assert not {300, 301} & set(kept) and {302, 303} <= set(kept)
    encoder = ChunkEncoder(tokenizer_path("word_bpe_49k.json"))
    for i in (1, 303):
        assert np.array_equal(kept[i], np.append(encoder.encode([dict(texts)[i]])[0], 2))
    from tokenizers import Tokenizer
    text = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")).decode(kept[302].tolist())
    plain = text.replace("</w>", "").replace(" ", "")
    assert "@mail7.example.com" in plain and "ann.34" not in plain
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        assert sum(map(len, rows["ids"])) == rows["length"].sum() <= 4096


def test_stages_of_an_empty_table(spark):
    folder = write(spark, [(1, "gone")])
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
    assert empty.count() == 0 and "ids" in empty.columns
