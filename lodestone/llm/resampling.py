"""Drawing documents so that their words are distributed as in a target corpus.

Words and word pairs are hashed to buckets. A bucket weighs more the more
common it is in the target than in the documents. Documents are drawn without
replacement by the Gumbel trick: their mean weight plus a seeded noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.components import written
from lodestone.llm.word_crcs import feature_buckets
from lodestone.operators.relational import row_numbers


def _bytes(texts: pd.Series) -> list[bytes]:
    return [t or b"" for t in texts]


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall in each bucket; only sums leave a task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in feature_buckets(_bytes(batch["text"]), buckets):
                totals += np.bincount(found, minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": totals})

    sums = (texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's smoothed shares in target and source, floored."""
    s, t, n = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain, of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = len(batch)
            words, features, total = np.zeros((3, n), np.int64)
            for word_owners, owners, found in feature_buckets(_bytes(batch["text"]), len(gains)):
                words += np.bincount(word_owners, minlength=n)
                features += np.bincount(owners, minlength=n)
                total += np.bincount(owners, gains[found], minlength=n).astype(np.int64)  # exact below 2^53
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": words,
                                "n_features": features, "weight": total // np.maximum(features, 1)})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInPandas(run, "doc_id long, n_words long, n_features long, weight long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents so that their wording comes close to ``target``.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``.
    Returns ``doc_id``, ``n_features`` (words and pairs of neighbours),
    ``weight``, ``score`` and ``rank`` of every row: 1, 2, 3... for those
    drawn, best score first and then the smaller ``doc_id``; null for the
    rest. Only documents with ``min_words`` words are drawn. A null text has no
    words and weight 0; with an empty target all weights compare with an even
    distribution. Repeated rows are drawn one by one, and rows without
    ``doc_id`` come last among equals.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.log(-F.log(share)) * -1000)
    scored = written(weigh_documents(docs, gains).withColumn("score", F.col("weight") + noise), "weights")
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    ranked = row_numbers(able, [F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))
