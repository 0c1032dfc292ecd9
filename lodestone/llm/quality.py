"""Document quality scores from a classifier trained on labelled documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.subwords import SubwordModel, train


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a split of documents that never changes."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3_000) -> SubwordModel:
    """Train on ``docs`` labelled 1 (good) or 0 in ``labels`` (``doc_id``, ``quality``).

    At most ``max_rows`` labelled documents are used, picked by a hash of their
    ids and read whole. Rows with a null id, label or text are left out. Without
    labelled documents every text will score 0.5.
    """
    picked = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
              .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
            .join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").limit(max_rows).collect())
    return train([bytes(r["text"]) for r in rows], [r["quality"] for r in rows], classes=[0, 1])


def quality_score(model: SubwordModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is good; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities([t or b"" for t in texts])[:, 1])

    return score(text.cast("binary"))


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on) for every row of ``docs``.

    Documents with ``held_out`` true are never learned from, whether labelled
    or not. Only ``doc_id`` and ``text`` are read from ``docs``.
    """
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    model = fit_quality(docs, labels.where(~held_out), max_rows)
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, max_rows: int = 3_000) -> DataFrame:
    """The rows of ``docs`` that the classifier scores 0.5 or more, with all their columns."""
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    model = fit_quality(docs, labels.where(~held_out), max_rows)
    return docs.where(quality_score(model, F.col("text")) >= 0.5)
