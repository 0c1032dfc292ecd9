"""Language identification with a calibrated chance to be right."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.llm.quality import id_remainder
from lodestone.llm.subwords import SubwordModel, softmax, train

UNKNOWN = "und"


def _folded(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace")


def calibrated(model: SubwordModel, texts: list[bytes], labels: list[str],
               precision: float) -> tuple[SubwordModel, float]:
    """``model`` with the temperature that fits ``labels`` best, and the score to accept from.

    That is the lowest score at which the accepted ``texts`` reach ``precision``;
    if none does, or there are no texts, nothing below 1 is accepted.
    """
    if not texts:
        return model, 1.0
    scores = model.scores(texts)
    truth = np.array([model.classes.index(y) for y in labels])
    rows = np.arange(len(truth))
    model = replace(model, temperature=min(
        np.geomspace(0.25, 16, 25), key=lambda t: -np.log(softmax(scores / t)[rows, truth] + 1e-12).mean()))
    chance = softmax(scores / model.temperature)
    order = np.argsort(-chance.max(axis=1), kind="stable")
    right = (chance.argmax(axis=1) == truth)[order]
    reached = np.flatnonzero(np.cumsum(right) >= precision * (rows + 1))
    return model, float(chance.max(axis=1)[order[reached[-1]]]) if len(reached) else 1.0


def fit_language(docs: DataFrame, rows_per_language: int = 800,
                 precision: float = 0.99) -> tuple[SubwordModel, float] | None:
    """A model and its acceptance score from the ``lang`` of ``docs``; None if no row has one.

    At most ``rows_per_language`` documents of each language are read, picked
    by a hash of their ids; a fifth of them calibrate the scores.
    """
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL")
    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.select("doc_id", "lang").withColumn("n", first).where(F.col("n") <= rows_per_language)
    rows = (known.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .orderBy("doc_id", "lang", "text").collect())
    if not rows:
        return None
    texts, labels = [_folded(r["text"]) for r in rows], [r["lang"] for r in rows]
    model = train([t for i, t in enumerate(texts) if i % 5], [y for i, y in enumerate(labels) if i % 5],
                  classes=sorted(set(labels)), epochs=5)
    return calibrated(model, texts[::5], labels[::5], precision)


def identify_language(docs: DataFrame, rows_per_language: int = 800, precision: float = 0.99) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    Reads ``doc_id``, ``text`` and, to learn from, ``lang`` of the documents
    whose ``held_out`` is false. ``score`` is the calibrated chance that
    ``lang_pred`` is right. ``accepted`` is false where scores are too low for
    a share of ``precision`` to be right. A text that is null or has no letter
    is ``und`` with score 0, and so is every text if no language is known.
    """
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    fitted = fit_language(docs.where(~held_out), rows_per_language, precision)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if fitted is None:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    model, least = fitted

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        chance = model.probabilities([_folded(t) for t in texts])
        return pd.DataFrame({"lang": np.array(model.classes, object)[chance.argmax(axis=1)],
                             "score": chance.max(axis=1)})

    return (docs.select("doc_id", held_out.alias("held_out"), has_letter.alias("letters"),
                        predict("text").alias("found"))
            .select("doc_id", "held_out",
                    F.when(F.col("letters"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("letters"), F.col("found.score")).otherwise(0.0).alias("score"),
                    (F.col("letters") & (F.col("found.score") >= least)).alias("accepted")))
