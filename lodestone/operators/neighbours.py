"""Exact nearest neighbours among points, without comparing all pairs.

The reference points are gathered in balls around a few of them. A ball can be
left out for a query if even its nearest edge lies further away than k points
of another ball surely do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.session import cut_lineage

_MOST_BALLS = 1_000
_TASK_ROWS = 20_000  # points of a ball, or queries to it, that one task compares


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(a.shape[1])))


def _points(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["point"].to_numpy()).astype(float)


def _closest(queries: pd.DataFrame, refs: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` closest of ``refs`` for every query: smallest distance first, then the smaller id."""
    ids, points, targets = refs["id"].to_numpy(), _points(refs), _points(queries)
    k, found, step = min(k, len(refs)), [], max(1, 2_000_000 // len(refs))
    for at in range(0, len(queries), step):
        away = _distances(targets[at:at + step], points)
        limit = np.partition(away, k - 1, axis=1)[:, k - 1:k]
        query, ref = np.nonzero(away <= limit)
        order = np.lexsort((ids[ref], away[query, ref], query))
        query, ref = query[order], ref[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        query, ref = query[rank < k], ref[rank < k]
        found.append(pd.DataFrame({"qid": queries["id"].to_numpy()[at + query], "rid": ids[ref], "distance": away[query, ref]}))
    return pd.concat(found)


def nearest_points(queries: DataFrame, refs: DataFrame, id_col: str, features: Sequence[str], k: int) -> DataFrame:
    """``qid``, ``rank``, ``rid`` and ``distance`` of the ``k`` nearest rows of ``refs`` to every query.

    The distance is Euclidean over ``features``; ties go to the smaller id.
    Rows with a null feature are left out. With fewer than ``k`` reference rows, all
    are returned. Balls with very many points, or queries, are dealt to several
    tasks.
    """
    def as_points(df: DataFrame) -> DataFrame:
        return df.dropna(subset=list(features)).select(
            F.col(id_col).cast("long").alias("id"), F.array(*[F.col(f).cast("double") for f in features]).alias("point"))

    queries, refs = as_points(queries), cut_lineage(as_points(refs))
    schema = "qid long, rid long, distance double"
    n = refs.count()
    if not n:
        return queries.sparkSession.createDataFrame([], "qid long, rank int, rid long, distance double")
    drawn = refs.orderBy(F.xxhash64("id"), "id").limit(min(_MOST_BALLS, math.ceil(math.sqrt(n)))).collect()
    centres = np.unique([r["point"] for r in drawn], axis=0)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = _distances(_points(batch), centres)
                ball = away.argmin(axis=1)
                yield batch.assign(ball=ball, away=away[np.arange(len(batch)), ball])

    gathered = cut_lineage(refs.mapInPandas(gather, "id long, point array<double>, ball int, away double"))
    near = F.row_number().over(Window.partitionBy("ball", "part").orderBy("away"))
    # Each part of a ball names its own k innermost points, so that no task ranks a whole ball.
    inner = (gathered.withColumn("part", F.spark_partition_id()).withColumn("near", near).where(F.col("near") <= k)
             .groupBy("ball").agg(F.slice(F.sort_array(F.collect_list("away")), 1, k).alias("inner")))
    balls = gathered.groupBy("ball").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).join(inner, "ball").toPandas()
    at, radius = balls["ball"].to_numpy(), balls["radius"].to_numpy()
    # How far from a centre the k innermost points of its ball reach; endless for balls with fewer.
    reach = np.array([row[-1] if len(row) == k else np.inf for row in balls["inner"]])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = _distances(_points(batch), centres[at])
                bound = (away + reach).min(axis=1, keepdims=True)
                query, ball = np.nonzero(away - radius <= bound * (1 + 1e-9))
                yield batch.iloc[query].assign(ball=at[ball])

    routed = cut_lineage(queries.mapInPandas(route, "id long, point array<double>, ball int"))
    parts = [F.ceil(F.col(c) / _TASK_ROWS).cast("int").alias(p) for c, p in (("n", "r_parts"), ("asked", "q_parts"))]
    sizes = F.broadcast(gathered.groupBy("ball").agg(F.count(F.lit(1)).alias("n"))  # a row for each ball
                        .join(routed.groupBy("ball").agg(F.count(F.lit(1)).alias("asked")), "ball").select("ball", *parts))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(sizes, "ball").select(
            "ball", "id", "point", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    keys = ["ball", "q_parts", "r_parts"]
    local = (dealt(routed, "q_parts", "r_parts").groupBy(*keys)
             .cogroup(dealt(gathered, "r_parts", "q_parts").groupBy(*keys))
             .applyInPandas(lambda q, r: _closest(q, r, k) if len(q) and len(r) else pd.DataFrame(
                 {"qid": [], "rid": [], "distance": []}), schema))
    rank = F.row_number().over(Window.partitionBy("qid").orderBy("distance", "rid"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("qid", "rank", "rid", "distance")
