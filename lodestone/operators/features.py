"""Feature preparation and seeded, partition-independent splits."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_BUCKET_BITS = 10


def indicator(c: str | Column, level: object) -> Column:
    """0/1 int: the value equals ``level`` (null counts as not equal)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce((col == F.lit(level)).cast("int"), F.lit(0))


def one_hot(df: DataFrame, col: str, levels: Sequence[object], prefix: str | None = None,
            names: Sequence[str] | None = None) -> DataFrame:
    """One 0/1 column per listed level (explicit levels keep the schema data-independent)."""
    prefix = prefix if prefix is not None else col
    names = list(names) if names else [f"{prefix}_{lv}" for lv in levels]
    return df.withColumns({n: indicator(col, lv) for n, lv in zip(names, levels)})


def standardize(df: DataFrame, cols: Sequence[str], out: Mapping[str, str] | None = None,
                fit_on: DataFrame | None = None) -> DataFrame:
    """Centre and scale by the population std of non-null values; std 0 gives 0.

    The means and stds are one small aggregate (of ``fit_on`` when given),
    applied as literals, so scoring other rows never refits.
    """
    src = fit_on if fit_on is not None else df
    out = dict(out or {c: c for c in cols})
    row = src.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                  *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    exprs = {}
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        if m is None:
            exprs[out[c]] = F.lit(None).cast("double")
        elif not s:
            exprs[out[c]] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            exprs[out[c]] = (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(exprs)


def seeded_hash(seed: int, cols: Sequence[str | Column]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_rank(df: DataFrame, cols: Sequence[str], seed: int, by: Sequence[str] = (),
              name: str = "_rank") -> DataFrame:
    """0-based rank of each row in a seeded pseudo-random order, within ``by``.

    The order is the 64-bit hash of the row's ``cols``, so it does not depend
    on partitioning. Ranks are computed without a global sort: rows fall into
    hash-prefix buckets, bucket totals give each bucket its offset, and only
    the rows of one bucket are ordered together. Rows that are exactly equal
    share a hash and are interchangeable.
    """
    keys = list(by)
    h = seeded_hash(seed, cols)
    half = 1 << (RANK_BUCKET_BITS - 1)
    df = df.withColumn("_h", h).withColumn(
        "_hb", F.shiftright(F.col("_h"), 64 - RANK_BUCKET_BITS) + F.lit(half))
    tot = df.groupBy(*keys, "_hb").agg(F.count(F.lit(1)).alias("_bc"))
    wk = Window.partitionBy(*keys).orderBy("_hb")
    tot = tot.withColumn("_off", F.coalesce(F.sum("_bc").over(
        wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_bc")
    within = F.row_number().over(Window.partitionBy(*keys, "_hb").orderBy(
        "_h", *[F.col(c).asc_nulls_first() for c in cols]))
    return (df.join(tot, keys + ["_hb"])
              .withColumn(name, F.col("_off") + within - 1)
              .drop("_h", "_hb", "_off"))


def split_sizes(n: int, test: float, valid: float | None) -> tuple[int, int]:
    """Rows for (test, valid): ceil(test·n), then ceil(valid·m) of the remaining m."""
    t = int(math.ceil(test * n))
    v = int(math.ceil(valid * (n - t))) if valid else 0
    return t, v


def exact_split(df: DataFrame, cols: Sequence[str], test: float, valid: float | None = None,
                seed: int = 41, name: str = "split") -> DataFrame:
    """Label every row test / valid / train with exact part sizes, seeded by ``seed``."""
    n = df.count()
    t, v = split_sizes(n, test, valid)
    ranked = hash_rank(df, cols, seed)
    label = (F.when(F.col("_rank") < t, F.lit("test"))
              .when(F.col("_rank") < t + v, F.lit("valid")).otherwise(F.lit("train")))
    return ranked.withColumn(name, label).drop("_rank")


def repeated_kfold(df: DataFrame, id_col: str, k: int, repeats: int, seed: int) -> DataFrame:
    """(id, repeat, fold): each repeat an independent seeded permutation cut into k folds.

    Fold = rank mod k, so fold sizes within a repeat differ by at most one.
    """
    rep = df.select(id_col).withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    ranked = hash_rank(rep, [id_col, "repeat"], seed, by=["repeat"])
    return ranked.select(id_col, F.col("repeat").cast("int"),
                         F.pmod(F.col("_rank"), F.lit(k)).cast("int").alias("fold"))
