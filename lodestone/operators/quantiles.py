"""Exact order statistics and quantiles without sorting a whole group in one task.

Values are first counted per distinct value (a map-side combined aggregate).
Each group's distinct values are then cut into buckets at approximate
quantile bounds, bucket totals give every bucket its rank offset, and only
the values inside one bucket are ordered together. A hot group is therefore
spread over many window tasks, and repeated values cost one row each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def _keys(by: Sequence[str]) -> list[str]:
    return list(by) if by else ["_all"]


def value_counts_table(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """(by..., v, c): non-null values of ``value`` as double with their multiplicity."""
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*by, v.cast("double").alias("v"))
    if not by:
        base = base.withColumn("_all", F.lit(0))
    return base.filter(F.col("v").isNotNull()).groupBy(*_keys(by), "v").agg(F.count("*").alias("c"))


def ranked(freq: DataFrame, by: Sequence[str] = (), buckets: int = BUCKETS,
           targets: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add 0-based rank ranges [start, end) and group size ``n`` to a (by..., v, c) table.

    With ``targets`` (see :func:`rank_hits`) the column ``_targets`` holds
    those within the ranks of the value's bucket.
    """
    keys = _keys(by)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = freq.groupBy(*keys).agg(
        F.percentile_approx("v", probs, 10 * buckets).alias("_bounds"))
    fb = freq.join(bounds, keys).withColumn(
        "_b", F.size(F.filter("_bounds", lambda b: b < F.col("v")))).drop("_bounds")
    tot = fb.groupBy(*keys, "_b").agg(F.sum("c").alias("_bc"))
    wk = Window.partitionBy(*keys)
    tot = tot.withColumns({
        "_off": F.coalesce(F.sum("_bc").over(wk.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
        "n": F.sum("_bc").over(wk),
    })
    if targets is not None:
        tot = tot.withColumn("_targets", F.filter(targets(F.col("n")), lambda t: (t["rank"] >= F.col("_off")) & (
            t["rank"] < F.col("_off") + F.col("_bc"))))
    tot = tot.drop("_bc")
    wb = Window.partitionBy(*keys, "_b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    out = fb.join(tot, keys + ["_b"]).withColumn("end", F.col("_off") + F.sum("c").over(wb))
    return out.withColumn("start", F.col("end") - F.col("c")).drop("_off", "_b")


def rank_hits(freq: DataFrame, targets: Callable[[Column], Column],
              by: Sequence[str] = ()) -> DataFrame:
    """Values at wanted ranks.

    ``targets(n)`` returns an array of structs with a 0-based ``rank`` field
    (plus any tag fields) for a group of ``n`` values. The result has one row
    per group and target: (by..., tag fields..., rank, v, n).
    """
    r = ranked(freq, by, targets=targets)
    hits = F.filter("_targets",
                    lambda t: (t["rank"] >= F.col("start")) & (t["rank"] < F.col("end")))
    return r.select(*_keys(by), "v", "n", F.explode(hits).alias("t")).select(
        *_keys(by), "t.*", "v", "n")


def quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
              by: Sequence[str] = ()) -> DataFrame:
    """Exact p-quantiles with linear interpolation between order statistics.

    Same definition as pandas ``quantile``, NumPy's default and DuckDB
    ``quantile_cont``: h = p·(n-1), value = x[floor h] + (h - floor h)·(x[ceil h] - x[floor h]).
    Returns (by..., p, value, n).
    """
    plist = [float(p) for p in probs]

    def targets(n: Column) -> Column:
        items = []
        for p in plist:
            h = F.lit(p) * (n - 1).cast("double")
            items.append(F.struct(F.lit(p).alias("p"), F.lit("lo").alias("kind"),
                                  F.floor(h).alias("rank")))
            items.append(F.struct(F.lit(p).alias("p"), F.lit("hi").alias("kind"),
                                  F.ceil(h).alias("rank")))
        return F.array(*items)

    hits = rank_hits(value_counts_table(df, value, by), targets, by)
    agg = hits.groupBy(*_keys(by), "p").agg(
        F.max(F.when(F.col("kind") == "lo", F.col("v"))).alias("_lo"),
        F.max(F.when(F.col("kind") == "hi", F.col("v"))).alias("_hi"),
        F.first("n").alias("n"))
    h = F.col("p") * (F.col("n") - 1).cast("double")
    frac = h - F.floor(h)
    out = agg.select(*_keys(by), "p",
                     (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("value"), "n")
    return out.drop("_all") if not by else out


def quantile_columns(df: DataFrame, value: str | Column, probs: Sequence[float],
                     names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Quantiles pivoted to one column per probability: (by..., names..., n)."""
    q = quantiles(df, value, probs, by)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(nm)
            for p, nm in zip(probs, names)]
    if not by:
        return q.agg(*aggs, F.max("n").alias("n"))
    return q.groupBy(*by).agg(*aggs, F.max("n").alias("n"))
