"""The numbers behind exploratory charts, computed over all rows.

Histograms, counts, box plots, quantile and Q-Q curves, kernel densities,
correlations, binned scatter and pair grids, regression and mean lines,
LOESS curves and map classes. Each is a grouped aggregate; bounds that a
later step needs are either a handful of scalars brought back as literals or
a small per-group table joined back (broadcast by adaptive execution when its
measured size allows).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import col_of, safe_div
from lodestone.operators.quantiles import (quantile_columns, quantiles, rank_hits,
                                           value_counts_table)


# ----------------------------------------------------------------- histograms
def numpy_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``v`` in [lo, hi], as NumPy's ``histogram`` assigns it.

    Bins are half-open except the last, which includes ``hi``; values outside
    the range give null. The first guess from the scaled offset is corrected
    against the edges ``lo + i·(hi-lo)/bins``, exactly as NumPy does.
    """
    step = (hi - lo) / F.lit(float(bins))
    guess = F.floor((v - lo) * (F.lit(float(bins)) / (hi - lo))).cast("long")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    dec = F.when(v < lo + guess.cast("double") * step, guess - 1).otherwise(guess)
    inc = F.when((v >= lo + (dec + 1).cast("double") * step) & (dec != bins - 1), dec + 1
                 ).otherwise(dec)
    inside = (v >= lo) & (v <= hi)
    return F.when(inside, (inc + 1).cast("int"))


def _edges(lo: Column, hi: Column, b: Column, bins: int) -> tuple[Column, Column]:
    step = (hi - lo) / F.lit(float(bins))
    low = lo + (b - 1).cast("double") * step
    high = F.when(b == bins, hi).otherwise(lo + b.cast("double") * step)
    return low, high


def _widen(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return (F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi))


def histogram(df: DataFrame, value: str | Column, bins: int = 10,
              value_range: tuple[float, float] | None = None, by: Sequence[str] = (),
              shared_edges: bool = True) -> DataFrame:
    """Equal-width histogram: (by..., bin, low, high, n), empty bins with 0.

    Edges span the data's min and max (over all rows when ``shared_edges``,
    else per group), or ``value_range`` when given. A constant column is
    widened by 0.5 on each side.
    """
    keys = list(by)
    data = df.select(*keys, col_of(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if value_range is not None:
        every = data.select(*keys).distinct() if keys else data.sparkSession.range(1).drop("id")
        bounds = every.withColumns(
            {"_lo": F.lit(float(value_range[0])), "_hi": F.lit(float(value_range[1]))})
    elif shared_edges or not keys:
        row = data.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        if row["lo"] is None:
            return data.select(*keys, F.lit(0).alias("bin"), F.lit(0.0).alias("low"),
                               F.lit(0.0).alias("high"), F.lit(0).cast("long").alias("n")).limit(0)
        lo, hi = float(row["lo"]), float(row["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        bounds = (data.select(*keys).distinct() if keys else data.sparkSession.range(1).drop("id"))
        bounds = bounds.withColumns({"_lo": F.lit(lo), "_hi": F.lit(hi)})
    else:
        bounds = data.groupBy(*keys).agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
        wl, wh = _widen(F.col("_lo"), F.col("_hi"))
        bounds = bounds.withColumns({"_lo": wl, "_hi": wh})
    if keys:
        binned = data.join(bounds, keys)
    else:
        b = bounds.first()
        binned = data.withColumns({"_lo": F.lit(b["_lo"]), "_hi": F.lit(b["_hi"])})
    counts = (binned.withColumn("bin", numpy_bin(F.col("v"), F.col("_lo"), F.col("_hi"), bins))
                    .filter(F.col("bin").isNotNull())
                    .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    low, high = _edges(F.col("_lo"), F.col("_hi"), F.col("bin"), bins)
    return (grid.join(counts, keys + ["bin"], "left")
                .select(*keys, "bin", low.alias("low"), high.alias("high"),
                        F.coalesce(F.col("n"), F.lit(0)).alias("n")))


EPOCH = "1970-01-01 00:00:00"


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), col_of(ts))


def micros_to_ntz(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, F.lit(EPOCH).cast("timestamp_ntz"))


def date_histogram(df: DataFrame, ts: str, bins: int) -> DataFrame:
    """Equal time bins between the earliest and latest timestamp: (bin, bin_start, bin_end, n).

    Bin membership is exact integer arithmetic on microseconds; edges are
    truncated to whole microseconds.
    """
    t = df.select(ntz_micros(ts).alias("t")).filter(F.col("t").isNotNull())
    row = t.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    lo, hi = int(row["lo"]), int(row["hi"])
    span = max(hi - lo, 1)
    b = F.least(F.floor((F.col("t") - F.lit(lo)) * F.lit(bins) / F.lit(span)) + 1, F.lit(bins))
    counts = t.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    start = F.lit(lo) + F.floor((F.col("bin") - 1).cast("double") * F.lit(span / bins)).cast("long")
    end = F.when(F.col("bin") == bins, F.lit(hi)).otherwise(
        F.lit(lo) + F.floor(F.col("bin").cast("double") * F.lit(span / bins)).cast("long"))
    return grid.join(counts, "bin", "left").select(
        "bin", micros_to_ntz(start).alias("bin_start"), micros_to_ntz(end).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"))


# ----------------------------------------------------------------- box plots
def box_fences(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """(by..., q1, median, q3, iqr, low_fence, high_fence, n) with interpolated quartiles."""
    q = quantile_columns(df, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"iqr": iqr, "low_fence": F.col("q1") - 1.5 * iqr,
                          "high_fence": F.col("q3") + 1.5 * iqr})


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts.

    Whiskers and outliers are computed from the per-value counts, so the
    second pass reads one row per distinct value, not every input row.
    """
    fences = box_fences(df, value, by)
    freq = value_counts_table(df, value, by)
    j = freq.join(fences, list(by))
    inside = (F.col("v") >= F.col("low_fence")) & (F.col("v") <= F.col("high_fence"))
    stats = j.groupBy(*by).agg(
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("c"))), F.lit(0)).cast("long").alias("n_outliers"))
    return fences.join(stats, list(by)).select(
        *by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def box_outliers(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Rows whose value lies strictly outside their group's box-plot fences, with the fences."""
    fences = box_fences(df, value, by).select(*by, "low_fence", "high_fence")
    return (df.filter(F.col(value).isNotNull()).join(fences, list(by))
              .filter((F.col(value) < F.col("low_fence")) | (F.col(value) > F.col("high_fence"))))


# ----------------------------------------------------------------- quantile views
def prob_grid(step: float, start: float, stop: float) -> list[float]:
    n = int(round((stop - start) / step))
    return [round(start + i * step, 10) for i in range(n + 1)]


def normal_quantile(p: float) -> float:
    return NormalDist().inv_cdf(p)


def qq_normal(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Quantiles of the standardised values (group mean and sample std) against normal quantiles.

    Standardising is monotone, so the sample quantiles are those of the raw
    values shifted and scaled; no second pass over the rows is needed.
    """
    q = quantiles(df, value, probs, by)
    mom = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s"))
    spark = df.sparkSession
    normal = spark.createDataFrame([(float(p), normal_quantile(float(p))) for p in probs],
                                   "p double, normal_q double")
    out = q.join(mom, list(by)) if by else q.withColumns(
        {"_m": F.lit(mom.first()["_m"]), "_s": F.lit(mom.first()["_s"])})
    out = out.withColumn("sample_q", safe_div(F.col("value") - F.col("_m"), F.col("_s")))
    return out.join(F.broadcast(normal), "p").select(*by, "p", "sample_q", "normal_q")


def qq_two_sample(df: DataFrame, a: str, b: str, probs: Sequence[float], by: Sequence[str],
                  names: tuple[str, str]) -> DataFrame:
    qa = quantiles(df, a, probs, by).select(*by, "p", F.col("value").alias(names[0]))
    qb = quantiles(df, b, probs, by).select(*by, "p", F.col("value").alias(names[1]))
    return qa.join(qb, list(by) + ["p"], "full")


# ----------------------------------------------------------------- densities
def kernel_density(df: DataFrame, value: str, by: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, Scott bandwidth ``s·n^(-1/5)``.

    The sum runs over distinct values weighted by their counts; each distinct
    value meets every grid point of its group (``points`` rows per value),
    then one grouped sum gives the curve.
    """
    keys = list(by)
    freq = value_counts_table(df, value, keys)
    stats = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_s"),
        F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    stats = stats.filter((F.col("_n") > 1) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    lo = F.col("_mn") - 3 * F.col("_h")
    hi = F.col("_mx") + 3 * F.col("_h")
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points)))).withColumn(
        "x", lo + (F.col("point") - 1).cast("double") * (hi - lo) / F.lit(float(points - 1)))
    j = freq.join(grid, keys)
    z = (F.col("x") - F.col("v")) / F.col("_h")
    kern = F.exp(-0.5 * z * z) / (F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return j.groupBy(*keys, "point", "x").agg(
        (F.sum(F.col("c") * kern) / F.first("_n")).alias("density"))


# ----------------------------------------------------------------- relationships
def _pairwise_moments(k: int):
    """mapInPandas body: per-partition centred co-moments of every column pair."""
    import numpy as np
    import pandas as pd

    def run(batches):
        parts = [b for b in batches]
        if not parts:
            return
        x = pd.concat(parts, ignore_index=True).to_numpy(dtype=float)
        m = ~np.isnan(x)
        rows = []
        for i in range(k):
            for j in range(i, k):
                both = m[:, i] & m[:, j]
                n = int(both.sum())
                if n == 0:
                    continue
                a, b = x[both, i], x[both, j]
                ma, mb = a.mean(), b.mean()
                da, db = a - ma, b - mb
                rows.append((i, j, n, ma, mb, float(da @ da), float(db @ db), float(da @ db)))
        yield pd.DataFrame(rows, columns=["i", "j", "n", "ma", "mb", "saa", "sbb", "sab"])
    return run


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation and pair count for every ordered pair, over pairwise-complete rows.

    Each partition computes centred co-moments of every column pair with
    NumPy (one row per pair and partition). The partials are merged by Spark
    with the exact parallel formula: a window over each pair gives the pooled
    means, then one grouped sum adds each partition's co-moment and its
    between-partition term ``n_p (ma_p - MA)(mb_p - MB)``. The result is
    ``len(cols)²`` rows. A constant column or fewer than two rows gives null.
    """
    k = len(cols)
    spark = df.sparkSession
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = data.mapInPandas(_pairwise_moments(k), schema="i int, j int, n long, ma double, "
                                                          "mb double, saa double, sbb double, sab double")
    pair = Window.partitionBy("i", "j")
    n_all = F.sum("n").over(pair)
    pooled = parts.select("*", n_all.alias("_n"),
                          (F.sum(F.col("n") * F.col("ma")).over(pair) / n_all).alias("_ma"),
                          (F.sum(F.col("n") * F.col("mb")).over(pair) / n_all).alias("_mb"))
    da, db = F.col("ma") - F.col("_ma"), F.col("mb") - F.col("_mb")
    merged = pooled.groupBy("i", "j").agg(
        F.first("_n").alias("n"), F.first("_ma").alias("ma"), F.first("_mb").alias("mb"),
        F.sum(F.col("saa") + F.col("n") * da * da).alias("saa"),
        F.sum(F.col("sbb") + F.col("n") * db * db).alias("sbb"),
        F.sum(F.col("sab") + F.col("n") * da * db).alias("sab"))
    # Both orders of every pair: the upper triangle as computed, the lower one mirrored.
    both = merged.unionByName(merged.filter(F.col("i") != F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "n", F.col("mb").alias("ma"),
        F.col("ma").alias("mb"), F.col("sbb").alias("saa"), F.col("saa").alias("sbb"), "sab"))
    grid = spark.createDataFrame([(i, j) for i in range(k) for j in range(k)], "i int, j int")
    full = grid.join(F.broadcast(both), ["i", "j"], "left").fillna(0, ["n"])
    n = F.col("n").cast("double")
    # Rounding of partition means can leave a constant column a tiny spread.
    flat_a = F.col("saa") <= F.lit(1e-20) * n * (1 + F.col("ma") * F.col("ma"))
    flat_b = F.col("sbb") <= F.lit(1e-20) * n * (1 + F.col("mb") * F.col("mb"))
    ok = (F.col("n") >= 2) & ~flat_a & ~flat_b
    raw = F.col("sab") / F.sqrt(F.col("saa") * F.col("sbb"))
    corr = F.when(ok, F.when(F.col("i") == F.col("j"), F.lit(1.0))
                  .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))))
    names = F.array(*[F.lit(c) for c in cols])
    return full.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                       F.element_at(names, F.col("j") + 1).alias("col_b"),
                       corr.cast("double").alias("corr"), F.col("n").cast("bigint").alias("n"))


def global_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Min and max of each column over non-null values (one small aggregate)."""
    row = df.agg(*[F.min(c).alias(f"mn_{c}") for c in cols],
                 *[F.max(c).alias(f"mx_{c}") for c in cols]).first()
    return {c: (row[f"mn_{c}"], row[f"mx_{c}"]) for c in cols}


def equal_bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based equal-width bin with the maximum in the last bin; one bin if lo == hi."""
    if lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(1))
    raw = F.floor((v - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(bins)) + 1
    # ``least`` skips nulls, so a missing value must be kept out explicitly.
    return F.when(v.isNotNull(), F.least(raw, F.lit(bins)).cast("int"))


def scatter_grid(df: DataFrame, x: str, y: str, by: Sequence[str], bins: int = 20) -> DataFrame:
    """Counts per cell of an equal-width ``bins`` × ``bins`` grid over global ranges."""
    data = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    bd = global_bounds(data, [x, y])
    return data.groupBy(*by, equal_bin(F.col(x), *bd[x], bins).alias("x_bin"),
                        equal_bin(F.col(y), *bd[y], bins).alias("y_bin")).agg(
        F.count(F.lit(1)).alias("n"))


def pair_grid(df: DataFrame, cols: Sequence[str], hue: str, bins: int = 10) -> DataFrame:
    """Binned counts for every ordered pair of columns, marginals on the diagonal, per hue.

    Every column is binned once; each row then fans out into one struct per
    pair before a single grouped count.
    """
    bd = global_bounds(df, cols)
    binned = df.select(hue, *[equal_bin(F.col(c), *bd[c], bins).alias(c) for c in cols])
    items = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("bin_a"),
                      F.col(b).alias("bin_b")) for a in cols for b in cols]
    tall = binned.select(hue, F.explode(F.array(*items)).alias("r")).select(hue, "r.*")
    return (tall.filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
                .groupBy("a", "b", hue, "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n")))


def regression_line(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Least-squares line per group with what a 95% band needs (n, x mean, sxx, residual std)."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    g = df.groupBy(*by).agg(
        F.regr_slope(yc, xc).alias("_slope"), F.regr_intercept(yc, xc).alias("_icpt"),
        F.regr_r2(yc, xc).alias("_r2"), F.regr_count(yc, xc).alias("n"),
        F.regr_avgx(yc, xc).alias("_xm"), F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_syy(yc, xc).alias("_syy"), F.regr_sxy(yc, xc).alias("_sxy"))
    ok = (F.col("n") >= 3) & (F.col("_sxx") > 0)
    rss = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    return g.select(
        *by, F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_icpt")).alias("intercept"), F.when(ok, F.col("_r2")).alias("r2"),
        "n", F.when(ok, F.col("_xm")).alias("x_mean"), F.when(ok, F.col("_sxx")).alias("sxx"),
        F.when(ok, F.sqrt(rss / (F.col("n") - 2))).alias("s"))


def mean_line(df: DataFrame, x: str, y: str, by: Sequence[str], z: float = 1.96) -> DataFrame:
    """Mean of ``y`` per ``x`` and group with a normal interval, plus the overall mean."""
    g = df.filter(F.col(y).isNotNull()).groupBy(*by, x).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("sd"))
    half = F.lit(z) * F.col("sd") / F.sqrt(F.col("n").cast("double"))
    one = F.col("n") == 1
    # The overall mean is one scalar of a partial aggregate, not a window over all groups.
    overall = df.filter(F.col(y).isNotNull()).agg(F.avg(F.col(y).cast("double"))).first()[0]
    return g.select(*by, x, "n", "mean", F.when(~one, F.col("sd")).alias("sd"),
                    F.when(~one, F.col("mean") - half).alias("lo"),
                    F.when(~one, F.col("mean") + half).alias("hi"),
                    F.lit(overall).cast("double").alias("overall"))


def loess(df: DataFrame, x: str, y: str, frac: float = 0.3, points: int = 50) -> DataFrame:
    """Local linear regression (tricube weights) on an even grid over the range of ``x``.

    Rows are reduced to per-distinct-``x`` sums first. For each grid point the
    radius is the q-th smallest distance (q = ceil(frac·N)), found with the
    exact order-statistic job; five weighted sums then give the local line.
    """
    data = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("t"), F.col(y).cast("double").alias("yv"))
    per_t = data.groupBy("t").agg(F.count(F.lit(1)).alias("c"), F.sum("yv").alias("sy"))
    row = per_t.agg(F.min("t").alias("lo"), F.max("t").alias("hi"),
                    F.sum("c").alias("n")).first()
    if row["n"] is None:
        return df.sparkSession.createDataFrame([], "point int, x double, fitted double")
    lo, hi, n = float(row["lo"]), float(row["hi"]), int(row["n"])
    q = int(math.ceil(frac * n))
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("point"),
                                        F.lit(lo + i * step if i < points - 1 else hi).alias("gx"))
                               for i in range(points)]))
    dist = per_t.select("t", "c", "sy", grid.alias("g")).select(
        "g.point", "g.gx", "t", "c", "sy", F.abs(F.col("t") - F.col("g.gx")).alias("dist"))
    freq = dist.groupBy("point", F.col("dist").alias("v")).agg(F.sum("c").alias("c"))
    radius = rank_hits(freq, lambda nn: F.array(F.struct(F.lit(q - 1).cast("long").alias("rank"))),
                       ["point"]).select("point", F.col("v").alias("d"))
    j = dist.join(radius, "point")
    u = F.col("dist") / F.col("d")
    w = F.when(F.col("d") == 0, F.lit(1.0)).otherwise(
        F.when(u < 1, F.pow(1 - F.pow(u, 3), 3)).otherwise(F.lit(0.0)))
    s = j.groupBy("point", "gx").agg(
        F.sum(w * F.col("c")).alias("sw"), F.sum(w * F.col("c") * F.col("t")).alias("swt"),
        F.sum(w * F.col("sy")).alias("swy"),
        F.sum(w * F.col("c") * F.col("t") * F.col("t")).alias("swtt"),
        F.sum(w * F.col("t") * F.col("sy")).alias("swty"))
    mt = F.col("swt") / F.col("sw")
    my = F.col("swy") / F.col("sw")
    vt = F.col("swtt") / F.col("sw") - mt * mt
    cty = F.col("swty") / F.col("sw") - mt * my
    fitted = F.when(vt > 1e-12 * (1 + mt * mt), my + cty / vt * (F.col("gx") - mt)).otherwise(my)
    return s.select(F.col("point").cast("int").alias("point"), F.col("gx").alias("x"),
                    fitted.alias("fitted"))


def region_classes(df: DataFrame, region: str, classes: int = 5) -> DataFrame:
    """Rows per region, sorted into ``classes`` evenly spaced count classes."""
    counts = df.filter(F.col(region).isNotNull()).groupBy(region).agg(
        F.count(F.lit(1)).alias("n"))
    b = counts.agg(F.min("n"), F.max("n")).first()
    mn, mx = F.lit(b[0]), F.lit(b[1])
    cls = F.when(mx == mn, F.lit(1)).otherwise(F.least(
        F.floor((F.col("n") - mn).cast("double") / (mx - mn).cast("double") * classes) + 1,
        F.lit(classes)))
    return counts.withColumn("class", cls.cast("int"))
