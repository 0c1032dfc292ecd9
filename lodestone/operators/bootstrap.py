"""Bootstrapped bands around mean and regression lines, in one pass over the rows.

Instead of drawing rows again and again, every row gets a weight in each
replicate: how often it was drawn, from a Poisson distribution with mean one.
The weights follow from a hash of the row's id, so the bands don't depend on how
rows are spread over tasks or on a task that runs twice. A task returns a few
weighted sums per group and replicate; Spark adds them up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLICATES = 1_000
_SLICE = 2_000  # rows whose weights are held at once
_GROUPS = 500  # groups whose sums a task holds before it passes them on
# How often a row is drawn, for each of 65,536 equally likely numbers.
_POISSON = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                           (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


def replicate_weights(rows: np.ndarray, replicates: int = REPLICATES) -> np.ndarray:
    """Weights of rows (by hashes of their ids) in every replicate; replicate 0 is the data itself."""
    blocks = np.arange(1, replicates // 4 + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = rows.astype(np.uint64)[:, None] + blocks
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # the SplitMix64 mixer
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    bits ^= bits >> np.uint64(31)
    drawn = _POISSON[bits.astype("<u8").view("<u2")[:, :replicates]]
    return np.concatenate([np.ones((len(rows), 1)), drawn], axis=1)


def bootstrap_sums(df: DataFrame, row_id: Sequence[str], values: Mapping[str, Column], by: Sequence[str],
                   replicates: int = REPLICATES, seed: int = 0) -> DataFrame:
    """(by..., replicate, weight, values...): weighted sums per group and replicate; replicate 0 has weights of one.

    ``row_id`` names the columns that tell rows apart; rows that share an id are
    drawn together. Null values count as zero.
    """
    names = [f"_v{i}" for i in range(len(values))]
    rows = df.select(F.to_json(F.struct(*by)).alias("_group"), F.xxhash64(F.lit(seed), *row_id).alias("_row"),
                     *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(n) for n, v in zip(names, values.values())])

    def table(sums: dict[str, np.ndarray]) -> pd.DataFrame:
        out = pd.DataFrame(np.concatenate(list(sums.values())), columns=["weight", *names])
        out.insert(0, "replicate", np.tile(np.arange(replicates + 1, dtype=np.int32), len(sums)))
        out.insert(0, "_group", np.repeat(list(sums), replicates + 1))
        return out

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for group, part in batch.groupby("_group"):
                held = np.column_stack([np.ones(len(part)), part[names].to_numpy()])
                ids = part["_row"].to_numpy()
                for at in range(0, len(part), _SLICE):
                    found = replicate_weights(ids[at:at + _SLICE], replicates).T @ held[at:at + _SLICE]
                    sums[group] = sums[group] + found if group in sums else found
                if len(sums) >= _GROUPS:
                    yield table(sums)
                    sums = {}
        if sums:
            yield table(sums)

    schema = "_group string, replicate int, weight double" + "".join(f", {n} double" for n in names)
    keys = F.from_json("_group", df.select(*by).schema)
    return (rows.mapInPandas(add_up, schema).groupBy("_group", "replicate")
            .agg(F.sum("weight").alias("weight"), *[F.sum(n).alias(v) for n, v in zip(names, values)])
            .select(*[keys[b].alias(b) for b in by], "replicate", "weight", *values))


def _band(value: Column, level: float) -> list[Column]:
    """The value in the data itself, and the bounds that hold ``level`` of the replicates' values."""
    drawn = F.when(F.col("replicate") > 0, value)
    return [F.max(F.when(F.col("replicate") == 0, value)), F.percentile(drawn, F.lit((1 - level) / 2)),
            F.percentile(drawn, F.lit((1 + level) / 2))]


def mean_band(df: DataFrame, row_id: Sequence[str], y: str, by: Sequence[str], level: float = 0.95,
              replicates: int = REPLICATES, seed: int = 0) -> DataFrame:
    """(by..., n, mean, lo, hi): mean of ``y`` per group with its bootstrapped band; null values are left out."""
    sums = bootstrap_sums(df.where(F.col(y).isNotNull()), row_id, {"_sum": F.col(y)}, by, replicates, seed)
    mean, lo, hi = _band(F.when(F.col("weight") > 0, F.col("_sum") / F.col("weight")), level)
    n = F.max(F.when(F.col("replicate") == 0, F.col("weight"))).cast("long")
    return sums.groupBy(*by).agg(n.alias("n"), mean.alias("mean"), lo.alias("lo"), hi.alias("hi"))


def line_band(df: DataFrame, row_id: Sequence[str], x: str, y: str, by: Sequence[str], points: int = 100,
              level: float = 0.95, replicates: int = REPLICATES, seed: int = 0) -> DataFrame:
    """(by..., point, x, fitted, lo, hi): least-squares line per group with its bootstrapped band.

    It is given at ``points`` even steps over the group's range of ``x``. Rows
    without ``x`` or ``y`` are left out; a group with one value of ``x`` has no line.
    """
    data = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    # Sums of squares around the overall means keep their digits.
    mx, my = (float(v or 0) for v in data.agg(F.avg(x), F.avg(y)).first())
    dx, dy = F.col(x).cast("double") - mx, F.col(y).cast("double") - my
    sums = bootstrap_sums(data, row_id, {"_x": dx, "_y": dy, "_xx": dx * dx, "_xy": dx * dy}, by, replicates, seed)
    w = F.col("weight")
    sxx = F.col("_xx") - F.col("_x") ** 2 / w
    lines = sums.where((w > 0) & (sxx > 1e-12 * F.col("_xx"))).select(
        *by, "replicate", ((F.col("_xy") - F.col("_x") * F.col("_y") / w) / sxx).alias("_slope"),
        (F.col("_x") / w).alias("_at"), (F.col("_y") / w).alias("_level"))
    ends = data.groupBy(*by).agg(F.min(x).cast("double").alias("_lo"), F.max(x).cast("double").alias("_hi"))
    same_group = [F.col(f"l.{b}").eqNullSafe(F.col(f"e.{b}")) for b in by]
    step = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("point") - 1) / max(points - 1, 1)
    grid = (lines.alias("l").join(ends.where("_hi > _lo").alias("e"), same_group)
            .select("l.*", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
            .withColumn("_grid", step))
    fitted, lo, hi = _band(my + F.col("_level") + F.col("_slope") * (F.col("_grid") - mx - F.col("_at")), level)
    return grid.groupBy(*by, "point", F.col("_grid").alias("x")).agg(fitted.alias("fitted"), lo.alias("lo"), hi.alias("hi"))
