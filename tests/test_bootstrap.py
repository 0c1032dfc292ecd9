"""Bootstrapped bands against plain resampling, on made-up rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestone.operators.bootstrap import bootstrap_sums, line_band, mean_band, replicate_weights
from lodestone.plans import rentals, specimens


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(11)
    x = rng.normal(40, 5, 900)
    return pd.DataFrame({"id": range(900), "kind": np.where(np.arange(900) % 3 == 0, "a", "b"), "x": x,
                         "y": 3 + 0.5 * x + rng.normal(0, 2, 900)})


def test_weights_are_poisson_and_sums_are_exact(spark, rows):
    w = replicate_weights(np.random.default_rng(1).integers(-2**62, 2**62, 5000), 101)
    assert w.shape == (5000, 102) and (w[:, 0] == 1).all()
    assert w[:, 1:].mean() == pytest.approx(1, abs=0.01) and w[:, 1:].var() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(w[:, 1:].T) - np.eye(101)).max() < 0.08
    df = spark.createDataFrame(rows)
    got = bootstrap_sums(df, ["id"], {"s": F.col("y")}, ["kind"], 20, 7).toPandas().set_index(["kind", "replicate"])
    ids = df.select(F.xxhash64(F.lit(7), "id")).toPandas().iloc[:, 0].to_numpy()
    want = replicate_weights(ids, 20)
    for kind in "ab":
        here = (rows.kind == kind).to_numpy()
        np.testing.assert_allclose(got.loc[kind].sort_index().s, want[here].T @ rows.y[here])


def test_bands_match_resampling_and_ignore_partitions(spark, rows):
    df = spark.createDataFrame(rows)
    means = mean_band(df.repartition(7), ["id"], "y", ["kind"]).toPandas().set_index("kind")
    again = mean_band(df.coalesce(1), ["id"], "y", ["kind"]).toPandas().set_index("kind")
    pd.testing.assert_frame_equal(means.sort_index(), again.sort_index())
    lines = line_band(df, ["id"], "x", "y", ["kind"], 5).toPandas().set_index("kind")
    rng = np.random.default_rng(2)
    for kind, part in rows.groupby("kind"):
        picks = [part.iloc[rng.integers(0, len(part), len(part))] for _ in range(1000)]
        lo, hi = np.quantile([p.y.mean() for p in picks], [0.025, 0.975])
        assert means.n[kind] == len(part) and means["mean"][kind] == pytest.approx(part.y.mean())
        assert means.lo[kind] == pytest.approx(lo, abs=0.15 * (hi - lo)) and means.hi[kind] == pytest.approx(hi, abs=0.15 * (hi - lo))
        line = lines.loc[kind].sort_values("point")
        np.testing.assert_allclose(line.x, np.linspace(part.x.min(), part.x.max(), 5))
        np.testing.assert_allclose(line.fitted, np.polyval(np.polyfit(part.x, part.y, 1), line.x))
        drawn = np.quantile([np.polyval(np.polyfit(p.x, p.y, 1), line.x) for p in picks], [0.025, 0.975], axis=0)
        width = drawn[1] - drawn[0]
        assert (abs(line.lo - drawn[0]) < 0.2 * width).all() and (abs(line.hi - drawn[1]) < 0.2 * width).all()


def test_odd_groups_have_defined_bands(spark):
    df = spark.createDataFrame([(1, None, 1.0, 2.0), (2, None, 2.0, 4.0), (3, "one", 5.0, 1.0), (4, "none", 1.0, None)],
                               "id long, kind string, x double, y double")
    means = {r["kind"]: r for r in mean_band(df, ["id"], "y", ["kind"]).collect()}
    assert set(means) == {None, "one"} and means[None]["mean"] == 3 and means["one"]["lo"] == means["one"]["hi"] == 1
    lines = line_band(df, ["id"], "x", "y", ["kind"], 3).orderBy("point").collect()
    assert [(r["kind"], r["x"], round(r["fitted"], 9)) for r in lines] == [(None, 1.0, 2.0), (None, 1.5, 3.0), (None, 2.0, 4.0)]
    assert mean_band(df.limit(0), ["id"], "y", ["kind"]).count() == line_band(df.limit(0), ["id"], "x", "y", ["kind"]).count() == 0


def test_band_jobs_hold_their_lines(spark, sf0001):
    hours = rentals.rental_hourly_mean_band(spark, sf0001).toPandas()
    plain = rentals.rental_hourly_mean_line(spark, sf0001).toPandas()
    both = hours.merge(plain, on=["season", "hour"], suffixes=("", "_plain"))
    assert len(both) == len(hours) == len(plain) and (both.n == both.n_plain).all()
    np.testing.assert_allclose(both["mean"], both.mean_plain)
    assert (both.lo <= both["mean"]).all() and (both["mean"] <= both.hi).all()
    lines = specimens.specimen_bill_line_band(spark, sf0001).toPandas()
    assert (lines.groupby("species").size() == 100).all() and (lines.lo <= lines.hi).all()
