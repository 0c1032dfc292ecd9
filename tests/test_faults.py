"""Rows that once gave a wrong result or none."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from lodestone.functions.distributions import t_quantile, t_two_sided_p
from lodestone.operators.explore import histogram
from lodestone.operators.linear import fit_glm
from lodestone.plans import funnel, rentals


def test_separated_classes_have_no_logistic_fit(spark):
    df = spark.createDataFrame([(float(i), float(i > 5)) for i in range(12)], "x double, y double")
    assert fit_glm(df, ["x"], "y", "binomial") is None


def test_fixed_range_histogram_of_an_all_null_column(spark):
    rows = histogram(spark.createDataFrame([(None,)], "v double"), "v", 4, (-1.0, 1.0)).collect()
    assert [r["n"] for r in rows] == [0] * 4


def test_student_t_matches_tables():
    assert t_two_sided_p(2.228, 10) == pytest.approx(0.05, abs=1e-4)
    assert t_two_sided_p(-12.706, 1) == pytest.approx(0.05, abs=1e-5)
    assert t_two_sided_p(1.96, 1e7) == pytest.approx(0.05, abs=1e-4)
    assert t_quantile(0.975, 30) == pytest.approx(2.0423, abs=1e-4)
    assert math.isnan(t_two_sided_p(float("nan"), 5))


def test_conversion_joins_once(spark, sf0001):
    plan = funnel.booking_conversion_by_segment(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" not in plan
    filled = funnel.cleaned(spark, sf0001)
    assert filled.where("m_guests IS NULL").count() == 0


def test_stage_durations_match_numpy(spark, sf0001):
    df = funnel.cleaned(spark, sf0001).toPandas()
    found = {(r["contact_channel_first"], r["stage"]): r for r in funnel.inquiry_stage_durations(spark, sf0001).collect()}
    for stage, a, b in (("to_acceptance", "ts_interaction_first", "ts_accepted_at_first"),
                        ("to_booking", "ts_accepted_at_first", "ts_booking_at")):
        hours = ((df[b] - df[a]).dt.total_seconds() / 3600).groupby(df["contact_channel_first"])
        for channel, h in hours:
            h = h.dropna()
            if len(h):
                r = found.pop((channel, stage))
                assert r["n"] == len(h)
                assert [r["q25"], r["q50"], r["q75"]] == pytest.approx(np.quantile(h, [0.25, 0.5, 0.75]).tolist(), abs=1e-6)
    assert not found


def test_daily_activity_sums_to_all_events(spark, sf0001):
    days = funnel.marketplace_daily_activity(spark, sf0001).toPandas()
    df = funnel.cleaned(spark, sf0001).toPandas()
    assert {n: int(days[n].sum()) for n in funnel.ACTIVITY} == {n: int(df[c].notna().sum()) for n, c in funnel.ACTIVITY.items()}
    assert len(days) == (days["day"].max() - days["day"].min()).days + 1


def test_hour_anomalies_match_pandas(spark, sf001):
    df = rentals.prepared(spark, sf001).where("functioning_day = 'Yes'").select("station_id", "season", "date_time", "rented_bike_count").toPandas()
    df = df.groupby(["station_id", "season", "date_time"], as_index=False)["rented_bike_count"].max()
    g = df.groupby(["station_id", "season", df["date_time"].dt.hour])["rented_bike_count"]
    z = (df["rented_bike_count"] - g.transform("mean")) / g.transform("std")
    found = rentals.rental_hour_anomalies(spark, sf001).toPandas()
    assert len(found) == (z.abs() > 3).sum() > 0
    assert sorted(found["z"]) == pytest.approx(sorted(z[z.abs() > 3]))
