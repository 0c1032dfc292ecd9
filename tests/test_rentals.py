"""Rental preparation and exploratory jobs against reference SQL and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestone.plans import rentals, rentals_sql
from tests.oracle import assert_same_rows

CASES = [
    ("rental_hours_preparation", rentals_sql.RENTAL_HOURS_PREPARATION_SQL),
    ("rental_daily_rollup", rentals_sql.RENTAL_DAILY_ROLLUP_SQL),
    ("sql_view_aggregate", rentals_sql.SQL_VIEW_AGGREGATE_SQL),
    ("rental_correlation_matrix", rentals_sql.RENTAL_CORRELATION_MATRIX_SQL),
    ("rental_temperature_scatter_cells", rentals_sql.RENTAL_TEMPERATURE_SCATTER_CELLS_SQL),
    ("rental_hourly_mean_line", rentals_sql.RENTAL_HOURLY_MEAN_LINE_SQL),
    ("rental_quantile_curve", rentals_sql.RENTAL_QUANTILE_CURVE_SQL),
    ("rental_hour_bucket_box_stats", rentals_sql.RENTAL_HOUR_BUCKET_BOX_STATS_SQL),
    ("rental_outage_interpolation", rentals_sql.RENTAL_OUTAGE_INTERPOLATION_SQL),
    ("rental_baseline_metrics", rentals_sql.RENTAL_BASELINE_METRICS_SQL),
    ("rental_design_matrix", rentals_sql.RENTAL_DESIGN_MATRIX_SQL),
    ("rental_weather_day_types", rentals_sql.RENTAL_WEATHER_DAY_TYPES_SQL),
    ("rental_station_hour_profile", rentals_sql.RENTAL_STATION_HOUR_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(rentals, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(rentals, name)(spark, odd_dir), sql, odd_dir)


def test_unparseable_date_fails(spark):
    from lodestone.sources.tables import RENTAL_HOURS
    row = {f.name: None for f in RENTAL_HOURS.fields}
    row.update(station_id=1, date="31/13/2018", rented_bike_count=1, hour=1)  # made-up bad date
    raw = spark.createDataFrame([tuple(row[f.name] for f in RENTAL_HOURS.fields)], RENTAL_HOURS)
    with pytest.raises(Exception):
        rentals.prepare(raw).collect()


def test_split_sizes_and_repeatability(spark, sf001):
    a = rentals.rental_train_valid_test_split(spark, sf001)
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    n = sum(counts.values())
    t = math.ceil(0.2 * n)
    v = math.ceil(0.2 * (n - t))
    assert counts == {"test": t, "valid": v, "train": n - t - v}
    b = rentals.split_design(rentals.rental_design_matrix(spark, sf001).repartition(7)).select(
        *a.columns)
    assert a.exceptAll(b).count() == 0


def test_split_sizes_of_the_stated_example():
    from lodestone.operators.features import split_sizes
    t, v = split_sizes(8465, 0.2, 0.2)
    assert (8465 - t - v, v, t) == (5417, 1355, 1693)


def test_loess_matches_brute_force(spark, sf001):
    got = {r["point"]: r for r in rentals.rental_temperature_loess(spark, sf001).collect()}
    pdf = rentals.prepared(spark, sf001).select("temperature", "rented_bike_count").toPandas()
    pdf = pdf.dropna()
    t = pdf["temperature"].to_numpy(float)
    y = pdf["rented_bike_count"].to_numpy(float)
    q = math.ceil(0.3 * len(t))
    grid = np.linspace(t.min(), t.max(), 50)
    for i, x in enumerate(grid, start=1):
        dist = np.abs(t - x)
        d = np.sort(dist)[q - 1]
        w = np.ones_like(t) if d == 0 else np.where(dist < d, (1 - (dist / d) ** 3) ** 3, 0.0)
        mt, my = np.average(t, weights=w), np.average(y, weights=w)
        vt = np.average((t - mt) ** 2, weights=w)
        fit = my + np.average((t - mt) * (y - my), weights=w) / vt * (x - mt) if vt > 0 else my
        assert got[i]["x"] == pytest.approx(x, rel=1e-9, abs=1e-9)
        assert got[i]["fitted"] == pytest.approx(fit, rel=1e-6, abs=1e-6)
