"""Forecasting jobs against reference SQL and NumPy brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lodestone.operators.seasonal import (auto_forecasts, fit_seasonal, seasonal_forecasts,
                                           seasonal_lags)


def _ar2(y):
    d = np.diff(y)
    x = np.column_stack([d[1:-1], d[:-2]])
    return np.linalg.solve(x.T @ x, x.T @ d[2:])


def _recurse(y, a, steps):
    d1, d2, level, out = y[-1] - y[-2], y[-2] - y[-3], y[-1], []
    for _ in range(steps):
        d = a[0] * d1 + a[1] * d2
        level += d
        out.append(level)
        d1, d2 = d, d1
    return np.array(out)


def _squared_error(y, a, p):
    """Squared one-step errors of the seasonal model with period 12, each computed from its definition."""
    d = np.diff(y)
    u = d[24:] - p[0] * d[12:-12] - p[1] * d[:-24]
    e = u[2:] - a[0] * u[1:-1] - a[1] * u[:-2]
    return float(e @ e)


def _seasonal_forecast(y, a, p, steps):
    d, out = list(np.diff(y)), []
    for _ in range(steps):
        u = [d[-k] - p[0] * d[-k - 12] - p[1] * d[-k - 24] for k in (1, 2)]
        d.append(p[0] * d[-12] + p[1] * d[-24] + a[0] * u[0] + a[1] * u[1])
        out.append(d[-1])
    return y[-1] + np.cumsum(out)


def _products(y, lags):
    d = np.diff(y)
    x = np.column_stack([d[max(lags) - lag:len(d) - lag] for lag in lags])
    return x.T @ x


def test_seasonal_fit_has_the_least_error_of_all_terms():
    rng = np.random.default_rng(4)
    day = np.sin(np.arange(900) * 2 * np.pi / 24) * 90
    for y in (np.cumsum(rng.normal(size=900)), day + rng.normal(size=900), day * rng.random(900)):
        fit = fit_seasonal(_products(y, seasonal_lags(2, 2, 12)), 2, 2)
        assert fit.sse == pytest.approx(_squared_error(y, fit.ar, fit.seasonal), rel=1e-8)
        for scale in (1e-4, 1e-2, 1):
            for step in rng.normal(size=(200, 4)) * scale:
                assert _squared_error(y, fit.ar + step[:2], fit.seasonal + step[2:]) >= fit.sse * (1 - 1e-9)


def test_seasonal_forecasts_of_short_constant_and_scaled_series(spark):
    rng = np.random.default_rng(8)
    noisy = np.round(50 + 20 * np.sin(np.arange(200) / 3) + rng.normal(size=200) * 5, 3)
    series = {1: np.full(60, 7.0), 2: noisy, 3: noisy * 100, 4: noisy[:30], 5: noisy[:31]}
    start = np.datetime64("2020-01-01T00", "s")
    rows = [(k, (start + np.timedelta64(i, "h")).item(), float(v)) for k, y in series.items() for i, v in enumerate(y)]
    table = spark.createDataFrame(rows, "k int, t timestamp_ntz, y double")
    got = {k: g.sort_values("step")["forecast"].to_numpy()
           for k, g in seasonal_forecasts(table, "k", "t", "y", 30).toPandas().groupby("k")}
    assert set(got) == {1, 2, 3, 5} and (got[1] == 7).all()
    np.testing.assert_allclose(got[3], got[2] * 100, rtol=1e-6)
    found = auto_forecasts(table, "k", "t", "y", (start + np.timedelta64(205, "h")).item()).toPandas()
    short = found[found.k == 4]
    assert (short.forecast == noisy[29]).all() and short.aic.isna().all() and len(short) == 205 - 29
