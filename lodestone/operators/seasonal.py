"""Seasonal autoregressions of many series at once.

A model with p hourly and P seasonal terms predicts a value from its lags
i + period * j (i up to p, j up to P). Its squared error is a quadratic form in
the products of these lags, so one grouped sum per series holds all that a fit
needs, whatever the series' length. Fits then work on one short row per series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.operators.timeseries import positions


def seasonal_lags(p: int, seasonal: int, period: int) -> list[int]:
    """Lags i + period * j, ordered by j and then i; 0 comes first."""
    return [i + period * j for j in range(seasonal + 1) for i in range(p + 1)]


def lag_products(series: DataFrame, keys: Sequence[str], ts: str, value: str, lags: Sequence[int]) -> DataFrame:
    """One row per series with the sums of products of its lagged values.

    ``n`` counts the rows; ``n_full`` those for which every lag exists and
    isn't null. ``products`` sums, over these, the products of the lags taken
    in pairs (upper triangle, row by row), and ``sums`` the lags themselves.
    ``tail`` holds the last values in time order, as many as the longest lag.
    """
    keep = max(1, *lags)
    w = Window.partitionBy(*keys).orderBy(ts)
    rows = positions(series, keys, ts).select(
        *keys, ts, "pos", "n", F.col(value).cast("double").alias("_0"),
        *[F.lag(F.col(value).cast("double"), lag).over(w).alias(f"_{lag}") for lag in lags if lag])
    full = F.lit(True)
    for lag in lags:
        full = full & F.col(f"_{lag}").isNotNull()
    # Rows without all lags add nothing; null products are left out of a sum.
    x = [F.when(full, F.col(f"_{lag}")) for lag in lags]
    pairs = [F.sum(x[i] * x[j]) for i in range(len(x)) for j in range(i, len(x))]
    tail = F.sort_array(F.collect_list(F.when(F.col("pos") >= F.col("n") - keep, F.struct("pos", "_0"))))
    return rows.groupBy(*keys).agg(
        F.first("n").alias("n"), F.count_if(full).alias("n_full"), F.max(ts).alias("ts_last"),
        F.array(*[F.coalesce(s, F.lit(0.0)) for s in pairs]).alias("products"),
        F.array(*[F.coalesce(F.sum(v), F.lit(0.0)) for v in x]).alias("sums"),
        F.transform(tail, lambda t: t["_0"]).alias("tail"))


def square(products: Sequence[float], size: int) -> np.ndarray:
    """The symmetric matrix whose upper triangle ``products`` holds."""
    m = np.zeros((size, size))
    m[np.triu_indices(size)] = products
    return m + np.triu(m, 1).T


class SeasonalFit(NamedTuple):
    """``ar`` and ``seasonal`` terms and the sum of squared errors."""

    ar: np.ndarray
    seasonal: np.ndarray
    sse: float


def _filter(terms: np.ndarray) -> np.ndarray:
    return np.concatenate([[1.0], -terms])


def _best_terms(m: np.ndarray) -> np.ndarray:
    """Terms that minimise the quadratic form ``m`` at (1, -terms); the shortest if several do."""
    return np.linalg.lstsq(m[1:, 1:], m[1:, 0], rcond=1e-12)[0]


def _descend(m: np.ndarray, ar: np.ndarray, seasonal: np.ndarray) -> SeasonalFit:
    """Solve for one kind of terms given the other in turns, then finish with Newton steps."""
    p, s = len(ar), len(seasonal)
    cube = m.reshape(s + 1, p + 1, s + 1, p + 1)

    def error(ar: np.ndarray, seasonal: np.ndarray) -> float:
        c = np.kron(_filter(seasonal), _filter(ar))
        return float(c @ m @ c)

    best = error(ar, seasonal)
    for _ in range(200):
        b = _filter(seasonal)
        ar = _best_terms(np.einsum("j,jikl,k->il", b, cube, b))
        a = _filter(ar)
        seasonal = _best_terms(np.einsum("i,jikl,l->jk", a, cube, a))
        now = error(ar, seasonal)
        if best - now <= 1e-10 * best:
            best = min(best, now)
            break
        best = now
    for _ in range(50):
        a, b = _filter(ar), _filter(seasonal)
        slope = np.vstack([-np.kron(b, np.eye(p + 1)[1:]), -np.kron(np.eye(s + 1)[1:], a)])
        mc = m @ np.kron(b, a)
        curve = slope @ m @ slope.T
        mixed = mc.reshape(s + 1, p + 1)[1:, 1:].T
        curve[:p, p:] += mixed
        curve[p:, :p] += mixed.T
        step = np.linalg.lstsq(curve, slope @ mc, rcond=1e-12)[0]
        now = error(ar - step[:p], seasonal - step[p:])
        if not now <= best:
            break
        ar, seasonal, best = ar - step[:p], seasonal - step[p:], now
        if np.abs(step).max(initial=0) < 1e-13:
            break
    return SeasonalFit(ar, seasonal, max(0.0, best))


def fit_seasonal(m: np.ndarray, p: int, seasonal: int) -> SeasonalFit:
    """Terms with the least squared error, given the lag products ``m`` in the order of :func:`seasonal_lags`.

    The error can have several valleys, so the search starts from a grid of
    seasonal terms and from those of an unrestricted regression.
    """
    scale = m[0, 0]
    if not scale > 0:
        return SeasonalFit(np.zeros(p), np.zeros(seasonal), 0.0)
    m = m / scale
    starts = [np.zeros(seasonal)]
    if p and seasonal:  # with one kind of terms alone there is a single valley
        starts += [_best_terms(m)[p::p + 1], *map(np.array, product((-0.8, 0.0, 0.8), repeat=seasonal))]
    fits = [_descend(m, np.zeros(p), s) for s in starts]
    best = min(fits, key=lambda f: f.sse)
    return best._replace(sse=best.sse * scale)


def extend(tail: np.ndarray, fit: SeasonalFit, period: int, steps: int) -> np.ndarray:
    """The next ``steps`` values after ``tail``, each predicted from those before it."""
    p, s = len(fit.ar), len(fit.seasonal)
    lags = np.array(seasonal_lags(p, s, period)[1:], int)
    weights = -np.kron(_filter(fit.seasonal), _filter(fit.ar))[1:]
    values = np.concatenate([tail, np.zeros(steps)])
    for t in range(len(tail), len(values)):
        values[t] = weights @ values[t - lags] if len(lags) else 0.0
    return values[len(tail):]


def seasonal_forecasts(series: DataFrame, key: str, ts: str, value: str, steps: int, p: int = 2,
                       seasonal: int = 2, period: int = 12) -> DataFrame:
    """Forecast ``value`` of every series with an ARIMA(p,1,0)(seasonal,0,0)[period] without constant.

    Returns ``key``, ``step`` (1 to ``steps``), ``ts_last`` and ``forecast``.
    A series gives no rows unless four of its differences have all lags.
    """
    lags = seasonal_lags(p, seasonal, period)
    w = Window.partitionBy(key).orderBy(ts)
    change = F.col(value) - F.lag(value).over(w)
    fitted = lag_products(series.withColumn("_change", change), [key], ts, "_change", lags).where("n_full >= 4")
    last = series.groupBy(key).agg(F.max_by(value, ts).cast("double").alias("level"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                fit = fit_seasonal(square(r.products, len(lags)), p, seasonal)
                changes = extend(np.asarray(r.tail, float), fit, period, steps)
                yield pd.DataFrame({key: getattr(r, key), "step": np.arange(1, steps + 1, dtype=np.int32),
                                    "ts_last": r.ts_last, "forecast": r.level + np.cumsum(changes)})

    types = dict(series.dtypes)
    return fitted.join(last, key).mapInPandas(
        run, f"{key} {types[key]}, step int, ts_last {types[ts]}, forecast double")


class OrderChoice(NamedTuple):
    """A model with its number of differences and Akaike's criterion."""

    differences: int
    fit: SeasonalFit
    aic: float


def _unit_root(m: np.ndarray, sums: np.ndarray, n: int, lags: int) -> bool:
    """Whether a Dickey-Fuller test at 5% fails to reject a unit root.

    Regresses the change on a constant, the last level and ``lags`` earlier
    changes. ``m`` and ``sums`` hold the products and sums of levels 0 to
    ``lags`` + 1.
    """
    size = lags + 2
    full = np.zeros((size + 1, size + 1))
    full[:size, :size], full[size, :size], full[:size, size], full[size, size] = m[:size, :size], sums[:size], sums[:size], n
    columns = np.zeros((size + 1, size + 1))  # change, last level, earlier changes, constant
    columns[0, :2], columns[1, 1], columns[-1, -1] = (1, -1), 1, 1
    for i in range(lags):
        columns[2 + i, i + 1:i + 3] = 1, -1
    g = columns @ full @ columns.T
    inverse = np.linalg.pinv(g[1:, 1:], rcond=1e-12, hermitian=True)
    terms = inverse @ g[1:, 0]
    variance = max(0.0, g[0, 0] - terms @ g[1:, 0]) / max(1, n - size)
    spread = np.sqrt(variance * max(inverse[0, 0], 0.0))
    return not (spread > 0 and terms[0] / spread < -2.86)


def choose_order(products: Sequence[float], sums: Sequence[float], n: int, p: int, seasonal: int) -> OrderChoice | None:
    """Choose differencing by a unit-root test, then all orders up to ``p`` and ``seasonal`` by Akaike's criterion.

    ``products`` and ``sums`` belong to the levels at ``seasonal_lags(p + 1,
    seasonal, period)``. None if fewer rows have all lags than a fit needs.
    """
    width = p + 2
    if n <= p + seasonal + 2:
        return None
    sums = np.asarray(sums, float)
    m = square(products, len(sums))
    differences = int(_unit_root(m, sums, n, p))
    mean = sums[0] / n
    centred = m - mean * (sums[:, None] + sums) + n * mean * mean
    if differences:
        change = np.zeros(((p + 1) * (seasonal + 1), len(sums)))
        for row, (j, i) in enumerate(np.ndindex(seasonal + 1, p + 1)):
            change[row, j * width + i:j * width + i + 2] = 1, -1
        centred, width = change @ centred @ change.T, p + 1
    found = []
    for i, j in np.ndindex(p + 1, seasonal + 1):
        kept = [b * width + a for b in range(j + 1) for a in range(i + 1)]
        fit = fit_seasonal(centred[np.ix_(kept, kept)], i, j)
        found.append(OrderChoice(differences, fit, n * float(np.log(max(fit.sse, 1e-300) / n)) + 2 * (i + j + 1)))
    return min(found, key=lambda c: c.aic)


def auto_forecasts(series: DataFrame, key: str, ts: str, value: str, until: dt.datetime, p: int = 3,
                   seasonal: int = 2, period: int = 24) -> DataFrame:
    """Choose a seasonal autoregression for every hourly series and forecast with it up to ``until``.

    Returns ``key``, ``step``, ``ts_last``, ``forecast``, ``order`` and
    ``aic``. A series too short for the longest lag keeps its last value,
    which is the order (0,1,0)(0,0,0); its ``aic`` is null.
    """
    fitted = lag_products(series, [key], ts, value, seasonal_lags(p + 1, seasonal, period))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                steps = max(0, (until - r.ts_last) // dt.timedelta(hours=1))
                choice = choose_order(r.products, r.sums, r.n_full, p, seasonal)
                tail = np.asarray(r.tail, float)
                if choice is None:
                    order, values, aic = (0, 1, 0), np.repeat(tail[-1], steps), None
                else:
                    fit, aic = choice.fit, choice.aic
                    order = len(fit.ar), choice.differences, len(fit.seasonal)
                    mean = r.sums[0] / r.n_full
                    values = (tail[-1] + np.cumsum(extend(np.diff(tail), fit, period, steps)) if choice.differences
                              else mean + extend(tail - mean, fit, period, steps))
                yield pd.DataFrame({
                    key: getattr(r, key), "step": np.arange(1, steps + 1, dtype=np.int32), "ts_last": r.ts_last,
                    "forecast": values, "order": f"({order[0]},{order[1]},0)({order[2]},0,0)[{period}]", "aic": aic})

    types = dict(series.dtypes)
    return fitted.mapInPandas(
        run, f"{key} {types[key]}, step int, ts_last {types[ts]}, forecast double, order string, aic double")
