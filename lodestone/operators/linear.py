"""Linear and generalised linear models from distributed sufficient statistics.

Every fit reads the rows through one Spark aggregate per pass: the weighted
Gram matrix X'WX, X'Wz and a few scalars, summed partially on each partition
and merged. Only those p×p numbers reach the driver, where a small solve
(normal equations, coordinate descent, a Newton step) finishes the work.
Iterative fits (IRLS, proximal Newton) rebuild the row expressions from the
current coefficients each pass, so the plan stays flat however many passes
they take.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.functions.distributions import normal_two_sided_p, t_two_sided_p

Features = Mapping[str, Column]


def as_features(cols: Sequence[str] | Features) -> dict[str, Column]:
    if isinstance(cols, Mapping):
        return dict(cols)
    return {c: F.col(c).cast("double") for c in cols}


def linear_predictor(beta: np.ndarray, cols: Sequence[Column], intercept: bool) -> Column:
    """``beta`` applied to the feature columns as one column expression."""
    terms = list(cols)
    eta = F.lit(float(beta[0])) if intercept else F.lit(0.0)
    start = 1 if intercept else 0
    for b, c in zip(beta[start:], terms):
        eta = eta + F.lit(float(b)) * c
    return eta


@dataclass
class Gram:
    names: list[str]
    xtwx: np.ndarray
    xtwz: np.ndarray
    ztwz: float
    sum_w: float
    n: int
    extra: dict[str, float] = field(default_factory=dict)


def _partial_gram(p: int, n_extra: int, intercept: bool, grouped: bool):
    """Per-partition sufficient statistics as long (group, pos, value) rows."""
    import pandas as pd

    def run(batches):
        acc: dict[object, np.ndarray] = {}
        size = p * p + p + 3 + n_extra
        for pdf in batches:
            keys = pdf["_g"] if grouped else pd.Series(np.zeros(len(pdf), dtype=np.int64))
            for key, idx in keys.groupby(keys).groups.items():
                part = pdf.loc[idx]
                x = part[[f"_x{i}" for i in range(p - (1 if intercept else 0))]].to_numpy(float)
                if intercept:
                    x = np.column_stack([np.ones(len(part)), x])
                w = part["_w"].to_numpy(float)
                z = part["_z"].to_numpy(float)
                wx = x * w[:, None]
                vec = np.concatenate([(wx.T @ x).ravel(), wx.T @ z,
                                      [float(w @ (z * z)), float(w.sum()), float(len(part))],
                                      [float(part[f"_e{k}"].sum()) for k in range(n_extra)]])
                acc[key] = acc.get(key, np.zeros(size)) + vec
        for key, vec in acc.items():
            yield pd.DataFrame({"_g": [key] * len(vec), "pos": np.arange(len(vec)), "v": vec})
    return run


def gram_table(df: DataFrame, features: Features, target: Column, by: str,
               weight: Column | None = None, intercept: bool = True) -> DataFrame:
    """Per-group sufficient statistics as a DataFrame of (``_g``, ``pos``, ``v``) rows.

    The same statistics as :func:`gram`, merged by a grouped sum but left on
    the executors, for jobs with one model per group (many series) that
    solve each group's small system in its own task; see :func:`unpack_gram`.
    """
    proj = [c.cast("double").alias(f"_x{i}") for i, c in enumerate(features.values())]
    proj += [target.cast("double").alias("_z"),
             (weight if weight is not None else F.lit(1.0)).cast("double").alias("_w"),
             F.col(by).alias("_g")]
    p = len(features) + (1 if intercept else 0)
    key_type = dict(df.dtypes)[by]
    partial = df.select(*proj).mapInPandas(_partial_gram(p, 0, intercept, True),
                                           schema=f"_g {key_type}, pos int, v double")
    return partial.groupBy("_g", "pos").agg(F.sum("v").alias("v"))


def unpack_gram(names: list[str], vec: np.ndarray, extra: Sequence[str] = ()) -> Gram:
    """A :class:`Gram` from the flat layout the partial sums use."""
    p = len(names)
    g = vec[:p * p].reshape(p, p)
    b = vec[p * p:p * p + p]
    zz, sw, n = vec[p * p + p:p * p + p + 3]
    ex = {k: float(vec[p * p + p + 3 + i]) for i, k in enumerate(extra)}
    return Gram(names, g, b, float(zz), float(sw), int(round(n)), ex)


def gram(df: DataFrame, features: Features, target: Column, weight: Column | None = None,
         intercept: bool = True, extra: Mapping[str, Column] | None = None,
         by: str | None = None) -> Gram | dict[object, Gram]:
    """X'WX, X'Wz, z'Wz, the weight sum, n and any ``extra`` sums in one pass.

    Features, weight and target are computed by Spark expressions; each
    partition then forms its partial cross-products with one NumPy matrix
    product over Arrow batches and emits them as (position, value) rows,
    which a grouped sum merges. Only p² numbers per partition leave the
    executors. With ``by`` the statistics are per value of that column, for
    a small number of groups (folds); many groups use :func:`gram_table`.
    """
    names = (["Intercept"] if intercept else []) + list(features)
    extra = dict(extra or {})
    proj = [c.cast("double").alias(f"_x{i}") for i, c in enumerate(features.values())]
    proj += [target.cast("double").alias("_z"),
             (weight if weight is not None else F.lit(1.0)).cast("double").alias("_w")]
    proj += [c.cast("double").alias(f"_e{k}") for k, c in enumerate(extra.values())]
    if by is not None:
        proj.append(F.col(by).alias("_g"))
    data = df.select(*proj)
    p = len(names)
    key_type = dict(df.dtypes)[by] if by is not None else "bigint"
    partial = data.mapInPandas(_partial_gram(p, len(extra), intercept, by is not None),
                               schema=f"_g {key_type}, pos int, v double")
    rows = partial.groupBy("_g", "pos").agg(F.sum("v").alias("v")).collect()
    vecs: dict[object, np.ndarray] = {}
    size = p * p + p + 3 + len(extra)
    for r in rows:
        vecs.setdefault(r["_g"], np.zeros(size))[r["pos"]] = r["v"]
    if by is None:
        return unpack_gram(names, vecs.get(0, np.zeros(size)), list(extra))
    return {k: unpack_gram(names, v, list(extra)) for k, v in vecs.items()}


# ------------------------------------------------------------------ ordinary least squares
@dataclass
class OlsFit:
    terms: list[str]
    estimate: np.ndarray
    std_error: np.ndarray
    t_value: np.ndarray
    p_value: np.ndarray
    r_squared: float
    n: int
    rss: float
    dof: int

    @property
    def aic(self) -> float:
        k = len(self.terms)
        return self.n * math.log(self.rss / self.n) + 2 * k

    @property
    def sigma(self) -> float:
        return math.sqrt(self.rss / self.dof)

    def rows(self) -> list[tuple]:
        return [(t, float(e), float(s), float(tv), float(pv), float(self.r_squared), self.n)
                for t, e, s, tv, pv in zip(self.terms, self.estimate, self.std_error,
                                          self.t_value, self.p_value)]


def ols_from_gram(g: Gram) -> OlsFit | None:
    """Least squares from the Gram matrix; None when X'X is singular."""
    xtx, xty = g.xtwx, g.xtwz
    p = len(g.names)
    if g.n <= p:
        return None
    scale = np.sqrt(np.diag(xtx))
    if np.any(scale == 0):
        return None
    a = xtx / np.outer(scale, scale)
    if np.linalg.cond(a) > 1e12:
        return None
    inv = np.linalg.inv(a) / np.outer(scale, scale)
    beta = inv @ xty
    rss = max(g.ztwz - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
    dof = g.n - p
    sigma2 = rss / dof
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    t = beta / se
    pv = np.array([t_two_sided_p(float(x), dof) for x in t])
    ybar = xty[0] / g.n if g.names[0] == "Intercept" else 0.0
    sst = g.ztwz - g.n * ybar * ybar
    r2 = 1 - rss / sst if sst > 0 else float("nan")
    return OlsFit(g.names, beta, se, t, pv, r2, g.n, rss, dof)


def constant_feature(df: DataFrame, features: Features) -> bool:
    """Whether any feature takes a single value (or only nulls) over ``df``."""
    row = df.agg(*[(F.max(c) == F.min(c)).alias(f"c{i}") for i, c in
                   enumerate(features.values())]).first()
    return any(v is None or v for v in row)


def fit_ols(df: DataFrame, features: Sequence[str] | Features, label: str,
            intercept: bool = True) -> OlsFit | None:
    """OLS coefficient table (estimate, std error, t, p, R²) or None if undefined."""
    feats = as_features(features)
    if intercept and constant_feature(df, feats):
        return None
    return ols_from_gram(gram(df, feats, F.col(label).cast("double"), intercept=intercept))


# ------------------------------------------------------------------ GLMs by IRLS
@dataclass
class GlmFit:
    family: str
    terms: list[str]
    estimate: np.ndarray
    std_error: np.ndarray
    deviance: float
    pearson_chi2: float
    n: int
    iterations: int
    converged: bool

    @property
    def dispersion(self) -> float:
        return self.pearson_chi2 / (self.n - len(self.terms))

    def z_p_values(self) -> list[float]:
        return [normal_two_sided_p(float(e / s)) for e, s in zip(self.estimate, self.std_error)]


def _glm_parts(family: str, eta: Column, y: Column, alpha: float,
               newton: bool = False) -> dict[str, Column]:
    """mean, IRLS weight, working response, deviance and Pearson terms for one row.

    The weights are Fisher scoring's (expected information). With ``newton``
    the negative binomial uses the observed information instead, which for
    its non-canonical log link turns the linear convergence of scoring into
    Newton's quadratic one; the optimum is the same.
    """
    if family == "binomial":
        mu = 1 / (1 + F.exp(-eta))
        var = F.greatest(mu * (1 - mu), F.lit(1e-300))  # not 0 where the classes separate
        w = var
        z = eta + (y - mu) / F.greatest(var, F.lit(1e-12))
        ll = y * F.log(F.greatest(mu, F.lit(1e-300))) + (1 - y) * F.log(
            F.greatest(1 - mu, F.lit(1e-300)))
        dev = -2 * ll
    else:
        mu = F.exp(eta)
        ylogy = F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0))
        if family == "poisson":
            var = mu
            dev = 2 * (ylogy - (y - mu))
        elif family == "negative_binomial":
            var = mu + F.lit(alpha) * mu * mu
            dev = 2 * (ylogy - (y + F.lit(1 / alpha)) * F.log(
                (1 + F.lit(alpha) * y) / (1 + F.lit(alpha) * mu)))
        else:
            raise ValueError(f"unknown family {family}")
        w = mu * mu / var
        z = eta + (y - mu) / mu
        if newton and family == "negative_binomial":
            a = F.lit(alpha)
            w = mu * (1 + a * y) / ((1 + a * mu) * (1 + a * mu))
            z = eta + (y - mu) * (1 + a * mu) / F.greatest(mu * (1 + a * y), F.lit(1e-300))
    return {"mu": mu, "w": w, "z": z, "dev": dev, "pearson": (y - mu) * (y - mu) / var}


def fit_glm(df: DataFrame, features: Sequence[str] | Features, label: str, family: str,
            alpha: float = 1.0, max_iter: int = 100, tol: float = 1e-9) -> GlmFit | None:
    """Maximum-likelihood GLM (log link, or logit for binomial) with intercept, by IRLS.

    Each iteration is one aggregate over the rows; the coefficients are the
    weighted least-squares solution of the working response. Standard errors
    come from the inverse Fisher information at the optimum. Returns None
    when the fit does not exist (singular information or divergence, as under
    perfect separation).
    """
    feats = as_features(features)
    cols = list(feats.values())
    y = F.col(label).cast("double")
    data = df.select(*[c.alias(f"_f{i}") for i, c in enumerate(cols)], y.alias("_y"))
    # A narrow projection kept across passes; lost blocks are rebuilt from lineage.
    data = data.filter(F.col("_y").isNotNull()).persist()
    fcols = {name: F.col(f"_f{i}") for i, name in enumerate(feats)}
    yc = F.col("_y")
    if family == "binomial":
        ybar = data.agg(F.avg("_y")).first()[0]
        mu0 = (yc + F.lit(0.5)) / 2
        eta0 = F.log(mu0 / (1 - mu0))
    else:
        ybar = data.agg(F.avg("_y")).first()[0]
        mu0 = (yc + F.lit(ybar)) / 2
        eta0 = F.log(mu0)
    eta = eta0
    beta = None
    dev_old = math.inf
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        parts = _glm_parts(family, eta, yc, alpha, newton=True) if beta is not None else None
        if parts is None:
            mu = mu0
            if family == "binomial":
                w0 = mu * (1 - mu)
                z0 = eta + (yc - mu) / w0
            elif family == "poisson":
                w0, z0 = mu, eta + (yc - mu) / mu
            else:
                w0 = mu / (1 + F.lit(alpha) * mu)
                z0 = eta + (yc - mu) / mu
            g = gram(data, fcols, z0, w0)
        else:
            g = gram(data, fcols, parts["z"], parts["w"], extra={"dev": parts["dev"]})
        try:
            new_beta = np.linalg.solve(g.xtwx, g.xtwz)
        except np.linalg.LinAlgError:
            data.unpersist()
            return None
        if not np.all(np.isfinite(new_beta)) or np.max(np.abs(new_beta)) > 1e8:
            data.unpersist()
            return None
        dev = g.extra.get("dev", math.inf) if parts is not None else math.inf
        if family == "binomial" and dev < 1e-8 * g.n:  # every row is predicted for certain: separated classes
            data.unpersist()
            return None
        step = np.max(np.abs(new_beta - beta)) if beta is not None else math.inf
        beta = new_beta
        eta = linear_predictor(beta, list(fcols.values()), True)
        if family != "binomial":
            eta = F.least(F.greatest(eta, F.lit(-50.0)), F.lit(50.0))
        # Converged when the Newton step is negligible; a flat deviance alone is not
        # enough, because it changes only quadratically in the coefficient error.
        if parts is not None and (step < tol * (1 + np.max(np.abs(beta))) or
                                  abs(dev_old - dev) <= 1e-15 * (abs(dev) + 0.1)):
            converged = True
            break
        dev_old = dev
    final = _glm_parts(family, eta, yc, alpha)
    g = gram(data, fcols, final["z"], final["w"],
             extra={"dev": final["dev"], "pearson": final["pearson"]})
    data.unpersist()
    try:
        cov = np.linalg.inv(g.xtwx)
    except np.linalg.LinAlgError:
        return None
    if family == "binomial" and (not converged or np.max(np.abs(beta)) > 50):
        return None
    se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    return GlmFit(family, g.names, beta, se, float(g.extra["dev"]), float(g.extra["pearson"]),
                  g.n, it, converged)


def glm_mean(fit: GlmFit, features: Sequence[str] | Features) -> Column:
    """The fitted mean μ as a column expression."""
    eta = linear_predictor(fit.estimate, list(as_features(features).values()), True)
    return 1 / (1 + F.exp(-eta)) if fit.family == "binomial" else F.exp(eta)


# ------------------------------------------------------------------ lasso
def soft(x: float, t: float) -> float:
    return math.copysign(max(abs(x) - t, 0.0), x)


def lasso_from_gram(g: Gram, alpha: float, max_sweeps: int = 100_000,
                    tol: float = 1e-13) -> np.ndarray:
    """Minimise RSS/(2n) + alpha·‖w‖₁ with an unpenalised intercept, from the raw Gram.

    The Gram (with an intercept column first) is centred algebraically, then
    solved by cyclic coordinate descent. Returns [intercept, w...].
    """
    n = g.sum_w
    xtx, xty = g.xtwx, g.xtwz
    mean_x = xtx[0, 1:] / n
    mean_y = xty[0] / n
    c = xtx[1:, 1:] - n * np.outer(mean_x, mean_x)
    r = xty[1:] - n * mean_x * mean_y
    p = len(r)
    w = np.zeros(p)
    lam = n * alpha
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(p):
            if c[j, j] <= 0:
                continue
            rho = r[j] - c[j] @ w + c[j, j] * w[j]
            new = soft(rho, lam) / c[j, j]
            delta = max(delta, abs(new - w[j]) * math.sqrt(c[j, j]))
            w[j] = new
        if delta < tol * (1 + math.sqrt(abs(g.ztwz))):
            break
    return np.concatenate([[mean_y - mean_x @ w], w])


def squared_error_from_gram(g: Gram, beta: np.ndarray) -> float:
    """Sum of squared errors of [intercept, w...] over the rows behind ``g``."""
    return float(g.ztwz - 2 * beta @ g.xtwz + beta @ g.xtwx @ beta)


# ------------------------------------------------------------------ L1 logistic
def _cd_quadratic_l1(h: np.ndarray, grad: np.ndarray, beta: np.ndarray, penalised: np.ndarray,
                     lam: float, sweeps: int = 20_000) -> np.ndarray:
    """argmin_b grad'(b-beta) + ½(b-beta)'H(b-beta) + lam·Σ_penalised |b_j| by coordinate descent."""
    b = beta.copy()
    d = np.zeros_like(b)
    for _ in range(sweeps):
        delta = 0.0
        for j in range(len(b)):
            if h[j, j] <= 0:
                continue
            # gradient of the quadratic at b, coordinate j, without the diagonal term
            gj = grad[j] + h[j] @ d - h[j, j] * d[j]
            if penalised[j]:
                new = soft(h[j, j] * beta[j] - gj, lam) / h[j, j]
            else:
                new = beta[j] - gj / h[j, j]
            nd = new - beta[j]
            delta = max(delta, abs(nd - d[j]) * math.sqrt(h[j, j]))
            d[j] = nd
        if delta < 1e-14:
            break
    return beta + d


def fit_logistic_l1(df: DataFrame, features: Sequence[str] | Features, label: str,
                    c: float = 1.0, max_iter: int = 200, tol: float = 1e-12) -> np.ndarray:
    """Minimise Σ log-loss + (1/C)·‖w‖₁ (intercept unpenalised) by proximal Newton.

    Each outer step is one aggregate for the gradient and Hessian plus one
    aggregate that scores several step lengths of the line search at once.
    Returns [intercept, w...].
    """
    feats = as_features(features)
    cols = list(feats.values())
    data = df.select(*[x.alias(f"_f{i}") for i, x in enumerate(cols)],
                     F.col(label).cast("double").alias("_y")).persist()
    fc = [F.col(f"_f{i}") for i in range(len(cols))]
    fcols = dict(zip(feats, fc))
    y = F.col("_y")
    p = len(cols) + 1
    lam = 1.0 / c
    penalised = np.array([False] + [True] * len(cols))
    beta = np.zeros(p)

    def objective_many(betas: list[np.ndarray]) -> list[float]:
        aggs = []
        for k, b in enumerate(betas):
            eta = linear_predictor(b, fc, True)
            # log(1 + e^eta) - y·eta, written to avoid overflow
            loss = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))) - y * eta
            aggs.append(F.sum(loss).alias(f"l{k}"))
        row = data.agg(*aggs).first()
        return [row[f"l{k}"] + lam * float(np.sum(np.abs(b[1:]))) for k, b in enumerate(betas)]

    obj = objective_many([beta])[0]
    for _ in range(max_iter):
        eta = linear_predictor(beta, fc, True)
        mu = 1 / (1 + F.exp(-eta))
        w = mu * (1 - mu) + F.lit(1e-12)
        # With z = (mu - y)/w the weighted cross-products X'Wz are the gradient X'(mu - y).
        g = gram(data, fcols, (mu - y) / w, w)
        grad = g.xtwz
        cand = _cd_quadratic_l1(g.xtwx, grad, beta, penalised, lam)
        direction = cand - beta
        steps = [1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.015625, 0.0078125]
        vals = objective_many([beta + s * direction for s in steps])
        best = int(np.argmin(vals))
        if vals[best] >= obj:
            break
        beta = beta + steps[best] * direction
        improvement = obj - vals[best]
        obj = vals[best]
        if improvement <= tol * (1 + abs(obj)):
            break
    data.unpersist()
    return beta
