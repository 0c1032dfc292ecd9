"""Specimen jobs against reference SQL, closed forms and optimality conditions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestone.plans import specimens, specimens_sql
from tests.oracle import assert_same_rows

CASES = [
    ("specimen_bill_two_sample_qq", specimens_sql.SPECIMEN_BILL_TWO_SAMPLE_QQ_SQL),
    ("specimen_flipper_density", specimens_sql.SPECIMEN_FLIPPER_DENSITY_SQL),
    ("specimen_pair_grid", specimens_sql.SPECIMEN_PAIR_GRID_SQL),
    ("specimen_bill_regression_line", specimens_sql.SPECIMEN_BILL_REGRESSION_LINE_SQL),
    ("specimen_mass_box_outliers", specimens_sql.SPECIMEN_MASS_BOX_OUTLIERS_SQL),
    ("specimen_standardize", specimens_sql.SPECIMEN_STANDARDIZE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(specimens, name)(spark, sf001), sql, sf001, digits=8)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(specimens, name)(spark, odd_dir), sql, odd_dir, digits=8)


def test_normal_qq_against_numpy(spark, sf001):
    from statistics import NormalDist
    out = specimens.specimen_mass_normal_qq(spark, sf001).toPandas()
    pdf = specimens.specimens(spark, sf001).toPandas().dropna(subset=["body_mass_g"])
    for sp, g in pdf.groupby("species"):
        z = (g.body_mass_g - g.body_mass_g.mean()) / g.body_mass_g.std(ddof=1)
        mine = out[out.species == sp].sort_values("p")
        np.testing.assert_allclose(mine.sample_q, np.quantile(z, mine.p), rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(mine.normal_q, [NormalDist().inv_cdf(p) for p in mine.p])


def test_lasso_stated_example(spark):
    from lodestone.operators.linear import gram, lasso_from_gram
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 5.0), (3.0, 5.0), (4.0, 12.0)], "x double, y double")
    beta = lasso_from_gram(gram(df, {"x": F.col("x")}, F.col("y")), 1.0)
    assert beta[1] == pytest.approx(2.2, abs=1e-9)


def test_lasso_meets_kkt(spark, sf001):
    est = {r["term"]: r["estimate"] for r in specimens.specimen_mass_lasso(spark, sf001).collect()}
    pdf = specimens.complete(specimens.specimens(spark, sf001)).toPandas()
    x = pdf[specimens.LASSO_FEATURES].to_numpy(float)
    y = pdf.body_mass_g.to_numpy(float)
    w = np.array([est[c] for c in specimens.LASSO_FEATURES])
    r = y - est["Intercept"] - x @ w
    grad = x.T @ r / len(y)
    assert abs(r.mean()) < 1e-6
    for g, wj in zip(grad, w):
        if wj != 0:
            assert g == pytest.approx(np.sign(wj) * 1.0, abs=1e-5)
        else:
            assert abs(g) <= 1.0 + 1e-6


def test_ols_interaction_matches_numpy(spark, sf001):
    out = {r["term"]: r for r in specimens.specimen_mass_ols_interaction(spark, sf001).collect()}
    pdf = specimens.specimens(spark, sf001).toPandas().dropna(subset=["body_mass_g", "flipper_length_mm"])
    m = (pdf.body_mass_g - pdf.body_mass_g.mean()) / pdf.body_mass_g.std(ddof=0)
    f = (pdf.flipper_length_mm - pdf.flipper_length_mm.mean()) / pdf.flipper_length_mm.std(ddof=0)
    r = (pdf.species == "Ridgebill").astype(float)
    s = (pdf.species == "Slatefin").astype(float)
    x = np.column_stack([np.ones(len(m)), f, r, s, f * r, f * s])
    beta, *_ = np.linalg.lstsq(x, m, rcond=None)
    names = ["Intercept", "flipper", "species[Ridgebill]", "species[Slatefin]",
             "flipper:species[Ridgebill]", "flipper:species[Slatefin]"]
    resid = m - x @ beta
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (resid @ resid) / (len(m) - 6))
    for nm, b, e in zip(names, beta, se):
        assert out[nm]["estimate"] == pytest.approx(b, rel=1e-7, abs=1e-9)
        assert out[nm]["std_error"] == pytest.approx(e, rel=1e-7)


def test_sex_logistic_score_equations(spark, sf001):
    est = {r["term"]: r["estimate"] for r in specimens.specimen_sex_logistic(spark, sf001).collect()}
    pdf = specimens.specimens(spark, sf001).toPandas().dropna(subset=specimens.MEASURES + ["sex"])
    x = pdf[specimens.MEASURES].to_numpy(float)
    x = (x - x.mean(0)) / x.std(0)
    x = np.column_stack([np.ones(len(x)), x])
    y = (pdf.sex == "male").to_numpy(float)
    b = np.array([est["Intercept"]] + [est[c] for c in specimens.MEASURES])
    p = 1 / (1 + np.exp(-x @ b))
    np.testing.assert_allclose(x.T @ (y - p), 0, atol=1e-6)


def test_mass_knn_brute_force(spark, sf001):
    got = {r["specimen_id"]: r["predicted"] for r in specimens.specimen_mass_knn(spark, sf001).collect()}
    pdf = specimens.complete(specimens.specimens(spark, sf001)).toPandas()
    tr = pdf[pdf.specimen_id % 4 != 0]
    q = pdf[pdf.specimen_id % 4 == 0]
    xt = tr[specimens.KNN_FEATURES].to_numpy(float)
    for _, row in q.iterrows():
        d = np.sqrt(((xt - row[specimens.KNN_FEATURES].to_numpy(float)) ** 2).sum(1))
        order = np.lexsort((tr.specimen_id.to_numpy(), d))[:5]
        assert got[row.specimen_id] == pytest.approx(tr.body_mass_g.to_numpy()[order].mean())


def test_repeated_kfold_laws(spark, sf001):
    out = specimens.specimen_repeated_kfold(spark, sf001).toPandas()
    n = specimens.specimens(spark, sf001).count()
    for _, g in out.groupby("repeat"):
        assert len(g) == n and g.specimen_id.is_unique
        sizes = g.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1
    again = specimens.specimen_repeated_kfold(spark, sf001).toPandas()
    assert out.sort_values(["repeat", "specimen_id"]).fold.tolist() == \
        again.sort_values(["repeat", "specimen_id"]).fold.tolist()


def test_tree_rules_laws(spark, sf001):
    out = specimens.specimen_tree_rules(spark, sf001).toPandas()
    assert len(out) <= 4
    assert out.n.sum() == specimens.complete(specimens.specimens(spark, sf001)).count()


def test_species_trees_beat_planted_differences(spark, sf001):
    out = {r["model"]: r for r in specimens.specimen_species_trees(spark, sf001).collect()}
    assert all(r["test_accuracy"] > 0.8 for r in out.values())
    assert out["tree_full"]["train_accuracy"] >= out["tree_depth2"]["train_accuracy"]
