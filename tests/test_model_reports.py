"""Model reports and tests of differences, recomputed with NumPy from the raw rows."""

from __future__ import annotations

import numpy as np
import pytest

from lodestone.plans import funnel, specimens
from lodestone.plans.specimens import LASSO_FEATURES, MEASURES


def rows_of(spark, folder, cols):
    return specimens.specimens(spark, folder).toPandas().dropna(subset=cols).reset_index(drop=True)


def test_sex_report_counts_held_out_rows_only(spark, sf001):
    got = specimens.specimen_sex_holdout_report(spark, sf001).first()
    pdf = rows_of(spark, sf001, MEASURES + ["sex"])
    test = (pdf.specimen_id % 4 == 0).to_numpy()
    x = pdf[MEASURES].to_numpy()
    x = np.column_stack([np.ones(len(x)), (x - x[~test].mean(0)) / x[~test].std(0)])
    y = (pdf.sex == "male").to_numpy()
    beta = np.zeros(5)
    for _ in range(30):
        mu = 1 / (1 + np.exp(-x[~test] @ beta))
        beta += np.linalg.solve((x[~test].T * (mu * (1 - mu))) @ x[~test], x[~test].T @ (y[~test] - mu))
    male, actual = x[test] @ beta > 0, y[test]
    tp, fp, fn, tn = (male & actual).sum(), (male & ~actual).sum(), (~male & actual).sum(), (~male & ~actual).sum()
    assert (got.n_test, got.tp, got.fp, got.fn, got.tn) == (test.sum(), tp, fp, fn, tn)
    assert got.accuracy == pytest.approx((tp + tn) / test.sum()) and got.f1 == pytest.approx(2 * tp / (2 * tp + fp + fn))


def test_separated_classes_give_no_report(spark, tmp_path):
    # Made-up animals: every male is larger than every female.
    rows = [(i, "Slatefin", "male" if i % 2 else "female", 40.0 + i % 5 + 20 * (i % 2), 15.0 + i % 7, 190.0 + i % 11,
             4000.0 + i % 13) for i in range(60)]
    names = ["specimen_id", "species", "sex", *MEASURES]
    whole = spark.createDataFrame(rows, names).selectExpr("*", "'Tern Isle' AS island", "DATE'2020-01-01' AS observed_on")
    whole.write.parquet(f"{tmp_path}/specimens.parquet")
    assert specimens.specimen_sex_holdout_report(spark, str(tmp_path)).count() == 0


def test_repeated_folds_average_absolute_errors(spark, sf001):
    got = specimens.specimen_mass_lasso_repeated_cv(spark, sf001).toPandas().sort_values("alpha")
    pdf = rows_of(spark, sf001, MEASURES)
    x, y = np.column_stack([np.ones(len(pdf)), pdf[LASSO_FEATURES]]), pdf.body_mass_g.to_numpy()
    errors = []
    for modulus in (101, 103, 107):
        fold = pdf.specimen_id.to_numpy() % modulus % 10
        for k in np.unique(fold):
            beta = np.linalg.lstsq(x[fold != k], y[fold != k], rcond=None)[0]
            errors.append(np.abs(y[fold == k] - x[fold == k] @ beta).mean())
    assert len(got) == 100 and got.mae.iloc[0] == pytest.approx(np.mean(errors), rel=1e-9)  # no penalty: least squares
    assert got.alpha[got.best].tolist() == [got.alpha.iloc[int(np.argmin(got.mae))]]


def test_formulas_against_least_squares(spark, sf001):
    got = specimens.specimen_mass_formula_comparison(spark, sf001).toPandas()
    pdf = rows_of(spark, sf001, ["body_mass_g", "flipper_length_mm"])
    mass, flipper = ((pdf[c] - pdf[c].mean()) / pdf[c].std(ddof=0) for c in ("body_mass_g", "flipper_length_mm"))
    species = [(pdf.species == s).astype(float) for s in specimens.OTHER_SPECIES]
    terms = [np.ones(len(pdf)), flipper, *species, *[flipper * s for s in species]]
    for formula, p in (("flipper", 2), ("flipper + species", 4), ("flipper * species", 6)):
        x = np.column_stack(terms[:p])
        beta, rss = np.linalg.lstsq(x, mass, rcond=None)[:2]
        mine = got[got.formula == formula]
        np.testing.assert_allclose(mine.estimate, beta[1:], rtol=1e-8, atol=1e-10)
        aic = len(x) * (np.log(2 * np.pi * rss[0] / len(x)) + 1) + 2 * p
        np.testing.assert_allclose(mine.aic, aic, rtol=1e-9)
        assert ((mine.ci_low < mine.estimate) & (mine.estimate < mine.ci_high)).all()
    assert got.groupby("n").ngroups == 1 and got.drop_duplicates("formula").r_squared.is_monotonic_increasing


def test_booked_differences(spark, sf001):
    pdf = funnel.cleaned(spark, sf001).select("booked", *funnel.DIFFERENCE_MEASURES).toPandas()
    for row in funnel.booked_difference_tests(spark, sf001).collect():
        a, b = (pdf.loc[pdf.booked == flag, row.measure].dropna().astype(float) for flag in (True, False))
        assert (row.n_booked, row.n_unbooked) == (len(a), len(b))
        assert row.t_value == pytest.approx((a.mean() - b.mean()) / np.sqrt(a.var() / len(a) + b.var() / len(b)))


def test_welch_p_value_of_a_table_entry(spark):
    # Two groups of six with equal variance have ten degrees of freedom; 2.228139 is the 5% point there.
    t, df, p = funnel.welch_test(6, 2.228138852, 3.0, 6, 0.0, 3.0)
    assert (t, df) == (pytest.approx(2.228138852), pytest.approx(10)) and p == pytest.approx(0.05, abs=1e-8)
    assert funnel.welch_test(1, 2.0, None, 6, 0.0, 3.0) == (None, None, None)
