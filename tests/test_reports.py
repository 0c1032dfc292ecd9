"""Histograms, residual tables, rule models and cross-validations against NumPy or their own laws."""

from __future__ import annotations

import re

import numpy as np
import pytest

from lodestone.plans import  funnel, specimens
from lodestone.sources.tables import load


def check_bins(rows, values, bins, low, high):
    counts, edges = np.histogram(values, bins, (low, high))
    rows = rows.sort_values("bin")
    assert rows.bin.tolist() == list(range(1, bins + 1)) and rows.n.tolist() == counts.tolist()
    np.testing.assert_allclose(rows.low, edges[:-1], rtol=1e-12, atol=1e-9)
    np.testing.assert_allclose(rows.high, edges[1:], rtol=1e-12, atol=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_histograms_match_numpy(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    reviews = load(spark, data_dir, "listings").toPandas().drop_duplicates().total_reviews.dropna()
    found = funnel.listing_review_histogram(spark, data_dir).toPandas()
    check_bins(found[found["view"] == "full"], reviews, 100, reviews.min(), reviews.max())
    check_bins(found[found["view"] == "zoom"], reviews, 100, -100, 100)
    inquiries = load(spark, data_dir, "inquiries").toPandas()
    length = inquiries.m_first_message_length_in_characters
    found = funnel.message_length_histogram_by_channel(spark, data_dir).toPandas()
    assert len(found) == 2 * 20 * inquiries.contact_channel_first.nunique()
    for (edges, channel), rows in found.groupby(["edges", "contact_channel_first"]):
        own = length[inquiries.contact_channel_first == channel].dropna()
        span = length if edges == "shared" else own
        widen = 0.5 * (span.min() == span.max())
        check_bins(rows, own, 20, span.min() - widen, span.max() + widen)


def holds(rule: str, row) -> bool:
    """Whether a printed rule such as ``a <= 1.5 and b > 2`` holds for a row."""
    parts = re.findall(r"(\w+) (<=|>) (-?[\d.e+-]+)", rule)
    return all((row[name] <= float(at)) == (sign == "<=") for name, sign, at in parts)


def test_lasso_path_is_cross_validated_as_stated(spark, sf001):
    found = specimens.specimen_mass_lasso_cv(spark, sf001).toPandas().sort_values("alpha")
    rows = specimens.complete(specimens.specimens(spark, sf001)).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[specimens.LASSO_FEATURES].to_numpy(float)])
    y, fold = rows.body_mass_g.to_numpy(float), rows.specimen_id.to_numpy() % 10
    errors = []
    for f in range(10):
        beta = np.linalg.lstsq(x[fold != f], y[fold != f], rcond=None)[0]
        errors.append(((y - x @ beta)[fold == f] ** 2).mean())
    assert found.cv_mse.iloc[0] == pytest.approx(np.mean(errors), rel=1e-6) and len(found) == 100
    best = found[found.best]
    assert len(best) == 1 and best.cv_mse.iloc[0] == found.cv_mse.min()
    w = best[["w_bill_length", "w_bill_depth", "w_flipper"]].iloc[0].to_numpy(float)
    slope = x[:, 1:].T @ (y - best.intercept.iloc[0] - x[:, 1:] @ w) / len(y)
    np.testing.assert_allclose(slope[w != 0], np.sign(w[w != 0]) * best.alpha.iloc[0], atol=1e-4)
    assert found[~found.best].intercept.isna().all()


def test_species_report_matches_brute_force(spark, sf001):
    rows = specimens.complete(specimens.specimens(spark, sf001), specimens.KNN_FEATURES).toPandas()
    asked = rows.specimen_id % 4 == 0
    train, query = rows[~asked], rows[asked]
    points, predicted = train[specimens.KNN_FEATURES].to_numpy(float), []
    for q in query[specimens.KNN_FEATURES].to_numpy(float):
        near = np.lexsort((train.specimen_id, np.sqrt(((points - q) ** 2).sum(axis=1))))[:5]
        votes = train.species.iloc[near].value_counts()
        predicted.append(min(votes[votes == votes.max()].index))
    predicted, actual = np.array(predicted), query.species.to_numpy()
    found = specimens.specimen_species_knn_report(spark, sf001).toPandas().set_index("label")
    per = found.drop(["macro avg", "weighted avg"])
    for name, r in per.iterrows():
        right = ((predicted == name) & (actual == name)).sum()
        assert r.precision == pytest.approx(right / max(1, (predicted == name).sum()))
        assert r.recall == pytest.approx(right / max(1, (actual == name).sum())) and r.support == (actual == name).sum()
    assert found.f1["macro avg"] == pytest.approx(per.f1.mean())
    assert found.f1["weighted avg"] == pytest.approx(np.average(per.f1, weights=per.support))


def test_shrunk_tree_and_rule_classifier_tell_the_species(spark, sf001):
    rows = specimens.complete(specimens.specimens(spark, sf001)).toPandas()
    member = (rows.species == specimens.MEMBER_SPECIES).to_numpy(float)
    leaves = specimens.specimen_shrunk_tree(spark, sf001).toPandas()
    assert len(leaves) == 4 and leaves.n.sum() == len(rows)
    assert (leaves.n * leaves.raw_mean).sum() == pytest.approx(member.sum())
    # Shrinking draws every leaf towards the share of all rows.
    share = member.mean()
    assert (abs(leaves.shrunk_probability - share) <= abs(leaves.raw_mean - share) + 1e-9).all()
    assert leaves.cv_brier.iloc[0] < share * (1 - share)
    found = specimens.specimen_figs_classifier(spark, sf001).toPandas()
    assert set(found.scoring) == {"f1", "precision"} and (found.cv_score > 0.8).all()
