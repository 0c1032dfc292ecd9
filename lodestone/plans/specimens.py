"""Animal measurements: distributions, relationships, regressions and classifiers.

Held-out rows are those with specimen_id divisible by 4. Every model fit
reads the rows through distributed aggregates (Gram matrices, binned
split statistics) or MLlib; only parameters come back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.distributions import t_quantile
from lodestone.operators.bootstrap import line_band
from lodestone.operators.explore import (box_outliers, kernel_density, pair_grid, prob_grid,
                                         qq_normal, qq_two_sample, regression_line)
from lodestone.operators.features import repeated_kfold, standardize
from lodestone.operators.figs import cv_choose, grow_jointly
from lodestone.operators.linear import (Gram, fit_glm, fit_ols, glm_mean, gram, lasso_from_gram, ols_from_gram,
                                        squared_error_from_gram)
from lodestone.operators.metrics import classification_metrics, classification_report
from lodestone.operators.shrinkage import node_stats, shrunk_leaf_values
from lodestone.operators.neighbours import nearest_points
from lodestone.operators.text import majority_vote
from lodestone.operators.trees import fit_classifier, leaf_rules, predicted_label
from lodestone.session import in_parallel
from lodestone.sources.tables import load

ID = "specimen_id"
MEASURES = ["bill_length_mm", "bill_depth_mm", "flipper_length_mm", "body_mass_g"]
SHORT = {"bill_length_mm": "bill_length", "bill_depth_mm": "bill_depth",
         "flipper_length_mm": "flipper_length", "body_mass_g": "body_mass"}
BASELINE_SPECIES = "Frostcrest"
OTHER_SPECIES = ["Ridgebill", "Slatefin"]
MEMBER_SPECIES = "Slatefin"


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "specimens")


def complete(df: DataFrame, cols=MEASURES) -> DataFrame:
    return df.dropna(subset=list(cols))


def is_query() -> F.Column:
    return F.pmod(F.col(ID), F.lit(4)) == 0


# ------------------------------------------------------------------ distributions
QQ_PROBS = prob_grid(0.01, 0.01, 0.99)
TWO_SAMPLE_PROBS = prob_grid(0.01, 0.0, 1.0)


def specimen_mass_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    return qq_normal(specimens(spark, data_dir), "body_mass_g", QQ_PROBS, ["species"])


def specimen_bill_two_sample_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    return qq_two_sample(specimens(spark, data_dir), "bill_length_mm", "bill_depth_mm",
                         TWO_SAMPLE_PROBS, ["island"], ("q_length", "q_depth")).select(
        "island", "p", "q_length", "q_depth")


def specimen_flipper_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return kernel_density(specimens(spark, data_dir), "flipper_length_mm", ["species"], 200).select(
        "species", F.col("point").cast("int"), "x", "density")


def specimen_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_grid(specimens(spark, data_dir), MEASURES, "species", 10).select(
        "a", "b", "species", "bin_a", "bin_b", "n")


def specimen_bill_regression_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_line(specimens(spark, data_dir), "bill_length_mm", "bill_depth_mm",
                           ["species"])


def specimen_bill_line_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill depth by bill length: each species' fitted line with its bootstrapped 95% band at 100 points."""
    return line_band(specimens(spark, data_dir), [ID], "bill_length_mm", "bill_depth_mm", ["species"])


def specimen_mass_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_outliers(specimens(spark, data_dir), "body_mass_g", ["species"]).select(
        ID, "species", "body_mass_g", "low_fence", "high_fence")


def specimen_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    out = {m: f"{SHORT[m]}_z" for m in MEASURES}
    return standardize(specimens(spark, data_dir), MEASURES, out).select(ID, *out.values())


# ------------------------------------------------------------------ linear models
OLS_SCHEMA = ("term string, estimate double, std_error double, t_value double, p_value double, "
              "r_squared double")


def mass_model_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, F.Column]]:
    """Rows with standardised ``mass`` and ``flipper``, and the terms of mass ~ flipper * species.

    The terms come in order: flipper, the species, then their interactions.
    """
    df = specimens(spark, data_dir).dropna(subset=["body_mass_g", "flipper_length_mm"])
    df = standardize(df, ["body_mass_g", "flipper_length_mm"], {"body_mass_g": "mass",
                                                               "flipper_length_mm": "flipper"})
    feats = {"flipper": F.col("flipper")}
    for s in OTHER_SPECIES:
        feats[f"species[{s}]"] = (F.col("species") == s).cast("double")
    for s in OTHER_SPECIES:
        feats[f"flipper:species[{s}]"] = F.col("flipper") * (F.col("species") == s).cast("double")
    return df, feats


def specimen_mass_ols_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """mass ~ flipper * species on standardised mass and flipper, Frostcrest as baseline."""
    df, feats = mass_model_rows(spark, data_dir)
    fit = fit_ols(df, feats, "mass")
    rows = [] if fit is None else [r[:6] for r in fit.rows()]
    return spark.createDataFrame(rows, OLS_SCHEMA)


# Formula and how many of the model's terms, after the intercept, it uses.
MASS_FORMULAS = {"flipper": 1, "flipper + species": 1 + len(OTHER_SPECIES),
                 "flipper * species": 1 + 2 * len(OTHER_SPECIES)}


def specimen_mass_formula_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three nested body-mass formulas with 95% intervals, R², F statistic and AIC.

    The formulas nest, so the cross-products of the largest, from one pass over
    the rows, hold those of the others. A formula with linearly dependent terms
    gives no rows.
    """
    df, feats = mass_model_rows(spark, data_dir)
    full = gram(df, feats, F.col("mass"))
    rows = []
    for formula, terms in MASS_FORMULAS.items():
        p = terms + 1
        fit = ols_from_gram(Gram(full.names[:p], full.xtwx[:p, :p], full.xtwz[:p], full.ztwz, full.sum_w, full.n))
        if fit is None:
            continue
        tss = full.ztwz - full.xtwz[0] ** 2 / full.n
        f_statistic = (tss - fit.rss) / terms / (fit.rss / fit.dof) if fit.rss else math.inf
        aic = fit.n * (math.log(2 * math.pi * fit.rss / fit.n) + 1) + 2 * p if fit.rss else -math.inf
        reach = t_quantile(0.975, fit.dof) * fit.std_error
        rows += [(formula, fit.terms[i], float(fit.estimate[i]), float(fit.estimate[i] - reach[i]),
                  float(fit.estimate[i] + reach[i]), fit.n, float(fit.r_squared), float(f_statistic), float(aic))
                 for i in range(1, p)]
    return spark.createDataFrame(rows, "formula string, term string, estimate double, ci_low double, ci_high double, "
                                       "n long, r_squared double, f_statistic double, aic double")


LASSO_FEATURES = ["bill_length_mm", "bill_depth_mm", "flipper_length_mm"]


def specimen_mass_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    g = gram(complete(specimens(spark, data_dir)), {c: F.col(c) for c in LASSO_FEATURES},
             F.col("body_mass_g"))
    beta = lasso_from_gram(g, 1.0)
    return spark.createDataFrame(list(zip(["Intercept"] + LASSO_FEATURES, map(float, beta))),
                                 "term string, estimate double")


LASSO_ALPHAS = [round(i * 0.01, 2) for i in range(100)]


def specimen_mass_lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-fold CV of the lasso path from per-fold Gram matrices (one grouped aggregate)."""
    df = complete(specimens(spark, data_dir)).withColumn("_fold", F.pmod(F.col(ID), F.lit(10)))
    per_fold = gram(df, {c: F.col(c) for c in LASSO_FEATURES}, F.col("body_mass_g"), by="_fold")
    total = None
    for g in per_fold.values():
        total = g if total is None else type(g)(g.names, total.xtwx + g.xtwx, total.xtwz + g.xtwz,
                                                total.ztwz + g.ztwz, total.sum_w + g.sum_w,
                                                total.n + g.n)
    scores = []
    for a in LASSO_ALPHAS:
        mses = []
        for g in per_fold.values():
            train = type(g)(g.names, total.xtwx - g.xtwx, total.xtwz - g.xtwz,
                            total.ztwz - g.ztwz, total.sum_w - g.sum_w, total.n - g.n)
            beta = lasso_from_gram(train, a)
            mses.append(squared_error_from_gram(g, beta) / g.n)
        scores.append(float(np.mean(mses)))
    best = min(range(len(LASSO_ALPHAS)), key=lambda i: (scores[i], LASSO_ALPHAS[i]))
    refit = lasso_from_gram(total, LASSO_ALPHAS[best])
    rows = []
    for i, (a, s) in enumerate(zip(LASSO_ALPHAS, scores)):
        vals = [float(x) for x in refit] if i == best else [None] * 4
        rows.append((a, s, i == best, *vals))
    return spark.createDataFrame(rows, "alpha double, cv_mse double, best boolean, intercept double, "
                                       "w_bill_length double, w_bill_depth double, w_flipper double")


def _gram_sum(parts: list[Gram]) -> Gram:
    return Gram(parts[0].names, sum(g.xtwx for g in parts), sum(g.xtwz for g in parts),
                sum(g.ztwz for g in parts), sum(g.sum_w for g in parts), sum(g.n for g in parts))


# A row's fold in each repeat: the remainder of its id by this number, then by 10.
REPEAT_MODULI = [101, 103, 107]


def specimen_mass_lasso_repeated_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of each lasso penalty over ten folds repeated three times.

    One pass gathers the cross-products of every fold, from which all models
    are fitted; a second pass sums the absolute errors of all penalties.
    """
    folds = F.array(*[(F.pmod(F.pmod(F.col(ID), F.lit(m)), F.lit(10)) + 10 * i).cast("int")
                      for i, m in enumerate(REPEAT_MODULI)])
    df = (complete(specimens(spark, data_dir))
          .select(*LASSO_FEATURES, "body_mass_g", F.explode(folds).alias("fold")))
    per_fold = gram(df, {c: F.col(c) for c in LASSO_FEATURES}, F.col("body_mass_g"), by="fold")
    weights = {}  # per fold, one row of weights for each penalty
    for fold in per_fold:
        others = [g for k, g in per_fold.items() if k // 10 == fold // 10 and k != fold]
        if others:
            train = _gram_sum(others)
            weights[fold] = np.array([lasso_from_gram(train, a) for a in LASSO_ALPHAS])

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                if fold in weights:
                    predicted = weights[fold][:, :1] + weights[fold][:, 1:] @ rows[LASSO_FEATURES].to_numpy().T
                    off = np.abs(predicted - rows["body_mass_g"].to_numpy()).sum(axis=1)
                    yield pd.DataFrame({"fold": fold, "alpha": LASSO_ALPHAS, "off": off, "n": len(rows)})

    scores = (df.mapInPandas(errors, "fold int, alpha double, off double, n long")
              .groupBy("alpha", "fold").agg((F.sum("off") / F.sum("n")).alias("mae"))
              .groupBy("alpha").agg(F.avg("mae").alias("mae")))
    best = F.struct("mae", "alpha")
    return scores.crossJoin(F.broadcast(scores.agg(F.min(best).alias("_best")))).select(
        "alpha", "mae", (F.col("alpha") == F.col("_best.alpha")).alias("best"))


def specimen_sex_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    df = specimens(spark, data_dir).dropna(subset=MEASURES + ["sex"])
    df = standardize(df, MEASURES).withColumn("_male", (F.col("sex") == "male").cast("double"))
    fit = fit_glm(df, MEASURES, "_male", "binomial")
    rows = [] if fit is None else [(t, float(e)) for t, e in zip(fit.terms, fit.estimate)]
    return spark.createDataFrame(rows, "term string, estimate double")


def specimen_sex_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the logistic sex classifier on held-out specimens.

    Means and deviations for scaling come from the training rows alone. Without
    a finite optimum, or without held-out rows, there is no report row.
    """
    df = specimens(spark, data_dir).dropna(subset=MEASURES + ["sex"]).withColumn("male", F.col("sex") == "male")
    train = df.filter(~is_query())
    stats = train.agg(*[f(m).alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.avg, F.stddev)]).first()
    # A measurement that never varies in training tells nothing.
    scaled = {m: (F.col(m) - stats[f"avg_{m}"]) / stats[f"stddev_{m}"] for m in MEASURES if stats[f"stddev_{m}"]}
    fit = fit_glm(train, scaled, "male", "binomial") if scaled else None
    tested = df.filter(is_query() if fit else F.lit(False))
    male = glm_mean(fit, scaled) > 0.5 if fit else F.lit(False)
    return (classification_metrics(tested.withColumn("predicted", male), "male", "predicted", True)
            .filter("n > 0").withColumnRenamed("n", "n_test"))


# ------------------------------------------------------------------ nearest neighbours
KNN_FEATURES = ["bill_length_mm", "bill_depth_mm", "flipper_length_mm"]


def specimen_mass_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body mass of held-out specimens as the mean of their five nearest training specimens."""
    df = complete(specimens(spark, data_dir))
    train, query = df.filter(~is_query()), df.filter(is_query())
    near = nearest_points(query, train, ID, KNN_FEATURES, 5)
    pred = (near.join(train.select(F.col(ID).alias("rid"), "body_mass_g"), "rid")
            .groupBy(F.col("qid").alias(ID)).agg(F.avg("body_mass_g").alias("predicted")))
    return query.select(ID, F.col("body_mass_g").alias("actual")).join(pred, ID)


def specimen_species_knn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per species of predictions by majority among the five nearest training specimens."""
    df = complete(specimens(spark, data_dir), KNN_FEATURES)
    train, query = df.filter(~is_query()), df.filter(is_query())
    near = nearest_points(query, train, ID, KNN_FEATURES, 5).join(
        train.select(F.col(ID).alias("rid"), F.col("species").alias("label")), "rid")
    pred = majority_vote(near, 5).withColumnRenamed("qid", ID)
    scored = query.select(ID, F.col("species").alias("actual")).join(pred, ID)
    return classification_report(scored, "actual", "predicted")


# ------------------------------------------------------------------ trees
def specimen_species_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    df = complete(specimens(spark, data_dir))
    train, test = df.filter(~is_query()), df.filter(is_query())

    def fit_and_score(name: str, kind: str, depth: int | None) -> tuple[str, float, float]:
        model = fit_classifier(train, MEASURES, "species", kind, depth)
        accs = []
        for part in (train, test):
            scored = model.transform(part).withColumn("_pred", predicted_label(model))
            accs.append(scored.agg(F.avg((F.col("_pred") == F.col("species")).cast("double"))).first()[0])
        return name, float(accs[0]), float(accs[1])

    # The three fits are independent, so they run at once.
    out = in_parallel(*[(lambda n=n, k=k, d=d: fit_and_score(n, k, d))
                        for n, k, d in (("tree_depth2", "tree", 2), ("tree_full", "tree", None),
                                        ("forest_depth10", "forest", 10))])
    return spark.createDataFrame(out, "model string, train_accuracy double, test_accuracy double")


def specimen_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    df = complete(specimens(spark, data_dir))
    model = fit_classifier(df, MEASURES, "species", "tree", 2)
    leaves = leaf_rules(spark, model.stages[-1], MEASURES)
    leaf_id = None
    for lid, _, pred in leaves:
        leaf_id = F.when(pred, F.lit(lid)) if leaf_id is None else leaf_id.when(pred, F.lit(lid))
    counts = df.withColumn("leaf", leaf_id).groupBy("leaf", "species").agg(F.count(F.lit(1)).alias("c"))
    rows = {}
    for r in counts.collect():
        rows.setdefault(r["leaf"], []).append((r["species"], r["c"]))
    out = []
    for lid, text, _ in leaves:
        sp = rows.get(lid, [])
        n = sum(c for _, c in sp)
        majority = sorted(sp, key=lambda x: (-x[1], x[0]))[0][0] if sp else None
        out.append((int(lid), text, int(n), majority))
    return spark.createDataFrame(out, "leaf int, rule string, n bigint, majority string")


CV_FOLDS = 3


def _member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = complete(specimens(spark, data_dir))
    return df.withColumn("_member", (F.col("species") == MEMBER_SPECIES).cast("double")).withColumn(
        "_cvfold", (F.pmod(F.xxhash64(F.lit(5), F.col(ID)), F.lit(CV_FOLDS)) + 1).cast("int"))


SHRINK_LAMBDAS = [0.0, 0.1, 1.0, 5.0, 10.0, 25.0, 50.0, 100.0]


def specimen_shrunk_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-leaf tree for membership of one species, node means shrunk with λ chosen by 3-fold CV.

    The fold trees and the final tree grow together; node statistics of
    every fold's training rows and the held-out rows' leaves come from one
    aggregate each, and the held-out Brier score picks λ.
    """
    df = _member_rows(spark, data_dir)
    models, _ = grow_jointly(df, MEASURES, "_member", 3, CV_FOLDS, "_cvfold", max_trees=1)
    briers = {lam: [] for lam in SHRINK_LAMBDAS}
    for m in range(1, CV_FOLDS + 1):
        model = models[m]
        tr = df.filter(F.col("_cvfold") != m)
        held = df.filter(F.col("_cvfold") == m)
        stats = node_stats(tr, model, "_member")[()]
        leaf_stats = node_stats(held, model, "_member")[()]
        for lam in SHRINK_LAMBDAS:
            vals = shrunk_leaf_values(model.trees[0], stats, lam)
            sse = n = 0.0
            for leaf, v in zip(model.trees[0], vals):
                cnt, mean = leaf_stats.get(leaf.conds, (0, 0.0))
                # Σ (y - v)² over a leaf with y in {0, 1}: cnt·(mean - 2·mean·v + v²)
                sse += cnt * (mean - 2 * mean * v + v * v)
                n += cnt
            briers[lam].append(sse / n if n else float("nan"))
    scores = {lam: float(np.nanmean(v)) for lam, v in briers.items()}
    best = min(SHRINK_LAMBDAS, key=lambda lam: (scores[lam], lam))
    final = models[0]
    stats = node_stats(df, final, "_member")[()]
    vals = shrunk_leaf_values(final.trees[0], stats, best)
    out = []
    for i, (leaf, v) in enumerate(zip(final.trees[0], vals)):
        cnt, mean = stats.get(leaf.conds, (0, 0.0))
        out.append((i, final.rule_text(leaf), int(cnt), float(mean), float(v), float(best),
                    scores[best]))
    return spark.createDataFrame(out, "leaf int, rule string, n bigint, raw_mean double, "
                                      "shrunk_probability double, lambda double, cv_brier double")


FIGS_BUDGETS = [1, 2, 3, 4, 6, 8, 10]


def specimen_figs_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum-of-trees classifier for one species, the rule budget chosen by F1 and by precision."""
    df = _member_rows(spark, data_dir)
    models, history = grow_jointly(df, MEASURES, "_member", max(FIGS_BUDGETS), CV_FOLDS,
                                   "_cvfold", classify=True)
    out = []
    for scoring in ("f1", "precision"):
        budget, table = cv_choose(history, FIGS_BUDGETS, scoring)
        final, _ = grow_jointly(df.withColumn("_cvfold", F.lit(0)), MEASURES, "_member", budget,
                                0, "_cvfold", classify=True)
        model = final[0]
        for t, tree in enumerate(model.trees):
            for i, leaf in enumerate(tree):
                out.append((scoring, budget, table[budget], t, i, model.rule_text(leaf),
                            float(leaf.value)))
    return spark.createDataFrame(out, "scoring string, n_rules int, cv_score double, tree int, "
                                      "leaf int, rule string, value double")


def specimen_repeated_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_kfold(specimens(spark, data_dir), ID, 10, 3, seed=2022)
