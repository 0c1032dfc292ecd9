"""The sum-of-trees grower against the same greedy growth on all rows in NumPy."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from lodestone.operators.figs import grow_jointly


def _greedy(x, y, rules):
    """Sum-of-trees growth that scores every cut of every leaf anew; each tree is a list of (rows, value, cut)."""
    trees = []
    for _ in range(rules):
        total = sum((np.select([leaf[0] for leaf in tree], [leaf[1] for leaf in tree]) for tree in trees), np.zeros(len(y)))
        best = (1e-12,)
        for t, tree in enumerate([*trees, [(np.ones(len(y), bool), 0.0, None)]]):
            rest = y - total + np.select([leaf[0] for leaf in tree], [leaf[1] for leaf in tree])
            for (i, (rows, *_)), f in itertools.product(enumerate(tree), range(x.shape[1])):
                for cut in np.unique(x[rows, f])[:-1]:
                    parts = [rows & (x[:, f] <= cut), rows & (x[:, f] > cut)]
                    gain = sum(rest[p].sum() ** 2 / p.sum() for p in parts) - rest[rows].sum() ** 2 / rows.sum()
                    if gain > best[0] * (1 + 1e-9):
                        best = gain, t, i, [(p, rest[p].mean(), cut) for p in parts]
        _, t, i, leaves = best
        if t == len(trees):
            trees.append([None])
        trees[t][i:i + 1] = leaves
    return trees


def test_growth_equals_scoring_every_cut_anew(spark):
    """A predictor that equals an earlier one is never chosen, whatever order the totals come in."""
    random = np.random.default_rng(3)
    x = random.integers(0, 5, (400, 3)).astype(float)
    x = np.column_stack([x, x[:, 0]])
    y = 3 * (x[:, 0] > 2) + 2 * (x[:, 1] > 1) * (x[:, 2] > 3) + random.random(400)
    fold = np.arange(400) % 3 + 1
    rows = spark.createDataFrame([(*map(float, r), float(v), int(k)) for r, v, k in zip(x, y, fold)],
                                 "a double, b double, c double, d double, y double, fold int").repartition(5)
    models, history = grow_jointly(rows, ["a", "b", "c", "d"], "y", 7, 3, "fold")
    for m, model in enumerate(models):
        known = fold != m
        wanted = _greedy(x[known], y[known], 7)
        assert [[leaf.n for leaf in tree] for tree in model.trees] == [[leaf[0].sum() for leaf in tree] for tree in wanted]
        assert np.allclose([leaf.value for tree in model.trees for leaf in tree], [leaf[1] for tree in wanted for leaf in tree])
        assert [leaf.conds[-1][1] for tree in model.trees for leaf in tree] == [leaf[2] for tree in wanted for leaf in tree]
        assert all(f < 3 for tree in model.trees for leaf in tree for f, _, _ in leaf.conds)
    scored = rows.withColumn("p", models[1].predict()).where("fold = 1").toPandas()
    assert history[1][7]["n"] == len(scored) and len(history[1]) == 8
    assert history[1][7]["sse"] == pytest.approx(((scored.y - scored.p) ** 2).sum())
