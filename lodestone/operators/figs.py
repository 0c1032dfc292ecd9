"""Sum-of-trees rule models: greedy growth of several trees at once (FIGS).

Each step either splits a leaf of an existing tree or starts a new tree,
whichever most reduces squared error; a tree's splits are scored on the
residual left by the other trees (Tan et al. 2022). The rule budget is
chosen by cross-validation.

All fold models and the final model grow together. Rows are kept as packed
blocks of bins. The driver holds, for every model, leaf and possible cut, the
count and residual sum of the rows above the cut, and picks each model's best
split from them. One pass over the blocks per step returns what the last
splits changed in these totals, and the errors of held-out rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_THRESHOLDS = 32


@dataclass
class Leaf:
    conds: tuple[tuple[int, float, bool], ...]
    value: float
    n: int = 0


@dataclass
class SumOfTrees:
    features: list[str]
    trees: list[list[Leaf]] = field(default_factory=list)

    @property
    def n_rules(self) -> int:
        return sum(len(t) - 1 for t in self.trees)

    def _cond(self, leaf: Leaf) -> Column:
        c = F.lit(True)
        for f, thr, left in leaf.conds:
            x = F.col(self.features[f])
            c = c & ((x <= F.lit(thr)) if left else (x > F.lit(thr)))
        return c

    def leaf_index(self, t: int) -> Column:
        tree = self.trees[t]
        if len(tree) == 1:
            return F.lit(0)
        out = None
        for i, leaf in enumerate(tree):
            out = F.when(self._cond(leaf), F.lit(i)) if out is None else out.when(
                self._cond(leaf), F.lit(i))
        return out

    def tree_value(self, t: int) -> Column:
        tree = self.trees[t]
        if len(tree) == 1:
            return F.lit(float(tree[0].value))
        out = None
        for leaf in tree:
            out = F.when(self._cond(leaf), F.lit(float(leaf.value))) if out is None else \
                out.when(self._cond(leaf), F.lit(float(leaf.value)))
        return out

    def predict(self) -> Column:
        total = F.lit(0.0)
        for t in range(len(self.trees)):
            total = total + self.tree_value(t)
        return total

    def rule_text(self, leaf: Leaf) -> str:
        if not leaf.conds:
            return "all rows"
        return " and ".join(f"{self.features[f]} {'<=' if left else '>'} {thr:g}"
                            for f, thr, left in leaf.conds)


def thresholds(df: DataFrame, features: Sequence[str], n: int = N_THRESHOLDS) -> list[list[float]]:
    """Candidate split points per feature: distinct approximate quantiles (one aggregate)."""
    probs = [(i + 0.5) / n for i in range(n)]
    row = df.agg(*[F.percentile_approx(f, probs, 1000).alias(f"q{i}")
                   for i, f in enumerate(features)],
                 *[F.min(f).alias(f"mn{i}") for i, f in enumerate(features)],
                 *[F.max(f).alias(f"mx{i}") for i, f in enumerate(features)]).first()
    out = []
    for i in range(len(features)):
        qs = sorted({float(x) for x in (row[f"q{i}"] or [])})
        mx = row[f"mx{i}"]
        out.append([q for q in qs if mx is not None and q < mx])
    return out


def _packed(thr: list[list[float]]):
    """mapInPandas body: the rows of a batch as one block of bins, labels and folds.

    A value's bin is the number of thresholds below it: x <= thr[j] exactly when bin <= j.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bins = np.column_stack([np.searchsorted(t, batch[f"_x{i}"].to_numpy(float)) for i, t in enumerate(thr)])
            yield pd.DataFrame({"x": [bins.astype(np.uint8).tobytes()], "y": [batch["_y"].to_numpy(float).tobytes()],
                                "fold": [batch["_fold"].to_numpy(np.int32).tobytes()]})
    return run


def _leaf_masks(tree: list[Leaf], bins: np.ndarray, thr: list[list[float]]) -> np.ndarray:
    """Leaf index of every row from its bins (conditions compare bins with threshold ranks)."""
    idx = np.zeros(len(bins), dtype=np.int64)
    for i, leaf in enumerate(tree):
        mask = np.ones(len(bins), dtype=bool)
        for f, cut, left in leaf.conds:
            j = thr[f].index(cut)
            mask &= (bins[:, f] <= j) if left else (bins[:, f] > j)
        idx[mask] = i
    return idx


def _open_leaves(model: SumOfTrees, max_trees: int | None) -> list[tuple[int, int]]:
    """(tree, leaf) of every leaf that may be split; a tree still to be started is one leaf."""
    leaves = [(t, i) for t, tree in enumerate(model.trees) for i in range(len(tree))]
    if max_trees is None or len(model.trees) < max_trees:
        leaves.append((len(model.trees), 0))
    return leaves


class Split(NamedTuple):
    """A model's last split: the left leaf's row among the open leaves, its tree and place there, and the value before."""

    row: int
    tree: int
    leaf: int
    value: float


def _step_stats(models: list[SumOfTrees], splits: list[Split | None], thr: list[list[float]], classify: bool,
                max_trees: int | None):
    """mapInPandas body: what the last splits change in a task's totals, and its held-out errors.

    Column 0 of the totals stands for all rows of a leaf, column 1 + k for
    those above cut k. A split changes nothing for rows outside its leaf. The
    right leaf is left out, because it is the rest of the leaf that was split.
    Held-out errors have leaf -1.
    """
    feature = np.array([f for f, t in enumerate(thr) for _ in t], dtype=np.int64)
    rank = np.array([j for t in thr for j in range(len(t))], dtype=np.uint8)
    n_leaves = [len(_open_leaves(model, max_trees)) for model in models]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((2, n, 1 + len(rank))) for n in n_leaves]
        errors = np.zeros((len(models), 4, 2))
        for x, y, fold in (block for batch in batches for block in zip(batch["x"], batch["y"], batch["fold"])):
            y, fold = np.frombuffer(y), np.frombuffer(fold, np.int32)
            bins = np.frombuffer(x, np.uint8).reshape(len(y), len(thr))
            above = np.ones((len(y), 1 + len(rank)))
            above[:, 1:] = bins[:, feature] > rank
            for m, (model, split) in enumerate(zip(models, splits)):
                train = np.ones(len(y), bool) if m == 0 else fold != m
                leaves = [_leaf_masks(tree, bins, thr) for tree in model.trees]
                values = [np.array([lf.value for lf in tree])[li] for tree, li in zip(model.trees, leaves)]
                total = np.sum(values, axis=0) if values else np.zeros(len(y))
                if split is not None:
                    at = leaves[split.tree] - split.leaf if leaves else np.zeros(len(y), np.int64)
                    rows = np.flatnonzero(train & ((at == 0) | (at == 1)))
                    left, part = (at[rows] == 0).astype(float), above[rows]
                    own = values[split.tree] if leaves else 0.0
                    change = np.zeros((n_leaves[m], len(rows)))
                    first, moved = 0, (split.value - own)[rows] if leaves else 0.0
                    for k, li in enumerate(leaves):
                        if k != split.tree:
                            change[first + li[rows], np.arange(len(rows))] = moved
                        first += len(model.trees[k])
                    change[first:] = moved  # the tree still to be started
                    change[split.row] = left * (y - total + own)[rows]
                    sums[m][0][split.row] += left @ part
                    sums[m][1] += change @ part
                if m > 0:
                    held = fold == m
                    code = (total[held] > 0.5) + 2 * y[held].astype(int) if classify else np.zeros(held.sum(), int)
                    errors[m, :, 0] += np.bincount(code, minlength=4)
                    errors[m, :, 1] += np.bincount(code, (y - total)[held] ** 2, 4)
        for m, (n, s) in enumerate(sums):
            leaf, cut = np.nonzero((n != 0) | (s != 0))
            yield pd.DataFrame({"m": m, "leaf": leaf, "cut": cut, "n": n[leaf, cut], "s": s[leaf, cut]})
            code = np.flatnonzero(errors[m, :, 0])
            yield pd.DataFrame({"m": m, "leaf": -1, "cut": code, "n": errors[m, code, 0], "s": errors[m, code, 1]})
    return run


def grow_jointly(df: DataFrame, features: Sequence[str], label: str, max_rules: int,
                 folds: int, fold_col: str, classify: bool = False, max_trees: int | None = None
                 ) -> tuple[list[SumOfTrees], list[list[dict]]]:
    """Grow model 0 on all rows and model m on rows with fold != m (m = 1..folds).

    Returns the models and, per fold model, held-out statistics after each
    rule count 0..max_rules (sse and n; tp, fp, fn for classifiers). Rows are
    binned once and kept; every step is one pass over them that returns
    totals only.
    """
    feats = list(features)
    thr = thresholds(df, feats)
    columns = df.select(*[F.coalesce(F.col(f).cast("double"), F.lit(float("-inf"))).alias(f"_x{i}")
                          for i, f in enumerate(feats)],
                        F.col(label).cast("double").alias("_y"), F.col(fold_col).cast("int").alias("_fold"))
    data = columns.mapInPandas(_packed(thr), "x binary, y binary, fold binary").persist()
    cuts = [(f, cut) for f, t in enumerate(thr) for cut in t]
    n_models = folds + 1
    models = [SumOfTrees(feats) for _ in range(n_models)]
    history: list[list[dict]] = [[] for _ in range(n_models)]
    # At first every row is in the one leaf of a tree still to be started.
    totals = [np.zeros((2, 1, 1 + len(cuts))) for _ in models]
    splits: list[Split | None] = [Split(0, 0, 0, 0.0) for _ in models]
    for _step in range(max_rules + 1):
        partial = data.mapInPandas(_step_stats(models, splits, thr, classify, max_trees),
                                   "m int, leaf int, cut int, n double, s double")
        errors = np.zeros((n_models, 4, 2))
        for m, leaf, cut, n, s in (partial.groupBy("m", "leaf", "cut")
                                   .agg(F.sum("n").alias("n"), F.sum("s").alias("s")).collect()):
            if leaf < 0:
                errors[m, cut] = n, s
            else:
                totals[m][:, leaf, cut] += n, s
        for model, total, split in zip(models, totals, splits):
            if split is not None and model.trees:
                total[:, split.row + 1] -= total[:, split.row]
        for m in range(1, n_models):
            n, sse = errors[m].T
            rec = {"rules": models[m].n_rules, "sse": float(sse.sum()), "n": int(n.sum())}
            if classify:
                rec.update(tp=int(n[3]), fp=int(n[1]), fn=int(n[2]))
            history[m].append(rec)
        if _step == max_rules:
            break
        for m, model in enumerate(models):
            leaves = _open_leaves(model, max_trees)
            splits[m] = split = _apply_best_split(model, *totals[m], cuts, leaves)
            if split is not None:
                totals[m] = np.insert(totals[m], split.row, 0.0, axis=1)  # the left leaf, before the right one
                if len(_open_leaves(model, max_trees)) > totals[m].shape[1]:
                    totals[m] = np.concatenate([totals[m], totals[m][:, -1:]], axis=1)  # another tree may be started
    data.unpersist()
    return models, history


def _apply_best_split(model: SumOfTrees, n: np.ndarray, s: np.ndarray, cuts: list[tuple[int, float]],
                      leaves: list[tuple[int, int]]) -> Split | None:
    """Split the leaf whose best cut removes most error; equal gains go to the first leaf and cut."""
    n_r, s_r = n[:, 1:], s[:, 1:]
    n_l, s_l = n[:, :1] - n_r, s[:, :1] - s_r
    ok = (n_l > 0) & (n_r > 0)
    # Of cuts with no row between them only the lowest counts; rounding would choose among them.
    same = np.array([f == g for (f, _), (g, _) in zip(cuts, cuts[1:])], dtype=bool)
    ok[:, 1:] &= ~(same & (n_r[:, 1:] == n_r[:, :-1]))
    if not ok.any():
        return None
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(ok, s_l ** 2 / n_l + s_r ** 2 / n_r - s[:, :1] ** 2 / n[:, :1], -np.inf)
    at = np.unravel_index(np.argmax(gain >= gain.max() * (1 - 1e-9)), gain.shape)
    if gain[at] <= 1e-12:
        return None
    (t, leaf), (f, cut) = leaves[at[0]], cuts[at[1]]
    if t == len(model.trees):
        model.trees.append([Leaf((), 0.0)])
    before = model.trees[t][leaf]
    model.trees[t][leaf:leaf + 1] = [
        Leaf(before.conds + ((f, cut, True),), float(s_l[at] / n_l[at]), int(n_l[at])),
        Leaf(before.conds + ((f, cut, False),), float(s_r[at] / n_r[at]), int(n_r[at]))]
    return Split(int(at[0]), t, leaf, before.value)


def cv_choose(history: list[list[dict]], budgets: Sequence[int], score: str) -> tuple[int, dict]:
    """Pick the budget with the best mean held-out score (mse lower, f1/precision higher)."""
    table = {}
    for b in budgets:
        vals = []
        for h in history[1:]:
            rec = h[min(b, len(h) - 1)]
            if score == "mse":
                vals.append(rec["sse"] / rec["n"] if rec["n"] else float("nan"))
            else:
                tp, fp, fn = rec["tp"], rec["fp"], rec["fn"]
                prec = tp / (tp + fp) if tp + fp else 0.0
                rec_ = tp / (tp + fn) if tp + fn else 0.0
                vals.append(prec if score == "precision" else
                            (2 * prec * rec_ / (prec + rec_) if prec + rec_ else 0.0))
        table[b] = float(np.mean(vals))
    if score == "mse":
        pick = min(budgets, key=lambda b: (table[b], b))
    else:
        pick = min(budgets, key=lambda b: (-table[b], b))
    return pick, table
