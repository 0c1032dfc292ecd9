"""Hierarchical shrinkage of a fitted tree's node means (Agarwal et al. 2022).

A leaf's value becomes the root mean plus each step down its path, the step
from parent to child divided by (1 + λ / n_parent). Node counts and means
come from one grouped aggregate over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.operators.figs import Leaf, SumOfTrees


def path_prefixes(tree: list[Leaf]) -> list[tuple]:
    """Every node of the tree as the tuple of conditions leading to it (root is ())."""
    nodes = {()}
    for leaf in tree:
        for i in range(1, len(leaf.conds) + 1):
            nodes.add(leaf.conds[:i])
    return sorted(nodes, key=len)


def node_predicate(model: SumOfTrees, conds: tuple) -> Column:
    c = F.lit(True)
    for f, thr, left in conds:
        x = F.col(model.features[f])
        c = c & ((x <= F.lit(thr)) if left else (x > F.lit(thr)))
    return c


def node_stats(df: DataFrame, model: SumOfTrees, label: str, keys: Sequence[str] = ()
               ) -> dict[tuple, dict[tuple, tuple[int, float]]]:
    """{key tuple: {node: (n, mean)}} for the first tree of ``model``, in one aggregate."""
    nodes = path_prefixes(model.trees[0]) if model.trees else [()]
    arr = F.array(*[F.when(node_predicate(model, n), F.lit(i)) for i, n in enumerate(nodes)])
    tall = df.select(*keys, F.col(label).cast("double").alias("_y"),
                     F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("_node"))
    rows = tall.groupBy(*keys, "_node").agg(F.count(F.lit(1)).alias("n"),
                                            F.avg("_y").alias("mean")).collect()
    out: dict[tuple, dict[tuple, tuple[int, float]]] = {}
    for r in rows:
        out.setdefault(tuple(r[k] for k in keys), {})[nodes[r["_node"]]] = (r["n"], r["mean"])
    return out


def shrunk_leaf_values(tree: list[Leaf], stats: dict[tuple, tuple[int, float]], lam: float
                       ) -> list[float]:
    values = []
    root_n, root_mean = stats.get((), (0, 0.0))
    for leaf in tree:
        val = root_mean
        parent = ()
        for i in range(1, len(leaf.conds) + 1):
            child = leaf.conds[:i]
            pn, pm = stats.get(parent, (0, val))
            cn, cm = stats.get(child, (0, pm))
            val += (cm - pm) / (1 + lam / pn) if pn else 0.0
            parent = child
        values.append(val)
    del root_n
    return values
