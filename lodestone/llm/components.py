"""Connected components of a link table, found by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so nothing upstream runs again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(table: DataFrame, rows: int = 50_000) -> DataFrame:
    """``table`` to be sent to every executor in a join if it is short; a longer one is shuffled."""
    return F.broadcast(table) if table.count() <= rows else table


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as the links ``a[i]``-``b[i]`` do, at most one per node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[child], nodes[root[child]]


def _shuffled(node: Column) -> Column:
    """A one-to-one scrambling of 64-bit ids, so that chains of rising ids contract fast."""
    for shift in (lambda x: F.shiftleft(x, 13), lambda x: F.shiftrightunsigned(x, 7),
                  lambda x: F.shiftleft(x, 17)):
        node = node.bitwiseXOR(shift(node))
    return node


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every linked node.

    ``links`` holds long columns ``a`` and ``b``; order, repeats and loops do
    not matter, and rows with a null are ignored. In each pass every node
    joins its smallest neighbour under a scrambled order, and the links are
    redrawn between the merged nodes, until none is left. The passes grow with
    the logarithm of the longest chain; no node's links meet in one task, as
    only partial minima are exchanged.
    """
    ids = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b")
    nodes = (ids.select(F.explode(F.array("a", "b")).alias("node")).distinct()
             .withColumn("root", _shuffled(F.col("node"))))
    edges = written(ids.select(_shuffled(F.col("a")).alias("a"), _shuffled(F.col("b")).alias("b"))
                    .distinct(), "links")
    nodes = written(nodes, "nodes")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = written(both.groupBy(F.col("a").alias("child"))
                         .agg(F.least(F.min("a"), F.min("b")).alias("parent")), "parents")
        to = {c: parent.select(F.col("child").alias(c), F.col("parent").alias(f"{c}_to"))
              for c in ("a", "b", "root")}
        edges = written(edges.join(to["a"], "a").join(to["b"], "b").where("a_to <> b_to")
                        .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                        .distinct(), "links")
        nodes = written(nodes.join(to["root"], "root", "left")
                        .select("node", F.coalesce("root_to", "root").alias("root")), "nodes")
    smallest = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "root").select("node", "component")
