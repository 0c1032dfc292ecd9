"""Nearest points against brute force, with ties, copies and few points."""

from __future__ import annotations

import numpy as np
import pytest

from lodestone.operators import neighbours


def brute_force(queries, refs, k):
    out = set()
    for q, point in queries:
        away = np.sqrt(((refs[1] - point) ** 2).sum(axis=1))
        out |= {(q, rank + 1, int(refs[0][i])) for rank, i in enumerate(np.lexsort((refs[0], away))[:k])}
    return out


@pytest.mark.parametrize("task_rows", [20_000, 40])
def test_same_neighbours_as_brute_force(spark, monkeypatch, task_rows):
    monkeypatch.setattr(neighbours, "_TASK_ROWS", task_rows)
    random = np.random.default_rng(1)
    points = np.concatenate([random.normal(size=(700, 2)) * 5, np.round(random.normal(size=(200, 2))), np.ones((300, 2))])
    ids = random.permutation(len(points))
    rows = [(int(i), *map(float, p)) for i, p in zip(ids, points)] + [(5_000, None, 1.0)]
    table = spark.createDataFrame(rows, "i long, x double, y double")
    is_query = table.i % 4 == 0
    found = neighbours.nearest_points(table.where(is_query), table.where(~is_query), "i", ["x", "y"], 5).collect()
    ask = [(int(i), p) for i, p in zip(ids, points) if i % 4 == 0]
    refs = ids[ids % 4 > 0], points[ids % 4 > 0]
    assert {(r["qid"], r["rank"], r["rid"]) for r in found} == brute_force(ask, refs, 5) and len(found) == 5 * len(ask)


def test_most_pairs_are_never_compared(spark, monkeypatch):
    random = np.random.default_rng(2)
    table = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(random.random((8_000, 2)))], "i long, x double, y double")
    compared = spark.sparkContext.accumulator(0)
    closest = neighbours._closest

    def counted(queries, refs, k):
        compared.add(len(queries) * len(refs))
        return closest(queries, refs, k)

    monkeypatch.setattr(neighbours, "_closest", counted)
    neighbours.nearest_points(table.where("i % 4 = 0"), table.where("i % 4 > 0"), "i", ["x", "y"], 5).count()
    assert 0 < compared.value < 0.2 * 2_000 * 6_000


def test_few_or_no_points(spark):
    table = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 5.0)], "i long, x double")
    found = neighbours.nearest_points(table, table.where("i < 3"), "i", ["x"], 4)
    assert {(r["qid"], r["rank"], r["rid"]) for r in found.collect()} == {
        (1, 1, 1), (1, 2, 2), (2, 1, 2), (2, 2, 1), (3, 1, 2), (3, 2, 1)}
    assert neighbours.nearest_points(table, table.limit(0), "i", ["x"], 2).count() == 0
    assert neighbours.nearest_points(table.limit(0), table, "i", ["x"], 2).count() == 0
