"""Core operators against NumPy and pandas on small rows built here (nulls, ties, skew)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestone.functions.columns import ratio
from lodestone.operators.explore import histogram
from lodestone.operators.features import hash_rank
from lodestone.operators.quantiles import quantiles, ranked, value_counts_table


def test_quartiles_of_the_stated_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    got = {r["p"]: r["value"] for r in quantiles(df, "v", [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.5: 3.0, 0.75: 5.5}


def test_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(1)
    # Made-up skewed groups: group "hot" holds most rows, values repeat often.
    g = np.where(rng.random(20_000) < 0.7, "hot", rng.choice(["a", "b", "c"], 20_000))
    v = np.round(rng.gamma(2.0, 50.0, 20_000))
    v[::97] = np.nan
    pdf = pd.DataFrame({"g": g, "v": v})
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.01, 0.05, 0.25, 0.5, 0.9, 0.999, 1.0]
    got = quantiles(df.filter(~F.isnan("v")), "v", probs, ["g"]).toPandas()
    for key, sub in pdf.dropna().groupby("g"):
        exp = np.quantile(sub.v.to_numpy(), probs)
        mine = got[got.g == key].sort_values("p").value.to_numpy()
        np.testing.assert_allclose(mine, exp, rtol=1e-12)


def test_histogram_matches_numpy_edges_and_counts(spark):
    rng = np.random.default_rng(2)
    v = np.concatenate([rng.normal(0, 3, 5000), [10.0, -7.25, 10.0]])
    df = spark.createDataFrame(pd.DataFrame({"v": v}))
    got = histogram(df, "v", 17).orderBy("bin").toPandas()
    counts, edges = np.histogram(v, bins=17)
    np.testing.assert_array_equal(got.n.to_numpy(), counts)
    np.testing.assert_allclose(got.low.to_numpy(), edges[:-1], rtol=1e-12, atol=1e-12)
    assert got.high.iloc[-1] == edges[-1]


def test_constant_histogram_widens_by_half(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    got = histogram(df, "v", 2).orderBy("bin").toPandas()
    assert got.low.tolist() == [0.5, 1.0] and got.high.tolist() == [1.0, 1.5]
    assert got.n.tolist() == [0, 2]


def test_hash_rank_is_a_permutation_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn("k", F.col("id") % 7)
    a = hash_rank(df, ["id", "k"], seed=3).select("id", "_rank")
    b = hash_rank(df.repartition(13), ["id", "k"], seed=3).select("id", "_rank")
    assert sorted(r["_rank"] for r in a.collect()) == list(range(5000))
    assert a.exceptAll(b).count() == 0


def test_ratio_rounds_half_even_like_python(spark):
    df = spark.createDataFrame([(1, 16), (1003, 2000), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(ratio("a", "b", 3)).collect()]
    assert got == [0.062, 0.501, None]


def test_row_numbers_follow_the_global_order_across_partitions(spark):
    from lodestone.operators.relational import row_numbers
    rng = np.random.default_rng(3)
    # Made-up rows: many repeated counts, so the key breaks ties.
    pdf = pd.DataFrame({"key": [f"k{i:05d}" for i in range(5_000)],
                        "n": rng.integers(0, 40, 5_000)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = row_numbers(df, [F.col("n").desc(), F.col("key").asc()]).toPandas()
    want = pdf.sort_values(["n", "key"], ascending=[False, True]).reset_index(drop=True)
    want["rank"] = np.arange(1, len(want) + 1)
    got = got.sort_values("rank").reset_index(drop=True)
    assert got["rank"].tolist() == want["rank"].tolist()
    assert got["key"].tolist() == want["key"].tolist()


def test_row_numbers_of_an_empty_table(spark):
    from lodestone.operators.relational import row_numbers
    df = spark.createDataFrame([], "key string, n long")
    assert row_numbers(df, [F.col("n")]).count() == 0


def test_join_audit_counts_pairs_of_repeated_keys(spark):
    from lodestone.operators.relational import join_audit
    # Made-up keys: "a" repeats on both sides, nulls never match.
    left = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), ("a",), ("c",), (None,), (None,)], "k string")
    got = {r["side"]: r["n"] for r in join_audit(left, right, "k").collect()}
    assert got == {"both": 6, "left_only": 2, "right_only": 3}


def test_in_parallel_keeps_order_and_raises(spark):
    from lodestone.session import in_parallel
    df = spark.range(1000)
    got = in_parallel(lambda: df.filter("id < 500").count(), lambda: df.count(), lambda: 7)
    assert got == [500, 1000, 7]

    def fail():
        raise RuntimeError("made-up failure for the test")

    with pytest.raises(RuntimeError):
        in_parallel(lambda: 1, fail)


def test_gram_table_matches_grouped_gram(spark):
    from lodestone.operators.linear import gram, gram_table, unpack_gram
    rng = np.random.default_rng(5)
    # Made-up rows: one group holds most of them.
    pdf = pd.DataFrame({"g": np.where(rng.random(3_000) < 0.8, 1, rng.integers(2, 6, 3_000)),
                        "a": rng.normal(size=3_000), "b": rng.normal(size=3_000),
                        "y": rng.normal(size=3_000)})
    df = spark.createDataFrame(pdf).repartition(5)
    feats = {"a": F.col("a"), "b": F.col("b")}
    want = gram(df, feats, F.col("y"), by="g")
    names = ["Intercept", "a", "b"]
    rows = gram_table(df, feats, F.col("y"), by="g").toPandas()
    for key, part in rows.groupby("_g"):
        vec = np.zeros(len(names) ** 2 + len(names) + 3)
        vec[part["pos"].to_numpy()] = part["v"].to_numpy()
        got = unpack_gram(names, vec)
        np.testing.assert_allclose(got.xtwx, want[key].xtwx, rtol=1e-12)
        np.testing.assert_allclose(got.xtwz, want[key].xtwz, rtol=1e-12)
        assert got.n == want[key].n
    assert set(rows["_g"]) == set(want)


def test_a_value_meets_only_the_ranks_of_its_bucket(spark):
    freq = value_counts_table(spark.range(1_000), "id")
    ranks = F.transform(F.sequence(F.lit(0), F.lit(999)), lambda r: F.struct(r.alias("rank")))
    found = ranked(freq, buckets=10, targets=lambda n: ranks).agg(F.max(F.size("_targets")), F.count("*")).first()
    assert found[0] < 300 and found[1] == 1_000
