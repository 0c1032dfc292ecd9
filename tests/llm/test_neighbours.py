"""Near-duplicate search and components against brute force on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from lodestone.llm.cells import block_pairs
from lodestone.llm.components import connected_components, spanning_links
from lodestone.llm.simhash import (close_pairs, drop_near_duplicates, fingerprint, near_duplicate_groups,
                                   simhash_groups, tree_leaves)
from lodestone.llm.vectors import embedding_links, lattice_cells


def components(n: int, pairs) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain_a_star_and_odd_rows(spark):
    pairs = [(i, i + 1) for i in range(15)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (200, 201), (200, 201)]
    links = spark.createDataFrame(pairs + [(None, 5), (5, None)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(16)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
    assert connected_components(links.limit(0)).count() == 0


def test_spanning_links_join_the_same_nodes():
    random = np.random.default_rng(3)
    a, b = random.integers(0, 80, 90), random.integers(0, 80, 90)
    one, two = spanning_links(a, b)
    assert len(one) < 80
    assert components(80, list(zip(a, b))) == components(80, list(zip(one, two)))


def test_block_pairs_let_every_two_rows_of_a_cell_meet_once(spark):
    rows = spark.createDataFrame([(c, i) for c, n in ((1, 50), (2, 3)) for i in range(n)], "cell long, id long")
    dealt = block_pairs(rows, rows.select("cell"), 12, "id").toPandas()
    met = []
    for (cell, left, right), group in dealt.groupby(["cell", "left", "right"]):
        members = list(zip(group["id"], group["block"]))
        met += [(cell, i, j) for i, x in members for j, y in members if i < j and (left == right or x != y)]
    assert len(met) == len(set(met)) == 50 * 49 // 2 + 3


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one TWO", "a b c", "É é\x0bx\x0cy A a b c d e f É", "w " * 500])
def test_fingerprint_matches_the_definition(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_fingerprint_of_a_long_text_does_not_depend_on_its_blocks(monkeypatch):
    text = " ".join(f"w{i * i % 97}" for i in range(3_000))
    monkeypatch.setattr("lodestone.llm.simhash._BLOCK", 50)
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_tree_search_finds_every_close_pair():
    random = np.random.default_rng(5)
    values = random.integers(0, 1 << 63, 3_000, dtype=np.uint64)
    values[1_500:] = values[:1_500] ^ (np.uint64(1) << random.integers(0, 64, 1_500).astype(np.uint64))
    values = np.unique(values)
    want = {(i, j) for i in range(len(values))
            for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= 2) + i + 1}
    found = set()
    rows, leaves = tree_leaves(values, [32, 31, 33, 32], 2)
    for leaf in np.unique(leaves):
        members = rows[leaves == leaf]
        a, b = close_pairs(values[members], 2)
        found |= {tuple(sorted(p)) for p in zip(members[a].tolist(), members[b].tolist())}
    assert found == want and len(want) >= 1_500


def test_simhash_groups_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("lodestone.llm.simhash._LEAF", 2)
    texts = ["a b c d", "x y z", None, "", "A B C D", "  ", "x y z", "lonely words here"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "x y z", 1)],
                                 "doc_id long, text string, fingerprint int")
    rows = {r["doc_id"]: r for r in simhash_groups(docs).collect()}
    assert {i: r["component_id"] for i, r in rows.items()} == {0: 0, 1: 1, 2: 2, 3: 2, 4: 0, 5: 2, 6: 1, 7: 7, None: 1}
    assert rows[2]["fingerprint"] == "0" * 16
    assert all(rows[i]["fingerprint"] == f"{plain_fingerprint(t or ''):016x}" for i, t in enumerate(texts))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 7, None}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_fingerprints_link_over_several_steps(spark):
    prints = spark.createDataFrame([(9, 0), (8, 3), (7, 15), (6, 1 << 40 | 1 << 41 | 1 << 42), (5, -1)],
                                   "doc_id long, fingerprint long")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(prints).collect()}
    assert found == {9: 7, 8: 7, 7: 7, 6: 6, 5: 5}


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("lodestone.llm.vectors._LIMIT", 20)  # so that crowded cells are split
    random = np.random.default_rng(2)
    centres = random.standard_normal((30, 64))
    x = np.repeat(centres, 12, axis=0) + 0.3 * random.standard_normal((360, 64))
    x[:60] = x[0] + 0.01 * random.standard_normal((60, 64))
    x[60:70] = x[60]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    odd = [None, [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [], [1.0, 2.0], [1e300, 2e300]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(1_000 + i, v, 1) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embedding_links(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, copies int")).collect()}
    assert len(found) == len(rows)
    want = linked.sum(axis=1) - 1
    got = np.array([found[i]["n_links"] for i in range(360)])
    assert (got <= want).all() and got.sum() >= 0.99 * want.sum()
    assert [found[i]["n_links"] for i in range(60)] == want[:60].tolist()
    assert found[1_006]["component_id"] == found[1_007]["component_id"] == 1_006 and found[1_007]["n_links"] == 1
    assert all(found[1_000 + i]["n_links"] == 0 and found[1_000 + i]["kept"] for i in range(6))


def test_lattice_cells_find_pairs_at_the_threshold():
    random = np.random.default_rng(4)
    x = random.standard_normal((1_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    z = random.standard_normal(x.shape)
    z -= (z * x).sum(axis=1)[:, None] * x
    y = 0.9 * x + np.sqrt(1 - 0.81) * z / np.linalg.norm(z, axis=1)[:, None]
    met = np.zeros(1_000, bool)
    for (home_x, beside_x), (home_y, beside_y) in zip(lattice_cells(x, 24, 2.0, 7), lattice_cells(y, 24, 2.0, 7)):
        met |= (home_x == home_y) | (home_x == beside_y) | (beside_x == home_y)
    assert met.mean() > 0.99
