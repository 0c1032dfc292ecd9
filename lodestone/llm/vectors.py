"""Links between embeddings of high cosine, found by lattice hashing.

Each table projects the vectors at random into two blocks of eight dimensions
and decodes each block to its nearest point of the E8 lattice; the two points
name a cell. Every vector lies in its home cell and also probes the
neighbouring cell that it is nearest to. Vectors that meet in a cell, at least
one of them at home, are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.cells import block_pairs
from lodestone.llm.components import connected_components, written

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
_LIMIT = 2_000  # vectors compared with each other in one piece


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates have an even sum (the lattice D8)."""
    point = np.rint(x)
    error = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    point[odd, worst] += np.where(error[odd, worst] >= 0, 1.0, -1.0)
    return point


def e8_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest E8 points, the nearest ones of the lattice's other half, and how much farther these are.

    E8 is D8 together with D8 shifted by one half in every coordinate.
    """
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    to_whole, to_half = ((x - whole) ** 2).sum(axis=1), ((x - half) ** 2).sum(axis=1)
    first = (to_whole <= to_half)[:, None]
    return np.where(first, whole, half), np.where(first, half, whole), np.abs(to_whole - to_half)


def _cell_name(table: int, blocks: list[np.ndarray]) -> np.ndarray:
    name = np.full(len(blocks[0]), table + 1, np.uint64)
    for points in blocks:
        terms = (2 * points).astype(np.int64).astype(np.uint64) * _MIX
        name = (name * _MIX[0]) ^ np.bitwise_xor.reduce(terms ^ (terms >> np.uint64(29)), axis=1)
        name = (name ^ (name >> np.uint64(32))) * _MIX[1]
    return name.view(np.int64)


def lattice_cells(unit: np.ndarray, tables: int, width: float, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each table, the home cell and the probed neighbouring cell of every unit vector."""
    random = np.random.default_rng([seed, unit.shape[1]])
    for table in range(tables):
        found = [e8_points(unit @ (random.standard_normal((unit.shape[1], 8)) / width)) for _ in range(2)]
        swap = found[0][2] <= found[1][2]  # step over the nearer of the two cell borders
        beside = [np.where((swap if k == 0 else ~swap)[:, None], f[1], f[0]) for k, f in enumerate(found)]
        yield _cell_name(table, [f[0] for f in found]), _cell_name(table, beside)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares can't overflow then
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _hashed(tables: int, width: float, seed: int, with_vector: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["embedding"].map(len).to_numpy()
            for length in np.unique(lengths):
                rows = batch[lengths == length]
                unit = _unit(np.stack(rows["embedding"]).astype(np.float64))
                packed = [u.tobytes() for u in unit] if with_vector else None
                for cells in lattice_cells(unit, tables, width, seed):
                    for home, cell in zip((True, False), cells):
                        out = pd.DataFrame({"cell": cell})
                        if with_vector:
                            out = out.assign(first_id=rows["first_id"].to_numpy(), home=home,
                                             copies=rows["copies"].to_numpy(), unit=packed)
                        yield out
    return run


def _links_in(cell: pd.DataFrame, threshold: float) -> Iterator[pd.DataFrame]:
    """Links among one cell's vectors, or between the two blocks of a split cell."""
    if cell["left"].iat[0] != cell["right"].iat[0]:
        side = (cell["block"] == cell["left"]).to_numpy()
        one, two = cell[side], cell[~side]
    else:
        one = two = cell
    if not len(one) or not len(two):
        return
    lengths = {len(u) for u in cell["unit"]}
    if len(lengths) > 1:  # equal names of cells for vectors of different length
        for n in lengths:
            yield from _links_in(cell[cell["unit"].map(len) == n], threshold)
        return
    a, b = (np.frombuffer(b"".join(x["unit"])).reshape(len(x), -1) for x in (one, two))
    ids_a, ids_b = one["first_id"].to_numpy(), two["first_id"].to_numpy()
    home_a, home_b = one["home"].to_numpy(), two["home"].to_numpy()
    copies_a, copies_b = one["copies"].to_numpy(), two["copies"].to_numpy()
    for at in range(0, len(a), _LIMIT):
        i, j = np.nonzero(a[at:at + _LIMIT] @ b.T >= threshold)
        i += at
        keep = (home_a[i] | home_b[j]) & (ids_a[i] < ids_b[j] if one is two else ids_a[i] != ids_b[j])
        i, j = i[keep], j[keep]
        swap = ids_a[i] > ids_b[j]
        yield pd.DataFrame({"a": np.where(swap, ids_b[j], ids_a[i]), "b": np.where(swap, ids_a[i], ids_b[j]),
                            "copies_a": np.where(swap, copies_b[j], copies_a[i]),
                            "copies_b": np.where(swap, copies_a[i], copies_b[j])})


def _search(threshold: float):
    """Compares the rows of each cell; a task's rows come sorted by cell."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        keys = ["cell", "left", "right"]

        def complete(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            sizes = rows.groupby(keys, sort=False)["home"].transform("size")
            found = [x for _, cell in rows[sizes > 1].groupby(keys, sort=False) for x in _links_in(cell, threshold)]
            if found:
                yield pd.concat(found).drop_duplicates(["a", "b"])

        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
            held = rows[last]
            yield from complete(rows[~last])
        if held is not None:
            yield from complete(held)
    return run


def embedding_links(vectors: DataFrame, threshold: float = 0.9, tables: int = 24, width: float = 2.0,
                    seed: int = 7) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what the links join.

    Reads ``vec_id`` (long) and ``embedding`` (array of floats or doubles).
    Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable, itself included) and
    ``kept`` (whether that is its own). Rows with equal vectors are searched
    once and counted by number. A vector that is null, empty, all zero or
    holds a null, infinite or undefined component has no links, nor have
    vectors of different length. Rows without ``vec_id`` are counted as links
    but never name a group. More ``tables`` find more pairs close to the
    threshold: 24 find over 99.9% of pairs of 64 dimensions at a cosine just
    above 0.9.
    """
    value = F.col("embedding")
    usable = F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, value).alias("embedding"))
    classes = written(rows.where("embedding IS NOT NULL").groupBy("embedding")
                      .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    searched = classes.where("first_id IS NOT NULL")
    cells = searched.mapInPandas(_hashed(tables, width, seed, True),
                                 "cell long, first_id long, home boolean, copies long, unit binary")
    names = searched.mapInPandas(_hashed(tables, width, seed, False), "cell long")
    keys = ["cell", "left", "right"]
    links = written(block_pairs(cells, names, 2 * _LIMIT, "first_id").repartition(*keys)
                    .sortWithinPartitions(*keys)
                    .mapInPandas(_search(threshold), "a long, b long, copies_a long, copies_b long")
                    .distinct(), "vector_links")
    direct = (links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("copies_b").alias("n")),
                                             F.struct(F.col("b").alias("id"), F.col("copies_a").alias("n")))).alias("x"))
              .groupBy(F.col("x.id").alias("first_id")).agg(F.sum("x.n").alias("n")))
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    found = (classes.join(direct, "first_id", "left").join(groups, "first_id", "left")
             .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(found, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
