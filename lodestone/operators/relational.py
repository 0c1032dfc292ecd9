"""Joins, sorts, limits and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.session import cut_lineage


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Equi-join; null keys match nothing. Spark picks broadcast or sort-merge at run time."""
    return left.join(right, on=on, how="inner")


def outer_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
               suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Full outer join with coalesced keys and suffixed clashing columns."""
    keys = [on] if isinstance(on, str) else list(on)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lft = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    rgt = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return lft.join(rgt, on=keys, how="full")


def join_audit(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Row counts of a full outer join as both / left_only / right_only (zeros kept).

    Computed from per-key counts on each side (a·b matched pairs per key), so
    a key repeated on both sides is never expanded into its pairs and a hot
    key is combined map-side before the shuffle.
    """
    lc = left.groupBy(on).agg(F.count(F.lit(1)).alias("_a"))
    rc = right.groupBy(on).agg(F.count(F.lit(1)).alias("_b"))
    # Null keys match nothing: they stay on their own side, as in a SQL full join.
    j = lc.join(rc, lc[on] == rc[on], "full")
    a, b = F.coalesce(F.col("_a"), F.lit(0)), F.coalesce(F.col("_b"), F.lit(0))
    tot = j.agg(F.sum(a * b).alias("both"), F.sum(F.when(b == 0, a)).alias("left_only"),
                F.sum(F.when(a == 0, b)).alias("right_only"))
    items = [F.struct(F.lit(s).alias("side"), F.coalesce(F.col(s), F.lit(0)).cast("long").alias("n"))
             for s in ("both", "left_only", "right_only")]
    return tot.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def attach_columns(df: DataFrame, other: DataFrame, id_col: str) -> DataFrame:
    """Align derived columns by an explicit id (never by position)."""
    return df.join(other, on=id_col, how="left")


def sort_rows(df: DataFrame, cols: Sequence[str | Column], ascending: bool = True) -> DataFrame:
    order = [F.col(c) if isinstance(c, str) else c for c in cols]
    order = [c.asc_nulls_last() if ascending else c.desc_nulls_last() for c in order]
    return df.orderBy(*order)


def head(df: DataFrame, n: int = 5, order: Sequence[Column] | None = None) -> DataFrame:
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, col: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest non-null ``col``; planned as a top-k, not a full sort."""
    return (df.filter(F.col(col).isNotNull())
              .orderBy(F.col(col).desc(), *[F.col(t).asc_nulls_last() for t in tiebreak])
              .limit(k))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above these bits


def row_numbers(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """A 1-based position of every row in the global ``order``, without a one-task window.

    The rows are range-sorted across tasks and cut to the shared checkpoint
    folder, so partitions and their inner order are fixed. Each row's
    partition index and local position come from
    ``monotonically_increasing_id``; a table of per-partition counts (one row
    per partition) gives every partition its offset. ``order`` should break
    all ties for the numbering to be repeatable.
    """
    mid = F.col("_mid")
    part = F.shiftright(mid, _LOCAL_BITS)
    local = mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    ordered = cut_lineage(df.orderBy(*order)).withColumn("_mid", F.monotonically_increasing_id())
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition: the running total runs in one small task.
    offsets = counts.select("_part", F.coalesce(F.sum("_c").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    return (ordered.join(F.broadcast(offsets), part == F.col("_part"))
                   .withColumn(name, F.col("_off") + local + 1)
                   .drop("_mid", "_part", "_off"))
