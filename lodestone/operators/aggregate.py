"""Grouped aggregates: profiles, counts, describe, conversion, pivots, shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import ratio, safe_div
from lodestone.operators.quantiles import quantile_columns
from lodestone.operators.relational import row_numbers


def unpivot_columns(df: DataFrame, cols: Sequence[str], name: str = "column",
                    value: str = "v", keep: Sequence[str] = ()) -> DataFrame:
    """Tall (keep..., name, value) rows from several columns, values as double."""
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                    for c in cols])
    return df.select(*keep, F.explode(arr).alias("_r")).select(*keep, "_r.*")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: its type, non-null count and the table's row count (one scan)."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    arr = F.array(*[F.struct(F.lit(f.name).alias("column"),
                             F.lit(f.dataType.simpleString()).alias("type"),
                             F.col(f"_nn{i}").alias("non_null"))
                    for i, f in enumerate(df.schema.fields)])
    return counts.select(F.explode(arr).alias("r"), F.col("_rows").alias("rows")).select(
        "r.column", "r.type", "r.non_null", "rows")


def key_check(df: DataFrame, key: str) -> DataFrame:
    """rows, distinct non-null keys, whether they are equal, and keys seen more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(
        F.sum("_c").cast("long").alias("rows"),
        F.count(F.col(key)).alias("distinct_ids"),
        F.count_if(F.col(key).isNotNull() & (F.col("_c") > 1)).alias("repeated_ids"),
    ).select("rows", "distinct_ids", (F.col("rows") == F.col("distinct_ids")).alias("unique"),
             "repeated_ids").fillna({"rows": 0})


def count_distinct(df: DataFrame, col: str, approximate: bool = False) -> DataFrame:
    """Distinct non-null values of ``col`` next to the row count (a key test), exact or sketched."""
    distinct = (F.approx_count_distinct(col) if approximate else F.count_distinct(col))
    return df.agg(F.count(F.lit(1)).alias("rows"), distinct.alias("distinct"))


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each non-null value with its rank (most frequent first, ties by value)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    ranked = row_numbers(counts, [F.col(name).desc(), F.col(col).asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    Columns are stacked into one tall table so that every statistic for every
    column comes out of one scan, one moments aggregate and one exact-quantile job.
    """
    tall = unpivot_columns(df, cols).filter(F.col("v").isNotNull())
    moments = tall.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    qs = quantile_columns(tall, "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by=["column"])
    return moments.join(qs.drop("n"), "column").select(
        "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def group_aggregate(df: DataFrame, by: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    return df.groupBy(*by).agg(*[c.alias(n) for n, c in aggs.items()])


def daily_rollup(df: DataFrame, ts: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Daily total, peak and row count of ``value``."""
    return df.groupBy(*keys, F.to_date(ts).alias("date")).agg(
        F.sum(value).alias("total"), F.max(value).alias("peak"),
        F.count(F.lit(1)).alias("n_hours"))


def segment_values(by: Sequence[str]) -> Column:
    """Array of (segment, value) structs, values rendered as text, for a tall group-by."""
    def text(c: str) -> Column:
        return F.col(c).cast("string")
    return F.array(*[F.struct(F.lit(c).alias("segment"), text(c).alias("value")) for c in by])


def conversion_by_segment(df: DataFrame, by: Sequence[str], success: str) -> DataFrame:
    """Bookings, inquiries, booking share (3 places, half even) and lost opportunities.

    All segment columns are handled in one pass: each row is expanded into one
    (segment, value) pair per column before a single partial-and-final hash
    aggregate, instead of one job per column. Null values are left out.
    """
    tall = df.select(F.col(success).alias("_ok"), F.explode(segment_values(by)).alias("s"))
    grouped = tall.filter(F.col("s.value").isNotNull()).groupBy("s.segment", "s.value").agg(
        F.count_if(F.col("_ok")).alias("n_bookings"), F.count(F.lit(1)).alias("n_inquiries"))
    return grouped.select(
        "segment", "value", "n_bookings", "n_inquiries",
        ratio("n_bookings", "n_inquiries", 3).alias("book_pct"),
        (F.col("n_inquiries") - F.col("n_bookings")).alias("lost_opps"))


def conversion_long(wide: DataFrame, keys: Sequence[str] = ("segment", "value")) -> DataFrame:
    """Tall form of :func:`conversion_by_segment`: one row per key and count type."""
    return wide.select(*keys, F.explode(F.array(
        F.struct(F.lit("bookings").alias("type"), F.col("n_bookings").alias("freq")),
        F.struct(F.lit("inquiries").alias("type"), F.col("n_inquiries").alias("freq")),
    )).alias("r")).select(*keys, "r.type", "r.freq")


def level_grid(spark, levels: Mapping[str, Sequence[object]]) -> DataFrame:
    """All combinations of the given levels, built from a one-row range."""
    out = spark.range(1).select(*[F.explode(F.array(*[F.lit(v) for v in vals])).alias(k)
                                  for k, vals in list(levels.items())[:1]])
    for k, vals in list(levels.items())[1:]:
        out = out.withColumn(k, F.explode(F.array(*[F.lit(v) for v in vals])))
    return out


def crosstab(df: DataFrame, levels: Mapping[str, Sequence[object]], name: str = "n") -> DataFrame:
    """Counts over the full grid of levels, zeros in empty cells; other values ignored."""
    keys = list(levels)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    grid = level_grid(df.sparkSession, levels)
    return grid.join(counts, keys, "left").fillna({name: 0})


def pivot_table(df: DataFrame, key: str, series: str, levels: Sequence[str],
                agg: Column, total_name: str | None = None) -> DataFrame:
    """One row per key, one column per listed series level; empty cells 0.

    With ``total_name`` an extra column holds the aggregate over all levels.
    """
    cols = [F.coalesce(F.sum(F.when(F.col(series) == F.lit(lv), agg)), F.lit(0)).alias(lv)
            for lv in levels]
    if total_name:
        cols.append(F.coalesce(F.sum(agg), F.lit(0)).alias(total_name))
    return df.groupBy(key).agg(*cols)


def share_of_total(df: DataFrame, key: str, value: str | None = None,
                   by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Each key's fraction of its group's sum (or of the row count)."""
    measure = F.sum(value) if value else F.count(F.lit(1))
    agg = df.groupBy(*by, key).agg(measure.alias("n"))
    if not by:
        # One scalar total from a partial aggregate; no window gathers every key in one task.
        total = agg.agg(F.sum("n")).first()[0]
        return agg.withColumn(name, safe_div(F.col("n"), F.lit(total)))
    return agg.withColumn(name, safe_div(F.col("n"), F.sum("n").over(Window.partitionBy(*by))))
