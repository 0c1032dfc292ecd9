"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.functions.columns import col_of


def select_columns(df: DataFrame, keep: Sequence[str] | None = None,
                   drop: Sequence[str] | None = None,
                   constants: Mapping[str, object] | None = None) -> DataFrame:
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if constants:
        out = out.withColumns({k: F.lit(v) for k, v in constants.items()})
    return out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str],
                 formats: Mapping[str, str] | None = None) -> DataFrame:
    """Cast columns; with a format, dates and timestamps are parsed from text.

    ANSI casts raise on bad values, so a malformed input fails the job rather
    than turning silently into nulls.
    """
    formats = dict(formats or {})
    exprs: dict[str, Column] = {}
    for name, typ in types.items():
        c = F.col(name)
        if name in formats and typ == "date":
            exprs[name] = F.to_date(c, formats[name])
        elif name in formats and typ in ("timestamp_ntz", "timestamp"):
            exprs[name] = F.to_timestamp_ntz(c, F.lit(formats[name]))
        else:
            exprs[name] = c.cast(typ)
    return df.withColumns(exprs)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.filter(predicate)


def not_equal_keep_nulls(c: str | Column, value: object) -> Column:
    """``c != value`` that keeps rows where ``c`` is null."""
    return ~col_of(c).eqNullSafe(F.lit(value))


def filter_in(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    return df.filter(F.col(col).isin(list(values)))


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove exact repeated rows (or repeats of ``subset``); keys may still repeat."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def funnel_flags(df: DataFrame, replied: str, accepted: str, booked: str) -> DataFrame:
    """Stage flags: a stage is reached when its timestamp is present."""
    return df.withColumns({
        "booked": F.col(booked).isNotNull(),
        "approved": F.col(accepted).isNotNull(),
        "host_responded": F.col(replied).isNotNull(),
    }).withColumns({
        "denied": ~F.col("approved"),
        "no_response_host": ~F.col("host_responded"),
        "user_walked": F.col("approved") & ~F.col("booked"),
    })


def label_by_rules(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label from rules applied in order where the last matching rule wins."""
    out: Column | None = None
    for cond, label in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) if out is None \
            else out.when(F.coalesce(cond, F.lit(False)), F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def bucket_categories(c: str | Column, buckets: Mapping[str, Sequence[object]]) -> Column:
    """Map listed values to their bucket label; unlisted values give null."""
    out: Column | None = None
    for label, values in buckets.items():
        cond = col_of(c).isin(list(values))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def violation_flag(rules: Sequence[Column]) -> Column:
    """True when any rule is broken; a null comparison is not a violation."""
    flag = F.lit(False)
    for r in rules:
        flag = flag | F.coalesce(r, F.lit(False))
    return flag


def validate_rows(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split into the rows that break no rule, and the others with the names of their ``reasons``.

    Both parts keep every column and repeated row. A null comparison breaks no rule.
    """
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    judged = df.withColumn("reasons", broken)
    return (judged.filter(F.size("reasons") == 0).drop("reasons"),
            judged.filter(F.size("reasons") > 0))


def impute_mean(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Fill nulls with the mean of the non-null values (of ``fit_on`` when given).

    The means are one small aggregate; they are brought back as literals so the
    fill is a plain projection over ``df``.
    """
    src = fit_on if fit_on is not None else df
    means = src.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(means[c]).cast("double"))
                           for c in cols})


def derive_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns computed from built-in expressions, in one projection."""
    return df.withColumns(exprs)
