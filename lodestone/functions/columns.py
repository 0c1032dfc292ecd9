"""Column expressions: dates, durations, text cleanup, ratios.

All of them compose Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "to_day", "days_between", "minutes_between", "weekday_monday0", "is_weekend",
    "combine_date_hour", "year_to_date", "first_token", "strip_chars", "replace_text",
    "format_key", "ratio", "round_half_even", "clamp_min", "safe_div", "calendar_fields",
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(ts: str | Column) -> Column:
    """The calendar date of a timestamp (time of day dropped)."""
    return F.to_date(col_of(ts))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole days from ``start`` to ``end`` (dates)."""
    return F.datediff(col_of(end), col_of(start))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Signed fractional minutes from ``start`` to ``end``; null if either is null."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return micros.cast("double") / F.lit(60_000_000.0)


def weekday_monday0(d: str | Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(col_of(d))


def is_weekend(d: str | Column) -> Column:
    return weekday_monday0(d) >= 5


def combine_date_hour(date: str | Column, hour: str | Column) -> Column:
    """Zone-free timestamp at ``hour`` o'clock of ``date``."""
    d = col_of(date)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                col_of(hour).cast("int"), F.lit(0), F.lit(0))


def year_to_date(year: str | Column) -> Column:
    """1 January of ``year``."""
    return F.make_date(col_of(year).cast("int"), F.lit(1), F.lit(1))


def first_token(s: str | Column) -> Column:
    """First whitespace-delimited word; null when there is none."""
    tok = F.regexp_extract(col_of(s), r"(\S+)", 1)
    return F.when(tok == "", F.lit(None).cast("string")).otherwise(tok)


def strip_chars(s: str | Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends."""
    return F.btrim(col_of(s), F.lit(chars))


def replace_text(s: str | Column, old: str, new: str, regex: bool = True) -> Column:
    """Replace substrings matching ``old`` (regex), or whole values equal to it."""
    c = col_of(s)
    if regex:
        return F.regexp_replace(c, old, new)
    return F.when(c == old, F.lit(new)).otherwise(c)


def format_key(fmt: str, n: str | Column, modulo: int | None = None) -> Column:
    """Formatted bucket label such as ``k_007`` from an integer column."""
    c = col_of(n)
    if modulo is not None:
        c = F.pmod(c, F.lit(modulo))
    return F.format_string(fmt, c)


def round_half_even(x: str | Column, places: int = 3) -> Column:
    """Round to ``places`` decimals the way Python's ``round`` does on doubles.

    Scale, round half to even, unscale: 0.5015 (1003/2000) gives 0.501, because
    the scaled double 501.49999... is below the half.
    """
    scale = float(10 ** places)
    return F.rint(col_of(x) * F.lit(scale)) / F.lit(scale)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as double, null when ``b`` is 0 or null."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def ratio(num: str | Column, den: str | Column, places: int = 3) -> Column:
    """``num / den`` rounded to ``places`` decimals, half to even; null on a zero divisor."""
    return round_half_even(safe_div(num, den), places)


def clamp_min(x: str | Column, floor: float = 0) -> Column:
    """Values below ``floor`` become ``floor``; nulls stay null."""
    c = col_of(x)
    return F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)


def calendar_fields(ts: str | Column) -> dict[str, Column]:
    """year, day of week (Monday = 0) and weekend = "Yes" on Saturday and Sunday, else "No"."""
    c = col_of(ts)
    return {"year": F.year(c), "dayofweek": weekday_monday0(c),
            "weekend": F.when(is_weekend(c), F.lit("Yes")).otherwise(F.lit("No"))}
