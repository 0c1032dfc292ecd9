"""Coverage spans of people with sponsors: gaps between spans and continuity.

Windows are partitioned by (person, sponsor), so each task orders one
person's spans with one sponsor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import format_key
from lodestone.operators.windows import partition_total_at_most
from lodestone.sources.tables import load

KEYS = ["person_id", "sponsor_name"]


def previous_end(spans: DataFrame) -> DataFrame:
    """prev_end, signed gap in days, and a break flag (gap over one day) per span."""
    w = Window.partitionBy(*KEYS).orderBy(F.col("date").asc(), F.col("elig_end_date").asc_nulls_last())
    out = spans.withColumn("prev_end", F.lag("elig_end_date").over(w))
    out = out.withColumn("gap_days", F.datediff("date", "prev_end"))
    return out.withColumn("break_in_elig", F.coalesce((F.col("gap_days") > 1).cast("int"), F.lit(0)))


def eligibility_previous_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_end(load(spark, data_dir, "eligibility")).select(
        *KEYS, "date", "elig_end_date", "prev_end", "gap_days", "break_in_elig")


def eligibility_continuous_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose coverage has at most one break, with span counts and the covered range."""
    spans = previous_end(load(spark, data_dir, "eligibility"))
    spans = spans.withColumn("_ok", partition_total_at_most("break_in_elig", KEYS, 1))
    return spans.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_spans"), F.sum("break_in_elig").cast("long").alias("breaks"),
        F.min("date").alias("first_start"),
        F.when(F.count_if(F.col("elig_end_date").isNull()) > 0, F.lit(None).cast("date"))
         .otherwise(F.max("elig_end_date")).alias("last_end"),
        F.first("_ok").alias("continuous"))


def covered_stretches(spans: DataFrame) -> DataFrame:
    """``first`` and ``last`` day of stretches that cover each day of a person and sponsor once.

    An open span runs to the latest day in the table; one that ends before it
    starts covers nothing. Each span keeps only the days after all earlier ones.
    """
    latest = spans.agg(F.greatest(F.max("date"), F.max("elig_end_date"))).scalar()
    ends = (spans.withColumn("last", F.coalesce("elig_end_date", latest)).filter("date <= last")
            .groupBy(*KEYS, "date").agg(F.max("last").alias("last")))
    before = Window.partitionBy(*KEYS).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (ends.withColumn("first", F.greatest("date", F.date_add(F.max("last").over(before), 1)))
            .filter("first <= last").select(*KEYS, "first", "last"))


def sponsor_yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and member-days that each sponsor covered in each calendar year."""
    spans = load(spark, data_dir, "eligibility").withColumn("sponsor_name", F.trim("sponsor_name"))
    years = F.sequence(F.trunc("first", "year"), F.trunc("last", "year"), F.expr("INTERVAL 1 YEAR"))
    days = F.datediff(F.least("last", F.date_add(F.add_months("year", 12), -1)), F.greatest("first", "year")) + 1
    per_person = (covered_stretches(spans).select("*", F.explode(years).alias("year"))
                  .groupBy(*KEYS, "year").agg(F.sum(days).alias("days")))
    return per_person.groupBy("sponsor_name", "year").agg(
        F.count(F.lit(1)).alias("n_members"), F.sum("days").cast("long").alias("member_days"))


ELIGIBILITY_PREVIOUS_END_SQL = r"""
WITH s AS (SELECT *, lag(elig_end_date) OVER (PARTITION BY person_id, sponsor_name
                                              ORDER BY date, elig_end_date NULLS LAST) AS prev_end
           FROM eligibility)
SELECT person_id, sponsor_name, date, elig_end_date, prev_end,
       CAST(date_diff('day', prev_end, date) AS INTEGER) AS gap_days,
       CAST(coalesce(date_diff('day', prev_end, date) > 1, false) AS INTEGER) AS break_in_elig
FROM s
"""

ELIGIBILITY_CONTINUOUS_MEMBERS_SQL = "WITH p AS (" + ELIGIBILITY_PREVIOUS_END_SQL + r""")
SELECT person_id, sponsor_name, CAST(count(*) AS BIGINT) AS n_spans,
       CAST(sum(break_in_elig) AS BIGINT) AS breaks, min(date) AS first_start,
       CASE WHEN count(*) FILTER (WHERE elig_end_date IS NULL) > 0 THEN NULL
            ELSE max(elig_end_date) END AS last_end,
       sum(break_in_elig) <= 1 AS continuous
FROM p GROUP BY person_id, sponsor_name
"""

SPONSOR_YEARLY_COVERAGE_SQL = r"""
WITH latest AS (SELECT greatest(max(date), max(elig_end_date)) AS day FROM eligibility),
covered AS (SELECT DISTINCT person_id, trim(sponsor_name) AS sponsor_name,
                   unnest(generate_series(CAST(date AS TIMESTAMP), CAST(coalesce(elig_end_date, latest.day) AS TIMESTAMP),
                                          INTERVAL 1 DAY)) AS day
            FROM eligibility, latest)
SELECT sponsor_name, CAST(date_trunc('year', day) AS DATE) AS year,
       count(DISTINCT person_id) AS n_members, count(*) AS member_days
FROM covered GROUP BY ALL
"""


COVERAGE_EPISODES_SQL = r"""
WITH spans AS (
  SELECT DISTINCT person_id, trim(sponsor_name) AS sponsor_name, date AS first, elig_end_date AS last,
         coalesce(elig_end_date, DATE '9999-12-31') AS reach
  FROM eligibility WHERE elig_end_date IS NULL OR elig_end_date >= date),
marked AS (
  SELECT *, CASE WHEN first <= max(reach) OVER (PARTITION BY person_id, sponsor_name ORDER BY first, reach
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 THEN 0 ELSE 1 END AS opens
  FROM spans),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY person_id, sponsor_name ORDER BY first, reach ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked)
SELECT person_id, sponsor_name, printf('k_%03d', CAST(episode AS BIGINT)) AS episode_key, min(first) AS start_date,
       CASE WHEN bool_and(last IS NOT NULL) THEN max(last) END AS end_date,
       CAST(CASE WHEN bool_and(last IS NOT NULL) THEN max(last) - min(first) + 1 END AS BIGINT) AS n_days, count(*) AS n_spans
FROM numbered GROUP BY person_id, sponsor_name, episode
"""


def coverage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's spans with a sponsor merged into episodes without an uncovered day.

    Spans that overlap or adjoin, directly or through others, form one
    episode. An episode with an open span has no end.
    """
    spans = (load(spark, data_dir, "eligibility").withColumn("sponsor_name", F.trim("sponsor_name"))
             .where("elig_end_date IS NULL OR elig_end_date >= date").select(*KEYS, "date", "elig_end_date").distinct())
    order = Window.partitionBy(*KEYS).orderBy("date", F.col("elig_end_date").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.bool_or(F.col("elig_end_date").isNull()).over(before), F.lit(False))
    gap = F.coalesce(F.datediff("date", F.max("elig_end_date").over(before)) > 1, F.lit(True))
    episode = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    merged = (spans.withColumn("opens", (~open_before & gap).cast("long")).withColumn("episode", episode)
              .groupBy(*KEYS, "episode").agg(
                  F.min("date").alias("start_date"), F.count(F.lit(1)).alias("n_spans"),
                  F.when(F.bool_and(F.col("elig_end_date").isNotNull()), F.max("elig_end_date")).alias("end_date")))
    return merged.select(*KEYS, format_key("k_%03d", "episode").alias("episode_key"), "start_date", "end_date",
                         (F.datediff("end_date", "start_date") + 1).cast("long").alias("n_days"), "n_spans")
