"""Hourly bike rentals per station: typed preparation and exploratory tables.

The raw export keeps weather names with units and dates as day/month/year
text; :func:`prepare` renames, parses and types it once, and every other
job reads that typed plan. Series work (interpolation) is windowed by
station, so each task orders one station's year of hours.
"""

from __future__ import annotations

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import combine_date_hour, is_weekend
from lodestone.operators.bootstrap import mean_band
from lodestone.operators.clean import bucket_categories, validate_rows
from lodestone.operators.explore import (box_stats, correlation_matrix, loess, mean_line,
                                         prob_grid, scatter_grid)
from lodestone.operators.features import exact_split, indicator
from lodestone.operators.metrics import regression_aggs
from lodestone.operators.quantiles import quantile_columns, quantiles
from lodestone.operators.windows import interpolate_linear
from lodestone.session import run_dir
from lodestone.sources.catalog import register_files, replace_table
from lodestone.sources.files import read_table, sql_query
from lodestone.sources.tables import load, table_path

log = logging.getLogger(__name__)

RENAMES = {
    "temperature_c": "temperature", "humidity_pct": "humidity", "wind_speed_ms": "wind_speed",
    "visibility_10m": "visability", "dew_point_temperature_c": "dew_point",
    "solar_radiation_mj_m2": "solar_radiation", "rainfall_mm": "rainfall",
    "snowfall_cm": "snowfall", "seasons": "season",
}
TYPED_COLUMNS = ["station_id", "date", "rented_bike_count", "hour", "temperature", "humidity",
                 "wind_speed", "visability", "dew_point", "solar_radiation", "rainfall",
                 "snowfall", "season", "holiday", "functioning_day", "date_time"]
DATE_FORMAT = "dd/MM/yyyy"
WEATHER = ["temperature", "humidity", "wind_speed", "visability", "dew_point",
           "solar_radiation", "rainfall", "snowfall"]

# Hour-of-day buckets for box plots; hour 16 belongs to none.
HOUR_BUCKETS = {
    "Morning_Peak": [8],
    "Evening_Peak": [17, 18, 19],
    "Off_Peak": [2, 3, 4, 5, 6],
    "Regular": [0, 1, 7, 9, 10, 11, 12, 13, 14, 15, 20, 21, 22, 23],
}


def prepare(raw: DataFrame, day: Column | None = None) -> DataFrame:
    """Clean names, a parsed date, hour as text, date_time.

    ``day`` parses the date; without it, an unparseable one fails the job.
    """
    df = raw.withColumnsRenamed(RENAMES)
    date = F.to_date(F.col("date"), DATE_FORMAT) if day is None else day
    df = df.withColumns({"date": date, "hour": F.col("hour").cast("string")})
    return df.withColumn("date_time", combine_date_hour("date", F.col("hour").cast("int"))
                         ).select(*TYPED_COLUMNS)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(load(spark, data_dir, "rental_hours"))


def rental_hours_preparation(spark: SparkSession, data_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Write the typed hourly table as Parquet and return it."""
    path = out_path or f"{run_dir(spark, 'rental_hours_typed')}/data"
    prepared(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class Published(NamedTuple):
    """How many rows a publication wrote to either table."""

    published: int
    quarantined: int


def publish_checked(spark: SparkSession, raw: str, published: str, quarantine: str) -> Published:
    """Publish the possible rows of the catalog table ``raw`` typed, and set the others aside.

    A row is impossible if its dew point lies above its temperature, or if its
    date is no calendar day written dd/mm/yyyy or its hour not 0 to 23. Such
    rows go unchanged to ``quarantine``, with their ``reasons``. Both tables
    are replaced, so running again changes nothing.
    """
    day = F.when(F.col("date").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date("date", DATE_FORMAT))
    good, bad = validate_rows(read_table(spark, raw), {
        "dew_point": F.col("dew_point_temperature_c") > F.col("temperature_c"),
        "time": day.isNull() | ~F.coalesce(F.col("hour").between(0, 23), F.lit(False)),
    })
    # The parsed day once more: a plain date cast could run before bad rows are set aside.
    counts = Published(replace_table(prepare(good, day), published), replace_table(bad, quarantine))
    log.info("%s: %d rows published, %d quarantined", raw, *counts)
    return counts


def rental_checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the checked rental hours and return the quarantined rows, one for each reason."""
    name = f"rental_hours_{uuid.uuid4().hex[:12]}"
    register_files(spark, name, table_path(data_dir, "rental_hours"))
    publish_checked(spark, name, f"{name}_typed", f"{name}_quarantine")
    return read_table(spark, f"{name}_quarantine").select(
        "station_id", "date", "hour", "temperature_c", "dew_point_temperature_c",
        F.explode("reasons").alias("reason"))


def daily_totals(typed: DataFrame) -> DataFrame:
    return typed.groupBy("station_id", "date").agg(
        F.sum("rented_bike_count").alias("total"), F.max("rented_bike_count").alias("peak"),
        F.count(F.lit(1)).alias("n_hours"))


def rental_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total, peak and hour count per station."""
    return daily_totals(prepared(spark, data_dir))


SEASON_HOLIDAY_SQL = """
SELECT season, holiday, CAST(SUM(rented_bike_count) AS BIGINT) AS total, COUNT(*) AS n
FROM rental_hours_typed
GROUP BY season, holiday
ORDER BY season, holiday
"""


def sql_view_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rentals registered as a view and summed by season and holiday in SQL."""
    return sql_query(spark, SEASON_HOLIDAY_SQL, rental_hours_typed=prepared(spark, data_dir))


CORR_COLUMNS = ["rented_bike_count"] + WEATHER


def rental_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(prepared(spark, data_dir), CORR_COLUMNS)


def rental_temperature_scatter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepared(spark, data_dir).filter(F.col("temperature").isNotNull())
    return scatter_grid(df, "temperature", "rented_bike_count", ["season"], 20).select(
        "season", "x_bin", "y_bin", "n")


def rental_hourly_mean_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_line(prepared(spark, data_dir), "hour", "rented_bike_count", ["season"]).select(
        "season", "hour", "n", "mean", "sd", "lo", "hi", "overall")


def rental_hourly_mean_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals by season and hour with 95% bands from a thousand bootstrap replicates."""
    return mean_band(prepared(spark, data_dir), ["station_id", "date_time"], "rented_bike_count", ["season", "hour"])


def rental_temperature_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    return loess(prepared(spark, data_dir), "temperature", "rented_bike_count", 0.3, 50)


QUANTILE_PROBS = prob_grid(0.05, 0.0, 1.0)


def rental_quantile_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles(prepared(spark, data_dir), "rented_bike_count", QUANTILE_PROBS,
                     ["season"]).select("season", "p", "value")


def rental_hour_bucket_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepared(spark, data_dir).filter(F.col("functioning_day") == "Yes").withColumn(
        "hour_cat", bucket_categories(F.col("hour").cast("int"), HOUR_BUCKETS))
    return box_stats(df.filter(F.col("hour_cat").isNotNull()), "rented_bike_count", ["hour_cat"])


# ------------------------------------------------------------------ series repair
def one_row_per_hour(typed: DataFrame) -> DataFrame:
    """Collapse repeated station hours: largest count, non-functioning if any copy says so."""
    return typed.groupBy("station_id", "date_time").agg(
        F.max("rented_bike_count").alias("rented_bike_count"),
        F.max((F.col("functioning_day") == "No").cast("int")).alias("_off"))


def interpolate_outages(typed: DataFrame) -> DataFrame:
    """Counts of non-functioning hours replaced by linear interpolation per station."""
    hours = one_row_per_hour(typed).withColumn("imputed", F.coalesce(F.col("_off") == 1,
                                                                     F.lit(False)))
    hours = hours.withColumn("_known", F.when(~F.col("imputed"),
                                              F.col("rented_bike_count").cast("double")))
    filled = interpolate_linear(hours, "_known", "date_time", ["station_id"], out="_filled")
    return filled.select("station_id", "date_time",
                         F.col("_filled").alias("rented_bike_count"), "imputed")


def rental_outage_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    return interpolate_outages(prepared(spark, data_dir))


# ------------------------------------------------------------------ baseline
def rental_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the station-by-hour mean as a forecast, per station and overall (null station)."""
    df = prepared(spark, data_dir).filter(F.col("functioning_day") == "Yes")
    means = df.groupBy("station_id", "hour").agg(F.avg("rented_bike_count").alias("predicted"))
    scored = df.join(means, ["station_id", "hour"])
    out = scored.rollup("station_id").agg(*regression_aggs("rented_bike_count", "predicted"))
    return out.select("station_id", "n", "mae", "mse", "rmse", "r2")


# ------------------------------------------------------------------ design rows
PREDICTORS = (["temperature", "wind_speed", "visability", "solar_radiation", "rainfall",
               "snowfall", "weekend_yes", "spring", "summer", "winter", "no_holiday"]
              + [f"hour_{h}" for h in range(1, 24)])


def design_rows(typed: DataFrame) -> DataFrame:
    """34 predictors of functioning hours: weather, weekend, season, holiday and hour indicators."""
    df = typed.filter(F.col("functioning_day") == "Yes")
    ind = {
        "weekend_yes": F.coalesce(is_weekend("date").cast("int"), F.lit(0)),
        "spring": indicator("season", "Spring"), "summer": indicator("season", "Summer"),
        "winter": indicator("season", "Winter"), "no_holiday": indicator("holiday", "No Holiday"),
    }
    ind.update({f"hour_{h}": indicator("hour", str(h)) for h in range(1, 24)})
    return df.withColumns(ind).select("station_id", "date_time", "rented_bike_count", *PREDICTORS)


def rental_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return design_rows(prepared(spark, data_dir))


SPLIT_SEED = 41


def split_design(design: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Exact 64/16/20 train / valid / test labels over the design rows."""
    return exact_split(design, design.columns, test=0.2, valid=0.2, seed=seed)


def rental_train_valid_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_design(rental_design_matrix(spark, data_dir)).select(
        "station_id", "date_time", "rented_bike_count", "split")


# ------------------------------------------------------------------ weather day types
TEMP_BANDS = [("below 0", None, 0.0), ("0 to 10", 0.0, 10.0), ("10 to 20", 10.0, 20.0),
              ("20 and above", 20.0, None)]


def temperature_band(c: F.Column) -> F.Column:
    out = None
    for label, lo, hi in TEMP_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def rental_weather_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily station rentals by temperature band and whether it rained or snowed that day.

    Only days on which every hour of the station was functioning count. Per
    day type: number of station-days, mean and interpolated quartiles of the
    daily total.
    """
    typed = prepared(spark, data_dir)
    days = typed.groupBy("station_id", "date").agg(
        F.sum("rented_bike_count").alias("total"), F.avg("temperature").alias("mean_temp"),
        F.max((F.col("rainfall") > 0).cast("int")).alias("_rain"),
        F.max((F.col("snowfall") > 0).cast("int")).alias("_snow"),
        F.count_if(F.col("functioning_day") == "No").alias("_off"))
    days = days.filter((F.col("_off") == 0) & F.col("mean_temp").isNotNull()).select(
        temperature_band(F.col("mean_temp")).alias("temp_band"),
        (F.coalesce(F.col("_rain"), F.lit(0)) == 1).alias("rain"),
        (F.coalesce(F.col("_snow"), F.lit(0)) == 1).alias("snow"), "total")
    by = ["temp_band", "rain", "snow"]
    stats = days.groupBy(*by).agg(F.count(F.lit(1)).alias("n_days"),
                                  F.avg("total").alias("mean_total"))
    qs = quantile_columns(days, "total", [0.25, 0.5, 0.75],
                          ["q25_total", "median_total", "q75_total"], by).drop("n")
    return stats.join(qs, by).select(*by, "n_days", "mean_total", "q25_total", "median_total",
                                     "q75_total")


# ------------------------------------------------------------------ station rhythms
def rental_station_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily rhythm: the share of a day's rentals falling in each hour.

    Only fully functioning days with at least one rental count. Per station
    and hour of day: number of days, mean and sample spread of the hour's
    share across days, and the mean count. One shuffle on (station, date)
    feeds the day totals; the per-(station, hour) rollup is a partial
    aggregate, so no group larger than one station-day is ever held.
    """
    hours = (one_row_per_hour(prepared(spark, data_dir).filter(F.col("rented_bike_count").isNotNull()))
             .withColumn("date", F.to_date("date_time")))
    day = Window.partitionBy("station_id", "date")
    rows = hours.select(
        "station_id", F.hour("date_time").alias("hour"), "rented_bike_count",
        F.sum("rented_bike_count").over(day).alias("_total"), F.sum("_off").over(day).alias("_off"))
    rows = rows.filter((F.col("_off") == 0) & (F.col("_total") > 0)).withColumn(
        "share", F.col("rented_bike_count") / F.col("_total"))
    return rows.groupBy("station_id", "hour").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("share").alias("mean_share"),
        F.stddev_samp("share").alias("std_share"),
        F.avg("rented_bike_count").alias("mean_count"))


def rental_hour_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Functioning station-hours over three standard deviations from their station, season and hour of day."""
    hours = (prepared(spark, data_dir).filter(F.col("functioning_day") == "Yes")
             .groupBy("station_id", "season", "date_time").agg(F.max("rented_bike_count").alias("rented_bike_count")))
    usual = Window.partitionBy("station_id", "season", F.hour("date_time"))
    scored = hours.withColumns({"mean_count": F.avg("rented_bike_count").over(usual),
                                "std_count": F.stddev_samp("rented_bike_count").over(usual)})
    z = F.try_divide(F.col("rented_bike_count") - F.col("mean_count"), F.col("std_count"))
    return scored.withColumn("z", z).filter(F.abs("z") > 3).select(
        "station_id", "date_time", "season", "rented_bike_count", "mean_count", "std_count", "z")
