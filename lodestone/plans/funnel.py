"""Booking funnel: guest inquiries to listings, cleaned and summarised.

The cleaned inquiry table is one lazy plan (scan, dedupe of the two
dimensions, two equi-joins, derived columns); every summary below is a
single aggregate over it. The listing table is small next to the inquiries,
so adaptive execution broadcasts it when its measured size allows and
otherwise splits the hot listing (about a tenth of all inquiries) with its
skew-join handling.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import (clamp_min, days_between, first_token,
                                         minutes_between, strip_chars, to_day)
from lodestone.functions.distributions import t_two_sided_p
from lodestone.operators.aggregate import (conversion_by_segment, conversion_long, crosstab,
                                           describe, key_check, pivot_table, profile_table,
                                           share_of_total, unpivot_columns, value_counts)
from lodestone.operators.clean import funnel_flags, label_by_rules, violation_flag
from lodestone.operators.explore import date_histogram, histogram, region_classes
from lodestone.operators.quantiles import quantile_columns
from lodestone.operators.relational import join_audit, outer_join, top_k
from lodestone.session import run_dir
from lodestone.sources.files import read_csv, write_csv
from lodestone.sources.tables import load

log = logging.getLogger(__name__)

CHANNELS = ["contact_me", "book_it", "instant_book"]
ROOM_TYPES = ["Entire", "Private", "Shared"]
SEGMENTS = ["contact_channel_first", "room_type", "listing_neighborhood", "country",
            "guest_user_stage_first", "inter_first_dt"]

CLEANED_COLUMNS = [
    "id_guest_anon", "id_listing_anon", "ts_interaction_first", "ts_reply_at_first",
    "ts_accepted_at_first", "ts_booking_at", "ds_checkin_first", "ds_checkout_first",
    "m_guests", "m_interactions", "m_first_mess", "contact_channel_first",
    "guest_user_stage_first", "room_type", "listing_neighborhood", "total_reviews", "country",
    "words_profile", "booked", "approved", "denied", "host_responded", "no_response_host",
    "user_walked", "checkin_dt", "checkout_dt", "inter_first_dt", "los", "d2checkin", "m2book",
    "new_prop",
]


def unique_listings(listings: DataFrame) -> DataFrame:
    """Listings without repeated rows.

    Rows that share a listing id are whole copies, so one row per id (any of
    the copies) removes exactly the repeated rows. Grouping on the id
    combines copies map-side and hash-partitions the listings by the join
    key for a sort-merge join to reuse. (A key-subset ``dropDuplicates``
    would plan the same, but Spark 4.1 then fails set operations such as
    ``exceptAll`` over the joined table.)
    """
    others = [c for c in listings.columns if c != "id_listing_anon"]
    return listings.groupBy("id_listing_anon").agg(*[F.any_value(c).alias(c) for c in others])


def joined_inquiries(inquiries: DataFrame, listings: DataFrame, guests: DataFrame) -> DataFrame:
    """Inquiries joined to deduplicated listings and guests, with funnel flags and durations.

    Nothing is removed or imputed yet: this is the table the stay rules and
    the lead-time inspection look at.
    """
    j = (inquiries.join(unique_listings(listings), "id_listing_anon")
                  .join(guests.dropDuplicates(), "id_guest_anon"))
    j = funnel_flags(j, "ts_reply_at_first", "ts_accepted_at_first", "ts_booking_at")
    j = j.withColumns({
        "checkin_dt": to_day("ds_checkin_first"),
        "checkout_dt": to_day("ds_checkout_first"),
        "inter_first_dt": to_day("ts_interaction_first"),
    })
    return j.withColumns({
        "los": days_between("checkin_dt", "checkout_dt"),
        "d2checkin": days_between("inter_first_dt", "checkin_dt"),
        "m2book": minutes_between("ts_interaction_first", "ts_booking_at"),
        "new_prop": F.coalesce(F.col("total_reviews") == 0, F.lit(False)),
        "room_type": first_token("room_type"),
        "guest_user_stage_first": strip_chars("guest_user_stage_first", "-"),
        "total_reviews": clamp_min("total_reviews", 0.0),
    }).withColumnRenamed("m_first_message_length_in_characters", "m_first_mess")


def stay_rule_violation() -> F.Column:
    """Check-in from 2018 on, or check-in before the first interaction."""
    return violation_flag([F.year("checkin_dt") >= 2018,
                           F.col("checkin_dt") < F.col("inter_first_dt")])


def clean_inquiries(inquiries: DataFrame, listings: DataFrame, guests: DataFrame) -> DataFrame:
    """The cleaned inquiry table.

    Null party sizes take the mean over all joined rows. The mean is a scalar
    subquery, so summaries that don't use the party size never compute it.
    """
    return _possible_stays(_with_party_sizes(joined_inquiries(inquiries, listings, guests)))


def _with_party_sizes(joined: DataFrame) -> DataFrame:
    mean_guests = joined.agg(F.avg("m_guests")).scalar()
    return joined.withColumn("m_guests", F.coalesce(F.col("m_guests"), mean_guests))


def _possible_stays(j: DataFrame) -> DataFrame:
    return j.filter(~stay_rule_violation()).select(*CLEANED_COLUMNS)


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (load(spark, data_dir, "inquiries"), load(spark, data_dir, "listings"),
            load(spark, data_dir, "guests"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_inquiries(*_tables(spark, data_dir))


def write_cleaned(spark: SparkSession, data_dir: str, path: str) -> int:
    """Write the cleaned inquiries as Parquet; returns how many rows the stay rules removed.

    They are counted while the rows are written, without another pass.
    """
    removed = Observation()
    joined = _with_party_sizes(joined_inquiries(*_tables(spark, data_dir))).observe(
        removed, F.count_if(stay_rule_violation()).alias("n"))
    _possible_stays(joined).write.mode("overwrite").parquet(path)
    return removed.get["n"]


def inquiry_cleaning(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned inquiries as Parquet and return the written table; logs how many rows were removed."""
    path = out_path or f"{run_dir(spark, 'cleaned_inquiries')}/data"
    log.info("%d impossible stays removed", write_cleaned(spark, data_dir, path))
    return spark.read.parquet(path)


# ------------------------------------------------------------------ summaries
def booking_conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, inquiries, booking share and lost opportunities per segment value."""
    return conversion_by_segment(cleaned(spark, data_dir), SEGMENTS, "booked")


def booking_conversion_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tall conversion table: a bookings row and an inquiries row per segment value."""
    return conversion_long(booking_conversion_by_segment(spark, data_dir))


def outcome_label() -> F.Column:
    """Final inquiry outcome; rules in order, the last match wins."""
    return label_by_rules([
        (F.col("denied"), "Denied"),
        (F.col("approved") & ~F.col("booked"), "Guest Changed Mind"),
        (F.col("no_response_host"), "No Response from Host"),
    ], default="Booked")


def approval_label() -> F.Column:
    """Host approval status; rules in order, the last match wins."""
    return label_by_rules([
        (F.col("approved"), "Approved"),
        (F.col("denied"), "Denied"),
        (F.col("contact_channel_first") == "instant_book", "Instant Book"),
        (F.col("no_response_host"), "Other"),
    ], default="Other")


OUTCOMES = ["Booked", "Denied", "Guest Changed Mind", "No Response from Host"]


def inquiry_outcome_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inquiries per channel and final outcome over the full 3 × 4 grid."""
    df = cleaned(spark, data_dir).withColumn("inq_outcome", outcome_label())
    return crosstab(df, {"contact_channel_first": CHANNELS, "inq_outcome": OUTCOMES})


def approval_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inquiries per approval status and each status's share of all inquiries."""
    df = cleaned(spark, data_dir).withColumn("approval", approval_label())
    return share_of_total(df, "approval").select("approval", "n", "share")


def guest_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How inquiries joined to listings match deduplicated guests."""
    inquiries, listings, guests = _tables(spark, data_dir)
    left = inquiries.join(unique_listings(listings), "id_listing_anon").select("id_guest_anon")
    return join_audit(left, guests.dropDuplicates().select("id_guest_anon"), "id_guest_anon")


def lead_time_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five joined inquiries with the largest days to check-in, before the stay rules."""
    j = joined_inquiries(*_tables(spark, data_dir))
    return top_k(j, "d2checkin", 5, ["id_guest_anon", "id_listing_anon", "ts_interaction_first"]
                 ).select("id_guest_anon", "id_listing_anon", "ts_interaction_first",
                          "checkin_dt", "d2checkin")


def segment_pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked inquiries per neighbourhood, one column per channel and a total."""
    df = cleaned(spark, data_dir).filter(F.col("listing_neighborhood").isNotNull())
    booked = F.col("booked").cast("long")
    return pivot_table(df, "listing_neighborhood", "contact_channel_first", CHANNELS, booked,
                       total_name="all")


def conversion_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer merge of bookings (dates with any) and inquiries per check-in date.

    Both sides come from one grouped aggregate over the cleaned table; the
    merge then joins two small per-date tables.
    """
    per_day = cleaned(spark, data_dir).groupBy("checkin_dt").agg(
        F.count_if("booked").alias("bookings"), F.count(F.lit(1)).alias("inquiries"))
    left = per_day.filter(F.col("bookings") > 0).select("checkin_dt", "bookings")
    right = per_day.select("checkin_dt", "inquiries")
    return outer_join(left, right, "checkin_dt").select("checkin_dt", "bookings", "inquiries")


def room_type_by_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned inquiries per room type and channel over the full 3 × 3 grid."""
    return crosstab(cleaned(spark, data_dir),
                    {"room_type": ROOM_TYPES, "contact_channel_first": CHANNELS})


# ------------------------------------------------------------------ raw-table profiles
def inquiry_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every raw inquiry column, with the row count."""
    return profile_table(load(spark, data_dir, "inquiries"))


INQUIRY_NUMERIC = ["m_guests", "m_interactions", "m_first_message_length_in_characters"]


def inquiry_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the raw numeric inquiry columns."""
    return describe(load(spark, data_dir, "inquiries"), INQUIRY_NUMERIC)


def guest_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries among deduplicated guest rows, most frequent first."""
    return value_counts(load(spark, data_dir, "guests").dropDuplicates(), "country").select(
        "country", "n", "rank")


def guest_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the guest key unique once repeated rows are removed?"""
    return key_check(load(spark, data_dir, "guests").dropDuplicates(), "id_guest_anon")


def guest_country_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests per country in five evenly spaced count classes (a map legend)."""
    return region_classes(load(spark, data_dir, "guests").dropDuplicates(), "country", 5).select(
        "country", "n", "class")


def listing_top_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten deduplicated listings with the most reviews."""
    top = top_k(load(spark, data_dir, "listings").dropDuplicates(), "total_reviews", 10,
                ["id_listing_anon"])
    # The window runs over the ten rows the top-k returns.
    from pyspark.sql import Window
    rank = F.row_number().over(Window.orderBy(F.col("total_reviews").desc(),
                                              F.col("id_listing_anon").asc()))
    return top.select(rank.cast("int").alias("rank"), "id_listing_anon", "total_reviews",
                      "room_type")


def listing_review_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-count histogram of deduplicated listings: full range and -100 to 100."""
    listings = load(spark, data_dir, "listings").dropDuplicates()
    full = histogram(listings, "total_reviews", 100).withColumn("view", F.lit("full"))
    zoom = histogram(listings, "total_reviews", 100, value_range=(-100.0, 100.0)).withColumn(
        "view", F.lit("zoom"))
    return full.unionByName(zoom).select("view", "bin", "low", "high", "n")


def inquiry_date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-interaction times in 180 equal time bins."""
    return date_histogram(load(spark, data_dir, "inquiries"), "ts_interaction_first", 180)


def message_length_histogram_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-message length per channel in 20 bins: shared edges and per-channel edges."""
    inq = load(spark, data_dir, "inquiries")
    col, by = "m_first_message_length_in_characters", ["contact_channel_first"]
    shared = histogram(inq, col, 20, by=by, shared_edges=True).withColumn("edges", F.lit("shared"))
    own = histogram(inq, col, 20, by=by, shared_edges=False).withColumn("edges", F.lit("own"))
    return shared.unionByName(own).select("edges", "contact_channel_first", "bin", "low", "high",
                                          "n")


# ------------------------------------------------------------------ large-table sketches
APPROX_PROBS = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def inquiry_approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles per channel from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group (accuracy 10,000,
    relative rank error 1e-4), so this scales to groups of any size.
    """
    inq = load(spark, data_dir, "inquiries")
    tall = unpivot_columns(inq, ["m_first_message_length_in_characters", "m_interactions"],
                           keep=["contact_channel_first"]).filter(F.col("v").isNotNull())
    agg = tall.groupBy("contact_channel_first", "column").agg(
        F.percentile_approx("v", APPROX_PROBS, 10000).alias("qs"),
        F.count(F.lit(1)).alias("count"))
    return agg.select("contact_channel_first", "column", "count",
                      F.posexplode("qs").alias("i", "value")).select(
        "contact_channel_first", "column",
        F.element_at(F.array(*[F.lit(p) for p in APPROX_PROBS]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"), "count")


def listing_approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct guests per listing (HyperLogLog++, 2% target error).

    Small counts are nearly exact in the sketch's sparse range, and each
    group's buffer stays a few kilobytes however many rows the listing has.
    """
    inq = load(spark, data_dir, "inquiries").filter(F.col("id_listing_anon").isNotNull())
    agg = inq.groupBy("id_listing_anon").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id_guest_anon", rsd=0.02).alias("_approx"))
    return agg.select("id_listing_anon", "n_rows",
                      F.least(F.col("_approx"), F.col("n_rows")).alias("approx_guests"))


# ------------------------------------------------------------------ export
def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often; either is moved once."""
    both = a.withColumn("_side", F.lit(1)).unionAll(b.withColumn("_side", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("_side").alias("_more")).filter(F.col("_more") != 0).isEmpty()


def export_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV folder, read it back with its schema, fail on any change."""
    write_csv(df, path)
    back = read_csv(df.sparkSession, path, schema=df.schema)
    if not _same_rows(df, back):
        raise ValueError(f"CSV round trip changed rows under {path}")
    return back


def cleaned_inquiry_csv_export(spark: SparkSession, data_dir: str, out_path: str | None = None
                               ) -> DataFrame:
    """Cleaned inquiries written as CSV with a header and read back without loss."""
    path = out_path or f"{run_dir(spark, 'cleaned_inquiries_csv')}/data"
    src = inquiry_cleaning(spark, data_dir)
    back = export_round_trip(src, path)
    return back.select("id_guest_anon", "id_listing_anon", "ts_interaction_first", "booked",
                       "los", "m2book", "listing_neighborhood")


# ------------------------------------------------------------------ response speed
REPLY_PROBS = [0.25, 0.5, 0.75, 0.9]


def host_reply_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast hosts first reply, per channel and guest stage, and how replies relate to bookings.

    Minutes to the first reply are exact interpolated quantiles over the
    cleaned inquiries that got a reply; booking shares are split by whether
    a reply came at all.
    """
    df = cleaned(spark, data_dir).withColumn(
        "reply_minutes", minutes_between("ts_interaction_first", "ts_reply_at_first"))
    by = ["contact_channel_first", "guest_user_stage_first"]
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_inquiries"),
        F.count_if(F.col("host_responded")).alias("n_replied"),
        F.try_divide(F.count_if(F.col("host_responded") & F.col("booked")).cast("double"),
                     F.count_if(F.col("host_responded")).cast("double")).alias("book_share_replied"),
        F.try_divide(F.count_if(~F.col("host_responded") & F.col("booked")).cast("double"),
                     F.count_if(~F.col("host_responded")).cast("double")).alias("book_share_unreplied"))
    qs = quantile_columns(df.filter(F.col("reply_minutes").isNotNull()), "reply_minutes",
                          REPLY_PROBS, ["q25_minutes", "median_minutes", "q75_minutes",
                                        "q90_minutes"], by).drop("n")
    return counts.join(qs, by, "left").select(
        *by, "n_inquiries", "n_replied", "q25_minutes", "median_minutes", "q75_minutes",
        "q90_minutes", "book_share_replied", "book_share_unreplied")


# ------------------------------------------------------------------ review bands
# Review-count bands in order: label and the highest count in the band (None: open).
REVIEW_BANDS = [("0", 0), ("1-5", 5), ("6-20", 20), ("over 20", None)]


def review_band(c: F.Column) -> F.Column:
    """Band label of a (non-negative) review count; a missing count has no band."""
    out = None
    for label, hi in REVIEW_BANDS:
        cond = c.isNotNull() if hi is None else c <= hi
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def listing_conversion_by_review_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking share of cleaned inquiries by how many reviews the listing has.

    Tells whether new listings (no reviews) convert worse than established
    ones. Per band: distinct listings, inquiries, bookings and the booking
    share. The band count is tiny, so partial aggregation collapses even a
    listing holding a large share of all inquiries before the shuffle.
    """
    df = cleaned(spark, data_dir).withColumn("review_band", review_band(F.col("total_reviews")))
    return df.groupBy("review_band").agg(
        F.count_distinct("id_listing_anon").alias("n_listings"),
        F.count(F.lit(1)).alias("n_inquiries"),
        F.count_if(F.col("booked")).alias("n_booked"),
        (F.count_if(F.col("booked")) / F.count(F.lit(1))).alias("booking_share"))


# ------------------------------------------------------------------ stage durations and daily activity
def inquiry_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the hours from first message to acceptance and on to booking, per channel."""
    df = cleaned(spark, data_dir)
    hours = {"to_acceptance": minutes_between("ts_interaction_first", "ts_accepted_at_first") / 60,
             "to_booking": minutes_between("ts_accepted_at_first", "ts_booking_at") / 60}
    long = df.select("contact_channel_first", F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), h.alias("hours")) for stage, h in hours.items()])).alias("s"))
    by = ["contact_channel_first", "stage"]
    return quantile_columns(long.select("contact_channel_first", "s.*").filter(F.col("hours").isNotNull()), "hours",
                            [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by).select(*by, "n", "q25", "q50", "q75")


ACTIVITY = {"n_inquiries": "ts_interaction_first", "n_replies": "ts_reply_at_first",
            "n_acceptances": "ts_accepted_at_first", "n_bookings": "ts_booking_at"}


def marketplace_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inquiries, replies, acceptances and bookings on the day each happened; quiet days have zeros."""
    events = cleaned(spark, data_dir).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("event"), F.col(ts).cast("date").alias("day")) for name, ts in ACTIVITY.items()])).alias("e"))
    days = events.select("e.*").filter(F.col("day").isNotNull()).groupBy("day").agg(
        *[F.count_if(F.col("event") == name).alias(name) for name in ACTIVITY])
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.filter(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(days, "day", "left").select(
        "day", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ACTIVITY])


# ------------------------------------------------------------------ differences between booked and unbooked
DIFFERENCE_MEASURES = ["d2checkin", "total_reviews", "los"]


def welch_test(n1: int, mean1: float, var1: float, n2: int, mean2: float, var2: float
               ) -> tuple[float | None, float | None, float | None]:
    """t value, degrees of freedom and two-sided p of Welch's test; nulls where it is undefined."""
    if n1 < 2 or n2 < 2 or var1 == var2 == 0:
        return None, None, None
    v1, v2 = var1 / n1, var2 / n2
    t = (mean1 - mean2) / (v1 + v2) ** 0.5
    df = (v1 + v2) ** 2 / (v1 ** 2 / (n1 - 1) + v2 ** 2 / (n2 - 1))
    return t, df, t_two_sided_p(t, df)


def booked_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do booked and unbooked inquiries differ in lead time, listing reviews and length of stay?

    One aggregate gives counts, means and variances; the tests need no more.
    """
    groups = [(m, F.when(F.col("booked") == flag, F.col(m).cast("double")))
              for m in DIFFERENCE_MEASURES for flag in (True, False)]
    sums = list(cleaned(spark, data_dir).agg(*[f(c).alias(f"{i}_{f.__name__}") for i, (_, c) in enumerate(groups)
                                               for f in (F.count, F.avg, F.var_samp)]).first())
    rows = []
    for i, measure in enumerate(DIFFERENCE_MEASURES):
        n1, mean1, var1, n2, mean2, var2 = sums[6 * i:6 * i + 6]
        rows.append((measure, n1, n2, mean1, mean2, *welch_test(n1, mean1, var1, n2, mean2, var2)))
    return spark.createDataFrame(rows, "measure string, n_booked long, n_unbooked long, mean_booked double, "
                                       "mean_unbooked double, t_value double, df double, p_value double")


# ------------------------------------------------------------------ nights
def neighborhood_night_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays requested and booked per neighbourhood and night, next to the listings there.

    A stay only adds one at its first night and takes one off at its last
    day; running sums over these few rows per neighbourhood give every night,
    so no stay is unfolded into its nights.
    """
    stays = cleaned(spark, data_dir).where("los > 0 AND listing_neighborhood IS NOT NULL")
    booked = F.col("booked").cast("long")
    turns = F.array(F.struct(F.col("checkin_dt").alias("day"), F.lit(1).alias("stays"), booked.alias("booked")),
                    F.struct(F.col("checkout_dt").alias("day"), F.lit(-1).alias("stays"), (-booked).alias("booked")))
    changes = (stays.select("listing_neighborhood", F.inline(turns)).groupBy("listing_neighborhood", "day")
               .agg(F.sum("stays").alias("stays"), F.sum("booked").alias("booked")))
    w = Window.partitionBy("listing_neighborhood").orderBy("day")
    spans = changes.select("listing_neighborhood", "day", F.lead("day").over(w).alias("next"),
                           F.sum("stays").over(w).alias("n_requested"), F.sum("booked").over(w).alias("n_booked"))
    supply = load(spark, data_dir, "listings").groupBy("listing_neighborhood").agg(
        F.countDistinct("id_listing_anon").alias("n_listings"))
    nights = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return (spans.where("n_requested > 0")
            .select("listing_neighborhood", nights.alias("night"), "n_requested", "n_booked")
            .join(supply, "listing_neighborhood")
            .select("listing_neighborhood", "night", "n_requested", "n_booked", "n_listings"))
