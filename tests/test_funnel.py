"""Booking-funnel jobs against their reference SQL, on the scale tables and the odd rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lodestone.plans import funnel, funnel_sql
from tests.oracle import assert_same_rows

CASES = [
    ("booking_conversion_by_segment", funnel_sql.BOOKING_CONVERSION_BY_SEGMENT_SQL),
    ("booking_conversion_long", funnel_sql.BOOKING_CONVERSION_LONG_SQL),
    ("inquiry_outcome_by_channel", funnel_sql.INQUIRY_OUTCOME_BY_CHANNEL_SQL),
    ("approval_status_shares", funnel_sql.APPROVAL_STATUS_SHARES_SQL),
    ("guest_join_audit", funnel_sql.GUEST_JOIN_AUDIT_SQL),
    ("lead_time_top_rows", funnel_sql.LEAD_TIME_TOP_ROWS_SQL),
    ("segment_pivot_table", funnel_sql.SEGMENT_PIVOT_TABLE_SQL),
    ("conversion_outer_merge", funnel_sql.CONVERSION_OUTER_MERGE_SQL),
    ("room_type_by_channel_counts", funnel_sql.ROOM_TYPE_BY_CHANNEL_COUNTS_SQL),
    ("inquiry_numeric_describe", funnel_sql.INQUIRY_NUMERIC_DESCRIBE_SQL),
    ("guest_country_counts", funnel_sql.GUEST_COUNTRY_COUNTS_SQL),
    ("guest_key_check", funnel_sql.GUEST_KEY_CHECK_SQL),
    ("guest_country_classes", funnel_sql.GUEST_COUNTRY_CLASSES_SQL),
    ("listing_top_reviews", funnel_sql.LISTING_TOP_REVIEWS_SQL),
    ("inquiry_table_profile", funnel_sql.INQUIRY_TABLE_PROFILE_SQL),
    ("inquiry_date_histogram", funnel_sql.INQUIRY_DATE_HISTOGRAM_SQL),
    ("host_reply_time_profile", funnel_sql.HOST_REPLY_TIME_PROFILE_SQL),
    ("listing_conversion_by_review_band", funnel_sql.LISTING_CONVERSION_BY_REVIEW_BAND_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(funnel, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(funnel, name)(spark, odd_dir), sql, odd_dir)


def test_cleaning_writes_parquet_matching_sql(spark, sf001):
    out = funnel.inquiry_cleaning(spark, sf001)
    assert out.columns == funnel.CLEANED_COLUMNS
    assert_same_rows(out, funnel_sql.INQUIRY_CLEANING_SQL, sf001)


def test_csv_export_round_trip(spark, sf0001):
    back = funnel.cleaned_inquiry_csv_export(spark, sf0001)
    src = funnel.cleaned(spark, sf0001).select(*back.columns)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_approval_shares_sum_to_one(spark, sf001):
    total = funnel.approval_status_shares(spark, sf001).agg(F.sum("share")).first()[0]
    assert abs(total - 1.0) < 1e-12


def test_approx_distinct_guests_close_to_exact(spark, sf001):
    from lodestone.sources.tables import load
    approx = funnel.listing_approx_distinct_guests(spark, sf001)
    exact = (load(spark, sf001, "inquiries").filter(F.col("id_listing_anon").isNotNull())
             .groupBy("id_listing_anon").agg(F.countDistinct("id_guest_anon").alias("exact")))
    j = approx.join(exact, "id_listing_anon")
    good = j.filter(F.abs(F.col("approx_guests") - F.col("exact")) <= 0.05 * F.col("exact")).count()
    assert good >= 0.95 * j.count()
    assert j.filter(F.col("approx_guests") > F.col("n_rows")).count() == 0


def test_approx_describe_rank_error(spark, sf001):
    from lodestone.sources.tables import load
    inq = load(spark, sf001, "inquiries")
    res = funnel.inquiry_approx_describe(spark, sf001).collect()
    for r in res[:10]:
        col = ("m_first_message_length_in_characters" if r["column"].startswith("m_first")
               else "m_interactions")
        sub = inq.filter(F.col("contact_channel_first") == r["contact_channel_first"])
        below = sub.filter(F.col(col) < r["value"]).count()
        upto = sub.filter(F.col(col) <= r["value"]).count()
        target = r["p"] * r["count"]
        assert below - 0.01 * r["count"] <= target <= upto + 0.01 * r["count"]


def test_conversion_plan_prunes_columns_and_pushes_filters(spark, sf0001):
    df = funnel.booking_conversion_by_segment(spark, sf0001)
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema:")]
    inquiry_scan = next(s for s in scans if "ts_interaction_first" in s)
    # Columns no segment or flag needs never leave the Parquet files.
    assert "m_interactions" not in inquiry_scan
    assert "PushedFilters: [IsNotNull(id_listing_anon)" in plan


def test_tables_are_compared_as_multisets_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "exceptAll", None)  # would move both tables for each direction
    one = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "n int, s string")
    funnel.export_round_trip(one, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/data")
    assert funnel._same_rows(one, one.repartition(3))
    assert not funnel._same_rows(one, one.distinct()) and not funnel._same_rows(one.distinct(), one)
    assert not funnel._same_rows(one, one.fillna("", ["s"]))
