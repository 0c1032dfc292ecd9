"""Published tables, quarantined rows, removed stays, night demand and keywords."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from lodestone.plans import documents, funnel, funnel_sql, rentals, rentals_sql
from lodestone.session import run_dir
from lodestone.sources.catalog import register_files, replace_table
from lodestone.sources.tables import RENTAL_HOURS
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_new_jobs_match_reference_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rentals.rental_checked_publish(spark, data_dir), rentals_sql.RENTAL_CHECKED_PUBLISH_SQL, data_dir)
    assert_same_rows(funnel.neighborhood_night_demand(spark, data_dir), funnel_sql.NEIGHBORHOOD_NIGHT_DEMAND_SQL, data_dir)


def test_keywords_match_reference_sql(spark, sf0001):
    assert_same_rows(documents.document_keywords(spark, sf0001), documents.DOCUMENT_KEYWORDS_SQL, sf0001)


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_publishing_splits_the_raw_rows_and_can_run_again(spark):
    # Made-up rows: each of the first five has one fault or two, and two good rows are equal.
    faults = [("31/02/2018", 3, 5.0, 1.0), ("1/02/2018", 3, 5.0, 1.0), ("01/02/2018", 24, 5.0, 1.0), ("x", 2, 1.0, 2.0),
              (None, None, 1.0, 1.0)]
    good = [("01/02/2018", 0, None, 3.0), ("29/02/2016", 23, 5.0, 5.0), ("29/02/2016", 23, 5.0, 5.0)]
    rows = spark.createDataFrame(faults + good, "date string, hour long, temperature_c double, dew_point_temperature_c double")
    rows = rows.withColumns({f.name: F.lit("1").cast(f.dataType) for f in RENTAL_HOURS if f.name not in rows.columns})
    raw, typed, bad = (f"t_{uuid.uuid4().hex}" for _ in range(3))
    replace_table(rows, raw)
    for _ in range(2):
        assert rentals.publish_checked(spark, raw, typed, bad) == (3, 5)
        assert spark.table(typed).columns == rentals.TYPED_COLUMNS
        assert same(spark.table(bad).drop("reasons"), spark.table(raw).where("dew_point_temperature_c < 3 or date = 'x'"))
        found = {(r["date"], r["hour"]): r["reasons"] for r in spark.table(bad).collect()}
        assert found.pop(("x", 2)) == ["dew_point", "time"] and set(map(tuple, found.values())) == {("time",)}
    assert same(spark.table(typed), rentals.prepare(rows.where("dew_point_temperature_c >= 3")))


def test_table_is_replaced_by_rows_read_from_it(spark):
    name = f"t_{uuid.uuid4().hex}"
    assert replace_table(spark.range(5).withColumn("x", F.lit("a'b")), name) == 5
    assert replace_table(spark.table(name).where("id > 1"), name) == 3
    assert sorted(r["id"] for r in spark.table(name).collect()) == [2, 3, 4]
    with pytest.raises(ValueError):
        replace_table(spark.range(2), name)
    path = run_dir(spark, "quo'ted")
    spark.range(1).withColumn("x", F.lit("")).write.parquet(path)
    register_files(spark, name, path)
    assert spark.table(name).count() == 1


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_removed_stays_are_counted(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    path = run_dir(spark, "cleaned")
    removed = funnel.write_cleaned(spark, data_dir, path)
    _, rows = duck("WITH " + funnel_sql.CLEANED_INQUIRIES_CTE + " SELECT (SELECT count(*) FROM d), (SELECT count(*) FROM c)",
                   data_dir)
    assert removed == rows[0][0] - rows[0][1] > 0 and spark.read.parquet(path).count() == rows[0][1]


def test_nights_add_up_to_the_length_of_stay(spark, sf001):
    nights = {r[0]: r[1] for r in funnel.neighborhood_night_demand(spark, sf001)
              .groupBy("listing_neighborhood").agg(F.sum("n_requested")).collect()}
    stays = funnel.cleaned(spark, sf001).where("los > 0 and listing_neighborhood is not null")
    assert nights == {r[0]: r[1] for r in stays.groupBy("listing_neighborhood").agg(F.sum("los")).collect()}


def test_keywords_ignore_case_and_stop_words(spark):
    docs = spark.createDataFrame([(1, "The plum and the Pear pear"), (2, "fig fig plum"), (3, "the and"), (4, None)],
                                 "id long, text string")
    found = documents.keywords(docs, "id", "text", ["THE", "and"], 1)
    assert [(r["id"], r["term"]) for r in found.orderBy("id").collect()] == [(1, "pear"), (2, "fig")]
    more = docs.withColumn("text", F.concat(F.upper("text"), F.lit(" and the")))
    assert same(found, documents.keywords(more, "id", "text", ["the", "and"], 1))
