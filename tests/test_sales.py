"""Sales reports and coverage episodes against reference SQL and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestone.functions.columns import format_key, replace_text, year_to_date
from lodestone.plans import coverage, sales
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_jobs_match_reference_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(sales.yearly_product_sales(spark, data_dir), sales.YEARLY_PRODUCT_SALES_SQL, data_dir)
    assert_same_rows(coverage.coverage_episodes(spark, data_dir), coverage.COVERAGE_EPISODES_SQL, data_dir)


def test_each_level_adds_up_to_the_year(spark, sf0001):
    found = sales.yearly_product_sales(spark, sf0001).groupBy("year", "level").agg(F.sum("amount"), F.sum("share")).collect()
    assert {round(r[3], 9) for r in found} == {1} and len({(r[0], round(r[2], 2)) for r in found}) * 3 == len(found)


def test_column_functions(spark):
    row = spark.createDataFrame([(2016, "a b  c", 1234)], "y int, s string, n int").select(
        year_to_date("y"), replace_text("s", " ", "_"), replace_text("s", "a b", "x", regex=False),
        replace_text("s", "a b  c", "x", regex=False), format_key("k_%03d", "n"), format_key("k_%03d", "n", 100)).first()
    assert tuple(row) == (dt.date(2016, 1, 1), "a_b__c", "a b  c", "x", "k_1234", "k_034")
