"""Sales reports over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import replace_text, safe_div, year_to_date
from lodestone.sources.tables import load

# Reference SQL (DuckDB dialect).
YEARLY_PRODUCT_SALES_SQL = r"""
WITH sales AS (
  SELECT make_date(CAST(year(o_orderdate) AS INTEGER), 1, 1) AS year, p_type AS category, replace(p_name, ' ', '_') AS product,
         l_extendedprice * (1 - l_discount) AS amount
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey
  WHERE o_orderdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL),
levels AS (
  SELECT 'product' AS level, year, category, product, sum(amount) AS amount FROM sales GROUP BY year, category, product
  UNION ALL SELECT 'category', year, category, NULL, sum(amount) FROM sales GROUP BY year, category
  UNION ALL SELECT 'year', year, NULL, NULL, sum(amount) FROM sales GROUP BY year)
SELECT level, year, category, product, CAST(amount AS DOUBLE) AS amount,
       CAST(amount / nullif(sum(amount) FILTER (WHERE level = 'year') OVER (PARTITION BY year), 0) AS DOUBLE) AS share
FROM levels
"""


def yearly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per year, product category and product, with subtotals and each row's share of its year.

    Lines are first added up per year and part, so that names are attached,
    and subtotals formed, on far fewer rows.
    """
    lines = load(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("o_orderkey"), F.col("l_partkey").alias("p_partkey"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("double").alias("amount")).where("amount IS NOT NULL")
    orders = load(spark, data_dir, "orders").where("o_orderdate IS NOT NULL").select(
        "o_orderkey", year_to_date(F.year("o_orderdate")).alias("year"))
    parts = load(spark, data_dir, "part").select(
        "p_partkey", F.col("p_type").alias("category"), replace_text("p_name", " ", "_").alias("product"))
    products = (lines.join(orders, "o_orderkey").groupBy("year", "p_partkey").agg(F.sum("amount").alias("amount"))
                .join(parts, "p_partkey", "left").groupBy("year", "category", "product").agg(F.sum("amount").alias("amount")))
    levels = (products.rollup("year", "category", "product").agg(F.sum("amount").alias("amount"), F.grouping_id().alias("_id"))
              .where("_id < 7"))
    level = F.when(F.col("_id") == 0, "product").when(F.col("_id") == 1, "category").otherwise("year")
    years = products.groupBy("year").agg(F.sum("amount").alias("_year"))
    return levels.join(F.broadcast(years), "year").select(  # one row for each year
        level.alias("level"), "year", "category", "product", "amount", safe_div("amount", "_year").alias("share"))
