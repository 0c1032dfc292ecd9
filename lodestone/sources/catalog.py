"""Catalog tables that readers can use while they are rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodestone.session import run_dir


def register_files(spark: SparkSession, name: str, path: str) -> None:
    """Make the Parquet files under ``path`` known as the table ``name``; an existing table moves there."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(path)}")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, "parquet")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_table(df: DataFrame, name: str) -> int:
    """Write ``df`` as the new content of the table ``name`` and return its number of rows.

    The rows go to a new folder first, and the table then moves there. Until
    that moment readers see the old rows, so a failed or lost write changes
    nothing, and a table can be replaced by rows that are read from it. The
    rows are counted while they are written. Old folders stay for readers that
    still use them. New columns need a new table.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.table(name).dtypes != df.dtypes:
        raise ValueError(f"{name} has other columns than the rows to be written")
    path, rows = run_dir(spark, name.replace("`", "")), Observation()
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.parquet(path)
    register_files(spark, name, path)
    return rows.get["n"]
