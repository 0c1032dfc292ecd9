"""Exactly-once incremental ingestion of raw rental-hour files into a typed table.

The raw schema is enforced on read, rows are prepared as in the batch job,
and the file sink appends them. The sink's commit log and the checkpoint
together make a restart resume where the last committed batch ended, so no
file is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.plans.rentals import prepare
from lodestone.session import run_dir
from lodestone.sources.tables import RENTAL_HOURS, table_files

TARGET_COLUMNS = ["station_id", "date_time", "rented_bike_count", "functioning_day"]


def start(spark: SparkSession, source_dir: str, work_dir: str, file_glob: str = "*.parquet",
          max_files: int = 1):
    raw = (spark.readStream.schema(RENTAL_HOURS).option("maxFilesPerTrigger", max_files)
           .option("pathGlobFilter", file_glob).parquet(source_dir))
    return (prepare(raw).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(availableNow=True).start(f"{work_dir}/typed"))


def target(spark: SparkSession, work_dir: str) -> DataFrame:
    """The typed table as committed by the sink (uncommitted files are ignored)."""
    return spark.read.parquet(f"{work_dir}/typed").select(*TARGET_COLUMNS)


def rental_hours_ingest_restart(spark: SparkSession, data_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    work = work_dir or run_dir(spark, "rental_ingest")
    start(spark, table_files(data_dir, "rental_hours"), work).awaitTermination()
    return target(spark, work)
