"""Session helpers: shared work folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
T = TypeVar("T")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    On a local master with nothing configured a fresh folder under the
    system temp directory is used; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    base = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder all executors share")
        # The setting is fixed once the context starts; the context's folder can still be set.
        base = tempfile.mkdtemp(prefix="lodestone-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """Path of a new, unique folder for one job run under the shared folder; its writer creates it."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_parallel(*tasks: Callable[[], T]) -> list[T]:
    """Run independent driver-side steps (model fits) at once, results in order.

    Each step submits its own Spark jobs from a driver thread, so the
    scheduler interleaves their stages over the executors, as MLlib's own
    ``CrossValidator(parallelism=...)`` does. Any failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
