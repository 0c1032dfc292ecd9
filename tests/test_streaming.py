"""Streaming jobs: stop part-way, restart from saved progress, compare with batch results."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from lodestone.plans import rentals
from lodestone.streaming import ingest


def _chunks(src: str, n: int) -> list[str]:
    """Cut a table into ``n`` arrival-ordered files in a new scratch folder."""
    table = pq.read_table(src)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    size = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _feed(paths: list[str]) -> str:
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in paths:
        os.link(p, os.path.join(src, os.path.basename(p)))
    return src


def _add(src: str, paths: list[str]) -> None:
    for p in paths:
        os.link(p, os.path.join(src, os.path.basename(p)))


def test_ingest_restart_writes_every_row_once(spark, sf001):
    parts = _chunks(os.path.join(sf001, "rental_hours.parquet"), 5)
    src = _feed(parts[:2])
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest.start(spark, src, work).awaitTermination()
    _add(src, parts[2:])
    ingest.start(spark, src, work).awaitTermination()
    ingest.start(spark, src, work).awaitTermination()
    got = ingest.target(spark, work)
    exp = rentals.prepared(spark, sf001).select(*ingest.TARGET_COLUMNS)
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
