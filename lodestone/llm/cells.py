"""Splitting overfull search cells so that no task has to hold one whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.components import sent_if_small, written

def block_pairs(members: DataFrame, keys: DataFrame, limit: int, row_id: str) -> DataFrame:
    """``members`` with ``block``, ``left`` and ``right``: every two rows of a cell meet once.

    ``keys`` holds the column ``cell`` once per member. A cell of up to
    ``limit`` rows stays whole (all three columns 0). A larger one is dealt
    into blocks by a hash of ``row_id``, and each pair of blocks
    (``left`` <= ``right``) becomes a search of its own: with ``left`` =
    ``right`` all its rows are to be compared, otherwise only rows of
    different ``block``. The table of large cells is broadcast only if short.
    """
    large = written(keys.groupBy("cell").count().where(F.col("count") > limit)
                    .select("cell", F.ceil(F.col("count") / limit).cast("int").alias("blocks")), "cells")
    zero = F.lit(0)
    if large.isEmpty():
        return members.select("*", zero.alias("block"), zero.alias("left"), zero.alias("right"))
    rows = members.join(sent_if_small(large), "cell", "left")
    blocks = F.coalesce("blocks", F.lit(1))
    other = F.explode(F.sequence(zero, blocks - 1))
    return (rows.withColumn("block", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
            .select("*", other.alias("other"))
            .select(*members.columns, "block", F.least("block", "other").alias("left"),
                    F.greatest("block", "other").alias("right")))
