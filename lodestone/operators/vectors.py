"""Building MLlib vectors from array columns without leaving the JVM-side plan."""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_vector(size: int, index_weight: Column) -> Column:
    """Sparse vector column from a sorted array of (idx, weight) structs (null gives zeros).

    MLlib exposes no SQL constructor for sparse vectors, so this is a small
    row-wise helper; it only repackages arrays the plan has already built.
    """
    @F.udf(returnType=VectorUDT())
    def build(items):
        if not items:
            return SparseVector(size, [], [])
        return SparseVector(size, [x[0] for x in items], [x[1] for x in items])

    return build(index_weight)
