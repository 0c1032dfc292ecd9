"""Distribution functions for parameter-sized inputs (coefficient tables, grids).

Spark SQL has neither Student's t nor the inverse normal distribution; these
run on a few dozen numbers at most.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark import SparkContext


def _student(dof: float):
    """Student's t distribution from the mathematics library that Spark ships with."""
    jvm = SparkContext.getOrCreate()._jvm
    return jvm.org.apache.commons.math3.distribution.TDistribution(float(dof))


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if t is None or math.isnan(t):
        return float("nan")
    return 2 * _student(dof).cumulativeProbability(-abs(float(t)))


def t_quantile(p: float, dof: float) -> float:
    return _student(dof).inverseCumulativeProbability(float(p))


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def normal_quantile(p: float) -> float:
    return NormalDist().inv_cdf(p)
