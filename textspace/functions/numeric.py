"""Numeric helpers shared by the weighting, search and clustering operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights are multiples of 0.001; they are also kept as whole thousandths so that
# dot products and sums of squares are exact integers, whatever the row order.
SCALE = 1000


def r3(x: Column) -> Column:
    """Round half to even at 3 decimals, the way NumPy rounds: rint(x * 1000) / 1000."""
    return F.rint(x * F.lit(1000.0)) / F.lit(1000.0)


def to_milli(x: Column) -> Column:
    """A value that is a multiple of 0.001 as an exact count of thousandths."""
    return F.rint(x * F.lit(1000.0)).cast("long")


def safe_cosine(dot: Column, ss_a: Column, ss_b: Column) -> Column:
    """dot / (sqrt(ss_a) * sqrt(ss_b)), 0 when either length is 0.

    The square roots are taken separately so that large sums cannot overflow.
    """
    den = F.sqrt(ss_a.cast("double")) * F.sqrt(ss_b.cast("double"))
    return F.coalesce(F.try_divide(dot.cast("double"), den), F.lit(0.0))


def distance_from_sums(ss_a: Column, ss_b: Column, dot: Column) -> Column:
    """Euclidean distance from exact integer sums: sqrt(ss_a + ss_b - 2 dot) in thousandths."""
    sq = (ss_a + ss_b - F.lit(2) * dot).cast("double")
    return F.sqrt(F.greatest(sq, F.lit(0.0))) / F.lit(float(SCALE))
