"""Mergeable distinct-count sketches.

HyperLogLog sketches (``hll_sketch_agg``) are built per group on the map
side, merged by ``hll_union_agg`` across partitions, batches or stored
partial results, and read with ``hll_sketch_estimate``. With ``lg_k = 12``
the relative standard error is about 1.6 %, well inside a 10 % bound, and a
sketch is a few kilobytes whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 12


def sketch(col: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: an HLL sketch of the distinct non-null values."""
    return F.hll_sketch_agg(col, lg_k)


def merge_sketches(col: str | Column) -> Column:
    """Aggregate: the union of sketches."""
    return F.hll_union_agg(col, True)


def estimate(col: str | Column) -> Column:
    """The distinct count a sketch estimates, as a double."""
    return F.hll_sketch_estimate(col).cast("double")


def approx_distinct(col: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-null values."""
    return estimate(sketch(col, lg_k))
