"""Sketch estimates and approximate quantiles stay inside their error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from wareflow.operators.sketches import estimate, merge_sketches, sketch
from wareflow.plans import facts, items


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_items_within_ten_percent(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    est = items.approx_distinct_items_daily(spark, folder)
    exact = items._states(spark, folder).groupBy("wh_id", F.to_date("dt").alias("day")).agg(
        F.count_distinct("shk_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    joined = est.join(exact, ["wh_id", "day"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("items_est").isNull()).count() == 0
    assert joined.where(F.col("events") != F.col("rows")).count() == 0
    assert joined.where(F.abs(F.col("items_est") - F.col("exact")) > 0.1 * F.col("exact")).count() == 0


def test_quality_distinct_within_ten_percent(spark, sf001):
    est = facts.quality_distinct_approx(spark, sf001)
    exact = facts._facts(spark, sf001).groupBy("dt_date").agg(
        F.count_distinct("wh_id").alias("w"), F.count_distinct("office_id").alias("o"))
    j = est.join(exact, "dt_date")
    assert j.count() == exact.count()
    bad = j.where((F.abs(F.col("wh_ids_est") - F.col("w")) > 0.1 * F.col("w"))
                  | (F.abs(F.col("offices_est") - F.col("o")) > 0.1 * F.col("o")))
    assert bad.count() == 0


def test_sketches_merge_across_disjoint_parts(spark, sf001):
    states = items._states(spark, sf001).withColumn("_half", F.col("shk_id") % 2)
    parts = states.groupBy("wh_id", "_half").agg(sketch("shk_id").alias("s"))
    merged = parts.groupBy("wh_id").agg(estimate(merge_sketches("s")).alias("est"))
    exact = states.groupBy("wh_id").agg(F.count_distinct("shk_id").alias("exact"))
    j = merged.join(exact, "wh_id")
    assert j.where(F.abs(F.col("est") - F.col("exact")) > 0.1 * F.col("exact")).count() == 0


def test_dwell_quantile_ranks(spark, sf001):
    states = items._states(spark, sf001)
    got = {r.state_id: r for r in items.dwell_time_quantiles_approx(spark, sf001).collect()}
    values = {}
    for r in items.dwell_times(states).select("state_id", "dwell").collect():
        values.setdefault(r.state_id, []).append(r.dwell)
    assert set(got) == set(values)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[state].n == n
        for q, v in ((0.5, got[state].p50), (0.9, got[state].p90), (0.99, got[state].p99)):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            best = min(abs(r / n - q) for r in (lo, hi)) if lo <= q * n <= hi else min(
                abs(lo / n - q), abs(hi / n - q))
            assert best <= 0.01 + 1.0 / n, (state, q, v, lo, hi, n)
