"""Forecast held-out accuracy and anomaly flags on made-up facts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wareflow.plans.facts import anomaly_flags, forecast_exports
from wareflow.schemas import SCHEMAS


def _facts(spark, days, outlier=None):
    # Made-up facts: two partner warehouses with a weekly pattern plus noise.
    rnd = random.Random(11)
    rows = []
    start = dt.date(2024, 1, 1)
    for i in range(days):
        d = start + dt.timedelta(days=i)
        for wh, base in ((1, 100), (2, 40)):
            qty = base * (2 if d.weekday() == 0 else 1) + rnd.randint(-5, 5)
            if outlier == (wh, i):
                qty = base * 20
            rows.append((wh, 10, d, qty, 1, 1, 1, 1, dt.datetime.combine(d, dt.time(5))))
    return spark.createDataFrame(rows, SCHEMAS["sorting_center_facts"])


def _warehouses(spark):
    t = dt.datetime(2023, 1, 1)
    return spark.createDataFrame([(1, "A", 1, t), (2, "B", 1, t), (3, "C", 0, t)],
                                 SCHEMAS["warehouses"])


def test_forecast_beats_flat_mean_on_held_out_days(spark):
    facts = _facts(spark, 70)
    cut = dt.date(2024, 1, 1) + dt.timedelta(days=56)
    history = facts.where(F.col("dt_date") < F.lit(cut))
    held = {(r.wh_id, r.dt_date): r.qty_export
            for r in facts.where(F.col("dt_date") >= F.lit(cut)).collect()}
    fc = {(r.wh_id, r.dt_date): r.forecast_qty_export
          for r in forecast_exports(history, _warehouses(spark)).collect()}
    assert set(fc) == set(held)
    means = {wh: sum(r.qty_export for r in history.where(F.col("wh_id") == wh).collect()) / 56
             for wh in (1, 2)}
    err = sum(abs(fc[k] - v) for k, v in held.items())
    flat = sum(abs(means[k[0]] - v) for k, v in held.items())
    assert err < 0.5 * flat


def test_anomaly_flags_find_the_outlier(spark):
    flags = anomaly_flags(_facts(spark, 60, outlier=(1, 30)))
    flagged = {(r.wh_id, r.dt_date) for r in flags.where("is_anomaly").collect()}
    assert (1, dt.date(2024, 1, 31)) in flagged
    assert len(flagged) <= 6


def test_quiet_partners_have_a_forecast(spark):
    last = dt.date(2024, 1, 1) + dt.timedelta(days=60)
    facts = _facts(spark, 70).where((F.col("wh_id") == 1) | (F.col("dt_date") < F.lit(last - dt.timedelta(days=40))))
    quiet = [r for r in forecast_exports(facts, _warehouses(spark)).collect() if r.wh_id == 2]
    assert len(quiet) == 14 and all(0 < r.forecast_qty_export < 40 for r in quiet)
