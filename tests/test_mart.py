"""The export mart: schedule replay against a run-by-run simulation, refresh
laws, and the JSON export/import round trip."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wareflow.functions.messages import classify_payloads
from wareflow.plans import facts, mart


def _simulate(folder, first, last):
    f = pd.read_parquet(os.path.join(folder, "sorting_center_facts.parquet"))
    f["loaded_at"] = f["loaded_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    f["dt_date"] = pd.to_datetime(f["dt_date"]).dt.date
    rows = []
    day = first
    while day <= last:
        run = dt.datetime.combine(day, dt.time(6, 15))
        seen = f[f["loaded_at"] <= pd.Timestamp(run)]
        mark = max((r[1] for r in rows), default=dt.date(1970, 1, 1))
        fresh = seen[seen["dt_date"] >= mark]
        for (wh, d), g in fresh.groupby(["wh_id", "dt_date"]):
            rows.append((wh, d, int(g["qty_export"].fillna(0).sum()), run))
        day += dt.timedelta(days=1)
    latest = {}
    for wh, d, total, load in rows:
        key = (wh, d)
        if key not in latest or (load, total) > (latest[key][1], latest[key][0]):
            latest[key] = (total, load)
    return {k: v for k, v in latest.items()}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_replay_matches_simulation(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want = _simulate(folder, mart.REPLAY_FIRST_DAY, mart.REPLAY_LAST_DAY)
    got = {(r.wh_id, r.dt_date): (r.total_qty_export, r.dt_load)
           for r in mart.incremental_mart_replay(spark, folder).collect()}
    assert got == want


def test_replay_on_empty_facts(spark, sf0001):
    empty = facts._facts(spark, sf0001).limit(0)
    assert mart.replay_refreshes(empty).count() == 0


def test_second_refresh_changes_no_total(spark, sf0001, tmp_path):
    f = facts._facts(spark, sf0001)
    stored = mart._mart(spark, sf0001)
    target = str(tmp_path / "loads")
    mart.refresh_mart(f, stored, target, mart.REFRESH_AT)
    once = mart.latest_mart(stored.unionByName(spark.read.parquet(target)))
    mart.refresh_mart(f, once, target, mart.REFRESH_AT + dt.timedelta(days=1))
    twice = mart.latest_mart(stored.unionByName(spark.read.parquet(target)))
    a = {(r.wh_id, r.dt_date): r.total_qty_export for r in once.collect()}
    b = {(r.wh_id, r.dt_date): r.total_qty_export for r in twice.collect()}
    assert a == b


def test_rebuild_equals_rollup_without_late_rows(spark, sf0001, tmp_path):
    f = facts._facts(spark, sf0001)
    empty = mart._mart(spark, sf0001).limit(0)
    target = str(tmp_path / "loads")
    mart.refresh_mart(f, empty, target, mart.REFRESH_AT)
    rolled = {(r.wh_id, r.dt_date): r.total_qty_export
              for r in mart.latest_mart(spark.read.parquet(target)).collect()}
    rebuilt = {(r.wh_id, r.dt_date): r.total_qty_export for r in facts.daily_totals(f).collect()}
    assert rolled == rebuilt


def test_keep_latest_is_idempotent(spark, odd):
    once = mart.mart_keep_latest(spark, odd)
    twice = mart.latest_mart(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_export_json_round_trip(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    payloads = mart.mart_export_json(spark, folder)
    assert payloads.where((F.col("records") < 1) | (F.col("records") > 10_000)).count() == 0
    body = payloads.select(F.monotonically_increasing_id().alias("payload_id"),
                           F.col("payload").alias("body"))
    assert classify_payloads(body).where(F.col("status") != "ok").count() == 0
    back = mart.import_payloads(body).select("wh_id", "dt_date", "total_qty_export")
    load = mart.serving_rows_of(mart.newest_load(mart._mart(spark, folder))).select(
        "wh_id", "dt_date", "total_qty_export")
    assert back.exceptAll(load).count() == 0 and load.exceptAll(back).count() == 0


def test_export_chunks_are_bounded(spark, sf001):
    m = mart._mart(spark, sf001)
    small = mart.export_payloads(m, records=7).collect()
    assert all(1 <= r.records <= 7 for r in small)
    assert sum(r.records for r in small) == mart.newest_load(m).count()


def test_payload_classification(spark):
    # Made-up payload bodies, one per rule.
    bodies = [
        None, "not json", '{"wh_id": 1}', "[1, 2]", "[]",
        '[{"wh_id": 1, "dt_date": "2024-01-01\\"", "total_qty_export": 5}]',
        '[{"wh_id": "x1", "dt_date": "2024-01-01", "total_qty_export": 5}]',
        '[{"wh_id": 1, "dt_date": "2024-01-01T00:00:00", "total_qty_export": "5"}, {"wh_id": 2}]',
        '[{"wh_id": 3000000000, "dt_date": "2024-01-02", "total_qty_export": 7}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "payload_id BIGINT, body STRING")
    got = {r.payload_id: (r.status, r.elements) for r in classify_payloads(df).collect()}
    assert [got[i] for i in range(len(bodies))] == [
        ("null", None), ("malformed", None), ("malformed", None), ("malformed", None),
        ("empty", 0), ("rejected", 1), ("rejected", 1), ("ok", 2), ("malformed", None)]
    rows = mart.import_payloads(df).orderBy("wh_id").collect()
    assert [(r.payload_id, r.wh_id, r.dt_date, r.total_qty_export) for r in rows] == [
        (7, 1, dt.datetime(2024, 1, 1), 5), (7, 2, None, None)]


def test_insert_ignore_rerun_adds_nothing(spark, sf001):
    m, serving = mart._mart(spark, sf001), mart._serving(spark, sf001)
    first = mart.insert_new_keys(m, serving)
    assert first.count() > 0
    again = mart.insert_new_keys(m, serving.unionByName(first))
    assert again.count() == 0
