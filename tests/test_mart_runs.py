"""Lasting mart and serving table: a plain simulation of the runs, repeated and
interrupted runs, and corrections for late facts."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wareflow.plans import mart_runs
from wareflow.sources.tables import read_table


def plain_runs(folder, runs):
    """What the serving table holds after the runs, by plain loops."""
    facts = pq.read_table(os.path.join(folder, "sorting_center_facts.parquet")).to_pylist()
    serving, newest = [], dt.date(1970, 1, 1)
    for run_at in runs:
        totals = defaultdict(int)
        for f in facts:
            if f["loaded_at"].replace(tzinfo=None) <= run_at and f["dt_date"] >= newest:
                totals[f["wh_id"], f["dt_date"]] += f["qty_export"] or 0
        for index, ((wh, day), total) in enumerate(sorted(totals.items())):
            serving.append((run_at, index, wh, dt.datetime.combine(day, dt.time()), total))
        newest = max([newest, *(day for _, day in totals)])
    return sorted(serving)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_runs_equal_a_plain_simulation_and_repeat_without_effect(spark, tmp_path, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    runs = mart_runs.schedule(dt.date(2024, 1, 2), dt.date(2024, 1, 14))
    facts = read_table(spark, folder, "sorting_center_facts")
    root = str(tmp_path / "mart")
    assert mart_runs.read_serving(spark, root).count() == 0 and mart_runs.read_mart(spark, root).count() == 0
    mart_runs.run_schedule(facts, root, runs[:6])
    want = plain_runs(folder, runs)
    assert rows(mart_runs.run_schedule(facts, root, runs)) == want
    assert mart_runs.read_mart(spark, root).count() == len(want)
    # All runs have finished: nothing is read or written again.
    before = {p: os.stat(os.path.join(d, p)).st_mtime_ns for d, _, names in os.walk(root) for p in names}
    assert rows(mart_runs.run_schedule(facts.where("false"), root, runs)) == want
    assert before == {p: os.stat(os.path.join(d, p)).st_mtime_ns for d, _, names in os.walk(root) for p in names}


def test_a_run_that_stopped_before_its_export_is_repeated(spark, tmp_path, sf0001, monkeypatch):
    runs = mart_runs.schedule(dt.date(2024, 3, 1), dt.date(2024, 3, 4))
    facts, root = read_table(spark, sf0001, "sorting_center_facts"), str(tmp_path / "mart")
    export = mart_runs.export_load

    def stop(load, root, run_at):
        if run_at == runs[2]:
            raise InterruptedError
        export(load, root, run_at)

    monkeypatch.setattr(mart_runs, "export_load", stop)
    with pytest.raises(InterruptedError):
        mart_runs.run_schedule(facts, root, runs)
    assert [mart_runs.is_finished(spark, root, r) for r in runs] == [True, True, False, False]
    monkeypatch.setattr(mart_runs, "export_load", export)
    assert rows(mart_runs.run_schedule(facts, root, runs)) == plain_runs(sf0001, runs)


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_late_corrections(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_rows(mart_runs.mart_late_correction(spark, folder), folder, mart_runs.MART_LATE_CORRECTION_SQL)


def test_corrected_mart_needs_no_further_correction(spark, tmp_path, sf0001):
    facts, mart = (read_table(spark, sf0001, t) for t in ("sorting_center_facts", "export_mart"))
    at = dt.datetime(2024, 7, 2, 6, 15)
    found = mart_runs.correct_mart(facts, mart, str(tmp_path), at)
    assert found.count() > 0
    history = mart.unionByName(mart_runs.read_mart(spark, str(tmp_path)))
    assert mart_runs.late_corrections(facts, history, at).count() == 0
    served = mart_runs.read_serving(spark, str(tmp_path))
    assert served.count() == found.count() == served.agg(F.max("index") + 1).first()[0]
