"""The morning mart job, run after run on a lasting mart and serving table.

Both tables lie in a folder that the caller names and that outlives the job. A
run writes one load to each, in a partition of its own, so a run that stopped
half-way is repeated without storing anything twice. A load in the serving
table is written last; it is the record that its run has finished, and finished
runs are not run again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.functions.times import EPOCH_DATE, midnight, ts_literal
from wareflow.operators.latest import latest_by
from wareflow.plans.mart import (
    REFRESH_AT, REFRESH_TIME, REPLAY_FIRST_DAY, REPLAY_LAST_DAY, high_water_mark, refresh_rows,
)
from wareflow.schemas import SCHEMAS, schema_of
from wareflow.session import path_exists, run_folder
from wareflow.sources.tables import read_table

SERVING_SCHEMA = schema_of(
    "run_at TIMESTAMP, index BIGINT, wh_id BIGINT, dt_date TIMESTAMP, total_qty_export BIGINT")
SERVING_COLUMNS = tuple(SERVING_SCHEMA.names)
CORRECTION_COLUMNS = ("wh_id", "dt_date", "total_qty_export", "previous_total", "late_rows", "dt_load")


def schedule(first: _dt.date = REPLAY_FIRST_DAY, last: _dt.date = REPLAY_LAST_DAY,
             at: _dt.time = REFRESH_TIME) -> list[_dt.datetime]:
    """One run a day at the same time."""
    return [_dt.datetime.combine(first + _dt.timedelta(days=k), at) for k in range((last - first).days + 1)]


def _load(root: str, table: str, run_at: _dt.datetime) -> str:
    return f"{root.rstrip('/')}/{table}/load={run_at:%Y%m%dT%H%M%S}"


def is_finished(spark: SparkSession, root: str, run_at: _dt.datetime) -> bool:
    """Whether the run's load is complete in the serving table."""
    return path_exists(spark, f"{_load(root, 'serving', run_at)}/_SUCCESS")


def read_mart(spark: SparkSession, root: str) -> DataFrame:
    """All loads of the lasting mart; empty before the first run."""
    path = f"{root.rstrip('/')}/mart"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["export_mart"])
    return spark.read.schema(SCHEMAS["export_mart"]).parquet(path).drop("load")


def read_serving(spark: SparkSession, root: str) -> DataFrame:
    """All loads of the lasting serving table; empty before the first run."""
    path = f"{root.rstrip('/')}/serving"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SERVING_SCHEMA)
    return spark.read.schema(SERVING_SCHEMA).parquet(path).drop("load")


def with_position(load: DataFrame) -> DataFrame:
    """Add ``index``, the 0-based position in order of ``wh_id`` and ``dt_date``,
    which must be unique. Only counts per warehouse are ordered in one task;
    each warehouse numbers its own days."""
    order = Window.orderBy("wh_id").rowsBetween(Window.unboundedPreceding, -1)
    before = load.groupBy("wh_id").agg(F.count(F.lit(1)).alias("_rows")).select(
        "wh_id", F.coalesce(F.sum("_rows").over(order), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("wh_id").orderBy("dt_date")) - 1
    return load.withColumn("_own", own).join(before, "wh_id").withColumn(
        "index", (F.col("_before") + F.col("_own")).cast("bigint")).drop("_own", "_before")


def export_load(load: DataFrame, root: str, run_at: _dt.datetime) -> None:
    """Append a mart load to the serving table, replacing an earlier attempt."""
    rows = with_position(load).select(ts_literal(run_at).alias("run_at"), "index", "wh_id",
                                      midnight("dt_date").alias("dt_date"), "total_qty_export")
    rows.write.mode("overwrite").parquet(_load(root, "serving", run_at))


def run_mart(facts: DataFrame, root: str, run_at: _dt.datetime, previous: _dt.datetime | None = None) -> None:
    """One run: refresh the mart from the facts loaded by then, and export what
    was added. ``previous`` is the run before, None for the first.

    The newest day of the mart is read from the previous load alone: each load
    starts at the newest day there was, so it holds the newest day there is."""
    spark = facts.sparkSession
    if is_finished(spark, root, run_at):
        return
    mark = EPOCH_DATE
    if previous is not None:
        mark = high_water_mark(spark.read.schema(SCHEMAS["export_mart"]).parquet(_load(root, "mart", previous)))
    seen = facts.where(F.col("loaded_at") <= ts_literal(run_at))
    path = _load(root, "mart", run_at)
    refresh_rows(seen, mark, run_at).write.mode("overwrite").parquet(path)
    export_load(spark.read.schema(SCHEMAS["export_mart"]).parquet(path), root, run_at)


def run_schedule(facts: DataFrame, root: str, runs: Iterable[_dt.datetime]) -> DataFrame:
    """Every run of the schedule that has not finished yet, in order; returns the
    serving table."""
    previous = None
    for run_at in runs:
        run_mart(facts, root, run_at, previous)
        previous = run_at
    return read_serving(facts.sparkSession, root)


def scheduled_mart_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The serving table after the morning runs of half a year. A ``root`` named
    by the caller keeps the tables, and a later call goes on where it stopped."""
    facts = read_table(spark, folder, "sorting_center_facts").select("wh_id", "dt_date", "qty_export", "loaded_at")
    return run_schedule(facts, root or run_folder(spark, "scheduled_mart"), schedule())


# ------------------------------------------------------------ late facts

def late_corrections(facts: DataFrame, mart: DataFrame, run_at: _dt.datetime) -> DataFrame:
    """New totals of the keys that the mart lacks or that got facts after their
    last load. Each key has a mark of its own, its last load, where the refresh
    has one mark for the whole mart and passes over late days."""
    last = latest_by(mart.select("wh_id", "dt_date", "total_qty_export", "dt_load"), ["wh_id", "dt_date"],
                     ["dt_load", "total_qty_export"], ["dt_load", "total_qty_export"])
    # Facts are counted by load time before the join, so that a key with a third
    # of all facts is a few rows there.
    loads = facts.where(F.col("loaded_at") <= ts_literal(run_at)).groupBy("wh_id", "dt_date", "loaded_at").agg(
        F.sum("qty_export").alias("qty"), F.count(F.lit(1)).alias("rows"))
    known = last.select("wh_id", "dt_date", F.col("dt_load").alias("_last"), F.col("total_qty_export").alias("_total"))
    late = F.col("_last").isNull() | (F.col("loaded_at") > F.col("_last"))
    totals = loads.join(known, ["wh_id", "dt_date"], "left").groupBy("wh_id", "dt_date").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("total_qty_export"),
        F.max("_total").alias("previous_total"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).cast("bigint").alias("late_rows"))
    return totals.where(F.col("late_rows") > 0).withColumn("dt_load", ts_literal(run_at)).select(*CORRECTION_COLUMNS)


def correct_mart(facts: DataFrame, mart: DataFrame, root: str, run_at: _dt.datetime) -> DataFrame:
    """Write the corrections as one load of the mart and export that load;
    returns the corrections."""
    spark = facts.sparkSession
    path = f"{root.rstrip('/')}/corrections/load={run_at:%Y%m%dT%H%M%S}"
    late_corrections(facts, mart, run_at).write.mode("overwrite").parquet(path)
    found = spark.read.parquet(path)
    load = found.select(*SCHEMAS["export_mart"].names)
    load.write.mode("overwrite").parquet(_load(root, "mart", run_at))
    export_load(load, root, run_at)
    return found


def mart_late_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections of the stored mart for facts that came after the load of their
    day, added to it as one load and exported."""
    return correct_mart(read_table(spark, folder, "sorting_center_facts"), read_table(spark, folder, "export_mart"),
                        run_folder(spark, "mart_corrections"), REFRESH_AT)


MART_LATE_CORRECTION_SQL = """
WITH run AS (SELECT TIMESTAMPTZ '2024-07-02 06:15:00+00' AS at),
last AS (
  SELECT wh_id, dt_date, max(dt_load) AS dt_load, arg_max(total_qty_export, (dt_load, total_qty_export)) AS total
  FROM export_mart GROUP BY wh_id, dt_date)
SELECT f.wh_id, f.dt_date, CAST(coalesce(sum(f.qty_export), 0) AS BIGINT) AS total_qty_export,
       any_value(l.total) AS previous_total,
       count(*) FILTER (WHERE l.dt_load IS NULL OR f.loaded_at > l.dt_load) AS late_rows, any_value(run.at) AS dt_load
FROM sorting_center_facts f CROSS JOIN run LEFT JOIN last l ON f.wh_id = l.wh_id AND f.dt_date = l.dt_date
WHERE f.loaded_at <= run.at
GROUP BY f.wh_id, f.dt_date
HAVING late_rows > 0
"""
