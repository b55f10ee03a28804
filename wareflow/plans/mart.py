"""The daily export mart and its serving copy.

The mart holds one logical row per ``(wh_id, dt_date)``: every morning's
refresh appends the totals from the mart's newest day onward, stamped with
the load time, and readers keep the latest load of each key. The newest load
is then sent to a relational serving table, either as rows with a per-load
index or as JSON arrays that the serving side imports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.functions.messages import classify_payloads, pack_records, unpack_records
from wareflow.functions.times import EPOCH_DATE, midnight, ts_literal
from wareflow.operators.dimension import broadcast_if_small
from wareflow.operators.indexing import dense_index
from wareflow.operators.latest import keep_latest
from wareflow.operators.tables import insert_ignore
from wareflow.plans.facts import daily_totals
from wareflow.session import run_folder
from wareflow.sources.database import JdbcTable, append_rows
from wareflow.sources.tables import read_table

MART_COLUMNS = ("wh_id", "dt_date", "total_qty_export", "dt_load")
SERVING_COLUMNS = ("index", "wh_id", "dt_date", "total_qty_export")
# The run that refreshes the stored mart, later than every stored load.
REFRESH_AT = _dt.datetime(2024, 7, 2, 6, 15)
# The refresh schedule replayed over the facts: daily at 06:15 UTC.
REPLAY_FIRST_DAY = _dt.date(2024, 1, 2)
REPLAY_LAST_DAY = _dt.date(2024, 7, 2)
REFRESH_TIME = _dt.time(6, 15)
# Largest number of records in one JSON payload.
PAYLOAD_RECORDS = 10_000

_MICROS_PER_DAY = 86_400_000_000


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_mart")


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sorting_center_facts")


def _serving(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "serving_rows")


# ------------------------------------------------------------ reading

def latest_mart(mart: DataFrame) -> DataFrame:
    """One row per key from its latest load; ties to the larger total."""
    return keep_latest(mart.select(*MART_COLUMNS)).select(*MART_COLUMNS)


def mart_keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_mart(_mart(spark, folder))


_KEEP_LATEST_SQL = """SELECT wh_id, dt_date, total_qty_export, dt_load FROM (
  SELECT *, row_number() OVER (PARTITION BY wh_id, dt_date
                               ORDER BY dt_load DESC, total_qty_export DESC) AS rn
  FROM {src}) WHERE rn = 1"""
MART_KEEP_LATEST_SQL = _KEEP_LATEST_SQL.format(src="export_mart")


def newest_load(mart: DataFrame) -> DataFrame:
    """Rows of the most recent load only (a scalar subquery on ``dt_load``)."""
    return mart.where(F.col("dt_load") == mart.select(F.max("dt_load")).scalar())


# ------------------------------------------------------------ refresh

def high_water_mark(mart: DataFrame) -> _dt.date:
    """The newest ``dt_date`` in the mart, or 1970-01-01 when it is empty."""
    value = mart.agg(F.max("dt_date")).first()[0]
    return value if value is not None else EPOCH_DATE


def refresh_rows(facts: DataFrame, mark: _dt.date, loaded_at: _dt.datetime) -> DataFrame:
    """Totals of every ``(wh_id, dt_date)`` on or after ``mark``, stamped."""
    fresh = facts.where(F.col("dt_date") >= F.lit(mark))
    return daily_totals(fresh).withColumn("dt_load", ts_literal(loaded_at)).select(*MART_COLUMNS)


def refresh_mart(facts: DataFrame, mart: DataFrame, target: str | JdbcTable,
                 loaded_at: _dt.datetime) -> DataFrame:
    """Append the refresh of ``mart`` to ``target`` and return the new rows.

    The mark is fixed as a value before anything is written, so the append
    cannot feed back into its own selection.
    """
    mark = high_water_mark(mart)
    rows = refresh_rows(facts, mark, loaded_at)
    append_rows(rows, target)
    return rows


def incremental_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored mart at 2024-07-02 06:15 and read it with
    replacement. New loads are appended beside the stored history."""
    stored = _mart(spark, folder)
    appended = run_folder(spark, "export_mart_loads")
    refresh_mart(_facts(spark, folder), stored, appended, REFRESH_AT)
    history = stored.select(*MART_COLUMNS).unionByName(spark.read.parquet(appended))
    return latest_mart(history)


INCREMENTAL_DAILY_ROLLUP_SQL = """
WITH mark AS (SELECT coalesce(max(dt_date), DATE '1970-01-01') AS h FROM export_mart),
fresh AS (
  SELECT f.wh_id, f.dt_date, CAST(coalesce(sum(f.qty_export), 0) AS BIGINT) AS total_qty_export,
         TIMESTAMPTZ '2024-07-02 06:15:00+00' AS dt_load
  FROM sorting_center_facts f JOIN mark ON f.dt_date >= mark.h
  GROUP BY f.wh_id, f.dt_date
), history AS (
  SELECT wh_id, dt_date, total_qty_export, dt_load FROM export_mart
  UNION ALL SELECT * FROM fresh
)
""" + _KEEP_LATEST_SQL.format(src="history")


def replay_refreshes(facts: DataFrame, first_day: _dt.date = REPLAY_FIRST_DAY,
                     last_day: _dt.date = REPLAY_LAST_DAY,
                     at: _dt.time = REFRESH_TIME) -> DataFrame:
    """The mart produced by a daily refresh from ``first_day`` to ``last_day``
    at ``at``, starting empty, each run seeing facts loaded by then.

    Runs are not executed one by one. Run ``k`` sees the facts loaded by its
    time; its mark is the newest fact day seen by run ``k - 1`` (the epoch
    before any), and marks never decrease. So the last run that writes a key
    ``(wh, d)`` is the last run whose mark is on or before ``d``, provided one
    of the key's facts was loaded by then, and its total sums the facts loaded
    by that run. One pass over the facts computes that, joined to a per-day
    table of final runs whose size is the number of calendar days covered.
    """
    spark = facts.sparkSession
    n_runs = (last_day - first_day).days + 1
    t0 = _dt.datetime.combine(first_day, at)
    t0_micros = int((t0 - _dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    wait = (F.unix_micros("loaded_at") - F.lit(t0_micros)) / F.lit(float(_MICROS_PER_DAY))
    seen = (facts.withColumn("_run", F.greatest(F.lit(0), F.ceil(wait)).cast("bigint"))
            .where(F.col("_run") < n_runs))
    span = seen.agg(F.min("dt_date"), F.max("dt_date")).first()
    if span[0] is None:
        return spark.createDataFrame(
            [], "wh_id BIGINT, dt_date DATE, total_qty_export BIGINT, dt_load TIMESTAMP")
    lo_day, hi_day = span
    newest = seen.groupBy("_run").agg(F.max("dt_date").alias("_m"))
    order = Window.orderBy("_run")
    marks = (spark.range(n_runs).withColumnRenamed("id", "_run")
             .join(newest, "_run", "left")
             .withColumn("_seen", F.max("_m").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_mark", F.coalesce(F.lag("_seen").over(order), F.lit(EPOCH_DATE))))
    spans = (marks.withColumn("_next", F.lead("_mark").over(order))
             .where(F.col("_next").isNull() | (F.col("_next") > F.col("_mark")))
             .withColumn("_from", F.greatest("_mark", F.lit(lo_day)))
             .withColumn("_to", F.coalesce(F.date_sub("_next", 1), F.lit(hi_day)))
             .where(F.col("_from") <= F.col("_to")))
    final_run = spans.select(F.explode(F.sequence("_from", "_to")).alias("dt_date"),
                             F.col("_run").alias("_final"))
    chosen = seen.join(broadcast_if_small(final_run), "dt_date").where(
        F.col("_run") <= F.col("_final"))
    totals = chosen.groupBy("wh_id", "dt_date", "_final").agg(
        F.coalesce(F.sum("qty_export"), F.lit(0)).cast("bigint").alias("total_qty_export"))
    return totals.select(
        "wh_id", "dt_date", "total_qty_export",
        (ts_literal(t0) + F.make_dt_interval(F.col("_final").cast("int"))).alias("dt_load"))


def incremental_mart_replay(spark: SparkSession, folder: str) -> DataFrame:
    return replay_refreshes(_facts(spark, folder))


# ------------------------------------------------------------ export

def serving_rows_of(load: DataFrame) -> DataFrame:
    """A mart load in serving shape: ``dt_date`` as midnight UTC, no index."""
    return load.select(
        F.lit(None).cast("bigint").alias("index"), "wh_id",
        midnight("dt_date").alias("dt_date"), "total_qty_export")


def export_rows(mart: DataFrame, sink: str | JdbcTable | None = None) -> DataFrame:
    """The newest load with a 0-based ``index`` in key order, appended to the
    serving table when a sink is given."""
    load = newest_load(mart.select(*MART_COLUMNS))
    indexed = dense_index(load, ["wh_id", "dt_date", "total_qty_export"])
    rows = indexed.select("index", "wh_id", midnight("dt_date").alias("dt_date"),
                          "total_qty_export")
    if sink is not None:
        append_rows(rows, sink)
    return rows


def mart_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the newest mart load to a serving table and return the rows."""
    target = run_folder(spark, "serving_export")
    export_rows(_mart(spark, folder), target)
    return spark.read.parquet(target)


MART_EXPORT_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY wh_id, dt_date, total_qty_export) - 1 AS BIGINT) AS index,
       wh_id, CAST(dt_date AS TIMESTAMP) AS dt_date, total_qty_export
FROM export_mart WHERE dt_load = (SELECT max(dt_load) FROM export_mart)
"""


def export_payloads(mart: DataFrame, records: int = PAYLOAD_RECORDS) -> DataFrame:
    """The newest load as JSON arrays of at most ``records`` records each.
    Chunks are consecutive runs of a dense key-ordered index, so every chunk
    is bounded whatever the key distribution."""
    load = newest_load(mart.select(*MART_COLUMNS))
    chunked = dense_index(load, ["wh_id", "dt_date", "total_qty_export"]).withColumn(
        "chunk", F.floor(F.col("index") / F.lit(records)))
    return pack_records(chunked, "chunk").select("payload", "records")


def mart_export_json(spark: SparkSession, folder: str) -> DataFrame:
    return export_payloads(_mart(spark, folder))


# ------------------------------------------------------------ import

def payload_status(payloads: DataFrame) -> DataFrame:
    """Status and element count of each payload, and the smallest earlier
    payload id with a byte-identical body."""
    classified = classify_payloads(payloads, "body")
    first = (payloads.where(F.col("body").isNotNull()).groupBy("body")
             .agg(F.min("payload_id").alias("_first")))
    out = classified.join(first, "body", "left")
    return out.select(
        "payload_id", "status", "elements",
        F.when(F.col("_first") < F.col("payload_id"), F.col("_first")).alias("duplicate_of"))


def export_payload_errors(spark: SparkSession, folder: str) -> DataFrame:
    return payload_status(read_table(spark, folder, "export_payloads"))


def import_payloads(payloads: DataFrame, sink: str | JdbcTable | None = None,
                    rejects: str | None = None) -> DataFrame:
    """Rows of every accepted payload, appended to the serving table in one
    write (one job commit); rejected payload ids and reasons go to
    ``rejects``. Nothing is deduplicated."""
    classified = classify_payloads(payloads, "body").cache()
    accepted = classified.where(F.col("status").isin("ok", "empty"))
    rows = unpack_records(accepted, "body").select(
        "payload_id", F.lit(None).cast("bigint").alias("index"), "wh_id", "dt_date",
        "total_qty_export")
    if rejects is not None:
        (classified.where(~F.col("status").isin("ok", "empty"))
         .select("payload_id", F.col("status").alias("reason"))
         .write.mode("append").parquet(rejects))
    if sink is not None:
        append_rows(rows, sink)
    return rows


def mart_import_json(spark: SparkSession, folder: str) -> DataFrame:
    """Import the received payloads into a serving table; return the rows
    appended, each with its payload id."""
    target = run_folder(spark, "serving_import")
    import_payloads(read_table(spark, folder, "export_payloads"), target, f"{target}-rejects")
    return spark.read.parquet(target)


# ------------------------------------------------------------ serving checks

def insert_new_keys(mart: DataFrame, serving: DataFrame) -> DataFrame:
    """Newest-load rows whose key the serving table does not hold yet; a
    key repeated in the load gives its larger total."""
    load = newest_load(mart.select(*MART_COLUMNS))
    incoming = serving_rows_of(
        load.groupBy("wh_id", "dt_date").agg(F.max("total_qty_export").alias("total_qty_export")))
    return insert_ignore(incoming, serving, ["wh_id", "dt_date"]).select(*SERVING_COLUMNS)


def serving_insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Append the newest load's unseen keys to a serving table; return them."""
    target = run_folder(spark, "serving_insert")
    rows = insert_new_keys(_mart(spark, folder), _serving(spark, folder))
    append_rows(rows, target)
    return spark.read.parquet(target)


SERVING_INSERT_IGNORE_SQL = """
SELECT CAST(NULL AS BIGINT) AS index, m.wh_id, CAST(m.dt_date AS TIMESTAMP) AS dt_date,
       max(m.total_qty_export) AS total_qty_export
FROM export_mart m
WHERE m.dt_load = (SELECT max(dt_load) FROM export_mart)
  AND NOT EXISTS (SELECT 1 FROM serving_rows s
                  WHERE s.wh_id = m.wh_id AND timezone('UTC', s.dt_date) = CAST(m.dt_date AS TIMESTAMP))
GROUP BY m.wh_id, m.dt_date
"""


def duplicate_keys(serving: DataFrame) -> DataFrame:
    return (serving.dropna(subset=["wh_id", "dt_date"]).groupBy("wh_id", "dt_date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("total_qty_export").alias("distinct_totals"),
        F.min("total_qty_export").alias("min_total"),
        F.max("total_qty_export").alias("max_total"))
        .where(F.col("copies") >= 2))


def serving_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_keys(_serving(spark, folder))


SERVING_DUPLICATE_KEYS_SQL = """
SELECT wh_id, dt_date, count(*) AS copies, count(DISTINCT total_qty_export) AS distinct_totals,
       min(total_qty_export) AS min_total, max(total_qty_export) AS max_total
FROM serving_rows WHERE wh_id IS NOT NULL AND dt_date IS NOT NULL
GROUP BY wh_id, dt_date HAVING count(*) >= 2
"""


def missing_keys(mart: DataFrame, serving: DataFrame) -> DataFrame:
    """Mart keys not served correctly: ``missing`` or all copies ``stale``.
    Serving rows are first reduced to one row per key and total."""
    latest = latest_mart(mart)
    served = (serving.dropna(subset=["wh_id", "dt_date"])
              .groupBy("wh_id", F.col("dt_date").alias("_ts"), F.col("total_qty_export").alias("_t"))
              .agg(F.count(F.lit(1)).alias("_n")))
    joined = latest.withColumn("_ts", midnight("dt_date")).join(served, ["wh_id", "_ts"], "left")
    per_key = joined.groupBy("wh_id", "dt_date", "total_qty_export").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("serving_copies"),
        F.max((F.col("_t") == F.col("total_qty_export")).cast("int")).alias("_equal"))
    status = F.when(F.col("serving_copies") == 0, F.lit("missing")).when(
        F.coalesce(F.col("_equal"), F.lit(0)) == 0, F.lit("stale"))
    return per_key.select(
        "wh_id", "dt_date", F.col("total_qty_export").alias("mart_total"), "serving_copies",
        status.alias("status")).where(F.col("status").isNotNull())


def serving_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    return missing_keys(_mart(spark, folder), _serving(spark, folder))


SERVING_MISSING_KEYS_SQL = f"""
WITH m AS ({MART_KEEP_LATEST_SQL}),
j AS (
  SELECT m.wh_id, m.dt_date, m.total_qty_export AS mart_total,
         count(s.wh_id) AS serving_copies,
         count(*) FILTER (WHERE s.total_qty_export = m.total_qty_export) AS equal
  FROM m LEFT JOIN serving_rows s
    ON s.wh_id = m.wh_id AND timezone('UTC', s.dt_date) = CAST(m.dt_date AS TIMESTAMP)
  GROUP BY m.wh_id, m.dt_date, m.total_qty_export
)
SELECT wh_id, dt_date, mart_total, serving_copies,
       CASE WHEN serving_copies = 0 THEN 'missing' ELSE 'stale' END AS status
FROM j WHERE serving_copies = 0 OR equal = 0
"""


# ------------------------------------------------------------ audits

def lag_by_warehouse(mart: DataFrame, facts: DataFrame) -> DataFrame:
    m = mart.groupBy("wh_id").agg(F.max("dt_date").alias("mart_max_date"))
    f = facts.groupBy("wh_id").agg(F.max("dt_date").alias("facts_max_date"))
    return m.join(f, "wh_id", "full").select(
        "wh_id", "mart_max_date", "facts_max_date",
        F.datediff("facts_max_date", "mart_max_date").cast("int").alias("lag_days"))


def mart_lag_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return lag_by_warehouse(_mart(spark, folder), _facts(spark, folder))


MART_LAG_BY_WAREHOUSE_SQL = """
WITH m AS (SELECT wh_id, max(dt_date) AS d FROM export_mart GROUP BY wh_id),
     f AS (SELECT wh_id, max(dt_date) AS d FROM sorting_center_facts GROUP BY wh_id)
SELECT coalesce(m.wh_id, f.wh_id) AS wh_id, m.d AS mart_max_date, f.d AS facts_max_date,
       CAST(f.d - m.d AS INTEGER) AS lag_days
FROM m FULL OUTER JOIN f ON m.wh_id = f.wh_id
"""


def load_history(mart: DataFrame) -> DataFrame:
    """Per load: rows, warehouses, day range, keys it replaced and revised."""
    per_load = mart.groupBy("dt_load").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("wh_id").alias("warehouses"),
        F.min("dt_date").alias("first_day"), F.max("dt_date").alias("last_day"))
    key_load = mart.groupBy("wh_id", "dt_date", "dt_load").agg(
        F.max("total_qty_export").alias("_total"))
    w = Window.partitionBy("wh_id", "dt_date").orderBy("dt_load")
    changes = (key_load.withColumn("_prev", F.lag("_total").over(w))
               .withColumn("_has_prev", F.lag("dt_load").over(w).isNotNull()))
    per_load_changes = changes.groupBy("dt_load").agg(
        F.count_if("_has_prev").cast("bigint").alias("replaced"),
        F.count_if(F.col("_has_prev") & (F.col("_prev") != F.col("_total"))).cast("bigint")
        .alias("revised"))
    return per_load.join(per_load_changes, "dt_load").select(
        "dt_load", "row_count", "warehouses", "first_day", "last_day", "replaced", "revised")


def mart_load_history(spark: SparkSession, folder: str) -> DataFrame:
    return load_history(_mart(spark, folder))


MART_LOAD_HISTORY_SQL = """
WITH kl AS (SELECT wh_id, dt_date, dt_load, max(total_qty_export) AS t FROM export_mart GROUP BY 1, 2, 3),
c AS (SELECT *, lag(t) OVER (PARTITION BY wh_id, dt_date ORDER BY dt_load) AS prev,
             lag(dt_load) OVER (PARTITION BY wh_id, dt_date ORDER BY dt_load) AS prev_load FROM kl),
pc AS (SELECT dt_load, count(*) FILTER (WHERE prev_load IS NOT NULL) AS replaced,
              count(*) FILTER (WHERE prev_load IS NOT NULL AND prev <> t) AS revised
       FROM c GROUP BY dt_load),
pl AS (SELECT dt_load, count(*) AS row_count, count(DISTINCT wh_id) AS warehouses,
              min(dt_date) AS first_day, max(dt_date) AS last_day FROM export_mart GROUP BY dt_load)
SELECT pl.dt_load, row_count, warehouses, first_day, last_day, replaced, revised
FROM pl JOIN pc ON pl.dt_load = pc.dt_load
"""


def mart_vs_rebuild(mart: DataFrame, facts: DataFrame) -> DataFrame:
    stored = latest_mart(mart).select("wh_id", "dt_date", F.col("total_qty_export").alias("mart_total"))
    rebuilt = daily_totals(facts, "rebuilt_total")
    both = stored.join(rebuilt, ["wh_id", "dt_date"], "full")
    status = (F.when(F.col("mart_total").isNull(), F.lit("facts_only"))
              .when(F.col("rebuilt_total").isNull(), F.lit("mart_only"))
              .when(F.col("mart_total") == F.col("rebuilt_total"), F.lit("match"))
              .otherwise(F.lit("differs")))
    return both.select("wh_id", "dt_date", "mart_total", "rebuilt_total", status.alias("status"))


def mart_vs_rebuild_diff(spark: SparkSession, folder: str) -> DataFrame:
    return mart_vs_rebuild(_mart(spark, folder), _facts(spark, folder))


MART_VS_REBUILD_DIFF_SQL = f"""
WITH m AS ({MART_KEEP_LATEST_SQL}),
r AS (SELECT wh_id, dt_date, CAST(coalesce(sum(qty_export), 0) AS BIGINT) AS t
      FROM sorting_center_facts GROUP BY wh_id, dt_date)
SELECT coalesce(m.wh_id, r.wh_id) AS wh_id, coalesce(m.dt_date, r.dt_date) AS dt_date,
       m.total_qty_export AS mart_total, r.t AS rebuilt_total,
       CASE WHEN m.wh_id IS NULL THEN 'facts_only' WHEN r.wh_id IS NULL THEN 'mart_only'
            WHEN m.total_qty_export = r.t THEN 'match' ELSE 'differs' END AS status
FROM m FULL OUTER JOIN r ON m.wh_id = r.wh_id AND m.dt_date = r.dt_date
"""
