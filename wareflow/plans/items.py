"""Questions about the item state log (``item_states``).

The log is append-only and dirty: many rows per item, items moving between
warehouses, padded or lower-case or NULL state codes, exact repeated rows,
tied event times, late and future events. Every report below reads the whole
log.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.functions.states import (
    STATE_CODES, WHITE_SPACE_CLASS, is_blank, normalize_state,
)
from wareflow.functions.times import (
    days_between, millis_between_seconds, seconds_between, ts_literal, utc_date,
)
from wareflow.operators.dimension import (
    broadcast_if_small, current_version, drop_members, keep_members, partner_ids,
)
from wareflow.operators.graphs import connected_components
from wareflow.operators.latest import latest_by
from wareflow.operators.sequences import (
    CLEAN_ORDER, clean_hours, clean_log, warehouse_moves, warehouse_paths, with_neighbours,
)
from wareflow.operators.sketches import approx_distinct
from wareflow.schemas import STATE_COLUMNS
from wareflow.session import run_folder
from wareflow.sources.tables import read_table

# The data set's clock: the moment the reports look back from.
AS_OF = _dt.datetime(2024, 7, 1)
SNAPSHOT_AT = _dt.datetime(2024, 6, 1)
IDLE_DAYS = 14

# State normalisation in DuckDB terms, for the SQL checks below.
_NORM_SQL = f"NULLIF(upper(regexp_replace(state_id, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')), '')"
_CLEAN_SQL = f"SELECT DISTINCT shk_id, dt, is_deleted, {_NORM_SQL} AS state_id, wh_id FROM item_states"
_LATEST_ORDER_SQL = "dt DESC, is_deleted DESC, wh_id DESC, state_id DESC NULLS LAST"


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "item_states")


def _warehouses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "warehouses")


# ------------------------------------------------------------ cleaning

def state_log_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised state codes; repeated rows (after normalising) once."""
    return clean_log(_states(spark, folder)).select(*STATE_COLUMNS)


STATE_LOG_CLEAN_SQL = f"SELECT shk_id, dt, is_deleted, state_id, wh_id FROM ({_CLEAN_SQL})"


# ------------------------------------------------------------ latest state

LATEST_ORDER = ("dt", "is_deleted", "wh_id", "state_id")


def latest_events(states: DataFrame, with_count: bool = False) -> DataFrame:
    """Each item's latest event: largest ``dt``, then larger ``is_deleted``,
    ``wh_id`` and ``state_id`` (NULL smallest), as one map-side-combined
    aggregation."""
    best = latest_by(states, ["shk_id"], list(LATEST_ORDER), ["dt", "is_deleted", "state_id", "wh_id"])
    if not with_count:
        return best
    counts = states.groupBy("shk_id").agg(F.count(F.lit(1)).alias("events"))
    return best.join(counts, "shk_id")


def current_states(states: DataFrame) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in LATEST_ORDER])
    out = states.groupBy("shk_id").agg(F.max(packed).alias("_b"), F.count(F.lit(1)).alias("events"))
    return out.select(
        "shk_id", F.col("_b.dt").alias("dt"), F.col("_b.is_deleted").alias("is_deleted"),
        F.col("_b.state_id").alias("state_id"), F.col("_b.wh_id").alias("wh_id"), "events")


def item_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of every item, deleted items included, with its row count."""
    return current_states(_states(spark, folder))


ITEM_CURRENT_STATE_SQL = f"""
SELECT shk_id, dt, is_deleted, state_id, wh_id, events FROM (
  SELECT *, row_number() OVER (PARTITION BY shk_id ORDER BY {_LATEST_ORDER_SQL}) AS rn,
         count(*) OVER (PARTITION BY shk_id) AS events
  FROM item_states) WHERE rn = 1
"""


def stuck(states: DataFrame, as_of: _dt.datetime = AS_OF, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Items whose latest event is not a deletion and is at least
    ``idle_days`` old at ``as_of``."""
    latest = latest_events(states)
    limit = ts_literal(as_of - _dt.timedelta(days=idle_days))
    return (
        latest.where((F.col("is_deleted") == 0) & (F.col("dt") <= limit))
        .select("shk_id", "wh_id", "state_id", "dt",
                days_between(ts_literal(as_of), "dt").cast("int").alias("idle_days"))
    )


def stuck_items(spark: SparkSession, folder: str) -> DataFrame:
    return stuck(_states(spark, folder))


STUCK_ITEMS_SQL = f"""
SELECT shk_id, wh_id, state_id, dt,
       CAST(floor(epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00' - dt) / 86400000000.0) AS INTEGER) AS idle_days
FROM (SELECT *, row_number() OVER (PARTITION BY shk_id ORDER BY {_LATEST_ORDER_SQL}) AS rn FROM item_states)
WHERE rn = 1 AND is_deleted = 0 AND dt <= TIMESTAMPTZ '2024-06-17 00:00:00+00'
"""


def snapshot(states: DataFrame, at: _dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Items on hand per warehouse and normalised state at ``at``, from each
    item's last event at or before it; deleted items are gone."""
    before = states.where(F.col("dt") <= ts_literal(at))
    latest = latest_events(before).where(F.col("is_deleted") != 1)
    return (latest.groupBy("wh_id", normalize_state("state_id").alias("state_id"))
            .agg(F.count(F.lit(1)).alias("items")))


def inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot(_states(spark, folder))


INVENTORY_SNAPSHOT_SQL = f"""
SELECT wh_id, {_NORM_SQL} AS state_id, count(*) AS items FROM (
  SELECT *, row_number() OVER (PARTITION BY shk_id ORDER BY {_LATEST_ORDER_SQL}) AS rn
  FROM item_states WHERE dt <= TIMESTAMPTZ '2024-06-01 00:00:00+00')
WHERE rn = 1 AND is_deleted <> 1
GROUP BY 1, 2
"""


# ------------------------------------------------------------ volumes

def busiest(states: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the most events (ties by ``shk_id``)."""
    per_item = states.groupBy("shk_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("wh_id").alias("warehouses"))
    top = per_item.orderBy(F.desc("events"), F.asc("shk_id")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("shk_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "shk_id", "events", "warehouses")


def busiest_items(spark: SparkSession, folder: str) -> DataFrame:
    return busiest(_states(spark, folder))


BUSIEST_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, shk_id) AS INTEGER) AS rank, shk_id, events, warehouses
FROM (SELECT shk_id, count(*) AS events, count(DISTINCT wh_id) AS warehouses FROM item_states GROUP BY shk_id)
ORDER BY rank LIMIT 20
"""


def daily_flow(states: DataFrame) -> DataFrame:
    """Per warehouse and UTC day: events, distinct items, deletions and
    events without a state."""
    return states.groupBy("wh_id", utc_date("dt").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("shk_id").alias("items"),
        F.count_if(F.col("is_deleted") == 1).cast("bigint").alias("deleted_events"),
        F.count_if(is_blank("state_id")).cast("bigint").alias("missing_state"),
    )


def warehouse_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    return daily_flow(_states(spark, folder))


WAREHOUSE_DAILY_FLOW_SQL = f"""
SELECT wh_id, CAST(timezone('UTC', dt) AS DATE) AS day, count(*) AS events,
       count(DISTINCT shk_id) AS items,
       count(*) FILTER (WHERE is_deleted = 1) AS deleted_events,
       count(*) FILTER (WHERE {_NORM_SQL} IS NULL) AS missing_state
FROM item_states GROUP BY 1, 2
"""


def approx_daily_items(states: DataFrame) -> DataFrame:
    """Per warehouse and day: sketch estimate of distinct items, exact events."""
    return states.groupBy("wh_id", utc_date("dt").alias("day")).agg(
        approx_distinct("shk_id").alias("items_est"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_distinct_items_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_items(_states(spark, folder))


def future(states: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Events stamped after ``as_of``, with how far ahead they are."""
    clock = ts_literal(as_of)
    return (states.where(F.col("dt") > clock)
            .select(*STATE_COLUMNS, seconds_between("dt", clock).alias("ahead_seconds")))


def future_events(spark: SparkSession, folder: str) -> DataFrame:
    return future(_states(spark, folder))


FUTURE_EVENTS_SQL = """
SELECT shk_id, dt, is_deleted, state_id, wh_id,
       CAST(floor(epoch_us(dt - TIMESTAMPTZ '2024-07-01 00:00:00+00') / 1000000.0) AS BIGINT) AS ahead_seconds
FROM item_states WHERE dt > TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""


def state_pivot(states: DataFrame) -> DataFrame:
    """Per warehouse, events per listed state code, other codes and no state.
    Conditional counts in one aggregation; the columns add up to the rows."""
    s = F.col("_s")
    return states.withColumn("_s", normalize_state("state_id")).groupBy("wh_id").agg(
        *[F.count_if(s == code).cast("bigint").alias(code) for code in STATE_CODES],
        F.count_if(s.isNotNull() & ~s.isin(*STATE_CODES)).cast("bigint").alias("other_state"),
        F.count_if(s.isNull()).cast("bigint").alias("no_state"),
    )


def warehouse_state_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return state_pivot(_states(spark, folder))


_codes_sql = ", ".join(f"'{c}'" for c in STATE_CODES)
WAREHOUSE_STATE_PIVOT_SQL = (
    "SELECT wh_id, "
    + ", ".join(f"count(*) FILTER (WHERE s = '{c}') AS {c}" for c in STATE_CODES)
    + f", count(*) FILTER (WHERE s IS NOT NULL AND s NOT IN ({_codes_sql})) AS other_state"
    + ", count(*) FILTER (WHERE s IS NULL) AS no_state"
    + f" FROM (SELECT wh_id, {_NORM_SQL} AS s FROM item_states) GROUP BY wh_id"
)


# ------------------------------------------------------------ sequences

def intervals(states: DataFrame) -> DataFrame:
    """Validity intervals: each cleaned event is valid until the item's next."""
    seq = with_neighbours(clean_hours(states), CLEAN_ORDER, nxt=["dt"], seq="seq")
    return seq.select(
        "shk_id", F.col("seq").cast("int").alias("seq"), "wh_id", "state_id", "is_deleted",
        F.col("dt").alias("valid_from"), F.col("next_dt").alias("valid_to"))


def item_state_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return intervals(_states(spark, folder))


_CLEAN_WINDOW_SQL = "PARTITION BY shk_id ORDER BY dt, state_id ASC NULLS FIRST, wh_id, is_deleted"
ITEM_STATE_INTERVALS_SQL = f"""
SELECT shk_id, CAST(row_number() OVER w AS INTEGER) AS seq, wh_id, state_id, is_deleted,
       dt AS valid_from, lead(dt) OVER w AS valid_to
FROM ({_CLEAN_SQL}) WINDOW w AS ({_CLEAN_WINDOW_SQL})
"""


def transitions(states: DataFrame) -> DataFrame:
    """Counts of consecutive state pairs per item, self-transitions included."""
    known = clean_hours(states).where(F.col("state_id").isNotNull())
    pairs = with_neighbours(known, CLEAN_ORDER, prev=["state_id"]).where(
        F.col("prev_state_id").isNotNull())
    return pairs.groupBy(F.col("prev_state_id").alias("from_state"),
                         F.col("state_id").alias("to_state")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("shk_id").alias("items"))


def state_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return transitions(_states(spark, folder))


STATE_TRANSITION_COUNTS_SQL = f"""
SELECT prev AS from_state, state_id AS to_state, count(*) AS transitions, count(DISTINCT shk_id) AS items
FROM (SELECT *, lag(state_id) OVER ({_CLEAN_WINDOW_SQL}) AS prev
      FROM ({_CLEAN_SQL}) WHERE state_id IS NOT NULL)
WHERE prev IS NOT NULL GROUP BY 1, 2
"""


def dwell_times(states: DataFrame) -> DataFrame:
    """Seconds (millisecond precision) from each cleaned event to the item's
    next event; an item's last event has none."""
    seq = with_neighbours(clean_hours(states), CLEAN_ORDER, nxt=["dt"])
    return (seq.where(F.col("next_dt").isNotNull())
            .withColumn("dwell", millis_between_seconds("next_dt", "dt")))


def dwell_summary(states: DataFrame) -> DataFrame:
    return dwell_times(states).groupBy("wh_id", "state_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("dwell").alias("avg_seconds"),
        F.max("dwell").alias("max_seconds"),
    )


def state_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    return dwell_summary(_states(spark, folder))


STATE_DWELL_TIME_SQL = f"""
SELECT wh_id, state_id, count(*) AS n, avg(dwell) AS avg_seconds, max(dwell) AS max_seconds
FROM (SELECT *, (epoch_ms(lead(dt) OVER ({_CLEAN_WINDOW_SQL})) - epoch_ms(dt)) / 1000.0 AS dwell
      FROM ({_CLEAN_SQL}))
WHERE dwell IS NOT NULL GROUP BY 1, 2
"""


def hot_item_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals, next known state and dwell time of each event of a log in
    which one item holds a large share of all events. Also writes the
    transition counts and the dwell times per warehouse and state."""
    states = read_table(spark, folder, "hot_item_states")
    target = run_folder(spark, "hot_item_sequences")
    transitions(states).write.parquet(f"{target}/transitions")
    dwell_summary(states).write.parquet(f"{target}/dwell_times")
    events = with_neighbours(clean_hours(states), nxt=["dt"], known=["state_id"], seq="seq")
    return events.select(
        "shk_id", F.col("seq").cast("int").alias("seq"), "wh_id", "state_id", "is_deleted",
        F.col("dt").alias("valid_from"), F.col("next_dt").alias("valid_to"),
        F.when(F.col("state_id").isNotNull(), F.col("known_state_id")).alias("next_state"),
        ((F.unix_micros("next_dt") - F.unix_micros("dt")) / 1e6).alias("dwell_seconds"))


HOT_ITEM_SEQUENCES_SQL = f"""
SELECT shk_id, CAST(row_number() OVER w AS INTEGER) AS seq, wh_id, state_id, is_deleted,
       dt AS valid_from, lead(dt) OVER w AS valid_to,
       CASE WHEN state_id IS NOT NULL THEN lead(state_id IGNORE NULLS) OVER w END AS next_state,
       (epoch_us(lead(dt) OVER w) - epoch_us(dt)) / 1000000.0 AS dwell_seconds
FROM ({_CLEAN_SQL.replace("item_states", "hot_item_states")}) WINDOW w AS ({_CLEAN_WINDOW_SQL})
"""

# Rank accuracy of the approximate quantiles: 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def dwell_quantiles(states: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per state: exact count and approximate p50, p90 and p99 dwell seconds
    (Greenwald-Khanna summaries merged across partitions)."""
    q = F.percentile_approx("dwell", [0.5, 0.9, 0.99], accuracy)
    out = dwell_times(states).groupBy("state_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("state_id", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def dwell_time_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return dwell_quantiles(_states(spark, folder))


# ------------------------------------------------------------ movements

def item_warehouse_path(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouses each item passed through, consecutive repeats collapsed."""
    return warehouse_paths(_states(spark, folder))


_PATH_SQL = """SELECT shk_id, dt, wh_id, lag(wh_id) OVER (PARTITION BY shk_id ORDER BY dt, wh_id) AS prev
FROM item_states"""
ITEM_WAREHOUSE_PATH_SQL = f"""
SELECT shk_id, list(wh_id ORDER BY dt, wh_id) AS path, CAST(count(*) - 1 AS INTEGER) AS hops
FROM ({_PATH_SQL}) WHERE prev IS NULL OR prev <> wh_id GROUP BY shk_id
"""


def transfer_edges(states: DataFrame) -> DataFrame:
    """Directed warehouse-to-warehouse transfers over all items."""
    return warehouse_moves(states).groupBy("from_wh", "to_wh").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_distinct("shk_id").alias("items"))


def warehouse_transfer_edges(spark: SparkSession, folder: str) -> DataFrame:
    return transfer_edges(_states(spark, folder))


WAREHOUSE_TRANSFER_EDGES_SQL = f"""
SELECT prev AS from_wh, wh_id AS to_wh, count(*) AS transfers, count(DISTINCT shk_id) AS items
FROM ({_PATH_SQL}) WHERE prev IS NOT NULL AND prev <> wh_id GROUP BY 1, 2
"""


def transfer_networks(states: DataFrame) -> DataFrame:
    """Warehouses grouped into components linked by item transfers."""
    edges = (warehouse_moves(states).select(F.col("from_wh").alias("src"), F.col("to_wh").alias("dst"))
             .distinct())
    vertices = states.select(F.col("wh_id").alias("id")).distinct()
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("wh_id"), "component", "size")


def transfer_components(spark: SparkSession, folder: str) -> DataFrame:
    return transfer_networks(_states(spark, folder))


TRANSFER_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT prev AS src, wh_id AS dst FROM ({_PATH_SQL}) WHERE prev IS NOT NULL AND prev <> wh_id
), u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
r(id, label) AS (
  SELECT DISTINCT wh_id, wh_id FROM item_states
  UNION
  SELECT u.dst, r.label FROM r JOIN u ON u.src = r.id
), c AS (SELECT id, min(label) AS component FROM r GROUP BY id)
SELECT id AS wh_id, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""


# ------------------------------------------------------------ warehouses

def unknown_warehouses(states: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Warehouse ids used by events but absent from the dimension."""
    missing = drop_members(states, warehouses.select("wh_id"))
    return missing.groupBy("wh_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("shk_id").alias("items"),
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))


def unknown_warehouse_events(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_warehouses(_states(spark, folder), _warehouses(spark, folder))


UNKNOWN_WAREHOUSE_EVENTS_SQL = """
SELECT wh_id, count(*) AS events, count(DISTINCT shk_id) AS items, min(dt) AS first_dt, max(dt) AS last_dt
FROM item_states WHERE wh_id NOT IN (SELECT wh_id FROM warehouses WHERE wh_id IS NOT NULL)
GROUP BY wh_id
"""


def enrich_states(states: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every event with its warehouse's current name and partner flag."""
    dim = broadcast_if_small(current_version(warehouses).select("wh_id", "wh_name", "is_partner_sc"))
    return states.join(dim, "wh_id", "left").select(*STATE_COLUMNS, "wh_name", "is_partner_sc")


def batch_enrich_states(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_states(_states(spark, folder), _warehouses(spark, folder))


_CURRENT_WH_SQL = """SELECT wh_id, wh_name, is_partner_sc FROM (
  SELECT *, row_number() OVER (PARTITION BY wh_id
           ORDER BY updated_at DESC, wh_name ASC NULLS LAST, is_partner_sc DESC) AS rn
  FROM warehouses) WHERE rn = 1"""
BATCH_ENRICH_STATES_SQL = f"""
SELECT s.shk_id, s.dt, s.is_deleted, s.state_id, s.wh_id, w.wh_name, w.is_partner_sc
FROM item_states s LEFT JOIN ({_CURRENT_WH_SQL}) w ON s.wh_id = w.wh_id
"""


def partner_events(states: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Events at warehouses that some dimension row flags as partner."""
    return keep_members(states, partner_ids(warehouses)).select(*STATE_COLUMNS)


def partner_states(spark: SparkSession, folder: str) -> DataFrame:
    return partner_events(_states(spark, folder), _warehouses(spark, folder))


PARTNER_STATES_SQL = """
SELECT shk_id, dt, is_deleted, state_id, wh_id FROM item_states
WHERE wh_id IN (SELECT wh_id FROM warehouses WHERE is_partner_sc = 1)
"""


def partner_share(states: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Daily share of events at partner sorting centers."""
    flags = broadcast_if_small(partner_ids(warehouses).withColumn("_p", F.lit(1)))
    tagged = states.join(flags, "wh_id", "left")
    return (tagged.groupBy(utc_date("dt").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.col("_p")).alias("partner_events"))
        .withColumn("share", F.col("partner_events") / F.col("events")))


def partner_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return partner_share(_states(spark, folder), _warehouses(spark, folder))


PARTNER_SHARE_DAILY_SQL = """
SELECT CAST(timezone('UTC', dt) AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE wh_id IN (SELECT wh_id FROM warehouses WHERE is_partner_sc = 1)) AS partner_events,
       partner_events / events AS share
FROM item_states GROUP BY 1
"""
