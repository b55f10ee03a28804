"""The state topic: raw messages, their validation, and the feeds we publish.

``state_feed`` holds messages as a stream source delivers them: partition,
offset, broker time and raw bytes. Messages can be NULL, empty, cut off,
redelivered or carry wrong types; decoding names the first rule a message
breaks. Feeds go the other way: rows of a table become one keyless JSON
message each.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.functions.messages import (
    OK, decode_state_messages, encode_json_object, encode_state_message, utf8_text,
)
from wareflow.functions.times import seconds_between, ts_literal, utc_date
from wareflow.operators.dimension import keep_members, partner_ids
from wareflow.schemas import STATE_COLUMNS
from wareflow.session import run_folder
from wareflow.sources.database import range_predicates, read_ranges, split_bounds
from wareflow.sources.tables import read_table, spread
from wareflow.sources.topics import KafkaTopic, publish

AS_OF = _dt.datetime(2024, 7, 1)
LOOKBACK = _dt.timedelta(minutes=10)
FEED_SIZE = 1000
STAFF_FEED_SIZE = 100
LATE_AFTER_SECONDS = 3600


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "state_feed"))


# ------------------------------------------------------------ decoding

DECODED_COLUMNS = ("topic_partition", "msg_offset", "is_valid", "shk_id", "dt", "is_deleted",
                   "state_id", "wh_id", "error")


def decode_feed(messages: DataFrame) -> DataFrame:
    """Every message with its validity, typed fields and error."""
    return decode_state_messages(messages).select(*DECODED_COLUMNS)


def feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    return decode_feed(_feed(spark, folder))


def reject_summary(messages: DataFrame) -> DataFrame:
    """Messages per validation outcome and their share of all messages.
    The share divides by a total taken over the handful of outcome rows."""
    counts = decode_state_messages(messages).groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy(F.lit(1)))
    return counts.select("reason", "messages", (F.col("messages") / total).alias("share"))


def feed_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reject_summary(_feed(spark, folder))


def valid_messages(messages: DataFrame) -> DataFrame:
    """Decoded valid messages with their position and broker time."""
    decoded = decode_state_messages(messages)
    return decoded.where(F.col("reason") == OK).select(
        "topic_partition", "msg_offset", "msg_ts", "value", *STATE_COLUMNS)


def lateness(messages: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per broker day: valid messages, late ones, early ones, worst lag."""
    valid = valid_messages(messages).withColumn("_lag", seconds_between("msg_ts", "dt"))
    lag_micros = F.unix_micros("msg_ts") - F.unix_micros("dt")
    return valid.groupBy(utc_date("msg_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(lag_micros > F.lit(late_after * 1_000_000)).cast("bigint").alias("late"),
        F.count_if(F.col("dt") > F.col("msg_ts")).cast("bigint").alias("early"),
        F.max("_lag").alias("max_lag_seconds"),
    )


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return lateness(_feed(spark, folder))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Values delivered more than once, byte for byte, with the first copy."""
    present = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    first = F.min(F.struct("msg_ts", "topic_partition", "msg_offset"))
    dup = (present.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), first.alias("_f"))
           .where(F.col("copies") >= 2))
    return dup.select(utf8_text("value").alias("value_text"), "copies",
                      F.col("_f.topic_partition").alias("first_partition"),
                      F.col("_f.msg_offset").alias("first_offset"))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return redeliveries(_feed(spark, folder))


# ------------------------------------------------------------ feeds

def state_messages(states: DataFrame) -> DataFrame:
    """Every event with its JSON message."""
    return states.select(*STATE_COLUMNS, encode_state_message().alias("value"))


def _publish_and_read(spark: SparkSession, rows: DataFrame, job: str,
                      sink: KafkaTopic | str | None = None) -> DataFrame:
    """Keep the output rows, publish their ``value`` as messages, return them."""
    root = run_folder(spark, job)
    rows.write.parquet(f"{root}/rows")
    kept = spark.read.parquet(f"{root}/rows")
    publish(kept, sink if sink is not None else f"{root}/topic")
    return kept


def state_messages_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every item-state row and publish it as one keyless message."""
    rows = state_messages(read_table(spark, folder, "item_states"))
    return _publish_and_read(spark, rows, "state_messages")


_MESSAGE_SQL = """json_object('shk_id', shk_id, 'dt', strftime(timezone('UTC', dt), '%Y-%m-%d %H:%M:%S.%g'),
  'is_deleted', is_deleted, 'state_id', state_id, 'wh_id', wh_id)"""
STATE_MESSAGES_ENCODE_SQL = f"""
SELECT shk_id, dt, is_deleted, state_id, wh_id, CAST({_MESSAGE_SQL} AS VARCHAR) AS value FROM item_states
"""


def partner_feed(states: DataFrame, warehouses: DataFrame, as_of: _dt.datetime = AS_OF,
                 lookback: _dt.timedelta = LOOKBACK, n: int = FEED_SIZE) -> DataFrame:
    """The ``n`` newest events since ``as_of - lookback`` at partner
    warehouses, each with its message. Top-k keeps ``n`` rows per task."""
    recent = states.where(F.col("dt") >= ts_literal(as_of - lookback))
    partner = keep_members(recent, partner_ids(warehouses))
    top = partner.orderBy(
        F.desc("dt"), F.desc("shk_id"), F.desc("wh_id"), F.desc("is_deleted"),
        F.desc_nulls_last("state_id")).limit(n)
    return state_messages(top)


def partner_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    rows = partner_feed(read_table(spark, folder, "item_states"),
                        read_table(spark, folder, "warehouses"))
    return _publish_and_read(spark, rows, "partner_event_feed")


PARTNER_EVENT_FEED_SQL = f"""
SELECT shk_id, dt, is_deleted, state_id, wh_id, CAST({_MESSAGE_SQL} AS VARCHAR) AS value
FROM item_states
WHERE dt >= TIMESTAMPTZ '2024-06-30 23:50:00+00'
  AND wh_id IN (SELECT wh_id FROM warehouses WHERE is_partner_sc = 1)
ORDER BY dt DESC, shk_id DESC, wh_id DESC, is_deleted DESC, state_id DESC NULLS LAST
LIMIT 1000
"""


def staff_messages(staff: DataFrame, n: int = STAFF_FEED_SIZE) -> DataFrame:
    """Up to ``n`` staff rows (lowest employee ids) as JSON messages."""
    top = staff.orderBy("employee_id").limit(n)
    return top.select("employee_id", "wh_id",
                      encode_json_object("employee_id", "wh_id").alias("value"))


def staff_feed(spark: SparkSession, folder: str) -> DataFrame:
    rows = staff_messages(read_table(spark, folder, "staff"))
    return _publish_and_read(spark, rows, "staff_feed")


STAFF_FEED_SQL = """
SELECT employee_id, wh_id, CAST(json_object('employee_id', employee_id, 'wh_id', wh_id) AS VARCHAR) AS value
FROM staff ORDER BY employee_id LIMIT 100
"""


# ------------------------------------------------------------ extraction

def extract_in_ranges(source: DataFrame, column: str = "shk_id", parts: int = 8) -> DataFrame:
    """Read ``source`` as parallel ranges of ``column`` that cover every row
    once, NULLs included; the ranges follow the column's quantiles."""
    bounds = split_bounds(source, column, parts)
    return read_ranges(source, range_predicates(column, bounds))


def db_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The item state log's named columns, read in parallel key ranges (the
    table stands in for the relational source)."""
    source = read_table(spark, folder, "item_states").select(*STATE_COLUMNS)
    return extract_in_ranges(source)


DB_EXTRACT_SQL = "SELECT shk_id, dt, is_deleted, state_id, wh_id FROM item_states"
