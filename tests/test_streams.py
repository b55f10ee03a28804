"""Stream jobs: final results against plain-Python statements of the rules,
and restarts and replays that neither lose nor duplicate rows."""

import datetime as dt
import os

import pyarrow.parquet as pq
from wareflow.schemas import SCHEMAS
from wareflow.sources.tables import stream_table


def _feed_rows(folder):
    return pq.read_table(os.path.join(folder, "state_feed.parquet")).to_pylist()


def _messages(spark, path, rows):
    df = spark.createDataFrame(rows, SCHEMAS["state_feed"])
    df.write.mode("append").parquet(path)


def test_stream_table_follows_single_file(spark, sf0001):
    stream = stream_table(spark, sf0001, "state_feed")
    assert stream.isStreaming
