"""One history of item events from all feeds that deliver them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.functions.csvlines import parse_lines
from wareflow.functions.messages import OK, decode_state_messages
from wareflow.functions.states import normalize_state
from wareflow.functions.times import to_millis
from wareflow.operators.tables import create_as
from wareflow.session import run_folder
from wareflow.sources.tables import read_table, spread

EVENT_KEY = ("shk_id", "dt", "state_id", "wh_id")


def merge_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every event of the feeds once, with the names of the feeds that delivered
    it and the number of its copies. States are compared normalised and times in
    milliseconds. A feed without ``is_deleted`` says nothing about it.

    Copies are counted before the shuffle, so an event that is delivered again
    and again costs no more there than any other."""
    def rows(name: str, feed: DataFrame) -> DataFrame:
        deleted = F.col("is_deleted") if "is_deleted" in feed.columns else F.lit(None)
        return feed.select("shk_id", to_millis("dt").alias("dt"), normalize_state("state_id").alias("state_id"), "wh_id",
                           deleted.cast("int").alias("is_deleted"), F.lit(name).alias("feed"))

    every = reduce(DataFrame.unionByName, [rows(name, feed) for name, feed in feeds.items()])
    delivered = [F.when(F.bool_or(F.col("feed") == name), F.lit(name)) for name in sorted(feeds)]
    return every.groupBy(*EVENT_KEY).agg(F.max("is_deleted").alias("is_deleted"),
                                         F.array_compact(F.array(*delivered)).alias("feeds"),
                                         F.count(F.lit(1)).alias("copies"))


def feeds_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """State log, topic and landed files merged into the history layer."""
    path = run_folder(spark, "history")
    create_as(merge_feeds({
        "log": read_table(spark, folder, "item_states"),
        "topic": decode_state_messages(spread(read_table(spark, folder, "state_feed"))).where(F.col("reason") == OK),
        "files": parse_lines(spread(read_table(spark, folder, "landing_lines"))).where(F.col("kind") == "data"),
    }), path)
    return spark.read.parquet(path)
