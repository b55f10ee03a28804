"""History sent through the topic again, to rebuild the staging table from it.

Events whose times are epoch nanoseconds are published as state messages, one per
event and without a key, then followed as a stream in bounded batches on a fixed
trigger and staged like live messages. Both steps keep their progress below one
folder: a job that was stopped publishes nothing twice and goes on reading after
its last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareflow.functions.messages import encode_state_message_at
from wareflow.functions.times import format_epoch_ns
from wareflow.operators.dimension import keep_members, partner_ids
from wareflow.session import path_exists
from wareflow.sources.tables import spread
from wareflow.sources.topics import follow_folder, publish_folder
from wareflow.streaming.runner import BATCH_COLUMN, read_batches
from wareflow.streaming.topic_jobs import ENRICHED_DDL, enrich_stream

EVERY = "1 second"
#: Files of the topic that one batch reads for each core, so that all cores have work
#: in every batch while a batch stays bounded.
FILES_PER_CORE = 2


def partner_messages(events: DataFrame, warehouses: DataFrame) -> DataFrame:
    """One message per event at a partner warehouse, from ``events(shk_id, dt_ns,
    is_deleted, state_id, wh_id)``; times are cut to milliseconds."""
    kept = keep_members(events, partner_ids(warehouses))
    return kept.select(encode_state_message_at(format_epoch_ns("dt_ns")).alias("value"))


def republish(spark: SparkSession, events: DataFrame, warehouses: DataFrame, root: str,
              every: str = EVERY, files_per_batch: int | None = None) -> DataFrame:
    """Publish the partner events, read them back until all are staged, and return
    the staging table. Row counts per batch are in ``counts`` and invalid messages
    in ``rejects``, both below ``root``."""
    topic = f"{root}/topic"
    files_per_batch = files_per_batch or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    if not path_exists(spark, f"{topic}/_SUCCESS"):
        publish_folder(partner_messages(spread(events), warehouses), topic)
    query = enrich_stream(follow_folder(spark, topic, files_per_batch), lambda: warehouses, f"{root}/staging",
                          f"{root}/rejects", f"{root}/checkpoint", every, f"{root}/counts")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_batches(spark, f"{root}/staging", ENRICHED_DDL).drop(BATCH_COLUMN)
