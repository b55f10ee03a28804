"""Feeds merged into one history, and history sent through the topic again."""

import os

import pytest
from pyspark.sql import functions as F
from wareflow.plans import history
from wareflow.sources.tables import read_table
from wareflow.streaming import republish


def test_one_event_from_all_feeds(spark):
    # Made-up rows of one event, told apart by case, spaces and microseconds only.
    log = spark.sql("SELECT 1L shk_id, TIMESTAMP '2024-01-01 00:00:00.123456' dt, ' rcv' state_id, 2L wh_id, 0 is_deleted")
    files = log.selectExpr("shk_id", "date_trunc('millisecond', dt) dt", "'RCV' state_id", "wh_id")
    topic = log.union(log.selectExpr("shk_id", "dt", "'' state_id", "wh_id", "is_deleted")).withColumn("is_deleted", F.lit(1))
    rows = history.merge_feeds({"log": log, "topic": topic, "files": files.union(files)}).collect()
    assert {(r.state_id, r.is_deleted, tuple(r.feeds), r.copies) for r in rows} == {
        ("RCV", 1, ("files", "log", "topic"), 4), (None, 1, ("topic",), 1)}


def test_history_is_staged_in_batches_and_goes_on_after_a_stop(spark, tmp_path, sf0001, monkeypatch):
    warehouses, root = read_table(spark, sf0001, "warehouses"), str(tmp_path / "work")
    events = read_table(spark, sf0001, "item_states").withColumn("dt_ns", F.unix_micros("dt") * 1000 + 999)
    enrich, calls = republish.enrich_stream, []

    def stop_in_second_batch(messages, load, *rest):
        def dimension():
            calls.append(1)
            if len(calls) == 2:
                raise InterruptedError("made up for the test")
            return load()
        return enrich(messages, dimension, *rest)

    monkeypatch.setattr(republish, "enrich_stream", stop_in_second_batch)
    with pytest.raises(Exception, match="made up"):
        republish.republish(spark, events, warehouses, root, "0 seconds", 2)
    partial = spark.read.parquet(f"{root}/staging").count()
    staged = republish.republish(spark, events, warehouses, root, "0 seconds", 2)
    partners = warehouses.where("is_partner_sc = 1").select("wh_id").distinct()
    want = events.join(partners, "wh_id", "left_semi").join(warehouses, "wh_id")
    assert 0 < partial < staged.count() == want.count()
    counts = spark.read.parquet(f"{root}/counts")
    assert counts.count() > 1 and counts.agg(F.sum("staged")).first()[0] == want.count()
    same = want.select("shk_id", F.date_trunc("millisecond", "dt").alias("dt"), "wh_id")
    assert same.exceptAll(staged.select("shk_id", "dt", "wh_id")).isEmpty()


def test_republished_batches_give_every_core_a_file(spark, tmp_path):
    cores, root = spark.sparkContext.defaultParallelism, str(tmp_path)
    events = spark.range(20 * cores, numPartitions=2 * cores).select(
        F.col("id").alias("shk_id"), F.lit(1_718_000_000_000_999_999).alias("dt_ns"), F.lit(0).alias("is_deleted"),
        F.lit("ABC").alias("state_id"), F.lit(1).cast("bigint").alias("wh_id"))
    warehouses = spark.createDataFrame([(1, "one", 1)], "wh_id long, wh_name string, is_partner_sc int")
    assert republish.republish(spark, events, warehouses, root, "0 seconds").count() == 20 * cores
    assert spark.read.parquet(f"{root}/counts").count() == 1
