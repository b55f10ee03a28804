"""State messages: validation against a plain-Python statement of the rules,
encoding round trips and hand-made edge cases."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rules import message_outcome
from wareflow.functions.times import format_epoch_ns
from wareflow.functions.messages import STATE_MESSAGE_DDL, decode_state_messages
from wareflow.plans import feed


def _expected(folder):
    table = pq.read_table(os.path.join(folder, "state_feed.parquet")).to_pylist()
    out = {}
    for row in table:
        out[(row["topic_partition"], row["msg_offset"])] = message_outcome(row["value"])
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decode_matches_expected(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want = _expected(folder)
    got = decode_state_messages(feed._feed(spark, folder)).select(
        "topic_partition", "msg_offset", "reason", "is_valid", "error",
        "shk_id", "dt", "is_deleted", "state_id", "wh_id").collect()
    assert len(got) == len(want)
    for r in got:
        reason, fields = want[(r.topic_partition, r.msg_offset)]
        assert r.reason == reason, (r, reason)
        assert r.is_valid == (reason == "ok")
        assert (r.error is None) == (reason == "ok")
        if fields is not None:
            assert (r.shk_id, r.dt, r.is_deleted, r.state_id, r.wh_id) == fields
        else:
            assert (r.shk_id, r.dt, r.is_deleted, r.state_id, r.wh_id) == (None,) * 5


def test_reject_summary_counts(spark, sf001):
    want = {}
    for reason, _ in _expected(sf001).values():
        want[reason] = want.get(reason, 0) + 1
    rows = feed.feed_reject_summary(spark, sf001).collect()
    assert {r.reason: r.messages for r in rows} == want
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9


def test_hand_made_messages(spark):
    # Made-up messages covering each rejection rule.
    values = [
        None, b"", b"   ", b"null", b"[1]", b'{"shk_id":1', b'{"dt":"2024-01-01 00:00:00"}',
        b'{"shk_id":"1","dt":"2024-01-01 00:00:00","is_deleted":0,"wh_id":1}',
        b'{"shk_id":-1,"dt":"2024-01-01 00:00:00","is_deleted":0,"wh_id":1}',
        b'{"shk_id":1,"dt":"2024-01-01 00:00:00","is_deleted":0,"wh_id":4294967296}',
        b'{"shk_id":1,"dt":"2024-02-30 00:00:00","is_deleted":0,"wh_id":1}',
        b'{"shk_id":9000000000,"dt":"2024-01-01T10:00:00.5","is_deleted":1,"wh_id":4294967295,'
        b'"state_id":"\xd0\x9f\xd0\xa0","extra":true}',
        b'{ "shk_id" : 2 , "dt" : "2024-01-01 00:00:00.999999", "is_deleted" : 0, "wh_id" : 3 }',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, value BINARY")
    got = {r.i: r for r in decode_state_messages(df).collect()}
    reasons = [got[i].reason for i in range(len(values))]
    assert reasons == ["null_value", "empty", "empty", "not_object", "not_object", "not_object",
                       "missing_field", "bad_type", "out_of_range", "out_of_range", "bad_type",
                       "ok", "ok"]
    assert got[11].state_id == "ПР" and got[11].wh_id == 4294967295
    assert got[11].dt == dt.datetime(2024, 1, 1, 10, 0, 0, 500000)
    assert got[12].dt == dt.datetime(2024, 1, 1, 0, 0, 0, 999000)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_encode_round_trip(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    from wareflow.sources.tables import read_table
    rows = feed.state_messages(read_table(spark, folder, "item_states"))
    schema = STATE_MESSAGE_DDL.replace("dt TIMESTAMP", "dt STRING")
    back = rows.withColumn("_m", F.from_json("value", schema)).select(
        (F.col("_m.shk_id") == F.col("shk_id")).alias("a"),
        (F.to_timestamp("_m.dt") == F.date_trunc("millisecond", "dt")).alias("b"),
        F.col("_m.is_deleted").eqNullSafe(F.col("is_deleted")).alias("c"),
        F.col("_m.state_id").eqNullSafe(F.col("state_id")).alias("d"),
        (F.col("_m.wh_id") == F.col("wh_id")).alias("e"),
        F.col("value").contains("None").alias("f"))
    bad = back.where(~(F.col("a") & F.col("b") & F.col("c") & F.col("d") & F.col("e"))
                     | F.col("f")).count()
    assert bad == 0


def test_text_around_one_json_value_is_rejected(spark):
    good = '{"shk_id":1,"dt":"2024-01-01 00:00:00","is_deleted":0,"wh_id":2}'
    # Made-up messages: only the first three are one object each.
    texts = [good, f"\n\t{good}\r\n ", good[:-1] + ',"extra":[{}]}', f"{good} x", f"{good}{good}", f"{good},{good}",
             f"{good},0]", f'{good},"end":0}}', f'{good},"b":1', "[1]"]
    values = [(k, t.encode()) for k, t in enumerate(texts)] + [(99, good.encode()[:-1] + b',"e":"\xff"}')]
    rows = decode_state_messages(spark.createDataFrame(values, "k int, value binary")).collect()
    assert {r.k for r in rows if r.is_valid} == {0, 1, 2}


def test_epoch_nanoseconds_are_cut(spark):
    df = spark.createDataFrame([(1_700_000_000_123_999_999,)], "ns long")
    assert df.select(format_epoch_ns("ns")).first()[0].endswith(".123")
