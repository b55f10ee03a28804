"""Operators against brute-force versions on small made-up rows."""

import datetime as dt
import os
import random

from wareflow.operators.graphs import connected_components
from wareflow.operators.indexing import dense_index
from wareflow.operators.sequences import clean_hours, clean_log


def test_dense_index_matches_sorted_positions(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.choice(["a", "b", None]), rnd.randint(-5, 5)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k INT, s STRING, v INT")
    got = dense_index(df, ["k", "s", "v"], partitions=7).collect()
    assert sorted(r["index"] for r in got) == list(range(len(rows)))
    def key(r):
        return (r.k, r.s is not None, r.s or "", r.v)

    ordered = sorted(got, key=lambda r: r["index"])
    assert [key(r) for r in ordered] == sorted(key(r) for r in got)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    vertices = list(range(60))
    edges = [(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(40)]
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in vertices:
        members.setdefault(find(v), []).append(v)
    want = {v: min(members[find(v)]) for v in vertices}
    got = connected_components(
        spark.createDataFrame([(v,) for v in vertices], "id BIGINT"),
        spark.createDataFrame(edges, "src BIGINT, dst BIGINT")).collect()
    assert {r.id: r.component for r in got} == want


def test_long_chain_is_one_component(spark):
    from wareflow.operators.graphs import connected_components

    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)], "src long, dst long")
    vertices = spark.range(n + 1).select("id")
    assert {r.component for r in connected_components(vertices, edges).collect()} == {0}


def test_repeats_are_dropped_after_rows_are_dealt_by_item_and_hour(spark, sf0001):
    states = spark.read.parquet(os.path.join(sf0001, "item_states.parquet"))
    hours = clean_hours(states)
    plan = hours._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange"):]
    assert sorted(map(str, hours.drop("_hour").collect())) == sorted(map(str, clean_log(states).collect()))
