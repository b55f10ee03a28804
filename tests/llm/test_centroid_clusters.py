import hashlib
import math
import random

import numpy as np

from wareflow.llm import centroid_clusters as cc

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_clusters(rows, k, rounds):
    """The same clusters by comparing every vector with every centroid."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    ranked = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    points = [v for _, v in ranked[:k]]

    def assign():
        return [(i, *min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(points))) for i, v in kept]

    for _ in range(rounds):
        members = {}
        for (_, v), (_, _, c) in zip(kept, assign()):
            members.setdefault(c, []).append(v)
        for c, vs in members.items():
            points[c] = [sum(col) // len(vs) for col in zip(*vs)]
    return sorted((i, c, d) for i, d, c in assign()), points


def found(spark, rows, k=16, rounds=3):
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)
    assigned, points = cc.cluster_vectors(table, k, rounds)
    return sorted((r.vec_id, r.cluster, r.distance) for r in assigned.collect()), points.tolist()


def test_clusters_equal_a_comparison_with_every_centroid(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in centres[i * i % 5]]) for i in range(400)]
    rows += [(400 + i, [0.0] * 63 + [float(i % 3)]) for i in range(60)]          # ties
    rows += [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [0.0] * 63),
             (904, [float("nan")] * 64), (905, [float("-inf")] + [0.0] * 63), (7, rows[7][1])]
    assert found(spark, rows) == plain_clusters(rows, 16, 3)


def test_few_vectors_none_and_equal_ones(spark):
    assert found(spark, []) == ([], [])
    same = [(i, [0.5] * 64) for i in range(20)]
    assert found(spark, same) == plain_clusters(same, 16, 3)
    assert found(spark, same[:1]) == ([(0, 0, 0)], [[32] * 64])


def test_search_stops_only_where_nothing_can_be_closer():
    rng = np.random.default_rng(3)
    for spread in (2, 30):
        points, vectors = rng.integers(-spread, spread, (60, 3)), rng.integers(-spread, spread, (3000, 3))
        cluster, distance = cc.nearest(vectors, cc.with_neighbours(points))
        every = np.square(vectors[:, None] - points[None]).sum(2)
        assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_very_large_components_stay_within_64_bits(spark):
    rows = [(0, [3e38] * 64), (1, [-3e38] * 64), (2, [0.0] * 64)]
    assigned, _ = found(spark, rows, 2, 0)
    assert [r[0] for r in assigned] == [0, 1, 2] and all(d >= 0 for _, _, d in assigned)
