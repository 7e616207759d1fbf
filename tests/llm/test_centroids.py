"""Clusters against a plain version in Python integers, on vectors made up for the test."""

import hashlib
import math
import random

import numpy as np

from feedvault.llm.centroids import bit_planes, cluster_vectors, dot_products

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k, rounds):
    kept = []
    for vec_id, v, _ in rows:
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v):
            kept.append((vec_id, [max(-(2**27), min(2**27, math.floor(256 * float(np.float32(x))))) for x in v]))
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min((distance(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(kept, near) if m == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    near = assign()
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return sorted((i, n, d, sum(e for e, m in near if m == n), sum(e for e, _ in near), digest(centroids[n])) for (i, _), (d, n) in zip(kept, near))


def test_bit_planes_give_exact_dot_products():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-500, 500, (50, 64)), rng.integers(-70_000, 9, (7, 64))
    assert (dot_products(bit_planes(a), bit_planes(b)) == a @ b.T).all()
    assert (dot_products(bit_planes(np.full((1, 64), -(2**27))), bit_planes(np.full((1, 64), 2**27))) == -(2**60)).all()


def test_clusters_equal_a_plain_version(spark):
    rng = random.Random(1)
    rows = [(k, [rng.gauss(k % 5, 0.3) if j % 5 == k % 5 else rng.gauss(0, 0.2) for j in range(64)], "x") for k in range(160)]
    rows += [(200 + k, rows[3][1], "copy") for k in range(20)]
    rows += [(300, [1e30] * 64, "huge"), (301, [-1e30] + [0.0] * 63, "huge"), (302, [0.0] * 64, "zero"),
             (310, None, ""), (311, [], ""), (312, [0.1] * 63, ""), (313, [0.1] * 65, ""), (314, [None] + [0.1] * 63, ""),
             (315, [float("nan")] + [0.1] * 63, ""), (316, [0.1] * 63 + [float("-inf")], "")]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=12, rounds=3)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 12, 3)


def test_few_and_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, [0.5] * 64, ""), (2, [0.5] * 64, ""), (1, [0.5] * 64, "")]
    assert [(r.vec_id, r.cluster, r.distance) for r in cluster_vectors(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()] == [(1, 0, 0), (1, 0, 0), (2, 0, 0)]
