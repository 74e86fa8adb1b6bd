"""Clusters against a plain version with Python's whole numbers."""

import hashlib
import math
import random

import numpy as np

from churnwise.llm import clustering


def plain_clusters(rows, k=8, rounds=10):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    start = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centres = [whole[i] for i in start]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = {n: [] for n in range(len(centres))}
        for v in whole.values():
            own[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(vs) for x in zip(*vs)] if vs else centres[n] for n, vs in own.items()]
    return {i: nearest(v)[::-1] for i, v in whole.items()}, centres


def test_clusters_equal_a_plain_version(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.6) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(1000 + i, [0.25] * 64) for i in range(12)]  # ties
    got = clustering.cluster(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    expected, centroids = plain_clusters(rows)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got.rows.collect()} == expected
    assert got.centroids == centroids


def test_unusable_vectors_few_vectors_and_none(spark):
    good = [0.5] * 64
    rows = [(1, good), (1, good), (2, None), (3, good[:-1]), (4, good[:-1] + [None]), (5, good[:-1] + [float("nan")]),
            (6, good[:-1] + [float("inf")]), (7, good[:-1] + [1e30]), (None, [-0.5] * 64)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS coefficients")
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in clustering.cluster(vectors).rows.collect()) == [(0, 0), (1, 0), (1, 0)]
    none = clustering.cluster(vectors.limit(0))
    assert none.rows.count() == 0 and none.centroids == []


def test_search_finds_the_first_nearest_centroid():
    rng = np.random.default_rng(2)
    x, c = rng.integers(-900, 900, (500, 64)), rng.integers(-900, 900, (8, 64))
    c[5] = c[2]
    x[:50] = c[2]
    distance = ((x[:, None] - c[None]) ** 2).sum(axis=2)
    best, found = clustering.nearest(clustering.spectrum(x), clustering.spectrum(c))
    assert (best == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()
    assert (clustering.components(clustering.spectrum(x)) == 64 * x).all()
