"""Exact clustering against a plain version in Python integers."""

import hashlib
import math

import numpy as np
import pytest

from linkledger.llm import centroids


def plain_clusters(rows, clusters, rounds, dimensions, scale=256, seed=2):
    """rows: (id, components). The expected result rows."""
    usable = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows
              if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    starts = sorted(usable, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in starts[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((distance(v, c), k) for k, c in enumerate(centres)) for _, v in usable]
    for _ in range(rounds):
        found = assign()
        for k in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(usable, found) if c == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = [sum(d for d, c in found if c == k) for k in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for (i, _), (d, c) in zip(usable, found))


@pytest.mark.parametrize("count", [3, 90])
def test_clusters_equal_a_plain_version(spark, count):
    rng = np.random.default_rng(count)
    rows = [(i, (rng.integers(0, 3, 4) + rng.integers(-9, 9, 4) / 64).tolist()) for i in range(count)]
    rows += [rows[1], (1000, None), (1001, [1.0]), (1002, [1.0, None, 0.0, 0.0]), (1003, []),
             (1004, [math.nan, 0.0, 0.0, 0.0]), (1005, [math.inf, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string")
    got = centroids.cluster_vectors(df, clusters=7, rounds=3, dimensions=4, pivots=3)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 7, 3, 4)


def test_no_usable_vector_gives_no_rows(spark):
    none = spark.createDataFrame([(1, None), (2, [3.0])], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(none).collect() == []


def test_pivots_spare_distances_and_keep_ties():
    rng = np.random.default_rng(5)
    centres = rng.integers(-2000, 2000, (30, 3))
    centres[20] = centres[4]                               # a tie that the smaller number wins
    points = np.repeat(centres, 20, 0) + rng.integers(-40, 40, (600, 3))
    pivots = centroids.spread_out(centres, 4)
    cluster, distance, computed = centroids.nearest_centroids(
        points, centroids._distances(points, pivots), centres, pivots)
    every = ((points[:, None] - centres) ** 2).sum(2)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert computed < every.size / 4
