"""Clustering on bit planes against a plain version in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from holdnet.llm.clusters import cluster_vectors, dot_products, pack_planes, unpack_planes

VECTORS = "vec_id long, embedding array<float>, cluster string, planes int"


def plain_clusters(rows, clusters, rounds, seed=2):
    """Every step as it is defined, one vector at a time."""
    kept = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        places = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(kept, places) if at == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, k, d) for (i, _), (d, k) in zip(kept, assign())], centroids


def test_planes_hold_numbers_and_dot_products():
    numbers = np.random.default_rng(1).integers(-512, 512, (50, 64))
    words = pack_planes(numbers, 10)
    assert (unpack_planes(words) == numbers).all()
    assert (dot_products(words, words[:7]) == numbers @ numbers[:7].T).all()


def test_clusters_match_plain_version(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(i % 4, 0.4, 64) / 3).tolist()) for i in range(150)]
    rows += [(200 + i, rows[7][1]) for i in range(40)]
    odd = [0.5] * 64
    rows += [
        (300, None), (301, []), (302, odd[:63]), (303, odd[:63] + [None]), (304, odd[:63] + [math.nan]),
        (305, odd[:63] + [math.inf]), (306, [0.0] * 64), (307, [-700.0, 900.25] * 32),
    ]
    assigned, found = cluster_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS), clusters=9, rounds=3)
    expected, centroids = plain_clusters(rows, 9, 3)
    assert sorted(map(tuple, assigned.collect())) == sorted(expected)
    for r in found.collect():
        own = [d for _, k, d in expected if k == r["cluster"]]
        assert (r["centroid"], r["n_vectors"], r["inertia"]) == (centroids[r["cluster"]], len(own), sum(own))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.25] * 64), (1, [0.25] * 64)]])
def test_few_vectors(spark, rows):
    assigned, found = cluster_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS))
    usable = [r for r in rows if r[1]]
    assert assigned.count() == len(usable)
    assert {r["distance"] for r in assigned.collect()} == ({0} if usable else set())


def test_components_out_of_range_are_an_error(spark):
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1e6] * 64, "x", 1)], VECTORS))
