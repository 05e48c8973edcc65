"""Vector clusters against plain arithmetic, on small vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from shelfmap.llm.vector_clusters import numbers_of, planes_of, squared_distances, vector_clusters


def plain_clusters(vectors, clusters, rounds):
    """The same steps with Python's whole numbers; ``vectors`` is a list of id and components."""
    kept = [(i, tuple(math.floor(64 * x) for x in v)) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda row: (hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]))
    centroids = [list(v) for _, v in order[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(column) // len(group) for column in zip(*group)]
    rows = [(i, *nearest(v)) for i, v in kept]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, n, d, sum(r[1] for r in rows if r[2] == n), sum(r[1] for r in rows), digest[n]) for i, d, n in rows), key=str)


def test_bit_counts_give_exact_distances():
    rng = np.random.default_rng(3)
    for size in (1, 30, 2**26):
        vectors, centroids = rng.integers(-size, size + 1, (50, 64)), rng.integers(-size, size + 1, (5, 64))
        planes = size.bit_length() + 1
        assert (numbers_of(planes_of(vectors, planes)) == vectors).all()
        expected = [[sum((int(a) - int(b)) ** 2 for a, b in zip(v, c)) for c in centroids] for v in vectors]
        assert squared_distances(planes_of(vectors, planes), planes_of(centroids, planes)).tolist() == expected


@pytest.mark.parametrize("clusters", [1, 5, 80])
def test_clusters_and_odd_vectors(spark, clusters):
    rng = random.Random(clusters)
    vectors = [(i, [rng.choice([-1, 0.5, 2]) * (i % 3) + rng.gauss(0, 0.2) for _ in range(64)]) for i in range(40)]
    vectors += [(40 + i, vectors[0][1]) for i in range(10)] + [(7, vectors[3][1]), (None, vectors[4][1])]  # copies, a repeated id, no id
    vectors += [(60, None), (61, []), (62, [0.0] * 63), (63, [0.0] * 65), (64, [None] + [0.0] * 63), (65, [math.nan] + [0.0] * 63), (66, [math.inf] + [0.0] * 63)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], "vec_id long, embedding array<double>, cluster int, numbers string").repartition(3)
    found = sorted((tuple(row) for row in vector_clusters(table, clusters=clusters).collect()), key=str)
    assert found == plain_clusters(vectors, clusters, 3)


def test_too_large_components_and_empty_table(spark):
    schema = "vec_id long, embedding array<double>"
    assert vector_clusters(spark.createDataFrame([], schema)).count() == 0
    assert vector_clusters(spark.createDataFrame([(1, None)], schema)).count() == 0
    with pytest.raises(Exception, match="too large a component"):
        vector_clusters(spark.createDataFrame([(1, [1e300] * 64)], schema))
