"""Exact k-means against plain Python integers, on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from stationflow.llm.centroids import Simplex, cluster_vectors, embeddings_clusters, possible

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, distance string"


def drawn(row: tuple) -> str:
    return hashlib.sha256(f"1:{row[0]}".encode()).hexdigest()


def brute_force(rows: list[tuple]) -> tuple[dict, list[list[int]]]:
    """Cluster and distance by ``vec_id``, comparing every vector with every centroid."""
    kept = [r for r in rows if r[1] is not None and len(r[1]) == 64 and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {r[0]: [math.floor(64 * float(np.float32(x))) for x in r[1]] for r in kept}
    centres = [whole[r[0]] for r in sorted(kept, key=drawn)[:16]]

    def assign() -> dict:
        found = {}
        for i, v in whole.items():
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
            found[i] = (distances.index(min(distances)), min(distances))
        return found

    for _ in range(3):
        found = assign()
        for c in range(len(centres)):
            members = [whole[i] for i, (number, _) in found.items() if number == c]
            if members:
                centres[c] = [sum(m[p] for m in members) // len(members) for p in range(64)]
    return assign(), centres


def made_up(kind: str) -> list[tuple]:
    rng = random.Random(kind)
    groups = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(9)]
    spread = {"groups": 0.2, "copies": 0.0, "flat": 0.0, "few": 1.0, "wide": 1e6}[kind]
    rows = [(i, [x + rng.gauss(0, 1) * spread for x in rng.choice(groups)]) for i in range({"few": 5}.get(kind, 300))]
    if kind == "flat":  # all on one line, with many ties
        rows = [(i, [float(i % 7)] * 64) for i in range(100)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] * 64, [float("nan")] + [0.0] * 63, [0.0] * 63 + [float("-inf")]]
    return [(i, v, i % 3, "clash", "clash") for i, v in [*rows, *enumerate(odd, 1_000)]]


@pytest.mark.parametrize("kind", ["groups", "copies", "flat", "few", "wide"])
def test_clusters_equal_comparing_all_centroids(spark, kind):
    rows = made_up(kind)
    found, centres = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4))
    expected, expected_centres = brute_force(rows)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centres == expected_centres


def test_odd_ids_huge_components_and_empty_tables(spark):
    rows = [(1, [3e38] * 64), (1, [3e38] * 64), (None, [-3e38] * 64), (None, [0.0] * 64)]
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), clusters=2)[0].collect()
    # Both centroids start as the repeated vector; the first of them then moves away from it.
    assert sorted((r["vec_id"] or 0, r["cluster"]) for r in found) == [(0, 0), (0, 0), (1, 1), (1, 1)]
    assert max(r["distance"] for r in found) == 2**63 - 1
    assert cluster_vectors(spark.createDataFrame([], SCHEMA))[0].collect() == []


def test_bounds_never_rule_out_the_nearest_and_spare_most_comparisons():
    rng = np.random.default_rng(3)
    centres = np.floor(rng.normal(size=(16, 64)) * 64)
    vectors = np.floor(centres[rng.integers(16, size=2_000)] + rng.normal(size=(2_000, 64)) * 16)
    simplex = Simplex(centres)
    may_be = possible(simplex.apexes(vectors), simplex.apexes(centres))
    nearest = ((vectors[:, None] - centres) ** 2).sum(2).argmin(1)
    assert may_be[np.arange(len(vectors)), nearest].all()
    assert may_be.mean() < 0.2


def test_registered_columns(spark, tmp_path):
    rows = made_up("groups")
    spark.createDataFrame(rows, SCHEMA).select("vec_id", "embedding", "label").write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, centres = brute_force(rows)
    result = embeddings_clusters(spark, str(tmp_path)).collect()
    assert len(result) == len(expected)
    for r in result:
        cluster, distance = expected[r["vec_id"]]
        digest = hashlib.sha256(",".join(map(str, centres[cluster])).encode()).hexdigest()
        inertia = sum(d for c, d in expected.values() if c == cluster)
        assert tuple(r) == (r["vec_id"], cluster, distance, inertia, sum(d for _, d in expected.values()), digest)
