"""Usage clusters against exhaustive search and the rules of a k-means optimum."""

from __future__ import annotations

import itertools
import random

import numpy as np

from stationflow.plans import usage

HOUR = 3_600_000
SCHEMA = "src_order bigint, station_id string, capacity double, bikes double, ts_utc bigint"


def profiles_of(spark, days):
    """Made-up stations, each with one report an hour and the given bikes out of 20."""
    rows = [(s * 100 + h, str(s), 20.0, float(b), 1_740_787_200_000 + h * HOUR) for s, day in enumerate(days) for h, b in enumerate(day) if b is not None]
    return spark.createDataFrame(rows, SCHEMA)


def test_clusters_are_the_best_split_of_a_few_stations(spark):
    rng = random.Random(3)
    days = [[rng.randint(0, 20) for _ in range(24)] for _ in range(8)]
    days[0][5] = None
    raw = profiles_of(spark, days)
    points = {r.station_id: np.array(r.profile) for r in usage.daily_profiles(raw).collect()}
    others = [b / 20 for h, b in enumerate(days[0]) if h != 5]
    assert abs(points[0][5] - sum(others) / 23) < 1e-12
    found = usage.station_usage_clusters(raw).collect()

    def score(labels):
        groups = [[points[s] for s in range(8) if labels[s] == g] for g in set(labels)]
        return sum(((np.array(g) - np.mean(g, axis=0)) ** 2).sum() for g in groups)

    best = min(score(labels) for labels in itertools.product(range(4), repeat=8) if labels[0] == 0 and len(set(labels)) == 4)
    assert sum(r.distance ** 2 for r in found) <= 1.1 * best + 1e-9
    assert len({r.cluster_id for r in found}) == 4
    for r in found:
        members = [o.station_id for o in found if o.cluster_id == r.cluster_id]
        assert (r.cluster_id, r.cluster_size) == (min(members), len(members))


def test_few_distinct_profiles_are_clusters_of_their_own(spark):
    found = usage.station_usage_clusters(profiles_of(spark, [[5] * 24, [5] * 24, [9] * 24])).collect()
    assert sorted(tuple(r) for r in found) == [(0, 0, 2, 0.0), (1, 0, 2, 0.0), (2, 2, 1, 0.0)]
    assert usage.station_usage_clusters(profiles_of(spark, [[5] * 24])).count() == 1
