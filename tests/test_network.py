"""Proximity clusters over whole tables, checked against a brute-force comparison of every station pair."""

from __future__ import annotations

import math
import os

import pytest

from table_checks import data_root, sf_dir
from stationflow import jobs
from stationflow.functions.geo import EARTH_RADIUS_M
from stationflow.plans.core import station_dimension
from stationflow.plans.network import LINK_DISTANCE_M
from stationflow.sources.tables import load_table


def _metres(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def _brute_force_clusters(positions: dict[int, tuple[float, float]]) -> dict[int, int]:
    """Smallest station id of each station's cluster, comparing every pair."""
    ids = sorted(positions)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if _metres(positions[a], positions[b]) <= LINK_DISTANCE_M:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


# sf0.1 is the smallest scale with stations close enough to form clusters.
@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_clusters_equal_the_brute_force_pairs(spark, folder):
    data_dir = sf_dir(folder) if folder.startswith("sf") else os.path.join(data_root(), folder)
    stations = station_dimension(load_table(spark, data_dir, "snapshots")).collect()
    positions = {r.station_id: (r.lat, r.lon) for r in stations
                 if r.lat is not None and r.lon is not None and not math.isnan(r.lat) and not math.isnan(r.lon)}
    expected = _brute_force_clusters(positions)

    got = jobs.station_proximity_clusters(spark, data_dir).collect()
    assert {r.station_id: r.cluster_id for r in got} == expected
    if folder == "sf0.1":
        assert any(r.cluster_size > 1 for r in got)
    sizes = {}
    for centre in expected.values():
        sizes[centre] = sizes.get(centre, 0) + 1
    assert all(r.cluster_size == sizes[r.cluster_id] for r in got)
