"""Operators checked against brute-force versions on rows built by the tests.

The rows are made up: a few ordinary entities and one entity holding most
rows, so that slicing by bucket or block is exercised.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stationflow.functions.geo import grid_zone
from stationflow.operators.graph import connected_components, proximity_links
from stationflow.operators.sequence import max_before, with_previous


@pytest.fixture(scope="module")
def sequence_rows(spark):
    rng = random.Random(7)
    rows = []
    for entity in range(5):
        count = 400 if entity == 0 else 30
        times = rng.sample(range(0, 50_000), count)
        rows += [(entity, t, t // 1000, rng.randint(0, 9)) for t in times]
    return spark.createDataFrame(rows, "entity bigint, t bigint, bucket bigint, v bigint")


def test_with_previous_equals_plain_lag(sequence_rows):
    got = with_previous(sequence_rows.repartition("entity", "bucket"), "entity", "t", ["v"])
    w = Window.partitionBy("entity").orderBy("t")
    expected = sequence_rows.select("entity", "t", F.lag("t").over(w).alias("prev_t"),
                                    F.lag("v").over(w).alias("prev_v"))
    got = got.select("entity", "t", "prev_t", "prev_v")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_with_previous_backwards_equals_plain_lead(sequence_rows):
    got = with_previous(sequence_rows, "entity", "t", ["v"], prefix="next_", backwards=True).select("entity", "t", "next_t", "next_v")
    w = Window.partitionBy("entity").orderBy("t")
    expected = sequence_rows.select("entity", "t", F.lead("t").over(w), F.lead("v").over(w))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_places_count_the_rows_of_an_entity(sequence_rows):
    got = with_previous(sequence_rows, "entity", "t", ["v"], places=True)
    got = got.select("entity", "t", F.col("before") + F.col("inside"), "total", "final")
    ordered, whole = Window.partitionBy("entity").orderBy("t"), Window.partitionBy("entity")
    expected = sequence_rows.select("entity", "t", F.row_number().over(ordered), F.count("*").over(whole), F.max("t").over(whole))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_max_before_equals_running_max(spark, block):
    rng = random.Random(block)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice([None, rng.randint(0, 100)])) for i in range(300)]
    df = spark.createDataFrame(rows, "pos bigint, entity bigint, value bigint")
    got = max_before(df, "entity", "pos", "value", block_size=block).select("pos", "max_before")
    w = Window.partitionBy("entity").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select("pos", F.max("value").over(w).alias("max_before"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_grid_zone_ties_to_even_after_scaling(spark):
    values = [48.845, 2.345, 0.005, 0.015, -0.005, 48.8599, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(grid_zone(F.col("x"))).collect()]

    def expected(v):
        if v is None or math.isnan(v):
            return None
        return round(v * 100) / 100  # Python rounds half to even, like rint

    assert got == [expected(v) for v in values]


def test_connected_components_on_a_chain_and_singletons(spark):
    vertices = spark.createDataFrame([(i,) for i in range(1, 11)], "id bigint")
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 10)], "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9}


def test_connected_components_settle_a_long_shuffled_chain_in_few_rounds(spark):
    ids = list(range(1, 401))
    random.Random(11).shuffle(ids)
    vertices = spark.createDataFrame([(i,) for i in range(1, 404)], "id bigint")
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(402, 403), (403, 402)], "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(vertices, edges, max_rounds=20).collect()}
    assert got == {**{i: 1 for i in range(1, 401)}, 401: 401, 402: 402, 403: 402}


def _haversine(a, b):
    r = 6_371_008.8
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)
    return 2 * r * math.asin(min(1.0, math.sqrt(h)))


def test_proximity_links_give_the_brute_force_components(spark):
    rng = random.Random(3)
    points = [(i, 46.0 + rng.random() * 0.02, 6.0 + rng.random() * 0.03) for i in range(1, 150)]
    # Tight groups of made-up stations sharing one spot, two of them about
    # 150 m apart so they link only through a comparison across cubes.
    points += [(200 + i, 46.01, 6.01) for i in range(5)]
    points += [(300 + i, 46.05, 6.05) for i in range(20)]
    points += [(400 + i, 46.05135, 6.05) for i in range(20)]
    df = spark.createDataFrame(points, "id bigint, lat double, lon double")
    got = {r.id: r.component for r in connected_components(df.select("id"), proximity_links(df, 200.0)).collect()}

    parent = {p[0]: p[0] for p in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(points):
        for b in points[i + 1:]:
            if _haversine(a, b) <= 200.0:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for p in points:
        expected.setdefault(find(p[0]), []).append(p[0])
    assert got == {m: min(group) for group in expected.values() for m in group}
