"""Connected components and near-neighbour links on the sphere, as DataFrame jobs.

Components use the large-star / small-star edge rewriting of Kiveris et al.
("Connected Components in MapReduce and Beyond", 2014): each round links
vertices to the smallest id of their neighbourhood, using only a per-vertex
minimum (aggregated before the shuffle) and a join, never a vertex's whole
neighbour list.  Every component ends as a star around its smallest id
after O(log^2 n) rounds (about log n in practice), where propagating labels
hop by hop would need one round per hop of the longest path.  The edges are
checkpointed to the session's shared folder after every round so the
lineage stays short.

Neighbour links avoid comparing all pairs: points are put in cubes of a 3-D
grid over the unit sphere whose diagonal equals the link distance, so all
points of one cube are linked to each other (each is linked to the cube's
smallest id) and only distinct positions of nearby cubes are compared.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.geo import EARTH_RADIUS_M, haversine_m
from stationflow.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each vertex to the smallest of the vertex and its neighbours."""
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    larger = both.where(F.col("v") > F.col("u")).join(smallest, "u")
    return larger.select(F.least("m", "u").alias("src"), F.col("v").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of those neighbours."""
    smallest = edges.groupBy("dst").agg(F.min("src").alias("m"))
    moved = (edges.join(smallest, "dst").where(F.col("src") != F.col("m"))
             .select(F.col("m").alias("src"), F.col("src").alias("dst")))
    return moved.unionByName(smallest.select(F.col("m").alias("src"), "dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 1_000) -> DataFrame:
    """Label each vertex (column ``id``) with the smallest id of its component.

    ``edges`` has columns ``src`` and ``dst``; direction does not matter.
    Returns ``id`` and ``component``.
    """
    shared_dir(vertices.sparkSession)
    current = (edges.where(F.col("src") != F.col("dst"))
               .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
               .distinct().checkpoint())
    size = current.count()
    for _ in range(max_rounds):
        # A reliable checkpoint per round: short lineage, and a lost executor
        # does not send the job back through earlier rounds.
        following = _small_star(_large_star(current)).checkpoint()
        following_size = following.count()
        settled = following_size == size and following.subtract(current).isEmpty()
        current, size = following, following_size
        if settled:
            # Every component is now a star around its smallest id.
            centre = current.groupBy("dst").agg(F.min("src").alias("centre"))
            labelled = vertices.select("id").join(centre, vertices.id == centre.dst, "left")
            return labelled.select("id", F.coalesce("centre", "id").alias("component"))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _unit_vector(lat: F.Column, lon: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def proximity_links(points: DataFrame, max_m: float) -> DataFrame:
    """Links between point ids (``src`` < ``dst``) whose components are the proximity clusters.

    Each point is linked to its cube's smallest id, and the smallest ids of
    two neighbouring cubes are linked when some pair of their points is at
    most ``max_m`` metres apart.

    ``points`` has ``id``, ``lat`` and ``lon`` (degrees, no nulls).  The
    result's components are exactly the groups of points reachable through
    hops of at most ``max_m`` metres.
    """
    chord = 2 * math.sin(max_m / (2 * EARTH_RADIUS_M))
    side = chord / math.sqrt(3)
    reach = math.ceil(chord / side)
    x, y, z = _unit_vector(F.col("lat"), F.col("lon"))
    cubed = points.select("id", "lat", "lon",
                          F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"), F.floor(z / side).alias("cz"))

    # Points sharing a cube are within the distance: link each to the cube's smallest id.
    leaders = cubed.groupBy("cx", "cy", "cz").agg(F.min("id").alias("leader"))
    inside = (cubed.join(leaders, ["cx", "cy", "cz"])
              .where(F.col("id") != F.col("leader"))
              .select(F.col("leader").alias("src"), F.col("id").alias("dst")))

    # Points of different nearby cubes are compared one by one.  Distance
    # depends only on position, and points sharing a position share a cube
    # (so are linked above), so one point per distinct position is enough:
    # a spot holding many stations costs one comparison, not one per station.
    # A cube's points already form one component, so a close pair across two
    # cubes only needs to link the two cube leaders: the links handed to the
    # component rounds are at most one per pair of neighbouring cubes, however
    # many close pairs a dense spot holds.
    spots = (cubed.groupBy("lat", "lon", "cx", "cy", "cz").agg(F.min("id").alias("id"))
             .join(leaders, ["cx", "cy", "cz"]))
    offsets = [o for o in itertools.product(range(-reach, reach + 1), repeat=3) if o != (0, 0, 0)]
    offset_array = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in offsets])
    probes = spots.select(
        F.col("id").alias("a_id"), F.col("leader").alias("a_leader"),
        F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
        F.explode(offset_array).alias("o"), "cx", "cy", "cz",
    ).select("a_id", "a_leader", "a_lat", "a_lon", (F.col("cx") + F.col("o")[0]).alias("cx"),
             (F.col("cy") + F.col("o")[1]).alias("cy"), (F.col("cz") + F.col("o")[2]).alias("cz"))
    targets = spots.select(F.col("id").alias("b_id"), F.col("leader").alias("b_leader"),
                           F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), "cx", "cy", "cz")
    near = probes.join(targets, ["cx", "cy", "cz"]).where(F.col("a_id") < F.col("b_id"))
    near = near.where(haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= max_m)
    # distinct() combines map-side, so each task ships each cube pair once.
    across = near.select(F.least("a_leader", "b_leader").alias("src"),
                         F.greatest("a_leader", "b_leader").alias("dst")).distinct()
    return inside.unionByName(across)


def neighbours_within(points: DataFrame, max_m: float) -> DataFrame:
    """Pairs (``id``, ``neighbour``) of different points at most ``max_m`` metres apart, in both directions.

    ``points`` has ``id``, ``lat`` and ``lon`` (degrees, no nulls).  Points are
    compared within cubes as wide as the distance and with the cubes around.
    """
    side = 2 * math.sin(max_m / (2 * EARTH_RADIUS_M)) * (1 + 1e-9)
    cubed = points.select("id", "lat", "lon", *(F.floor(x / side).alias(c) for x, c in zip(_unit_vector(F.col("lat"), F.col("lon")), ("cx", "cy", "cz"))))
    around = F.array(*[F.struct(*(F.lit(d).alias(c) for d, c in zip(o, "xyz"))) for o in itertools.product((-1, 0, 1), repeat=3)])
    probes = cubed.withColumn("o", F.explode(around)).select(
        "id", "lat", "lon", *((F.col(f"c{c}") + F.col("o")[c]).alias(f"c{c}") for c in "xyz"))
    others = cubed.select(F.col("id").alias("neighbour"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "cx", "cy", "cz")
    near = haversine_m(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")) <= max_m
    return probes.join(others, ["cx", "cy", "cz"]).where((F.col("id") != F.col("neighbour")) & near).select("id", "neighbour")
