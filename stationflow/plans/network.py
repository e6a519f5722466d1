"""Station network structure: clusters of nearby stations, and alternatives to an empty one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.time import MS_PER_HOUR
from stationflow.operators.graph import connected_components, neighbours_within, proximity_links
from stationflow.plans.analytics import consecutive_readings
from stationflow.plans.core import station_dimension

LINK_DISTANCE_M = 200.0


def station_proximity_clusters(raw: DataFrame, max_m: float = LINK_DISTANCE_M) -> DataFrame:
    """Clusters of stations reachable by hops of at most ``max_m`` metres.

    Stations without a usable position are left out.  ``cluster_id`` is the
    smallest station id of the cluster.
    """
    stations = station_dimension(raw)
    placed = stations.where(
        F.col("lat").isNotNull() & ~F.isnan("lat") & F.col("lon").isNotNull() & ~F.isnan("lon"))
    points = placed.select(F.col("station_id").alias("id"), "lat", "lon")
    components = connected_components(points.select("id"), proximity_links(points, max_m))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("id").alias("station_id"), F.col("component").alias("cluster_id"), "cluster_size")


def empty_station_alternatives(raw: DataFrame, max_m: float = 500.0, max_age_ms: int = MS_PER_HOUR) -> DataFrame:
    """How often a rider at an empty station finds another station with a bike within ``max_m`` metres.

    Each reading with bikes makes its station an alternative until the next
    reading, for ``max_age_ms`` at most.  These spans and the empty readings meet in
    hourly slices, so neither side is compared as a whole.
    """
    position = F.col("lat").isNotNull() & ~F.isnan("lat") & F.col("lon").isNotNull() & ~F.isnan("lon")
    stations = station_dimension(raw).where(position).select(F.col("station_id").alias("id"), "lat", "lon")
    neighbours = neighbours_within(stations, max_m)
    pairs = consecutive_readings(raw)
    until_next = pairs.where(F.col("prev_num_bikes_available") > 0).select(
        F.col("station_id").alias("neighbour"), F.col("prev_ts_ms").alias("from_ms"),
        F.least(F.col("ts_ms") - 1, F.col("prev_ts_ms") + max_age_ms).alias("to_ms"))
    last = pairs.groupBy("station_id").agg(F.max("ts_ms").alias("from_ms"), F.max_by("num_bikes_available", "ts_ms").alias("bikes"))
    spans = until_next.unionByName(last.where("bikes > 0").select(
        F.col("station_id").alias("neighbour"), "from_ms", (F.col("from_ms") + max_age_ms).alias("to_ms")))

    def hour(ms: Column) -> Column:
        return F.floor(ms / F.lit(MS_PER_HOUR))

    spans = spans.withColumn("hour", F.explode(F.sequence(hour(F.col("from_ms")), hour(F.col("to_ms")))))
    empty = (pairs.where("num_bikes_available = 0").select(F.col("station_id").alias("id"), "ts_ms", hour(F.col("ts_ms")).alias("hour"))
             .join(stations.select("id"), "id", "left_semi"))
    found = (empty.join(neighbours, "id").join(spans, ["neighbour", "hour"]).where(F.col("ts_ms").between(F.col("from_ms"), F.col("to_ms")))
             .select("id", "ts_ms").distinct().groupBy("id").agg(F.count("*").alias("with_alternative")))
    counts = (empty.groupBy("id").agg(F.count("*").alias("empty_readings"))
              .join(neighbours.groupBy("id").agg(F.count("*").alias("neighbours")), "id", "left").join(found, "id", "left").na.fill(0))
    return counts.select(F.col("id").alias("station_id"), "neighbours", "empty_readings", "with_alternative",
                         (F.col("with_alternative") / F.col("empty_readings")).alias("alternative_share"))


# Equivalent SQL (DuckDB) over a view named ``snapshots``.
EMPTY_STATION_ALTERNATIVES_SQL = """
WITH raw AS (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots),
s AS (SELECT * FROM (SELECT id, lat, lon FROM raw QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_order) = 1)
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
n AS (
  SELECT a.id, b.id AS other FROM s a, s b
  WHERE a.id <> b.id AND 2 * 6371008.8 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) <= 500
),
r AS (
  SELECT id, ts_utc AS t, CAST(trunc(bikes) AS BIGINT) AS bikes FROM raw WHERE ts_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, ts_utc ORDER BY src_order) = 1
),
e AS (SELECT r.id, r.t FROM r JOIN s USING (id) WHERE r.bikes = 0),
hit AS (
  SELECT DISTINCT q.id, q.t FROM (SELECT e.id, e.t, n.other FROM e JOIN n USING (id)) q
  ASOF JOIN r ON q.other = r.id AND q.t >= r.t WHERE q.t - r.t <= 3600000 AND r.bikes > 0
)
SELECT e.id AS station_id, coalesce(any_value(c.k), 0) AS neighbours, count(*) AS empty_readings, count(hit.t) AS with_alternative,
       count(hit.t) / count(*) AS alternative_share
FROM e LEFT JOIN hit USING (id, t) LEFT JOIN (SELECT id, count(*) AS k FROM n GROUP BY 1) c USING (id)
GROUP BY 1
"""
