"""Stations grouped by the shape of their typical day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.plans.analytics import station_occupancy_profile
from stationflow.session import stored

CLUSTERS = 4
# k-means ends in a local optimum, so it starts from several places.
STARTS = 8


def daily_profiles(raw: DataFrame) -> DataFrame:
    """Per station the mean occupancy of hours 0 to 23; a missing hour takes the mean of the others."""
    hours = station_occupancy_profile(raw).groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", "avg_occupancy"))).alias("by_hour"), F.avg("avg_occupancy").alias("mean"))
    hour_type = dict(station_occupancy_profile(raw).dtypes)["hour_of_day"]
    return hours.select("station_id", F.array(*[
        F.coalesce(F.try_element_at("by_hour", F.lit(h).cast(hour_type)), F.col("mean")) for h in range(24)]).alias("profile"))


def station_usage_clusters(raw: DataFrame, clusters: int = CLUSTERS, starts: int = STARTS) -> DataFrame:
    """Each station's cluster (named by its smallest station id), the cluster's size and the distance to its centre.

    With fewer distinct profiles than ``clusters``, each is a cluster.  The
    best of ``starts`` runs of k-means counts, each run until nothing moves.
    """
    profiles = stored(daily_profiles(raw).withColumn("features", array_to_vector("profile")), "profiles")
    k = min(clusters, profiles.select("profile").distinct().count())
    if k < 2:
        grouped = profiles.withColumn("cluster", F.lit(0))
    else:
        models = [KMeans(k=k, seed=seed, tol=0.0, maxIter=200).fit(profiles) for seed in range(1, starts + 1)]
        whole = [m for m in models if sum(n > 0 for n in m.summary.clusterSizes) == k] or models
        best = min(whole, key=lambda m: m.summary.trainingCost)
        grouped = best.transform(profiles).withColumnRenamed("prediction", "cluster")
    grouped = stored(grouped.select("station_id", "profile", "cluster"), "usage-clusters")
    centres = grouped.groupBy("cluster").agg(
        F.min("station_id").alias("cluster_id"), F.count("*").alias("cluster_size"),
        F.array(*[F.avg(F.col("profile")[h]) for h in range(24)]).alias("centre"))
    squares = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    return grouped.join(centres, "cluster").select(
        "station_id", "cluster_id", "cluster_size", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)).alias("distance"))
