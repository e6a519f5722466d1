"""Approximate summaries with bounded memory per group.

Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches merge partially on the map side, so each
group ships a fixed-size sketch through the shuffle instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.casts import try_long
from stationflow.functions.time import ms_to_hour
from stationflow.plans.core import availability_readings
from stationflow.sources.raw import ms_column

# Relative standard deviation of the distinct-count sketch; 1 % keeps every
# hour well inside a 5 % error.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most n / 10,000 positions.
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations_hourly(raw: DataFrame) -> DataFrame:
    """Estimated number of distinct stations reporting in each UTC hour."""
    ms = ms_column(raw)
    rows = raw.where(ms.isNotNull()).select(
        ms_to_hour(ms).alias("hour"),
        try_long("station_id", raw.schema["station_id"].dataType).alias("id"),
    )
    return rows.groupBy("hour").agg(F.approx_count_distinct("id", DISTINCT_RSD).alias("approx_stations"))


def approx_bikes_quantiles(raw: DataFrame) -> DataFrame:
    """Per station: readings, and approximate median and 90th percentile of available bikes."""
    readings = availability_readings(raw)
    quantiles = F.percentile_approx("num_bikes_available", [0.5, 0.9], QUANTILE_ACCURACY)
    stats = readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"), quantiles.alias("q"))
    return stats.select("station_id", "readings",
                        F.col("q")[0].cast("long").alias("p50_bikes"), F.col("q")[1].cast("long").alias("p90_bikes"))


def approx_heavy_stations(raw: DataFrame, share: float = 0.05) -> DataFrame:
    """Stations sending more than ``share`` of all raw rows, with their row counts.

    Counts per station combine on the map side, so a station holding a third
    of the rows costs one partial count per task; the counts are exact, which
    is within any allowed error.  The total comes from the per-station counts
    (one row per station), not from a second scan.
    """
    ids = raw.select(try_long("station_id", raw.schema["station_id"].dataType).alias("station_id"))
    counts = ids.groupBy("station_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") > total * F.lit(share))
