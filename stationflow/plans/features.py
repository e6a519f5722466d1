"""Training table for availability forecasts, with nothing from after the hour it describes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.time import MS_PER_HOUR, floor_ms, ms_to_ntz
from stationflow.plans.core import availability_readings, hourly_weather, station_cells, station_dimension


def hourly_status(raw: DataFrame) -> DataFrame:
    """Per station and full hour: bikes and docks of its latest reading of the hour before, both ends included."""
    readings = availability_readings(raw, keep_ms=True).where(F.col("ts_ms").isNotNull())
    hour = floor_ms(F.col("ts_ms") + (MS_PER_HOUR - 1), MS_PER_HOUR)
    # A reading on the full hour is exactly 60 minutes old at the next one.
    hours = F.when(hour == F.col("ts_ms"), F.array(hour, hour + MS_PER_HOUR)).otherwise(F.array(hour))
    held = readings.select("station_id", "ts_ms", F.struct("num_bikes_available", "num_docks_available").alias("status"), F.explode(hours).alias("hour_ms"))
    # Combined before the shuffle: a station with very many readings sends one row for each hour and task.
    latest = held.groupBy("station_id", "hour_ms").agg(F.max_by("status", "ts_ms").alias("status"))
    return latest.select("station_id", "hour_ms", F.col("status.num_bikes_available").alias("bikes"), F.col("status.num_docks_available").alias("docks"))


def forecast_feature_table(raw: DataFrame) -> DataFrame:
    """Per station and full hour: what was known then, and the bikes one hour later.

    ``bikes_1h_ago``, ``bikes_24h_ago`` and ``bikes_168h_ago`` are null where the
    station had no status; the weather is that of the last full hour before.
    """
    by_hour = Window.partitionBy("station_id").orderBy("hour_ms")

    def bikes_at(hours: int) -> Column:
        return F.first("bikes").over(by_hour.rangeBetween(hours * MS_PER_HOUR, hours * MS_PER_HOUR))

    status = hourly_status(raw).withColumns(
        {f"bikes_{h}h_ago": bikes_at(-h) for h in (1, 24, 168)} | {"bikes_next_hour": bikes_at(1)})
    cells = station_cells(station_dimension(raw))
    placed = status.join(cells, "station_id", "left").withColumn("meteo_time", ms_to_ntz(F.col("hour_ms") - MS_PER_HOUR))
    # Null parts of a cell match nothing.
    return placed.join(hourly_weather(raw), ["lat_zone", "lon_zone", "meteo_time"], "left").select(
        "station_id", ms_to_ntz(F.col("hour_ms")).alias("feature_hour"), "bikes", "docks", "bikes_1h_ago", "bikes_24h_ago", "bikes_168h_ago",
        "temperature", "precipitation", "wind_speed", "bikes_next_hour")


# Equivalent SQL (DuckDB) over a view named ``snapshots``.

FORECAST_FEATURE_TABLE_SQL = """
WITH r AS (
  SELECT CAST(station_id AS BIGINT) AS station_id, CAST(trunc(bikes) AS BIGINT) AS bikes,
         CAST(trunc(capacity) AS BIGINT) - CAST(trunc(bikes) AS BIGINT) AS docks, epoch_ms(ts_utc) AS t
  FROM snapshots WHERE ts_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(station_id AS BIGINT), ts_utc ORDER BY src_order) = 1
),
grid AS (SELECT DISTINCT station_id, date_trunc('hour', t) + to_hours(k) AS h FROM r, (SELECT unnest([0, 1]) AS k)),
s AS (
  SELECT grid.station_id, h, bikes, docks FROM grid ASOF JOIN r ON grid.station_id = r.station_id AND r.t <= grid.h
  WHERE r.t >= h - INTERVAL 60 MINUTE
),
c AS (
  SELECT CAST(station_id AS BIGINT) AS station_id, round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS la,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lo
  FROM snapshots QUALIFY row_number() OVER (PARTITION BY CAST(station_id AS BIGINT) ORDER BY src_order) = 1
),
w AS (
  SELECT round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS la,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lo,
         date_trunc('hour', epoch_ms(ts_utc)) AS t, temp_C, precip_mm, wind_mps
  FROM snapshots QUALIFY row_number() OVER (PARTITION BY la, lo, t ORDER BY src_order) = 1
)
SELECT s.station_id, s.h AS feature_hour, s.bikes, s.docks, a.bikes AS bikes_1h_ago, b.bikes AS bikes_24h_ago, d.bikes AS bikes_168h_ago,
       temp_C AS temperature, precip_mm AS precipitation, wind_mps AS wind_speed, n.bikes AS bikes_next_hour
FROM s
LEFT JOIN s a ON a.station_id = s.station_id AND a.h = s.h - INTERVAL 1 HOUR
LEFT JOIN s b ON b.station_id = s.station_id AND b.h = s.h - INTERVAL 24 HOUR
LEFT JOIN s d ON d.station_id = s.station_id AND d.h = s.h - INTERVAL 168 HOUR
LEFT JOIN s n ON n.station_id = s.station_id AND n.h = s.h + INTERVAL 1 HOUR
LEFT JOIN c ON c.station_id = s.station_id
LEFT JOIN w ON w.la = c.la AND w.lo = c.lo AND w.t = s.h - INTERVAL 1 HOUR
"""
