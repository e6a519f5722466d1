"""The three tables built from raw snapshots, and their close variants.

* ``station_dimension`` - one row per station, from its first report.
* ``hourly_weather``    - the first weather sample of each 0.01 degree cell and UTC hour.
* ``availability_readings`` - bikes and free docks per station and report time,
  using each report's own capacity.

Each is a projection with strict casts followed by an ordered dedup on the
converted key, so padded ids ("007" and "7") and NaN/null coordinates fall
into the same key.  Nothing here collects data or uses Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.casts import long_to_text, strict_long
from stationflow.functions.geo import grid_zone
from stationflow.functions.time import MS_PER_HOUR, floor_ms, ms_to_hour, ms_to_ntz
from stationflow.operators.dedup import keep_first, keep_first_clustered
from stationflow.sources.raw import (
    METEO_COLUMNS,
    ORDER_COLUMN,
    RELEVE_COLUMNS,
    STATION_COLUMNS,
    ms_column,
    require_columns,
)

READING_COLUMNS = ["station_id", "num_bikes_available", "num_docks_available", "releve_time"]
STATION_OUTPUT = ["station_id", "name", "lat", "lon", "capacity", "station_code"]
METEO_OUTPUT = ["lat_zone", "lon_zone", "meteo_time", "temperature", "precipitation", "wind_speed"]
READING_KEY = ["station_id", "time_key", "timeless"]
METEO_KEY = ["lat_zone", "lon_zone", "meteo_time"]


def _long(raw: DataFrame, column: str):
    return strict_long(column, raw.schema[column].dataType)


def station_rows(raw: DataFrame, *extra) -> DataFrame:
    """Every raw row as a station row, before dedup, with its order column and ``extra`` columns."""
    require_columns(raw, STATION_COLUMNS)
    return raw.select(
        F.col(ORDER_COLUMN),
        _long(raw, "station_id").alias("station_id"),
        "name", "lat", "lon",
        _long(raw, "capacity").alias("capacity"),
        *extra,
    ).withColumn("station_code", long_to_text(F.col("station_id")))


def station_dimension(raw: DataFrame) -> DataFrame:
    """One row per station id with the name, position and capacity of its first report."""
    first = keep_first(station_rows(raw), ["station_id"], [ORDER_COLUMN])
    return first.select(*STATION_OUTPUT)


def station_dimension_latest(raw: DataFrame) -> DataFrame:
    """One row per station id from its latest report (largest time, then largest order)."""
    rows = station_rows(raw, ms_column(raw).alias("__ms"))
    latest = keep_first(rows, ["station_id"], [F.col("__ms").desc_nulls_last(), F.col(ORDER_COLUMN).desc()])
    return latest.select(*STATION_OUTPUT)


def weather_rows(raw: DataFrame) -> DataFrame:
    """Every raw row as a weather sample keyed by grid cell and UTC hour."""
    require_columns(raw, METEO_COLUMNS)
    return raw.select(
        F.col(ORDER_COLUMN),
        grid_zone(F.col("lat")).alias("lat_zone"),
        grid_zone(F.col("lon")).alias("lon_zone"),
        ms_to_hour(ms_column(raw)).alias("meteo_time"),
        F.col("temp_C").alias("temperature"),
        F.col("precip_mm").alias("precipitation"),
        F.col("wind_mps").alias("wind_speed"),
    )


def hourly_weather(raw: DataFrame) -> DataFrame:
    """The first weather sample of each grid cell and hour; not an average."""
    return keep_first(weather_rows(raw), METEO_KEY, [ORDER_COLUMN]).select(*METEO_OUTPUT)


def hourly_weather_mean(raw: DataFrame) -> DataFrame:
    """Mean weather of each grid cell and hour, counting identical re-sent rows once."""
    require_columns(raw, METEO_COLUMNS)
    content = [c for c in raw.columns if c not in (ORDER_COLUMN, "batch_id")]
    distinct_rows = raw.select(*content).dropDuplicates()
    samples = distinct_rows.select(
        grid_zone(F.col("lat")).alias("lat_zone"),
        grid_zone(F.col("lon")).alias("lon_zone"),
        ms_to_hour(ms_column(raw)).alias("meteo_time"),
        "temp_C", "precip_mm", "wind_mps",
    )
    return samples.groupBy(*METEO_KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("temp_C").alias("avg_temperature"),
        F.avg("precip_mm").alias("avg_precipitation"),
        F.avg("wind_mps").alias("avg_wind_speed"),
    )


def reading_rows(raw: DataFrame) -> DataFrame:
    """Every raw row as a reading, before dedup, with its order and epoch milliseconds."""
    require_columns(raw, RELEVE_COLUMNS)
    ms = ms_column(raw)
    bikes = _long(raw, "bikes")
    return raw.select(
        F.col(ORDER_COLUMN),
        _long(raw, "station_id").alias("station_id"),
        bikes.alias("num_bikes_available"),
        (_long(raw, "capacity") - bikes).alias("num_docks_available"),
        ms_to_ntz(ms).alias("releve_time"),
        ms.alias("ts_ms"),
    )


def with_time_key(readings: DataFrame) -> DataFrame:
    """Add ``time_key`` and ``timeless``, which say the same as ``releve_time`` but are never null.

    A join on them is a plain one where missing times match too, so it can
    use the shuffle and the sort of a dedup by the same columns.
    """
    missing = F.col("releve_time").isNull()
    return readings.withColumns({"time_key": F.coalesce("releve_time", F.lit("1970-01-01").cast("timestamp_ntz")), "timeless": missing})


def availability_readings(raw: DataFrame, keep_ms: bool = False, keep_key: bool = False) -> DataFrame:
    """Bikes and free docks per station and report time, from the first report of each.

    Free docks use that report's own capacity and may be negative.  With
    ``keep_ms`` the epoch milliseconds of ``releve_time`` come along as
    ``ts_ms`` for time arithmetic that must not depend on the session zone.
    With ``keep_key`` the rows lie by ``READING_KEY`` and keep its columns.
    """
    rows = reading_rows(raw)
    if not keep_key:
        first = keep_first(rows, ["station_id", "releve_time"], [ORDER_COLUMN])
        return first.select(*READING_COLUMNS, *(["ts_ms"] if keep_ms else []))
    # The key holds the time already, so only the key is shuffled.
    first = keep_first(with_time_key(rows).drop("releve_time"), READING_KEY, [ORDER_COLUMN])
    timed = first.withColumn("releve_time", F.when(~F.col("timeless"), F.col("time_key")))
    return timed.select(*READING_COLUMNS, *(["ts_ms"] if keep_ms else []), *READING_KEY[1:])


def timed_readings(raw: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Readings that have a time, deduplicated and clustered by station and time slice.

    Adds ``ts_ms`` and ``bucket``, the start of the slice of ``bucket_ms``
    holding the reading.  The one shuffle hash-partitions on (station_id,
    bucket), so a following per-station sequence operator reuses it, and a
    station with very many readings is spread over as many tasks as it has slices.
    """
    # station_id is never null (its cast fails instead); stating it keeps the
    # plans of both branches of a sequence operator identical, so they share a shuffle.
    rows = reading_rows(raw).where(F.col("ts_ms").isNotNull() & F.col("station_id").isNotNull())
    rows = rows.withColumn("bucket", floor_ms(F.col("ts_ms"), bucket_ms))
    first = keep_first_clustered(rows, ["station_id", "bucket"], ["ts_ms"], [ORDER_COLUMN])
    return first.select(*READING_COLUMNS, "ts_ms", "bucket")


def station_cells(stations: DataFrame, *others: str) -> DataFrame:
    """Grid cell of each station's position (NaN counts as null), with ``others`` of its columns."""
    return stations.select(
        "station_id",
        grid_zone(F.col("lat")).alias("lat_zone"),
        grid_zone(F.col("lon")).alias("lon_zone"),
        *others,
    )


def readings_with_weather(raw: DataFrame) -> DataFrame:
    """Each reading with its station's grid cell and the first weather sample of that cell and hour.

    Both joins are left joins on plain equality, so a null part never matches
    and every reading is kept.  The station side is one row per station; AQE
    broadcasts it when its measured size is under the broadcast threshold.
    """
    readings = availability_readings(raw, keep_ms=True)
    cells = station_cells(station_dimension(raw))
    weather = hourly_weather(raw)
    joined = (readings.join(cells, "station_id", "left")
              .withColumn("meteo_time", ms_to_hour(F.col("ts_ms"))))
    # A reading with a null key part matches nothing.  Its join key gets a
    # longitude far outside the globe, spread by a hash of the reading, so a
    # station without a position does not pile its readings into one task.
    incomplete = F.col("lat_zone").isNull() | F.col("lon_zone").isNull() | F.col("meteo_time").isNull()
    spread = F.lit(-1000.0) - F.pmod(F.xxhash64("station_id", "ts_ms"), F.lit(1 << 20)).cast("double")
    keyed = joined.withColumns({
        "k_lat": F.col("lat_zone"),
        "k_lon": F.when(incomplete, spread).otherwise(F.col("lon_zone")),
        "k_time": F.col("meteo_time"),
    })
    weather = weather.select(F.col("lat_zone").alias("k_lat"), F.col("lon_zone").alias("k_lon"),
                             F.col("meteo_time").alias("k_time"), "temperature", "precipitation", "wind_speed")
    return keyed.join(weather, ["k_lat", "k_lon", "k_time"], "left").select(
        "station_id", "releve_time", "num_bikes_available", "num_docks_available",
        "lat_zone", "lon_zone", "temperature", "precipitation", "wind_speed",
    )


# Equivalent SQL (DuckDB) for the three tables, over a view named ``snapshots``.
# Tests compare the Spark jobs with these; they state the same rules in SQL.

STATION_DIMENSION_SQL = """
SELECT id AS station_id, name, lat, lon,
       CAST(trunc(capacity) AS BIGINT) AS capacity,
       CAST(id AS VARCHAR) AS station_code
FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_order) = 1
"""

HOURLY_WEATHER_SQL = """
SELECT round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS lat_zone,
       round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lon_zone,
       date_trunc('hour', epoch_ms(ts_utc)) AS meteo_time,
       temp_C AS temperature, precip_mm AS precipitation, wind_mps AS wind_speed
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY lat_zone, lon_zone, meteo_time ORDER BY src_order) = 1
"""

AVAILABILITY_READINGS_SQL = """
SELECT id AS station_id,
       CAST(trunc(bikes) AS BIGINT) AS num_bikes_available,
       CAST(trunc(capacity) AS BIGINT) - CAST(trunc(bikes) AS BIGINT) AS num_docks_available,
       epoch_ms(ts_utc) AS releve_time
FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
QUALIFY row_number() OVER (PARTITION BY id, ts_utc ORDER BY src_order) = 1
"""

STATION_DIMENSION_LATEST_SQL = """
SELECT id AS station_id, name, lat, lon,
       CAST(trunc(capacity) AS BIGINT) AS capacity,
       CAST(id AS VARCHAR) AS station_code
FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_utc DESC NULLS LAST, src_order DESC) = 1
"""

HOURLY_WEATHER_MEAN_SQL = """
WITH d AS (
  SELECT DISTINCT station_id, name, lat, lon, capacity, bikes, ts_utc, temp_C, precip_mm, wind_mps
  FROM snapshots
)
SELECT round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS lat_zone,
       round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lon_zone,
       date_trunc('hour', epoch_ms(ts_utc)) AS meteo_time,
       count(*) AS samples, avg(temp_C) AS avg_temperature, avg(precip_mm) AS avg_precipitation,
       avg(wind_mps) AS avg_wind_speed
FROM d GROUP BY 1, 2, 3
"""
