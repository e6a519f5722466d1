"""Data-quality reports and integrity checks over raw deliveries and stored tables."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.casts import INTEGRAL_TYPES, try_long
from stationflow.functions.geo import nan_to_null
from stationflow.functions.time import MS_PER_HOUR, floor_ms, ms_to_ntz
from stationflow.operators.checks import bound_violations, key_violations, orphans
from stationflow.operators.dedup import keep_first_clustered
from stationflow.operators.numbering import with_row_numbers
from stationflow.operators.sequence import max_before, with_previous
from stationflow.plans.core import METEO_KEY, availability_readings, hourly_weather, station_dimension
from stationflow.sources.raw import ORDER_COLUMN, ms_column, require_columns
from stationflow.tables import RELEVE_SPEC, STATION_SPEC

CAST_COLUMNS = ("station_id", "capacity", "bikes")


def _id(raw: DataFrame):
    """The raw station id as a 64-bit integer ('007' is 7), null when it is not one."""
    return try_long("station_id", raw.schema["station_id"].dataType)


def snapshot_cast_check(raw: DataFrame) -> DataFrame:
    """Every raw station_id, capacity or bikes value that cannot become an integer.

    All rows are checked, including rows a dedup would drop, because a load
    must fail on them too.  One pass over the file.
    """
    require_columns(raw, CAST_COLUMNS)
    checks = [
        F.struct(F.lit(c).alias("column_name"),
                 try_long(c, raw.schema[c].dataType).isNull().alias("bad"),
                 F.col(c).cast("string").alias("raw_value"))
        for c in CAST_COLUMNS
    ]
    exploded = raw.select(ORDER_COLUMN, F.explode(F.array(*checks)).alias("check"))
    return exploded.where(F.col("check.bad")).select(
        ORDER_COLUMN, F.col("check.column_name").alias("column_name"), F.col("check.raw_value").alias("raw_value"))


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Per station and report time sent more than once: rows and distinct versions.

    Two aggregations: first per exact row content (the raw id text included,
    so '007' and '7' are different versions), then per station and time.
    Both combine partially before their shuffle.
    """
    content = [c for c in raw.columns if c != ORDER_COLUMN]
    per_version = raw.select(_id(raw).alias("__id"), *content).groupBy("__id", *content).agg(
        F.count(F.lit(1)).alias("n"))
    per_key = per_version.groupBy("__id", "ts_utc").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("rows") > 1).select(
        F.col("__id").alias("station_id"), "ts_utc", "rows", "versions")


def delivery_report(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Per delivery: rows, rows repeating an already delivered station and time, and new keys."""
    columns = ["src_order", "station_id", "ts_utc"]
    first = raw.select(F.lit(0).cast("long").alias("batch_id"), *columns)
    later = batches.select(F.col("batch_id").cast("long"), *columns)
    rows = first.unionByName(later)
    rows = rows.select("batch_id", ORDER_COLUMN, _id(rows).alias("id"), "ts_utc")
    rank = F.row_number().over(Window.partitionBy("id", "ts_utc").orderBy(ORDER_COLUMN))
    ranked = rows.withColumn("repeat", (rank > 1).cast("int"))
    report = ranked.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("repeat").cast("long").alias("repeats"))
    return report.select("batch_id", "rows", "repeats", (F.col("rows") - F.col("repeats")).alias("new_keys"))


def late_rows_report(raw: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Reports older than a report of the same station delivered before them, and by how much."""
    rows = raw.select(ORDER_COLUMN, _id(raw).alias("station_id"), ms_column(raw).alias("ts_utc"))
    position = ORDER_COLUMN
    if not isinstance(raw.schema[ORDER_COLUMN].dataType, INTEGRAL_TYPES):
        # A file without delivery positions is ordered by file and row; blocks need numbers.
        position = "position"
        rows = with_row_numbers(rows, [ORDER_COLUMN], position)
    marked = max_before(rows, "station_id", position, "ts_utc", block_size=block_size, out="newest_before")
    late = marked.where(F.col("ts_utc") < F.col("newest_before"))
    return late.select(ORDER_COLUMN, "station_id", "ts_utc",
                       (F.col("newest_before") - F.col("ts_utc")).alias("lateness_ms"))


def station_roster_changes(raw: DataFrame, stored_stations: DataFrame) -> DataFrame:
    """Stations opened ('new') or retired ('retired') since the stored station table."""
    current = station_dimension(raw).select("station_id", F.col("name").alias("new_name"))
    stored = stored_stations.select("station_id", F.col("name").alias("old_name"), F.lit(True).alias("stored"))
    current = current.withColumn("current", F.lit(True))
    both = current.join(stored, "station_id", "full_outer")
    changed = both.where(F.col("current").isNull() | F.col("stored").isNull())
    return changed.select(
        "station_id",
        F.when(F.col("current").isNull(), F.lit("retired")).otherwise(F.lit("new")).alias("change"),
        F.when(F.col("current").isNull(), F.col("old_name")).otherwise(F.col("new_name")).alias("name"),
    )


@F.pandas_udf(T.StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """Name as compared between versions: NFC form, edge white space removed, lower case."""
    return names.map(lambda v: unicodedata.normalize("NFC", v).strip().lower(), na_action="ignore")


def station_history(raw: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Versions of each station: periods with the same name, position and capacity.

    Rows without time, name or a usable position are skipped; the first row
    of each station and time is used.  Consecutive rows are compared within
    hourly slices of each station by ``with_previous``, so no task holds a
    whole busy station.
    """
    require_columns(raw, ("station_id", "name", "lat", "lon", "capacity", "ts_utc"))
    ms = ms_column(raw)
    usable = (ms.isNotNull() & F.col("name").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lat")
              & F.col("lon").isNotNull() & ~F.isnan("lon"))
    rows = raw.where(usable).select(
        ORDER_COLUMN,
        _id(raw).alias("station_id"),
        ms.alias("ts_ms"),
        "name", "lat", "lon",
        try_long("capacity", raw.schema["capacity"].dataType).alias("capacity"),
    ).where(F.col("station_id").isNotNull())
    rows = rows.withColumn("bucket", floor_ms(F.col("ts_ms"), bucket_ms))
    first = keep_first_clustered(rows, ["station_id", "bucket"], ["ts_ms"], [ORDER_COLUMN])
    paired = with_previous(first.drop(ORDER_COLUMN), "station_id", "ts_ms", ["name", "lat", "lon", "capacity"])
    changed = (F.col("prev_ts_ms").isNull()
               | (F.col("lat") != F.col("prev_lat")) | (F.col("lon") != F.col("prev_lon"))
               | ~F.col("capacity").eqNullSafe(F.col("prev_capacity")))
    # Most reports repeat the name before them to the letter; only the others are normalised, in Python.
    differing = paired.where(changed | (F.col("name") != F.col("prev_name")))
    renamed = comparable_name(F.col("name")) != comparable_name(F.col("prev_name"))
    starts = differing.where(changed | renamed).select("station_id", "ts_ms", "name", "lat", "lon", "capacity")
    following = Window.partitionBy("station_id").orderBy("ts_ms")
    return starts.select(
        "station_id",
        ms_to_ntz(F.col("ts_ms")).alias("valid_from"),
        ms_to_ntz(F.lead("ts_ms").over(following)).alias("valid_to"),
        "name", "lat", "lon", "capacity",
    )


def releve_key_violations(raw: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Reading keys that repeat or have a null part across stored rows and a new load."""
    keys = ["station_id", "releve_time"]
    rows = stored_readings.select(*keys).unionByName(availability_readings(raw).select(*keys))
    return key_violations(rows, keys).select(*keys, "occurrences")


def meteo_key_violations(raw: DataFrame, stored_weather: DataFrame) -> DataFrame:
    """Weather keys that repeat or have a null part across stored rows and a new load (NaN as null)."""
    stored = stored_weather.select(nan_to_null(F.col("lat_zone")).alias("lat_zone"),
                                   nan_to_null(F.col("lon_zone")).alias("lon_zone"), "meteo_time")
    rows = stored.unionByName(hourly_weather(raw).select(*METEO_KEY))
    return key_violations(rows, METEO_KEY).select(*METEO_KEY, "occurrences")


def orphan_readings(raw: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Stations of stored readings (old and newly appended) absent from the replaced station table."""
    readings = stored_readings.select("station_id").unionByName(availability_readings(raw).select("station_id"))
    return orphans(readings, station_dimension(raw), "station_id", "readings")


def column_bound_violations(raw: DataFrame) -> DataFrame:
    """Station codes over 60 characters, names over 100, and counts outside 32 bits."""
    stations = bound_violations(station_dimension(raw), STATION_SPEC)
    readings = bound_violations(availability_readings(raw), RELEVE_SPEC, time_column="releve_time")
    return stations.unionByName(readings)



# Equivalent SQL (DuckDB) over views named after the input tables.

SNAPSHOT_CAST_CHECK_SQL = """
SELECT src_order, column_name, raw_value FROM (
  SELECT src_order, 'station_id' AS column_name, station_id AS raw_value,
         coalesce(regexp_full_match(station_id, '[+-]?[0-9]+') AND TRY_CAST(station_id AS BIGINT) IS NOT NULL, false) AS ok
  FROM snapshots
  UNION ALL
  SELECT src_order, 'capacity', CAST(capacity AS VARCHAR),
         coalesce(NOT isnan(capacity) AND NOT isinf(capacity) AND capacity >= -9223372036854775808.0
                  AND capacity < 9223372036854775808.0, false)
  FROM snapshots
  UNION ALL
  SELECT src_order, 'bikes', CAST(bikes AS VARCHAR),
         coalesce(NOT isnan(bikes) AND NOT isinf(bikes) AND bikes >= -9223372036854775808.0
                  AND bikes < 9223372036854775808.0, false)
  FROM snapshots
) WHERE NOT ok
"""

DUPLICATE_REPORT_SQL = """
WITH v AS (
  SELECT CAST(station_id AS BIGINT) AS id, ts_utc, count(*) AS n
  FROM snapshots
  GROUP BY station_id, name, lat, lon, capacity, bikes, ts_utc, temp_C, precip_mm, wind_mps
)
SELECT id AS station_id, ts_utc, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM v GROUP BY id, ts_utc HAVING sum(n) > 1
"""

DELIVERY_REPORT_SQL = """
WITH d AS (
  SELECT CAST(0 AS BIGINT) AS batch_id, src_order, station_id, ts_utc FROM snapshots
  UNION ALL
  SELECT batch_id, src_order, station_id, ts_utc FROM snapshot_batches
),
r AS (
  SELECT batch_id,
         row_number() OVER (PARTITION BY CAST(station_id AS BIGINT), ts_utc ORDER BY src_order) > 1 AS rep
  FROM d
)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE rep) AS repeats,
       count(*) FILTER (WHERE NOT rep) AS new_keys
FROM r GROUP BY batch_id
"""

LATE_ROWS_REPORT_SQL = """
WITH m AS (
  SELECT src_order, CAST(station_id AS BIGINT) AS station_id, ts_utc,
         max(ts_utc) OVER (PARTITION BY CAST(station_id AS BIGINT) ORDER BY src_order
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM snapshots
)
SELECT src_order, station_id, ts_utc, newest_before - ts_utc AS lateness_ms
FROM m WHERE ts_utc < newest_before
"""

_STATIONS = """
stations AS (
  SELECT id AS station_id, name, lat, lon, CAST(trunc(capacity) AS BIGINT) AS capacity,
         CAST(id AS VARCHAR) AS station_code
  FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_order) = 1
)
"""

_RELEVES = """
releves AS (
  SELECT id AS station_id,
         CAST(trunc(bikes) AS BIGINT) AS num_bikes_available,
         CAST(trunc(capacity) AS BIGINT) - CAST(trunc(bikes) AS BIGINT) AS num_docks_available,
         epoch_ms(ts_utc) AS releve_time
  FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id, ts_utc ORDER BY src_order) = 1
)
"""

STATION_ROSTER_CHANGES_SQL = "WITH" + _STATIONS + """
SELECT station_id, 'new' AS change, name FROM stations
WHERE station_id NOT IN (SELECT station_id FROM prior_station)
UNION ALL
SELECT station_id, 'retired', name FROM prior_station
WHERE station_id NOT IN (SELECT station_id FROM stations)
"""

STATION_HISTORY_SQL = """
WITH f AS (
  SELECT CAST(station_id AS BIGINT) AS id, ts_utc, name, lat, lon, CAST(trunc(capacity) AS BIGINT) AS capacity
  FROM snapshots
  WHERE ts_utc IS NOT NULL AND name IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat)
    AND lon IS NOT NULL AND NOT isnan(lon)
  QUALIFY row_number() OVER (PARTITION BY CAST(station_id AS BIGINT), ts_utc ORDER BY src_order) = 1
),
k AS (SELECT *, lower(trim(nfc_normalize(name))) AS nk FROM f),
c AS (
  SELECT *, lag(nk) OVER w AS pnk, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon,
         lag(capacity) OVER w AS pcap, lag(ts_utc) OVER w AS pts
  FROM k WINDOW w AS (PARTITION BY id ORDER BY ts_utc)
),
s AS (
  SELECT * FROM c
  WHERE pts IS NULL OR nk <> pnk OR lat <> plat OR lon <> plon OR capacity IS DISTINCT FROM pcap
)
SELECT id AS station_id, epoch_ms(ts_utc) AS valid_from,
       epoch_ms(lead(ts_utc) OVER (PARTITION BY id ORDER BY ts_utc)) AS valid_to,
       name, lat, lon, capacity
FROM s
"""

RELEVE_KEY_VIOLATIONS_SQL = "WITH" + _RELEVES + """,
k AS (
  SELECT station_id, releve_time FROM prior_releve
  UNION ALL SELECT station_id, releve_time FROM releves
)
SELECT station_id, releve_time, count(*) AS occurrences FROM k
GROUP BY 1, 2 HAVING count(*) > 1 OR station_id IS NULL OR releve_time IS NULL
"""

METEO_KEY_VIOLATIONS_SQL = """
WITH w AS (
  SELECT round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS lat_zone,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lon_zone,
         date_trunc('hour', epoch_ms(ts_utc)) AS meteo_time
  FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY lat_zone, lon_zone, meteo_time ORDER BY src_order) = 1
),
k AS (
  SELECT CASE WHEN isnan(lat_zone) THEN NULL ELSE lat_zone END AS lat_zone,
         CASE WHEN isnan(lon_zone) THEN NULL ELSE lon_zone END AS lon_zone, meteo_time
  FROM prior_meteo
  UNION ALL SELECT lat_zone, lon_zone, meteo_time FROM w
)
SELECT lat_zone, lon_zone, meteo_time, count(*) AS occurrences FROM k
GROUP BY 1, 2, 3
HAVING count(*) > 1 OR lat_zone IS NULL OR lon_zone IS NULL OR meteo_time IS NULL
"""

ORPHAN_READINGS_SQL = "WITH" + _STATIONS + "," + _RELEVES + """,
k AS (SELECT station_id FROM prior_releve UNION ALL SELECT station_id FROM releves)
SELECT station_id, count(*) AS readings FROM k
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = k.station_id)
GROUP BY 1
"""

COLUMN_BOUND_VIOLATIONS_SQL = "WITH" + _STATIONS + "," + _RELEVES + """
SELECT 'station' AS table_name, 'station_code' AS column_name, station_id,
       CAST(NULL AS TIMESTAMP) AS releve_time, station_code AS value
FROM stations WHERE length(station_code) > 60
UNION ALL
SELECT 'station', 'name', station_id, NULL, name FROM stations WHERE length(name) > 100
UNION ALL
SELECT 'station', 'capacity', station_id, NULL, CAST(capacity AS VARCHAR)
FROM stations WHERE capacity NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'releve', 'num_bikes_available', station_id, releve_time, CAST(num_bikes_available AS VARCHAR)
FROM releves WHERE num_bikes_available NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'releve', 'num_docks_available', station_id, releve_time, CAST(num_docks_available AS VARCHAR)
FROM releves WHERE num_docks_available NOT BETWEEN -2147483648 AND 2147483647
"""
