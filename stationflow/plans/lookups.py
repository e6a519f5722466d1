"""Point lookups served by file layout instead of database indexes.

A station table written in code order lets Parquet min/max statistics skip
every row group but the one holding a code; readings written by day, each
day sorted by station and newest time first, serve "latest readings" scans
and day-range filters with little I/O.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.time import ms_to_day
from stationflow.operators.dedup import keep_first
from stationflow.plans.core import READING_COLUMNS, reading_rows
from stationflow.sinks.catalog import CatalogSink, DayRange
from stationflow.sources.raw import ORDER_COLUMN, ms_column
from stationflow.tables import RELEVE

EPOCH = dt.datetime(1970, 1, 1)


def write_stations_by_code(stations: DataFrame, path: str, files: int = 8) -> None:
    """Store the station table range-partitioned and sorted by ``station_code``."""
    (stations.repartitionByRange(files, "station_code").sortWithinPartitions("station_code")
     .write.mode("overwrite").parquet(path))


def station_by_code(spark: SparkSession, path: str, code: str) -> DataFrame:
    """Rows of a stored station table whose code equals ``code`` exactly."""
    return spark.read.parquet(path).where(F.col("station_code") == F.lit(code))


def write_readings_by_day(readings: DataFrame, path: str) -> None:
    """Store readings by UTC day, each day sorted by station and newest time first, with a day index beside them.

    ``readings`` must carry ``ts_ms`` (epoch milliseconds of ``releve_time``);
    readings without a time go to the ``day=__HIVE_DEFAULT_PARTITION__`` folder.
    The index has one row for each station and day with its number of readings.
    """
    laid_out = readings.withColumn("day", ms_to_day(F.col("ts_ms"))).drop("ts_ms")
    # Range partitioning on (day, station, time) gives each day several
    # balanced files, also when one station sends most of a day's rows.
    (laid_out.repartitionByRange("day", "station_id", "releve_time")
     .sortWithinPartitions("day", "station_id", F.col("releve_time").desc())
     .write.mode("overwrite").partitionBy("day").parquet(f"{path}/readings"))
    # From the stored table, of which this reads only the station numbers.
    timed = readings_by_day(readings.sparkSession, path).where(F.col("day").isNotNull())
    timed.groupBy("station_id", "day").agg(F.count("*").alias("readings")).write.mode("overwrite").parquet(f"{path}/day-index")


def readings_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Readings stored by ``write_readings_by_day``, with their ``day``."""
    return spark.read.parquet(f"{path}/readings")


def latest_readings(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    """The ``k`` newest timed readings of each stored station, ranked 1 (newest) to ``k``.

    The day index tells on which days each station's newest readings lie.
    Only these days are read: the last one or two if all stations are active,
    whatever the length of the history.
    """
    index = spark.read.parquet(f"{path}/day-index")
    newer = Window.partitionBy("station_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    wanted = index.withColumn("newer", F.coalesce(F.sum("readings").over(newer), F.lit(0))).where(F.col("newer") < k).select("station_id", "day")
    days = [r["day"] for r in wanted.select("day").distinct().collect()]
    timed = readings_by_day(spark, path).where(F.col("day").isin(days)).join(wanted, ["station_id", "day"], "left_semi")
    # Spark keeps a per-task top k per station before the shuffle.
    newest = Window.partitionBy("station_id").orderBy(F.col("releve_time").desc())
    ranked = timed.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= k)
    return ranked.select("station_id", "rank", "releve_time", "num_bikes_available", "num_docks_available")


def readings_of_days(sink: CatalogSink, station_id: int, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Stored readings of one station from ``first_day`` to ``last_day``, both whole UTC days; other days stay unread."""
    readings = sink.table(RELEVE, days=DayRange(first_day, last_day))
    return readings.where(F.col("station_id") == station_id).select("station_id", "releve_time", "num_bikes_available", "num_docks_available")


def availability_asof(raw: DataFrame, at: dt.datetime) -> DataFrame:
    """Each station's last reading at or before ``at`` (UTC wall-clock, no zone).

    The time bound is applied to the raw ``ts_utc`` column, so Parquet skips
    row groups entirely after ``at`` before any shuffle.
    """
    at_ms = int((at - EPOCH).total_seconds() * 1000)
    bounded = raw.where(ms_column(raw) <= F.lit(at_ms))
    # The newest raw row per station; among rows of that same instant the
    # first delivered one, which is the row the readings table keeps.
    newest = keep_first(reading_rows(bounded), ["station_id"],
                        [F.col("ts_ms").desc(), F.col(ORDER_COLUMN).asc()])
    return newest.select(*READING_COLUMNS)


# Equivalent SQL (DuckDB) over a view named ``snapshots``.

_READINGS = """
WITH r AS (
  SELECT id AS station_id,
         CAST(trunc(bikes) AS BIGINT) AS num_bikes_available,
         CAST(trunc(capacity) AS BIGINT) - CAST(trunc(bikes) AS BIGINT) AS num_docks_available,
         epoch_ms(ts_utc) AS releve_time
  FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id, ts_utc ORDER BY src_order) = 1
)
"""

READINGS_QUERY_BY_DAY_RANGE_SQL = _READINGS + """
SELECT station_id, releve_time, num_bikes_available, num_docks_available
FROM r WHERE station_id = 99001 AND CAST(releve_time AS DATE) BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
"""

LATEST_READINGS_SQL = _READINGS + """
SELECT station_id,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY releve_time DESC) AS INTEGER) AS rank,
       releve_time, num_bikes_available, num_docks_available
FROM r WHERE releve_time IS NOT NULL
QUALIFY rank <= 3
"""

STATION_AVAILABILITY_ASOF_SQL = _READINGS + """
SELECT station_id, num_bikes_available, num_docks_available, releve_time
FROM r WHERE releve_time <= TIMESTAMP '2025-03-15 08:00:00'
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY releve_time DESC) = 1
"""

STATION_BY_CODE_SQL = """
SELECT * FROM (
  SELECT id AS station_id, name, lat, lon, CAST(trunc(capacity) AS BIGINT) AS capacity,
         CAST(id AS VARCHAR) AS station_code
  FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_order) = 1
) WHERE station_code = '99001'
"""
