"""Readings that take corrections and keep what they said before.

A report that is sent again with other values becomes the current version of
its reading; earlier versions stay on record, each with the delivery that
brought it.  Versions are only ever added.  Each delivery has a folder of its
own, so applying one again writes the same rows to the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.plans.core import reading_rows
from stationflow.plans.loads import inspect_delivery, validate_casts
from stationflow.sources.raw import ORDER_COLUMN
from stationflow.tables import DAY_COLUMN

_KEY = ["station_id", "releve_time"]
_VALUES = ["num_bikes_available", "num_docks_available"]
_SCHEMA = ("station_id bigint, releve_time timestamp_ntz, num_bikes_available bigint, num_docks_available bigint, version int, "
           f"batch_id bigint, {DAY_COLUMN} date")


def start_revisions(spark: SparkSession, path: str) -> None:
    """Create an empty table of versions at ``path``."""
    spark.createDataFrame([], _SCHEMA).write.partitionBy("batch_id", DAY_COLUMN).parquet(path)


def apply_revisions(raw: DataFrame, batch_id: int, path: str) -> None:
    """Add the versions that delivery ``batch_id`` brings, after all deliveries with smaller numbers.

    Values that a reading had at any time before make no new version, so a
    late copy of an old report never undoes a correction.  Only stored days
    within the delivery's range are read.
    """
    uncastable, days = inspect_delivery(raw)
    if uncastable:
        validate_casts(raw)
    spark = raw.sparkSession
    held = spark.read.schema(_SCHEMA).parquet(path).where((F.col("batch_id") < batch_id) & days.holds(F.col(DAY_COLUMN)))
    sent = reading_rows(raw).where(F.col("ts_ms").isNotNull()).groupBy(*_KEY, *_VALUES).agg(F.min(ORDER_COLUMN).alias("arrival"))
    new = sent.join(held, [*_KEY, *_VALUES], "left_anti")
    versions = held.groupBy(*_KEY).agg(F.max("version").alias("last"))
    arrivals = Window.partitionBy(*_KEY).orderBy("arrival")
    numbered = new.join(versions, _KEY, "left").withColumn("version", (F.coalesce("last", F.lit(0)) + F.row_number().over(arrivals)).cast("int"))
    dated = numbered.withColumn(DAY_COLUMN, F.col("releve_time").cast("date")).drop("arrival", "last")
    # One or few files for each day.
    dated.hint("rebalance", DAY_COLUMN).write.mode("overwrite").partitionBy(DAY_COLUMN).parquet(f"{path}/batch_id={batch_id}")


def releve_revisions(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all readings, with ``is_current`` true for the last of each."""
    rows = spark.read.schema(_SCHEMA).parquet(path)
    last = F.max("version").over(Window.partitionBy(*_KEY))
    return rows.select(*_KEY, "version", *_VALUES, "batch_id", (F.col("version") == last).alias("is_current"))


# Equivalent SQL (DuckDB) over views named after the input tables.

RELEVE_REVISIONS_SQL = """
WITH d AS (SELECT CAST(0 AS BIGINT) AS batch_id, * FROM snapshots UNION ALL BY NAME SELECT * FROM snapshot_batches),
r AS (
  SELECT CAST(station_id AS BIGINT) AS station_id, epoch_ms(ts_utc) AS releve_time, CAST(trunc(bikes) AS BIGINT) AS num_bikes_available,
         CAST(trunc(capacity) AS BIGINT) - CAST(trunc(bikes) AS BIGINT) AS num_docks_available, min((batch_id, src_order)) AS arrival
  FROM d WHERE ts_utc IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT station_id, releve_time, CAST(row_number() OVER w AS INTEGER) AS version, num_bikes_available, num_docks_available,
       arrival[1] AS batch_id, row_number() OVER w = count(*) OVER (PARTITION BY station_id, releve_time) AS is_current
FROM r WINDOW w AS (PARTITION BY station_id, releve_time ORDER BY arrival)
"""
