"""Integrity checks that a relational database would enforce with constraints.

Parquet and catalog tables accept any rows, so primary keys, foreign keys and
column limits become jobs that return the violating rows.  Each check is one
aggregation or one filter pass; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.tables import INT32_MAX, INT32_MIN, TableSpec


def key_violations(rows: DataFrame, key: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Keys that occur more than once or have a null part, with how often they occur.

    Null parts group together; callers turn NaN into null first where NaN
    should count as missing.  Spark aggregates partially before the shuffle,
    so a key repeated many times costs one row per map task.
    """
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name))
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return counts.where((F.col(count_name) > 1) | any_null)


def orphans(child: DataFrame, parent: DataFrame, column: str, count_name: str) -> DataFrame:
    """Values of ``column`` in ``child`` missing from ``parent``, with their row counts.

    The child is counted per value first, so the anti-join only moves one row
    per value.
    """
    counts = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.join(parent.select(column), column, "left_anti")


def _as_text(c: Column) -> Column:
    return c.cast("string")


def bound_violations(rows: DataFrame, spec: TableSpec, id_column: str = "station_id",
                     time_column: str | None = None) -> DataFrame:
    """Values too long for their ``VARCHAR(n)`` or outside the 32-bit range of an ``INTEGER``.

    Lengths count Unicode code points as stored.  Null values never violate.
    One output row per violating row and column: table_name, column_name,
    the row's id and time, and the value as text.
    """
    checks = []
    for column, limit in spec.max_length.items():
        checks.append(F.struct(F.lit(column).alias("column_name"),
                               (F.length(F.col(column)) > limit).alias("bad"),
                               _as_text(F.col(column)).alias("value")))
    for column in spec.int32_columns:
        checks.append(F.struct(F.lit(column).alias("column_name"),
                               (~F.col(column).between(INT32_MIN, INT32_MAX)).alias("bad"),
                               _as_text(F.col(column)).alias("value")))
    if not checks:
        return rows.sparkSession.createDataFrame(
            [], "table_name string, column_name string, station_id bigint, releve_time timestamp_ntz, value string")
    time = F.col(time_column) if time_column else F.lit(None).cast("timestamp_ntz")
    exploded = rows.select(F.col(id_column).alias("station_id"), time.alias("releve_time"),
                           F.explode(F.array(*checks)).alias("check"))
    return exploded.where(F.col("check.bad")).select(
        F.lit(spec.name).alias("table_name"),
        F.col("check.column_name").alias("column_name"),
        "station_id", "releve_time",
        F.col("check.value").alias("value"),
    )
