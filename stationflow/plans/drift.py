"""How far a delivery's values depart from those of the historical file.

A column's distance is the two-sample Kolmogorov-Smirnov statistic: the largest
difference between the shares of values up to any number.  It is exact over all
values.  Running counts over a column would put all its values into one
task; here they are dealt into ranges of values, counted inside each, and
continued from the totals of the ranges before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.geo import nan_to_null
from stationflow.session import stored

MEASURES = ("lat", "lon", "capacity", "bikes", "temp_C", "precip_mm", "wind_mps")
# Stands for the historical file among the numbers of deliveries.
_BEFORE = -1


def _value_counts(rows: DataFrame, batch: F.Column) -> DataFrame:
    """How often each column has each value (null: none) in each batch."""
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in MEASURES)))
    return rows.select(batch.cast("long").alias("batch_id"), pairs.alias("pair")).groupBy("batch_id", "pair.column_name", "pair.value").agg(F.count("*").alias("n"))


def delivery_drift(historical: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per ``batch_id`` of ``deliveries`` and measured column: shares of missing values before and now, and ``distance``.

    NaN counts as missing.  ``distance`` is null where one side has no values.
    """
    counts = stored(_value_counts(historical, F.lit(_BEFORE)).unionByName(_value_counts(deliveries, F.col("batch_id"))), "value-counts")
    sizes = counts.groupBy("batch_id", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("values"))

    # Equal values of a column are in one range, whatever batch they are from.
    ranges = stored(counts.where(F.col("value").isNotNull()).repartitionByRange("column_name", "value").withColumn("range", F.spark_partition_id()), "value-ranges")
    totals = ranges.groupBy("range", "column_name", "batch_id").agg(F.sum("n").alias("n"))
    # One row for each range, column and batch: few, whatever the number of values.
    grid = totals.select("range", "column_name").distinct().join(sizes.select("column_name", "batch_id"), "column_name")
    earlier = Window.partitionBy("column_name", "batch_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = grid.join(totals, ["range", "column_name", "batch_id"], "left").withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")

    upto = Window.partitionBy("range", "column_name").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("range", "column_name", "value")
    own = Window.partitionBy("range", "column_name", "batch_id").orderBy("value")
    old = F.when(F.col("batch_id") == _BEFORE, F.col("n")).otherwise(0)
    points = ranges.select("range", "column_name", "batch_id", "n", F.sum(old).over(upto).alias("before_upto"), F.sum(old).over(same).alias("before_same"),
                           F.sum("n").over(own).alias("now_upto")).where(F.col("batch_id") != _BEFORE)
    before = starts.where(F.col("batch_id") == _BEFORE).select("range", "column_name", F.col("start").alias("before_start"))
    old_sizes = sizes.where(F.col("batch_id") == _BEFORE).select("column_name", F.col("rows").alias("old_rows"), F.col("values").alias("old_values"))
    placed = (points.join(before, ["range", "column_name"]).join(starts, ["range", "column_name", "batch_id"])
              .join(old_sizes, "column_name").join(sizes, ["column_name", "batch_id"]))
    # Between two values of the delivery its own share stands still, so the difference is largest at one of them or just before it.
    share_before = (F.col("before_start") + F.col("before_upto")) / F.col("old_values")
    share_now = (F.col("start") + F.col("now_upto")) / F.col("values")
    difference = F.greatest(F.abs(share_before - share_now),
                            F.abs(share_before - F.col("before_same") / F.col("old_values") - share_now + F.col("n") / F.col("values")))
    distances = placed.where(F.col("old_values") > 0).groupBy("batch_id", "column_name").agg(F.max(difference).alias("distance"))
    return sizes.where(F.col("batch_id") != _BEFORE).join(old_sizes, "column_name", "left").join(distances, ["batch_id", "column_name"], "left").select(
        "batch_id", "column_name", (1 - F.col("old_values") / F.col("old_rows")).alias("missing_before"),
        (1 - F.col("values") / F.col("rows")).alias("missing_now"), "distance")


# Equivalent SQL (DuckDB) over views named after the input tables.

DELIVERY_DRIFT_SQL = """
WITH b AS (SELECT column_name, v FROM snapshots
           UNPIVOT INCLUDE NULLS (v FOR column_name IN (lat, lon, capacity, bikes, "temp_C", precip_mm, wind_mps))),
d AS (SELECT batch_id, column_name, v FROM snapshot_batches
      UNPIVOT INCLUDE NULLS (v FOR column_name IN (lat, lon, capacity, bikes, "temp_C", precip_mm, wind_mps))),
old AS (SELECT column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM b),
new AS (SELECT batch_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM d),
pairs AS (SELECT DISTINCT batch_id, column_name FROM new),
points AS (
  SELECT batch_id, column_name, v, 0 AS o, count(*) AS n FROM new WHERE v IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT batch_id, column_name, v, count(*), 0 FROM pairs JOIN old USING (column_name) WHERE v IS NOT NULL GROUP BY ALL
),
shares AS (
  SELECT batch_id, column_name, sum(o) OVER w / sum(o) OVER p AS a, sum(n) OVER w / sum(n) OVER p AS b
  FROM points WINDOW p AS (PARTITION BY batch_id, column_name), w AS (PARTITION BY batch_id, column_name ORDER BY v)
)
SELECT batch_id, column_name, m.missing AS missing_before, n.missing AS missing_now, s.distance
FROM (SELECT batch_id, column_name, avg(CAST(v IS NULL AS INT)) AS missing FROM new GROUP BY ALL) n
JOIN (SELECT column_name, avg(CAST(v IS NULL AS INT)) AS missing FROM old GROUP BY ALL) m USING (column_name)
LEFT JOIN (SELECT batch_id, column_name, max(abs(a - b)) AS distance FROM shares GROUP BY ALL) s USING (batch_id, column_name)
"""
