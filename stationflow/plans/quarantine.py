"""Historical load of imperfect files: rows that a table cannot take are set aside with their reasons.

Each of the three tables leaves out the raw rows that it cannot use, so a
key's first usable row wins, and every key, reference and column limit holds
afterwards.  A row may be unusable for one table and fine for another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.casts import try_long
from stationflow.functions.geo import nan_to_null
from stationflow.plans.loads import LOAD_ORDER, build_tables
from stationflow.session import stored
from stationflow.sinks.catalog import CatalogSink
from stationflow.sources.raw import ms_column
from stationflow.tables import INT32_MAX, INT32_MIN, METEO, RELEVE, STATION, STATION_SPEC


def _listed(reasons: dict[str, Column]) -> Column:
    """The names of the conditions that hold."""
    return F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in reasons.items())))


def unusable(raw: DataFrame) -> dict[str, Column]:
    """For each table, why it cannot take a raw row, as far as the row itself tells."""
    station_id, capacity, bikes = (try_long(c, raw.schema[c].dataType) for c in ("station_id", "capacity", "bikes"))
    docks = F.try_subtract(capacity, bikes)
    no_time = ms_column(raw).isNull()

    def beyond(count: Column) -> Column:
        return ~count.between(INT32_MIN, INT32_MAX)

    no_integer = {f"{name} is no integer": value.isNull() for name, value in
                  (("station_id", station_id), ("capacity", capacity), ("bikes", bikes))}
    return {
        STATION: _listed({name: no_integer[name] for name in list(no_integer)[:2]} | {
            "name is too long": F.length("name") > STATION_SPEC.max_length["name"], "capacity is out of range": beyond(capacity)}),
        METEO: _listed({"no time": no_time, "no position": nan_to_null(F.col("lat")).isNull() | nan_to_null(F.col("lon")).isNull()}),
        RELEVE: _listed(no_integer | {
            "no time": no_time, "bikes are out of range": beyond(bikes),
            "free docks are out of range": beyond(docks) | (docks.isNull() & capacity.isNotNull() & bikes.isNotNull())}),
    }


def quarantining_load(raw: DataFrame, sink: CatalogSink, quarantine: str) -> DataFrame:
    """Write the three tables from the rows they can take and the others to ``quarantine``.

    There, each row has its ``table_name``, its ``reasons`` and, unchanged, the
    ``raw`` row.  Readings of stations that the new station table lacks are
    set aside too.  Returns one row for each table with ``rows_written`` and
    ``rows_quarantined``.
    """
    marked = raw.withColumns({f"__{name}": reasons for name, reasons in unusable(raw).items()})
    # Before the join, so that a station's readings can be split over several tasks.
    stations = stored(build_tables(marked.where(F.size(f"__{STATION}") == 0))[STATION], "usable-stations")
    known = stations.select(F.col("station_id").alias("__known"))
    number = try_long("station_id", raw.schema["station_id"].dataType)
    orphan = F.when(F.col("__known").isNull() & number.isNotNull(), F.array(F.lit("station has no usable row"))).otherwise(F.array().cast("array<string>"))
    judged = stored(marked.join(known, number == F.col("__known"), "left").withColumn(f"__{RELEVE}", F.concat(f"__{RELEVE}", orphan)).drop("__known"),
                    "judged-rows")
    aside = judged.select(
        F.explode(F.array(*(F.struct(F.lit(name).alias("table_name"), F.col(f"__{name}").alias("reasons")) for name in LOAD_ORDER))).alias("found"),
        F.struct(*raw.columns).alias("raw")).select("found.*", "raw").where(F.size("reasons") > 0)
    aside.write.mode("overwrite").partitionBy("table_name").parquet(quarantine)
    counts = {r["table_name"]: r["n"] for r in
              raw.sparkSession.read.schema(aside.schema).parquet(quarantine).groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    written = {}
    with sink:
        for name in LOAD_ORDER:
            table = stations if name == STATION else build_tables(judged.where(F.size(f"__{name}") == 0))[name]
            written[name] = sink.save(table, name, "overwrite" if name == STATION else "append")
    return raw.sparkSession.createDataFrame([(name, written[name], counts.get(name, 0)) for name in LOAD_ORDER],
                                            "table_name string, rows_written bigint, rows_quarantined bigint")


# Equivalent SQL (DuckDB) over a view named ``snapshots``.

QUARANTINING_LOAD_SQL = """
WITH r AS (
  SELECT *, CAST(station_id AS BIGINT) AS id, CAST(trunc(capacity) AS BIGINT) AS c, CAST(trunc(bikes) AS BIGINT) AS b FROM snapshots
),
s AS (SELECT *, coalesce(length(name) <= 100, true) AND c BETWEEN -2147483648 AND 2147483647 AS fits FROM r),
m AS (SELECT *, ts_utc IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AS fits FROM r),
e AS (
  SELECT *, ts_utc IS NOT NULL AND b BETWEEN -2147483648 AND 2147483647 AND c - b BETWEEN -2147483648 AND 2147483647
         AND id IN (SELECT id FROM s WHERE fits) AS fits
  FROM r
)
SELECT 'station' AS table_name, count(DISTINCT id) FILTER (fits) AS rows_written, count(*) FILTER (NOT fits) AS rows_quarantined FROM s
UNION ALL
SELECT 'meteo', count(DISTINCT (round_even(lat * 100, 0), round_even(lon * 100, 0), ts_utc // 3600000)) FILTER (fits), count(*) FILTER (NOT fits) FROM m
UNION ALL
SELECT 'releve', count(DISTINCT (id, ts_utc)) FILTER (fits), count(*) FILTER (NOT fits) FROM e
"""
