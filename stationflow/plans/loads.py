"""Historical and incremental loads of the three tables into a catalog sink.

The historical load replaces ``station`` and appends ``meteo`` and
``releve``, as a full rebuild from one raw file.  The incremental load
applies deliveries one after another and appends only keys the stored
tables do not hold yet, so replaying a delivery appends nothing and a load
stopped after any write is finished by running it again.
"""

from __future__ import annotations

import copy
import datetime as dt
import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.casts import try_long
from stationflow.functions.geo import nan_to_null
from stationflow.functions.time import ms_to_day
from stationflow.operators.checks import bound_violations, key_violations, orphans
from stationflow.plans import core
from stationflow.plans.quality import snapshot_cast_check
from stationflow.session import stored
from stationflow.sinks.catalog import CatalogSink, DayRange
from stationflow.sources.raw import REQUIRED_COLUMNS, land_once, ms_column, read_raw, require_columns
from stationflow.tables import INT32_MAX, INT32_MIN, METEO, METEO_SPEC, RELEVE, RELEVE_SPEC, STATION, STATION_SPEC

LOAD_ORDER = (STATION, METEO, RELEVE)


class InvalidInput(ValueError):
    """Raw values that cannot be converted; nothing has been written."""


def validate_casts(raw: DataFrame) -> None:
    """Fail when any station_id, capacity or bikes value of any row cannot become an integer.

    Runs as its own pass before any write: Spark evaluates lazily, so a bad
    value would otherwise surface only after earlier tables were written.
    The filter reads the checked values, so column pruning cannot skip it.
    """
    if not _inspect_values(raw)[0]:
        return
    _refuse_uncastable(raw)


def _refuse_uncastable(raw: DataFrame) -> None:
    row = snapshot_cast_check(raw).take(1)[0]
    raise InvalidInput(f"row {row['src_order']}: {row['column_name']} value {row['raw_value']!r} "
                       "cannot be cast to an integer")


def _uncastable(raw: DataFrame) -> Column:
    bad = F.lit(False)
    for c in ("station_id", "capacity", "bikes"):
        bad = bad | try_long(c, raw.schema[c].dataType).isNull()
    return bad


def _exceeding(raw: DataFrame) -> Column:
    """Whether a raw row has a name or a count beyond the column limits of the tables."""
    capacity, bikes = (try_long(c, raw.schema[c].dataType) for c in ("capacity", "bikes"))
    beyond = F.length("name") > STATION_SPEC.max_length["name"]
    for count in (capacity, bikes, F.try_subtract(capacity, bikes)):
        beyond = F.coalesce(beyond, F.lit(False)) | ~F.coalesce(count.between(INT32_MIN, INT32_MAX), F.lit(False))
    return beyond


def _inspect_values(raw: DataFrame) -> tuple[bool, bool]:
    """One aggregate pass (a single job at any size): whether any value cannot be cast, and any exceeds the limits."""
    found = raw.select(_uncastable(raw).alias("bad"), _exceeding(raw).alias("beyond")).agg(F.max("bad"), F.max("beyond")).first()
    return bool(found[0]), bool(found[1])


def build_tables(raw: DataFrame, keep_key: bool = False) -> dict[str, DataFrame]:
    """The station, meteo and releve tables of one raw input; with ``keep_key``, releve has the columns of ``core.READING_KEY``."""
    return {
        STATION: core.station_dimension(raw),
        METEO: core.hourly_weather(raw),
        RELEVE: core.availability_readings(raw, keep_key=keep_key),
    }


@dataclass(frozen=True)
class CheckedTables:
    """The three tables of one raw input whose values can all be cast, and whether any is beyond the column limits."""

    tables: dict[str, DataFrame]
    beyond: bool


def check_tables(raw: DataFrame, keep: bool = False) -> CheckedTables:
    """Check every value of ``raw``, then build its three tables.

    With ``keep`` they are computed once and stored, for loads that run more
    than once in a session: into several sinks, or again after a stop.
    """
    uncastable, beyond = _inspect_values(raw)
    if uncastable:
        _refuse_uncastable(raw)
    tables = build_tables(raw)
    if keep:
        tables = {name: stored(table, f"new-{name}") for name, table in tables.items()}
    return CheckedTables(tables, beyond)


def open_raw(spark: SparkSession, raw_path: str, landing_path: str | None = None) -> DataFrame:
    """Read the raw snapshots, first landing a copy at ``landing_path`` when one is given."""
    if landing_path is not None:
        land_once(read_raw(spark, raw_path), landing_path)
        raw_path = landing_path
    raw = read_raw(spark, raw_path)
    require_columns(raw, REQUIRED_COLUMNS)
    return raw


def _report(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def _write_tables(tables: dict[str, DataFrame], sink: CatalogSink) -> list[tuple[str, int]]:
    """Overwrite station, append meteo and releve; rows written to each."""
    modes = {STATION: "overwrite", METEO: "append", RELEVE: "append"}
    with sink:
        return [(name, sink.save(tables[name], name, modes[name])) for name in LOAD_ORDER]


class RunLog:
    """Which tables each load has written, kept in the namespace of its tables.

    A load has a start time, which its fact rows carry as ``inserted_at``, and
    is finished once all three tables are listed.  Starting it again with the
    same ``source`` continues the last load if that is unfinished.
    """

    TABLE = "load_run"

    def __init__(self, sink: CatalogSink, source: str) -> None:
        self.spark, self.source, self.table = sink.spark, source, f"{sink.namespace}.{self.TABLE}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (source STRING, started BIGINT, table_name STRING, rows_written BIGINT) USING {sink.fmt}")
        self.spark.catalog.refreshTable(self.table)
        last = (self.spark.table(self.table).where(F.col("source") == source).groupBy("started")
                .agg(F.map_from_entries(F.collect_set(F.when(F.col("table_name").isNotNull(), F.struct("table_name", "rows_written")))).alias("written"))
                .orderBy(F.desc("started")).first())
        self.written: dict[str, int] = last["written"] if last else {}
        self.resumed = bool(last) and len(self.written) < len(LOAD_ORDER)
        if self.resumed:
            self.started = last["started"]
        else:
            self.written, self.started = {}, time.time_ns() // 1000
            self._note(None, None)

    def _note(self, table_name: str | None, rows: int | None) -> None:
        schema = "source string, started bigint, table_name string, rows_written bigint"
        self.spark.createDataFrame([(self.source, self.started, table_name, rows)], schema).coalesce(1).write.insertInto(self.table)

    @property
    def load_time(self) -> dt.datetime:
        return dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(microseconds=self.started)

    def finished(self, table_name: str, rows: int) -> None:
        self.written[table_name] = rows
        self._note(table_name, rows)


def _write_resumably(tables: dict[str, DataFrame], sink: CatalogSink, source: str) -> list[tuple[str, int]]:
    """``_write_tables``, skipping the tables that a stopped load of the same source has finished."""
    log, sink = RunLog(sink, source), copy.copy(sink)
    sink.load_time = log.load_time
    for name in LOAD_ORDER:
        if name in log.written:
            continue
        if log.resumed and name != STATION:
            # The load may have stopped within this write, or after it.
            sink.remove_load(name)
        log.finished(name, sink.save(tables[name], name, "overwrite" if name == STATION else "append"))
    return [(name, log.written[name]) for name in LOAD_ORDER]


def historical_load(raw: DataFrame | CheckedTables, sink: CatalogSink, source: str | None = None) -> DataFrame:
    """Rebuild all three tables from ``raw``: overwrite station, append meteo, append releve.

    Returns one row per table with the rows written.  Nothing is written
    when a raw value cannot be cast.  Missing tables are created with their
    column limits, unless ``raw`` itself has values beyond them.

    ``source`` names the file.  With it, a load that stopped part-way is
    finished by running it again, and stores no row twice; after a finished
    load, another run appends again.  Runs that share the result of
    ``check_tables`` read the file only once between them.
    """
    new = raw if isinstance(raw, CheckedTables) else check_tables(raw)
    sink.ensure_namespace()
    sink.ensure_tables(limits=not new.beyond)
    written = _write_resumably(new.tables, sink, source) if source else _write_tables(new.tables, sink)
    return _report(sink.spark, written, "table_name string, rows_written bigint")


def integrity_counts(tables: dict[str, DataFrame], sink: CatalogSink) -> dict[str, tuple[int, int, int]]:
    """Per new table: keys, references and column limits that would be broken after the load.

    Fact tables are appended to, so their keys and references are checked over
    stored and new rows together; the new station table replaces the stored one.
    """
    readings = sink.table(RELEVE).select("station_id", "releve_time").unionByName(tables[RELEVE].select("station_id", "releve_time"))
    cells = [*core.METEO_KEY]
    weather = comparable_keys(METEO, sink.table(METEO)).select(*cells).unionByName(
        comparable_keys(METEO, tables[METEO]).select(*cells))
    return {
        STATION: (key_violations(tables[STATION].select("station_id"), ["station_id"]).count(), 0,
                  bound_violations(tables[STATION], STATION_SPEC).count()),
        METEO: (key_violations(weather, cells).count(), 0, 0),
        RELEVE: (key_violations(readings, ["station_id", "releve_time"]).count(),
                 orphans(readings, tables[STATION], "station_id", "readings").count(),
                 bound_violations(tables[RELEVE], RELEVE_SPEC, time_column="releve_time").count()),
    }


def strict_historical_load(raw: DataFrame, sink: CatalogSink) -> DataFrame:
    """Historical load that writes only when every key, reference and column limit would hold afterwards.

    The new tables are built once and stored; the checks and the writes read
    them from there.  Loading the same file again therefore writes nothing:
    its readings are stored already.
    """
    validate_casts(raw)
    tables = {name: stored(table, f"new-{name}") for name, table in build_tables(raw).items()}
    with sink:
        counts = integrity_counts(tables, sink)
    clean = not any(n for found in counts.values() for n in found)
    if clean:
        _write_tables(tables, sink)
    return _report(raw.sparkSession, [(name, *counts[name], clean) for name in LOAD_ORDER],
                   "table_name string, key_violations bigint, foreign_key_violations bigint, "
                   "bound_violations bigint, written boolean")


def _null_safe_on(left: DataFrame, right: DataFrame, key: Iterable[str]) -> Column:
    condition = F.lit(True)
    for k in key:
        condition = condition & left[k].eqNullSafe(right[k])
    return condition


def unseen(new_rows: DataFrame, held: DataFrame, key: list[str], never_null: bool = False) -> DataFrame:
    """Rows of ``new_rows`` whose key the stored table does not hold; null parts match each other.

    ``never_null`` says that ``new_rows`` have no null parts, so a plain join does.
    """
    stored_keys = held.select(*key)
    if never_null:
        return new_rows.join(stored_keys, key, "left_anti")
    return new_rows.join(stored_keys, _null_safe_on(new_rows, stored_keys, key), "left_anti")


def comparable_keys(name: str, table: DataFrame) -> DataFrame:
    """Stored rows with their keys as new rows have them (NaN cell parts as null)."""
    if name == METEO:
        return table.withColumns({"lat_zone": nan_to_null(F.col("lat_zone")),
                                  "lon_zone": nan_to_null(F.col("lon_zone"))})
    return table


TABLE_KEYS = {STATION: ["station_id"], METEO: list(core.METEO_KEY), RELEVE: ["station_id", "releve_time"]}


def inspect_delivery(raw: DataFrame) -> tuple[bool, DayRange]:
    """One pass over a delivery, to one row: whether any value cannot be cast, and its days."""
    day = ms_to_day(ms_column(raw))
    found = raw.select(day.alias("d"), _uncastable(raw).alias("bad")).agg(
        F.max("bad").alias("bad"), F.min("d").alias("first"), F.max("d").alias("last"),
        F.max(F.col("d").isNull()).alias("timeless")).first()
    return bool(found["bad"]), DayRange(found["first"], found["last"], bool(found["timeless"]))


def stored_for(sink: CatalogSink, name: str, days: DayRange) -> DataFrame:
    """The stored rows a delivery's keys can clash with: only its range of days for fact tables.

    A key holds its time, so a stored row with another day never matches.
    """
    if name == STATION:
        return comparable_keys(name, sink.table(name))
    return comparable_keys(name, sink.table(name, days=days))


def apply_delivery(raw: DataFrame, sink: CatalogSink) -> dict[str, int]:
    """Append one delivery's unseen keys to the three stored tables; returns rows appended.

    Fact rows are compared only with the stored partitions of the days the
    delivery covers, so the cost follows the delivery, not the table.
    """
    has_bad, days = inspect_delivery(raw)
    if has_bad:
        validate_casts(raw)
    tables = build_tables(raw, keep_key=True)
    appended = {}
    for name in LOAD_ORDER:
        held = stored_for(sink, name, days)
        if name == RELEVE:
            new_rows = unseen(tables[name], core.with_time_key(held), core.READING_KEY, never_null=True)
        else:
            new_rows = unseen(tables[name], held, TABLE_KEYS[name])
        appended[name] = sink.save(new_rows, name, "append")
    return appended


def incremental_load(deliveries: Iterable[tuple[int, DataFrame]], sink: CatalogSink) -> DataFrame:
    """Apply deliveries in order on top of the stored tables, appending unseen keys only.

    Stored rows are never changed and ``station`` is never replaced.  The
    stored tables are the only state: a stopped load is finished by running
    it again with the same deliveries, and a replayed delivery appends nothing.
    Missing tables are created without column limits, as later deliveries may exceed them.
    """
    report = []
    spark = None
    sink.ensure_namespace()
    sink.ensure_tables(limits=False)
    with sink:
        for batch_id, raw in deliveries:
            spark = raw.sparkSession
            appended = apply_delivery(raw, sink)
            report.extend((int(batch_id), name, appended[name]) for name in LOAD_ORDER)
    spark = spark or sink.spark
    return _report(spark, report, "batch_id bigint, table_name string, rows_appended bigint")


def deliveries_of(snapshots: DataFrame, batches: DataFrame) -> list[tuple[int, DataFrame]]:
    """The initial file as delivery 0, then each later delivery in ``batch_id`` order.

    Only the distinct delivery numbers are brought to the driver.  The later
    deliveries are laid out by number first, because each is read several times.
    """
    batches = stored(batches, "deliveries", "batch_id")
    ids = sorted(r["batch_id"] for r in batches.select("batch_id").distinct().collect())
    later = [(int(b), batches.where(F.col("batch_id") == b).drop("batch_id")) for b in ids]
    return [(0, snapshots)] + later


def adopt_tables(sink: CatalogSink, station: DataFrame, releve: DataFrame, meteo: DataFrame) -> None:
    """Start a sink's tables from an earlier load's exported tables, rows unchanged even beyond the column limits."""
    sink.ensure_namespace()
    sink.ensure_tables(limits=False)
    with sink:
        sink.save(station, STATION, "overwrite")
        sink.save(releve, RELEVE, "overwrite")
        sink.save(meteo, METEO, "overwrite")


# Equivalent SQL (DuckDB) over views named after the input tables.  The
# incremental statements apply all deliveries at once: a key's first row over
# every delivery is appended unless an earlier load stored that key.

HISTORICAL_LOAD_SQL = """
SELECT 'station' AS table_name, count(DISTINCT CAST(station_id AS BIGINT)) AS rows_written FROM snapshots
UNION ALL
SELECT 'meteo', count(*) FROM (
  SELECT DISTINCT round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS la,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lo,
         date_trunc('hour', epoch_ms(ts_utc)) AS t
  FROM snapshots)
UNION ALL
SELECT 'releve', count(*) FROM (SELECT DISTINCT CAST(station_id AS BIGINT), ts_utc FROM snapshots)
"""

_ALL_DELIVERIES = """
d AS (
  SELECT CAST(0 AS BIGINT) AS batch_id, * FROM snapshots
  UNION ALL BY NAME SELECT * FROM snapshot_batches
),
new_station AS (
  SELECT batch_id, CAST(station_id AS BIGINT) AS station_id, name, lat, lon,
         CAST(trunc(capacity) AS BIGINT) AS capacity, CAST(CAST(station_id AS BIGINT) AS VARCHAR) AS station_code
  FROM d
  QUALIFY row_number() OVER (PARTITION BY CAST(station_id AS BIGINT) ORDER BY src_order) = 1
),
new_meteo AS (
  SELECT batch_id,
         round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS lat_zone,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lon_zone,
         date_trunc('hour', epoch_ms(ts_utc)) AS meteo_time,
         temp_C AS temperature, precip_mm AS precipitation, wind_mps AS wind_speed
  FROM d
  QUALIFY row_number() OVER (PARTITION BY lat_zone, lon_zone, meteo_time ORDER BY src_order) = 1
),
new_releve AS (
  SELECT batch_id, CAST(station_id AS BIGINT) AS station_id,
         CAST(trunc(bikes) AS BIGINT) AS num_bikes_available,
         CAST(trunc(capacity) AS BIGINT) - CAST(trunc(bikes) AS BIGINT) AS num_docks_available,
         epoch_ms(ts_utc) AS releve_time
  FROM d
  QUALIFY row_number() OVER (PARTITION BY CAST(station_id AS BIGINT), ts_utc ORDER BY src_order) = 1
),
add_station AS (
  SELECT * FROM new_station n
  WHERE NOT EXISTS (SELECT 1 FROM prior_station p WHERE p.station_id = n.station_id)
),
add_meteo AS (
  SELECT * FROM new_meteo n
  WHERE NOT EXISTS (
    SELECT 1 FROM prior_meteo p
    WHERE (CASE WHEN isnan(p.lat_zone) THEN NULL ELSE p.lat_zone END) IS NOT DISTINCT FROM n.lat_zone
      AND (CASE WHEN isnan(p.lon_zone) THEN NULL ELSE p.lon_zone END) IS NOT DISTINCT FROM n.lon_zone
      AND p.meteo_time IS NOT DISTINCT FROM n.meteo_time)
),
add_releve AS (
  SELECT * FROM new_releve n
  WHERE NOT EXISTS (
    SELECT 1 FROM prior_releve p
    WHERE p.station_id IS NOT DISTINCT FROM n.station_id AND p.releve_time IS NOT DISTINCT FROM n.releve_time)
)
"""

INCREMENTAL_STATION_STATE_SQL = "WITH" + _ALL_DELIVERIES + """
SELECT station_id, name, lat, lon, capacity, station_code FROM prior_station
UNION ALL
SELECT station_id, name, lat, lon, capacity, station_code FROM add_station
"""

INCREMENTAL_METEO_STATE_SQL = "WITH" + _ALL_DELIVERIES + """
SELECT lat_zone, lon_zone, meteo_time, temperature, precipitation, wind_speed FROM prior_meteo
UNION ALL
SELECT lat_zone, lon_zone, meteo_time, temperature, precipitation, wind_speed FROM add_meteo
"""

INCREMENTAL_RELEVE_STATE_SQL = "WITH" + _ALL_DELIVERIES + """
SELECT station_id, num_bikes_available, num_docks_available, releve_time FROM prior_releve
UNION ALL
SELECT station_id, num_bikes_available, num_docks_available, releve_time FROM add_releve
"""

INCREMENTAL_LOAD_SQL = "WITH" + _ALL_DELIVERIES + """,
appended AS (
  SELECT batch_id, 'station' AS table_name FROM add_station
  UNION ALL SELECT batch_id, 'meteo' FROM add_meteo
  UNION ALL SELECT batch_id, 'releve' FROM add_releve
),
grid AS (
  SELECT b.batch_id, t.table_name
  FROM (SELECT DISTINCT batch_id FROM d) b,
       (VALUES ('station'), ('meteo'), ('releve')) t(table_name)
)
SELECT g.batch_id, g.table_name, count(a.batch_id) AS rows_appended
FROM grid g LEFT JOIN appended a ON a.batch_id = g.batch_id AND a.table_name = g.table_name
GROUP BY 1, 2
"""

LOAD_RESTART_SQL = "WITH" + _ALL_DELIVERIES + """
SELECT 'station' AS table_name, (SELECT count(*) FROM prior_station) + (SELECT count(*) FROM add_station) AS rows
UNION ALL
SELECT 'meteo', (SELECT count(*) FROM prior_meteo) + (SELECT count(*) FROM add_meteo)
UNION ALL
SELECT 'releve', (SELECT count(*) FROM prior_releve) + (SELECT count(*) FROM add_releve)
"""

STRICT_LOAD_ON_STORED_SQL = """
WITH s AS (
  SELECT id AS station_id, name, CAST(trunc(capacity) AS BIGINT) AS capacity, CAST(id AS VARCHAR) AS station_code
  FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_order) = 1
),
w AS (
  SELECT DISTINCT round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS a,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS b,
         date_trunc('hour', epoch_ms(ts_utc)) AS t
  FROM snapshots
  UNION ALL
  SELECT CASE WHEN isnan(lat_zone) THEN NULL ELSE lat_zone END, CASE WHEN isnan(lon_zone) THEN NULL ELSE lon_zone END, meteo_time
  FROM prior_meteo
),
new_r AS (
  SELECT id AS station_id, epoch_ms(ts_utc) AS releve_time, CAST(trunc(bikes) AS BIGINT) AS bikes,
         CAST(trunc(capacity) AS BIGINT) - CAST(trunc(bikes) AS BIGINT) AS docks
  FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id, ts_utc ORDER BY src_order) = 1
),
r AS (SELECT station_id, releve_time FROM new_r UNION ALL SELECT station_id, releve_time FROM prior_releve),
c AS (
  SELECT 'station' AS table_name,
         (SELECT count(*) FROM (SELECT station_id FROM s GROUP BY 1 HAVING count(*) > 1 OR station_id IS NULL)) AS key_violations,
         0 AS foreign_key_violations,
         (SELECT count(*) FILTER (WHERE length(station_code) > 60) + count(*) FILTER (WHERE length(name) > 100)
                 + count(*) FILTER (WHERE capacity NOT BETWEEN -2147483648 AND 2147483647) FROM s) AS bound_violations
  UNION ALL
  SELECT 'meteo',
         (SELECT count(*) FROM (SELECT a, b, t FROM w GROUP BY ALL HAVING count(*) > 1 OR a IS NULL OR b IS NULL OR t IS NULL)), 0, 0
  UNION ALL
  SELECT 'releve',
         (SELECT count(*) FROM (SELECT station_id, releve_time FROM r GROUP BY ALL
                                HAVING count(*) > 1 OR station_id IS NULL OR releve_time IS NULL)),
         (SELECT count(DISTINCT station_id) FROM r WHERE station_id NOT IN (SELECT station_id FROM s)),
         (SELECT count(*) FILTER (WHERE bikes NOT BETWEEN -2147483648 AND 2147483647)
                 + count(*) FILTER (WHERE docks NOT BETWEEN -2147483648 AND 2147483647) FROM new_r)
)
SELECT *, (SELECT sum(key_violations + foreign_key_violations + bound_violations) FROM c) = 0 AS written FROM c
"""

SAVED_STATION_COUNT_SQL = """
SELECT count(DISTINCT CAST(station_id AS BIGINT)) AS n FROM snapshots
"""

STRICT_HISTORICAL_LOAD_SQL = """
WITH s AS (
  SELECT id AS station_id, name, CAST(trunc(capacity) AS BIGINT) AS capacity, CAST(id AS VARCHAR) AS station_code
  FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_order) = 1
),
w AS (
  SELECT DISTINCT round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS lat_zone,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lon_zone,
         date_trunc('hour', epoch_ms(ts_utc)) AS meteo_time
  FROM snapshots
),
r AS (
  SELECT id AS station_id, epoch_ms(ts_utc) AS releve_time,
         CAST(trunc(bikes) AS BIGINT) AS bikes,
         CAST(trunc(capacity) AS BIGINT) - CAST(trunc(bikes) AS BIGINT) AS docks
  FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id, ts_utc ORDER BY src_order) = 1
),
c AS (
  SELECT 'station' AS table_name,
         (SELECT count(*) FROM (SELECT station_id FROM s GROUP BY 1 HAVING count(*) > 1 OR station_id IS NULL))
           AS key_violations,
         (SELECT count(*) FILTER (WHERE length(station_code) > 60) + count(*) FILTER (WHERE length(name) > 100)
                 + count(*) FILTER (WHERE capacity NOT BETWEEN -2147483648 AND 2147483647) FROM s)
           AS bound_violations
  UNION ALL
  SELECT 'meteo',
         (SELECT count(*) FROM w WHERE lat_zone IS NULL OR lon_zone IS NULL OR meteo_time IS NULL), 0
  UNION ALL
  SELECT 'releve',
         (SELECT count(*) FROM r WHERE station_id IS NULL OR releve_time IS NULL),
         (SELECT count(*) FILTER (WHERE bikes NOT BETWEEN -2147483648 AND 2147483647)
                 + count(*) FILTER (WHERE docks NOT BETWEEN -2147483648 AND 2147483647) FROM r)
)
SELECT table_name, key_violations, bound_violations,
       (SELECT sum(key_violations + bound_violations) FROM c) = 0 AS written
FROM c
"""
