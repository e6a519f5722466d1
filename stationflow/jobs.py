"""Runnable jobs over a folder of input tables.

Each job takes a Spark session and the folder holding ``snapshots.parquet``
and the other input tables, and returns a DataFrame.  The jobs only read
inputs and compose the library's DataFrame functions; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stationflow.plans import (analytics, core, drift, features, forecast, loads, lookups, network, quality, quarantine, repair, revisions,
                               sketches, usage)
from stationflow.session import fresh_name, scratch_path
from stationflow.sinks import jdbc
from stationflow.sinks.catalog import CatalogSink
from stationflow.sources.raw import land_once, read_raw
from stationflow.sources.tables import load_table, table_path
from stationflow.tables import RELEVE_SPEC


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "snapshots")


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station table from the first report of each station."""
    return core.station_dimension(snapshots(spark, data_dir))


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """First weather sample per grid cell and UTC hour."""
    return core.hourly_weather(snapshots(spark, data_dir))


def availability_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and free docks per station and report time."""
    return core.availability_readings(snapshots(spark, data_dir))


def station_dimension_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station attributes from each station's latest report."""
    return core.station_dimension_latest(snapshots(spark, data_dir))


def hourly_weather_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weather per grid cell and hour over distinct samples."""
    return core.hourly_weather_mean(snapshots(spark, data_dir))


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the hourly weather of its station's grid cell."""
    return core.readings_with_weather(snapshots(spark, data_dir))


def station_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, mean/min/max bikes and mean docks per station and hour."""
    return analytics.station_hourly_availability(snapshots(spark, data_dir))


def station_daily_empty_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily empty and full shares per station."""
    return analytics.station_daily_empty_full(snapshots(spark, data_dir))


def top_empty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten stations most often empty."""
    return analytics.top_empty_stations(snapshots(spark, data_dir))


def station_bike_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken and returned per station and day."""
    return analytics.station_bike_flows(snapshots(spark, data_dir))


def top_flow_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten busiest stations."""
    return analytics.top_flow_stations(snapshots(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting gaps longer than an hour."""
    return analytics.reading_gaps(snapshots(spark, data_dir))


def station_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading time per station."""
    return analytics.station_first_last_seen(snapshots(spark, data_dir))


def network_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide bikes and docks per hour."""
    return analytics.network_hourly_status(snapshots(spark, data_dir))


def cell_hourly_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes per grid cell and hour."""
    return analytics.cell_hourly_bikes(snapshots(spark, data_dir))


def station_empty_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per station and day spent empty."""
    return analytics.station_empty_minutes(snapshots(spark, data_dir))


def station_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per station and day covered by readings at most an hour apart."""
    return analytics.station_uptime_daily(snapshots(spark, data_dir))


def station_rebalancing_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to bring or take away per station and hour to reach half-full."""
    return analytics.station_rebalancing_needs(snapshots(spark, data_dir))


def weather_effect_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly change in bikes per grid cell, in rainy and in dry hours."""
    return analytics.weather_effect_by_cell(snapshots(spark, data_dir))


def station_occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy per station and hour of the day."""
    return analytics.station_occupancy_profile(snapshots(spark, data_dir))


def grid_cell_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and docks per grid cell."""
    return analytics.grid_cell_station_counts(snapshots(spark, data_dir))


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, stations and negative-dock readings per day."""
    return analytics.daily_load_summary(snapshots(spark, data_dir))


def occupancy_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of bikes with temperature and rain per station."""
    return analytics.occupancy_weather_correlation(snapshots(spark, data_dir))


def overfull_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with more bikes than capacity."""
    return analytics.overfull_readings(snapshots(spark, data_dir))


def capacity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose capacity differs from the station table."""
    return analytics.capacity_mismatches(snapshots(spark, data_dir))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per grid cell from the hourly weather table."""
    return analytics.weather_daily_summary(core.hourly_weather(snapshots(spark, data_dir)))


def snapshot_cast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw id, capacity and bike values that cannot become integers."""
    return quality.snapshot_cast_check(snapshots(spark, data_dir))


def snapshot_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required raw columns with their types and a status."""
    from stationflow.sources.raw import schema_report
    return schema_report(spark, snapshots(spark, data_dir).schema)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports sent more than once, with their number of versions."""
    return quality.duplicate_report(snapshots(spark, data_dir))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and repeated keys per delivery."""
    return quality.delivery_report(snapshots(spark, data_dir), load_table(spark, data_dir, "snapshot_batches"))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports delivered after a newer report of the same station."""
    return quality.late_rows_report(snapshots(spark, data_dir))


def station_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations opened or retired since the stored station table."""
    return quality.station_roster_changes(snapshots(spark, data_dir), load_table(spark, data_dir, "prior_station"))


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each station's name, position and capacity."""
    return quality.station_history(snapshots(spark, data_dir))


def releve_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or incomplete reading keys across stored and new rows."""
    return quality.releve_key_violations(snapshots(spark, data_dir), load_table(spark, data_dir, "prior_releve"))


def meteo_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or incomplete weather keys across stored and new rows."""
    return quality.meteo_key_violations(snapshots(spark, data_dir), load_table(spark, data_dir, "prior_meteo"))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings whose station leaves the replaced station table."""
    return quality.orphan_readings(snapshots(spark, data_dir), load_table(spark, data_dir, "prior_releve"))


def column_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values over the column limits of the relational tables."""
    return quality.column_bound_violations(snapshots(spark, data_dir))


def load_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact rows per load run, with keys repeated from earlier runs."""
    return repair.load_runs_report(load_table(spark, data_dir, "prior_releve"),
                                   load_table(spark, data_dir, "prior_meteo"))


def empty_station_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often another station with a bike is within walking distance of an empty one."""
    return network.empty_station_alternatives(snapshots(spark, data_dir))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped by the shape of their typical day."""
    return usage.station_usage_clusters(snapshots(spark, data_dir))


def frozen_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that reported the same bikes and docks for twelve hours or longer."""
    return analytics.frozen_stations(snapshots(spark, data_dir))


def station_lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that riders would have taken while each station was empty."""
    return analytics.station_lost_demand(snapshots(spark, data_dir))


def releve_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings that differ from what the raw file says."""
    return repair.releve_reconciliation(snapshots(spark, data_dir), load_table(spark, data_dir, "prior_releve"))


def releve_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings after rebuilding every day that the raw file covers."""
    sink = _fresh_sink(spark, "backfill")
    _adopt_earlier_load(spark, data_dir, sink)
    repair.releve_backfill(snapshots(spark, data_dir), sink)
    return sink.table("releve").drop("inserted_at")


def approx_distinct_stations_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stations per hour."""
    return sketches.approx_distinct_stations_hourly(snapshots(spark, data_dir))


def approx_bikes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of bikes per station."""
    return sketches.approx_bikes_quantiles(snapshots(spark, data_dir))


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations sending more than 5 % of raw rows."""
    return sketches.approx_heavy_stations(snapshots(spark, data_dir))


def station_availability_asof(spark: SparkSession, data_dir: str,
                              at: dt.datetime = dt.datetime(2025, 3, 15, 8, 0, 0)) -> DataFrame:
    """Each station's last reading at or before an instant."""
    return lookups.availability_asof(snapshots(spark, data_dir), at)


def station_by_code(spark: SparkSession, data_dir: str, code: str = "99001") -> DataFrame:
    """Store the station table sorted by code, then look one code up."""
    path = scratch_path(spark, "station-by-code")
    lookups.write_stations_by_code(core.station_dimension(snapshots(spark, data_dir)), path)
    return lookups.station_by_code(spark, path, code)


def latest_readings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Store readings laid out by day, then return each station's newest k."""
    path = scratch_path(spark, "readings-by-day")
    lookups.write_readings_by_day(core.availability_readings(snapshots(spark, data_dir), keep_ms=True), path)
    return lookups.latest_readings(spark, path, k)


def _fresh_sink(spark: SparkSession, purpose: str) -> CatalogSink:
    """A catalog namespace of its own on the session's shared storage."""
    return CatalogSink(spark, fresh_name(purpose), location=scratch_path(spark, purpose))


def _adopt_earlier_load(spark: SparkSession, data_dir: str, sink: CatalogSink) -> None:
    loads.adopt_tables(sink, *(load_table(spark, data_dir, f"prior_{name}") for name in ("station", "releve", "meteo")))


# Equivalent SQL (DuckDB) for the landed copy: every raw row once, all columns unchanged.
LAND_RAW_ONCE_SQL = "SELECT * FROM snapshots"


def land_raw_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw snapshot file at a fresh landing location and read the landed copy."""
    landing = scratch_path(spark, "landing")
    land_once(snapshots(spark, data_dir), landing)
    return read_raw(spark, landing)


def historical_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, validate and load the three tables into a new namespace; rows written per table."""
    raw = loads.open_raw(spark, table_path(data_dir, "snapshots"), scratch_path(spark, "landing"))
    return loads.historical_load(raw, _fresh_sink(spark, "historical"))


def strict_historical_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical load that writes only when every integrity check passes."""
    raw = loads.open_raw(spark, table_path(data_dir, "snapshots"))
    return loads.strict_historical_load(raw, _fresh_sink(spark, "strict")).drop("foreign_key_violations")


def strict_load_on_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical load onto an earlier load's tables, written only if all checks hold over old and new rows."""
    sink = _fresh_sink(spark, "strict_stored")
    _adopt_earlier_load(spark, data_dir, sink)
    return loads.strict_historical_load(loads.open_raw(spark, table_path(data_dir, "snapshots")), sink)


def readings_query_by_day_range(spark: SparkSession, data_dir: str, station_id: int = 99001,
                                first_day: dt.date = dt.date(2025, 3, 10), last_day: dt.date = dt.date(2025, 3, 16)) -> DataFrame:
    """Save the readings table, then read one station's readings of a range of days from it."""
    sink = _fresh_sink(spark, "readings")
    sink.ensure_namespace()
    sink.ensure_tables(limits=False)
    sink.save(core.availability_readings(snapshots(spark, data_dir)), "releve")
    return lookups.readings_of_days(sink, station_id, first_day, last_day)


def quarantining_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load what the three tables can take, and set all other raw rows aside with their reasons."""
    raw = loads.open_raw(spark, table_path(data_dir, "snapshots"))
    return quarantine.quarantining_load(raw, _fresh_sink(spark, "quarantining"), scratch_path(spark, "quarantine"))


def forecast_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each station at each full hour, and its bikes one hour later."""
    return features.forecast_feature_table(snapshots(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of each delivery depart from those of the raw file."""
    return drift.delivery_drift(snapshots(spark, data_dir), load_table(spark, data_dir, "snapshot_batches"))


def releve_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every reading after the raw file and all later deliveries."""
    path = scratch_path(spark, "revisions")
    revisions.start_revisions(spark, path)
    for batch_id, raw in loads.deliveries_of(snapshots(spark, data_dir), load_table(spark, data_dir, "snapshot_batches")):
        revisions.apply_revisions(raw, batch_id, path)
    return revisions.releve_revisions(spark, path)


def saved_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables, then count the saved station table by its three-part name."""
    sink = _fresh_sink(spark, "notebook")
    loads.historical_load(loads.open_raw(spark, table_path(data_dir, "snapshots")), sink)
    return spark.sql(f"SELECT COUNT(*) AS n FROM {sink.qualified('station')}")


def _incremental_sink(spark: SparkSession, data_dir: str) -> tuple[CatalogSink, DataFrame]:
    sink = _fresh_sink(spark, "incremental")
    _adopt_earlier_load(spark, data_dir, sink)
    deliveries = loads.deliveries_of(snapshots(spark, data_dir), load_table(spark, data_dir, "snapshot_batches"))
    report = loads.incremental_load(deliveries, sink)
    return sink, report


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the raw file and each later delivery on top of the earlier load's tables."""
    return _incremental_sink(spark, data_dir)[1]


def incremental_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station table after the incremental load."""
    return _incremental_sink(spark, data_dir)[0].table("station")


def incremental_meteo_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly weather table after the incremental load, without load times."""
    return _incremental_sink(spark, data_dir)[0].table("meteo").drop("inserted_at")


def incremental_releve_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table after the incremental load, without load times."""
    return _incremental_sink(spark, data_dir)[0].table("releve").drop("inserted_at")


def jdbc_batch_insert(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Insert the readings table into an empty relational table and read it back.

    Without ``url`` the job uses an in-memory database private to this
    Spark process.
    """
    db = jdbc.JdbcDatabase(spark, url or f"jdbc:derby:memory:{fresh_name('stationflow')};create=true")
    db.execute(jdbc.create_table_ddl(RELEVE_SPEC, primary_key=False))
    jdbc.batch_insert(db, core.availability_readings(snapshots(spark, data_dir)), "releve")
    return jdbc.without_load_time(db.read("releve"))


def station_proximity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of stations linked by hops of at most 200 metres."""
    return network.station_proximity_clusters(snapshots(spark, data_dir))


def availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-ahead forecast of available bikes per station for the last week of March 2025."""
    return forecast.availability_forecast(snapshots(spark, data_dir))


def empty_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each station runs empty within the next hour, per hour of the last week."""
    return forecast.empty_risk_classifier(snapshots(spark, data_dir))


def _repaired(spark: SparkSession, data_dir: str, table_name: str, repair_rows) -> DataFrame:
    sink = _fresh_sink(spark, "repair")
    _adopt_earlier_load(spark, data_dir, sink)
    repair.replace_table(sink, table_name, repair_rows(sink.table(table_name)))
    return sink.table(table_name)


def releve_dedup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a readings table loaded twice by one row per station and instant, the earliest loaded."""
    return _repaired(spark, data_dir, "releve", repair.releve_dedup_repair)


def meteo_dedup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a weather table loaded twice by one row per cell and hour, the earliest loaded."""
    return _repaired(spark, data_dir, "meteo", repair.meteo_dedup_repair)
