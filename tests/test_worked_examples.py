"""Every analysis on one small table, with results worked out by hand.

The made-up reports of two stations hold a re-sent report with other values,
a renamed and enlarged station, more bikes than docks, a silence over
midnight and a report without a time.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from stationflow.plans import analytics, core, drift, features, lookups, quality, quarantine, revisions
from stationflow.session import fresh_name
from stationflow.sinks.catalog import CatalogSink

SCHEMA = ("src_order bigint, station_id string, name string, lat double, lon double, capacity double, bikes double, "
          "ts_utc bigint, temp_C double, precip_mm double, wind_mps double")


def at(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute)


def ms(time: dt.datetime | None) -> int | None:
    return time and int((time - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
ROWS = [  # order, id, name, lon, capacity, bikes, time, weather
    (0, "1", "A", 6.001, 10, 4, at(10), 5.0, 0.0, 2.0),
    (1, "1", "A", 6.001, 10, 0, at(10, 30), 6.0, 1.0, 3.0),
    (2, "2", "B", 6.002, 8, 8, at(10, 15), 7.0, 0.5, 1.0),
    (3, "1", "A", 6.001, 10, 0, at(11, 20), 8.0, 0.0, 4.0),
    (4, "01", "A2", 6.001, 12, 3, at(13), 9.0, 2.0, 5.0),
    (5, "2", "B", 6.002, 8, 9, at(11), 4.0, 0.0, 1.0),
    (6, "1", "A", 6.001, 10, 7, at(10), 10.0, 0.0, 2.0),
    (7, "2", "B", 6.002, 8, 2, at(0, 30, 2), 1.0, 3.0, 6.0),
    (8, "2", "B", 6.002, 8, 5, None, 2.0, 0.0, 1.0),
]


def reports(spark, rows):
    return spark.createDataFrame([(o, i, n, 46.001, lon, float(c), float(b), ms(t), *w) for o, i, n, lon, c, b, t, *w in rows], SCHEMA)


@pytest.fixture(scope="module")
def raw(spark):
    return reports(spark, ROWS).repartition(3).cache()


def in_order(rows) -> list[tuple]:
    plain = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row) for row in rows]
    return sorted(plain, key=lambda row: [(v is None, str(v)) for v in row])


CELL = (46.0, 6.0)
EXPECTED = {
    core.station_dimension_latest: [(1, "A2", 46.001, 6.001, 12, "1"), (2, "B", 46.001, 6.002, 8, "2")],
    core.hourly_weather_mean: [
        (*CELL, at(10), 4, 7.0, 0.375, 2.0), (*CELL, at(11), 2, 6.0, 0.0, 2.5), (*CELL, at(13), 1, 9.0, 2.0, 5.0),
        (*CELL, at(0, day=2), 1, 1.0, 3.0, 6.0), (*CELL, None, 1, 2.0, 0.0, 1.0)],
    core.readings_with_weather: [
        (1, at(10), 4, 6, *CELL, 5.0, 0.0, 2.0), (1, at(10, 30), 0, 10, *CELL, 5.0, 0.0, 2.0), (1, at(11, 20), 0, 10, *CELL, 8.0, 0.0, 4.0),
        (1, at(13), 3, 9, *CELL, 9.0, 2.0, 5.0), (2, at(10, 15), 8, 0, *CELL, 5.0, 0.0, 2.0), (2, at(11), 9, -1, *CELL, 8.0, 0.0, 4.0),
        (2, at(0, 30, 2), 2, 6, *CELL, 1.0, 3.0, 6.0), (2, None, 5, 3, *CELL, None, None, None)],
    analytics.station_hourly_availability: [
        (1, at(10), 2, 2.0, 0, 4, 8.0), (1, at(11), 1, 0.0, 0, 0, 10.0), (1, at(13), 1, 3.0, 3, 3, 9.0),
        (2, at(10), 1, 8.0, 8, 8, 0.0), (2, at(11), 1, 9.0, 9, 9, -1.0), (2, at(0, day=2), 1, 2.0, 2, 2, 6.0)],
    analytics.station_daily_empty_full: [(1, D1, 4, 2, 0, 0.5, 0.0), (2, D1, 2, 0, 2, 0.0, 1.0), (2, D2, 1, 0, 0, 0.0, 0.0)],
    analytics.top_empty_stations: [(D1, 1, 1, 0.5, 2, 4), (D1, 2, 2, 0.0, 0, 2), (D2, 1, 2, 0.0, 0, 1)],
    analytics.station_bike_flows: [(1, D1, 3, 3, 4), (2, D1, 1, 1, 0), (2, D2, 1, 0, 7)],
    analytics.top_flow_stations: [(D1, 1, 1, 7), (D1, 2, 2, 1), (D2, 1, 2, 7)],
    analytics.reading_gaps: [(1, at(11, 20), at(13), 100.0), (2, at(11), at(0, 30, 2), 810.0)],
    analytics.station_first_last_seen: [(1, 4, at(10), at(13)), (2, 4, at(10, 15), at(0, 30, 2))],
    analytics.network_hourly_status: [(at(10), 2, 8, 10), (at(11), 2, 9, 9), (at(13), 1, 3, 9), (at(0, day=2), 1, 2, 6)],
    analytics.cell_hourly_bikes: [(*CELL, at(10), 2, 8), (*CELL, at(11), 2, 9), (*CELL, at(13), 1, 3), (*CELL, at(0, day=2), 1, 2)],
    # Station 1 was empty from 10:30 to 13:00.
    analytics.station_empty_minutes: [(1, D1, 150.0)],
    analytics.station_uptime_daily: [(1, D1, 80.0, 80 / 1440), (2, D1, 45.0, 45 / 1440)],
    # From 10 to 11 o'clock station 1 stayed at 0 and station 2 went from 8 to 9, without rain.
    analytics.weather_effect_by_cell: [(*CELL, 0, None, None, 2, 0.5, 0.5)],
    analytics.grid_cell_station_counts: [(*CELL, 2, 18)],
    analytics.daily_load_summary: [(D1, 6, 2, 4.0, 1), (D2, 1, 1, 2.0, 0)],
    analytics.overfull_readings: [(2, 9, -1, at(11))],
    analytics.capacity_mismatches: [(1, at(13), 12, 10)],
    quality.duplicate_report: [(1, ms(at(10)), 2, 2)],
    quality.late_rows_report: [(6, 1, ms(at(10)), 3 * 3_600_000)],
    quality.station_history: [
        (1, at(10), at(13), "A", 46.001, 6.001, 10), (1, at(13), None, "A2", 46.001, 6.001, 12), (2, at(10, 15), None, "B", 46.001, 6.002, 8)],
    # hour, bikes and docks then, bikes 1, 24 and 168 hours ago, weather of the hour before, bikes an hour later
    features.forecast_feature_table: [
        (1, at(10), 4, 6, None, None, None, None, None, None, 0), (1, at(11), 0, 10, 4, None, None, 5.0, 0.0, 2.0, 0),
        (1, at(12), 0, 10, 0, None, None, 8.0, 0.0, 4.0, 3), (1, at(13), 3, 9, 0, None, None, None, None, None, 3),
        (1, at(14), 3, 9, 3, None, None, 9.0, 2.0, 5.0, None), (2, at(11), 9, -1, None, None, None, 5.0, 0.0, 2.0, 9),
        (2, at(12), 9, -1, 9, None, None, 8.0, 0.0, 4.0, None), (2, at(1, day=2), 2, 6, None, None, None, 1.0, 3.0, 6.0, None)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_results_worked_out_by_hand(raw, job):
    assert in_order(job(raw).collect()) == in_order(EXPECTED[job])


def test_daily_weather(raw):
    found = analytics.weather_daily_summary(core.hourly_weather(raw)).collect()
    assert in_order(found) == in_order([(*CELL, D1, 3, 5.0, 9.0, 2.0, 5.0), (*CELL, D2, 1, 1.0, 1.0, 3.0, 6.0)])


def test_status_at_an_instant(raw):
    assert in_order(lookups.availability_asof(raw, at(11)).collect()) == [(1, 0, 10, at(10, 30)), (2, 9, -1, at(11))]


def test_deliveries_and_roster(spark, raw):
    later = spark.createDataFrame([(1, 9, "2", ms(at(10, 15))), (1, 10, "3", ms(at(12)))], "batch_id long, src_order long, station_id string, ts_utc long")
    assert in_order(quality.delivery_report(raw, later).collect()) == [(0, 9, 1, 8), (1, 2, 1, 1)]
    held = spark.createDataFrame([(2, "B before"), (5, "Gone")], "station_id long, name string")
    assert in_order(quality.station_roster_changes(raw, held).collect()) == [(1, "new", "A"), (5, "retired", "Gone")]


def test_unusable_rows_are_set_aside_with_their_reasons(spark, tmp_path):
    nan = float("nan")
    rows = [(0, "1", "n" * 101, 46.0, 6.0, 10.0, 1.0, ms(at(10)), 1.0, 0.0, 1.0), (1, "1", "fits", 46.0, 6.0, 10.0, 2.0, ms(at(11)), 1.0, 0.0, 1.0),
            (2, "2", None, 46.0, 6.0, 2.0**32, 3.0, ms(at(12)), 1.0, 0.0, 1.0), (3, "x", "no number", 46.0, 6.0, 5.0, 1.0, ms(at(12)), 1.0, 0.0, 1.0),
            (4, "1", "later", nan, 6.0, 10.0, 1.0, None, 1.0, 0.0, 1.0), (5, "1", "later", 46.0, 6.0, 10.0, nan, ms(at(13)), 1.0, 0.0, 1.0)]
    raw, sink = spark.createDataFrame(rows, SCHEMA), CatalogSink(spark, fresh_name("aside"), location=str(tmp_path / "store"))
    report = quarantine.quarantining_load(raw, sink, str(tmp_path / "aside")).collect()
    assert in_order(report) == [("meteo", 4, 1), ("releve", 2, 4), ("station", 1, 3)]
    aside = spark.read.parquet(str(tmp_path / "aside"))
    found = {(r["table_name"], r["raw"]["src_order"]): r["reasons"] for r in aside.collect()}
    assert found == {
        ("station", 0): ["name is too long"], ("station", 2): ["capacity is out of range"], ("station", 3): ["station_id is no integer"],
        ("meteo", 4): ["no time", "no position"], ("releve", 2): ["free docks are out of range", "station has no usable row"],
        ("releve", 3): ["station_id is no integer"], ("releve", 4): ["no time"], ("releve", 5): ["bikes is no integer"]}
    assert in_order(aside.select("raw.*").distinct().collect()) == in_order(rows[i] for i in (0, 2, 3, 4, 5))
    assert [r["name"] for r in sink.table("station").collect()] == ["fits"]


def test_corrections_become_current_and_old_values_stay(spark, tmp_path):
    def sent(order: int, bikes: int, time: dt.datetime | None = at(10)):
        return (order, "1", "A", 6.0, 10, bikes, time, 1.0, 0.0, 1.0)

    path = str(tmp_path / "revisions")
    revisions.start_revisions(spark, path)
    deliveries = [[sent(0, 5), sent(1, 7), sent(2, 5), sent(3, 1, None)], [sent(4, 5), sent(5, 9), sent(6, 3, at(12))], [sent(7, 7)]]
    for number in (0, 1, 1, 2):  # the second delivery is applied twice
        revisions.apply_revisions(reports(spark, deliveries[number]), number, path)
    assert in_order(revisions.releve_revisions(spark, path).collect()) == [
        (1, at(10), 1, 5, 5, 0, False), (1, at(10), 2, 7, 3, 0, False), (1, at(10), 3, 9, 1, 1, True), (1, at(12), 1, 3, 7, 1, True)]


def test_drift_of_a_delivery(spark, raw):
    columns = ", ".join(f"{c} double" for c in drift.MEASURES)
    # Bikes before: 0, 0, 2, 3, 4, 5, 7, 8, 9.  Up to 3 it is 4 of 9 there and all here.
    rows = [(1, 46.001, 7.0, None, float(b), 5.0, float("nan"), 1.0) for b in (0, 0, 3, 3)]
    found = drift.delivery_drift(raw, spark.createDataFrame(rows, f"batch_id long, {columns}")).collect()
    by_column = {r["column_name"]: (r["missing_before"], r["missing_now"], r["distance"]) for r in found}
    assert len(found) == len(by_column) == 7
    assert by_column["lat"] == (0, 0, 0) and by_column["lon"] == (0, 0, 1)
    assert by_column["capacity"] == by_column["precip_mm"] == (0, 1, None)
    assert by_column["bikes"] == pytest.approx((0, 0, 5 / 9))
