"""Hand-checked rows for the three tables, including the traps of each rule.

The input rows are made up for the test; each one exercises a rule: a padded
id, the two rounding traps, null and NaN positions, the last millisecond of
an hour, truncation, and an instant in the Paris daylight-saving gap.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from stationflow.plans import core

RAW_SCHEMA = ("src_order bigint, station_id string, name string, lat double, lon double, capacity double, "
              "bikes double, ts_utc bigint, temp_C double, precip_mm double, wind_mps double")

NAN = float("nan")
RAW_ROWS = [
    (0, "007", "Alpha", 48.845, 2.345, 20.0, 5.0, 1704067200000, 4.5, None, 3.0),
    (1, "7", "Renamed", 48.845, 2.345, 22.0, 9.0, 1704067200000, 9.9, 1.0, 9.0),
    (2, "7", "Alpha", 48.845, 2.345, 22.0, 12.7, 1704070799999, 5.0, 0.5, 3.5),
    (3, "8", "Beta", 48.8449, 2.3451, 10.0, 12.0, 1704069000000, 6.0, 0.0, 2.0),
    (4, "8", "Beta", 48.8449, 2.3451, 10.0, 0.0, 1704070800000, 6.5, 0.25, 2.5),
    (5, "9", "Gamma", 48.8599, 2.125, 0.0, 0.0, 1711852200123, -1.5, 0.0, 0.0),
    (6, "10", None, None, None, 15.0, 3.0, None, None, None, None),
    (7, "10", "Omega", NAN, NAN, 15.0, 4.0, None, 1.0, 1.0, 1.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW_ROWS, RAW_SCHEMA)


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_station_dimension_keeps_first_row(raw):
    assert _rows(core.station_dimension(raw)) == _sorted([
        (7, "Alpha", 48.845, 2.345, 20, "7"),
        (8, "Beta", 48.8449, 2.3451, 10, "8"),
        (9, "Gamma", 48.8599, 2.125, 0, "9"),
        (10, None, None, None, 15, "10"),
    ])


def test_hourly_weather_rounds_half_even_and_merges_nan_with_null(raw):
    assert _rows(core.hourly_weather(raw)) == _sorted([
        (48.84, 2.35, dt.datetime(2024, 1, 1, 0, 0), 4.5, None, 3.0),
        (48.84, 2.35, dt.datetime(2024, 1, 1, 1, 0), 6.5, 0.25, 2.5),
        (48.86, 2.12, dt.datetime(2024, 3, 31, 2, 0), -1.5, 0.0, 0.0),
        (None, None, None, None, None, None),
    ])


def test_readings_truncate_and_use_own_capacity(raw):
    assert _rows(core.availability_readings(raw)) == _sorted([
        (7, 5, 15, dt.datetime(2024, 1, 1, 0, 0)),
        (7, 12, 10, dt.datetime(2024, 1, 1, 0, 59, 59, 999000)),
        (8, 12, -2, dt.datetime(2024, 1, 1, 0, 30)),
        (8, 0, 10, dt.datetime(2024, 1, 1, 1, 0)),
        (9, 0, 0, dt.datetime(2024, 3, 31, 2, 30, 0, 123000)),
        (10, 3, 12, None),
    ])


def test_results_do_not_depend_on_session_zone(spark, raw):
    zones = ["UTC", "Europe/Paris", "Asia/Kolkata", "America/Los_Angeles"]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = []
        for zone in zones:
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append((_rows(core.hourly_weather(raw)), _rows(core.availability_readings(raw))))
        assert all(s == seen[0] for s in seen)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_integer_and_timestamp_typed_input_gives_same_tables(spark, raw):
    typed = raw.where("src_order not in (2)").selectExpr(
        "src_order", "cast(station_id as bigint) as station_id", "name", "lat", "lon",
        "cast(capacity as int) as capacity", "cast(bikes as bigint) as bikes",
        "timestamp_millis(ts_utc) as ts_utc", "temp_C", "precip_mm", "wind_mps")
    plain = raw.where("src_order not in (2)")
    assert _rows(core.availability_readings(typed)) == _rows(core.availability_readings(plain))
    assert _rows(core.hourly_weather(typed)) == _rows(core.hourly_weather(plain))
    assert _rows(core.station_dimension(typed)) == _rows(core.station_dimension(plain))


def test_spread_over_partitions_changes_nothing(raw):
    spread = raw.repartition(7)
    for build in (core.station_dimension, core.hourly_weather, core.availability_readings):
        assert _rows(build(spread)) == _rows(build(raw))
