"""Approximate summaries and learned models, held to their error bounds on the tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_checks import sf_dir
from stationflow import jobs
from stationflow.plans import core, forecast
from stationflow.sources.tables import load_table


@pytest.fixture(scope="module")
def raw(spark):
    return load_table(spark, sf_dir("sf0.01"), "snapshots")


def test_distinct_stations_per_hour_within_five_percent(spark, raw):
    got = {r.hour: r.approx_stations for r in jobs.approx_distinct_stations_hourly(spark, sf_dir("sf0.01")).collect()}
    readings = core.availability_readings(raw, keep_ms=True).where("ts_ms is not null")
    exact = {r.hour: r.n for r in readings.groupBy(
        forecast.ms_to_ntz(F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))).alias("hour")
    ).agg(F.count_distinct("station_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_bike_quantiles_within_rank_error(spark, raw):
    got = {r.station_id: r for r in jobs.approx_bikes_quantiles(spark, sf_dir("sf0.01")).collect()}
    values = {}
    for r in core.availability_readings(raw).collect():
        values.setdefault(r.station_id, []).append(r.num_bikes_available)
    for station, bikes in values.items():
        bikes.sort()
        n = len(bikes)
        assert got[station].readings == n
        for q, value in ((0.5, got[station].p50_bikes), (0.9, got[station].p90_bikes)):
            first = bikes.index(value) + 1
            last = n - bikes[::-1].index(value)
            target, slack = math.ceil(q * n), max(1.0, 0.01 * n)
            assert first <= target + slack and last >= target - slack


def test_heavy_stations_hold_more_than_five_percent(spark, raw):
    got = {r.station_id: r.approx_rows for r in jobs.approx_heavy_stations(spark, sf_dir("sf0.01")).collect()}
    ids = raw.select(F.col("station_id").cast("long").alias("id"))
    total = ids.count()
    exact = {r.id: r["count"] for r in ids.groupBy("id").count().collect()}
    for station, rows in exact.items():
        if rows > 0.05 * total:
            assert station in got
        if rows < 0.04 * total:
            assert station not in got
    assert all(abs(got[s] - exact[s]) <= 0.01 * total for s in got)
    assert 99001 in got


def test_forecast_is_no_worse_than_repeating_the_last_reading(raw):
    predicted = forecast.availability_forecast(raw)
    outcomes = forecast.hour_ahead_outcomes(raw).where(F.col("actual_bikes").isNotNull())
    scored = predicted.join(outcomes, ["station_id", "forecast_hour"])
    row = scored.agg(
        F.avg(F.abs(F.col("predicted_bikes") - F.col("actual_bikes"))).alias("model"),
        F.avg(F.abs(F.col("current_bikes") - F.col("actual_bikes"))).alias("repeat"),
    ).collect()[0]
    assert row.model <= 1.05 * row.repeat
    first = predicted.agg(F.min("forecast_hour"), F.max("forecast_hour")).collect()[0]
    assert str(first[0]) == "2025-03-25 00:00:00" and str(first[1]) == "2025-03-31 22:00:00"


def test_empty_risk_beats_the_base_rate_on_held_out_hours(raw):
    risk = forecast.empty_risk_classifier(raw)
    outcomes = forecast.hour_ahead_outcomes(raw)
    scored = risk.join(outcomes, ["station_id", "forecast_hour"])
    base = scored.agg(F.avg("empty_next")).collect()[0][0]
    row = scored.agg(
        F.avg((F.col("empty_probability") - F.col("empty_next")) ** 2).alias("model"),
        F.avg((F.lit(base) - F.col("empty_next")) ** 2).alias("constant"),
    ).collect()[0]
    assert row.model < row.constant
    assert scored.where((F.col("empty_probability") < 0) | (F.col("empty_probability") > 1)).count() == 0
