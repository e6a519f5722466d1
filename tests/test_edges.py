"""Edge cases worked out by hand, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from stationflow import cli
from stationflow.functions.casts import try_long
from stationflow.functions.geo import EARTH_RADIUS_M
from stationflow.operators.graph import neighbours_within
from stationflow.plans import analytics, core, forecast, loads, network, quality, sketches
from stationflow.session import fresh_name
from stationflow.sinks.catalog import CatalogSink, DayRange
from stationflow.sources.raw import land_once, read_raw

SCHEMA = ("src_order bigint, station_id string, name string, lat double, lon double, capacity double, bikes double, "
          "ts_utc bigint, temp_C double, precip_mm double, wind_mps double")
MARCH = int(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000


def report(order, station, ms, bikes, capacity=20.0, temp=1.0, rain=0.0):
    return (order, str(station), f"Made-up {station}", 46.0, 6.0, float(capacity), float(bikes), ms, temp, rain, 1.0)


@pytest.fixture()
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMA)


def test_correlation_is_null_for_a_station_that_never_changes(frame):
    rows = [report(i, 1, MARCH + i * HOUR, 5, temp=float(i)) for i in range(4)]
    rows += [report(10 + i, 2, MARCH + (i + 10) * HOUR, i, temp=2.0 * i) for i in range(4)]
    found = {r.station_id: r for r in analytics.occupancy_weather_correlation(frame(rows)).collect()}
    assert found[1].pairs_temp == 4 and found[1].corr_temp is None
    assert found[2].corr_temp == pytest.approx(1.0) and found[2].corr_rain is None


def test_models_skip_a_station_first_seen_after_the_last_hour(frame):
    end = int(dt.datetime(2025, 3, 31, 23, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = frame([report(1, 1, MARCH, 3), report(2, 2, end, 4)])
    for model in (forecast.availability_forecast, forecast.empty_risk_classifier):
        assert {r.station_id for r in model(rows).select("station_id").distinct().collect()} == {1}


def test_forecast_follows_the_weather(frame):
    start = int(forecast.FORECAST_START.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = []
    for day in range(-20, 1):
        rain = float(day % 2 == 0)
        for hour in (7, 8):  # two bikes leave at eight on dry days only
            bikes = 10 - 2 * (hour == 8 and not rain)
            rows.append(report(len(rows), 1, start + day * DAY + hour * HOUR, bikes, rain=rain))
    found = {r.forecast_hour: r.predicted_bikes for r in forecast.availability_forecast(frame(rows)).collect()}
    assert found[forecast.FORECAST_START + dt.timedelta(hours=7)] == 10  # this day is wet


def test_no_bikes_are_moved_on_an_error_code(frame):
    found = analytics.station_rebalancing_needs(frame([report(1, 1, MARCH, 4, analytics.CAPACITY_ERROR), report(2, 2, MARCH, 4)]))
    assert {r.station_id: r.bikes_to_move for r in found.collect()} == {1: None, 2: 6}


def test_casts_refuse_the_first_number_out_of_range_and_a_newline(spark):
    rows = spark.createDataFrame([("1\n", 2.0 ** 63), ("-7", -(2.0 ** 63)), ("+1", 2.9)], "s string, d double")
    found = rows.select(try_long("s", rows.schema["s"].dataType).alias("s"), try_long("d", rows.schema["d"].dataType).alias("d")).collect()
    assert [tuple(r) for r in found] == [(None, None), (-7, -(2 ** 63)), (1, 2)]


def test_an_early_stray_report_leaves_the_flows_of_other_days_alone(frame):
    rows = [report(i, 1, MARCH + i * MINUTE, i % 3) for i in range(200)]
    (plain,) = analytics.station_bike_flows(frame(rows)).collect()
    (stray,) = analytics.station_bike_flows(frame([*rows, report(999, 1, 0, 0)])).collect()
    # One more pair, from 1970 to the first report, in which nothing changed.
    assert tuple(stray) == (plain.station_id, plain.day, plain.pairs + 1, plain.arrivals, plain.departures)


def test_a_run_of_equal_readings_crosses_midnight_and_gaps(frame):
    times = [0, 1, 2, 10, 20, 26, 27]  # hours; bikes change at the second and the last
    bikes = [1, 5, 5, 5, 5, 5, 2]
    rows = [report(i, 1, MARCH + t * HOUR, b) for i, (t, b) in enumerate(zip(times, bikes))]
    rows += [report(50 + i, 2, MARCH + i * 13 * HOUR, 3) for i in range(2)]  # one run to the end
    found = sorted(tuple(r) for r in analytics.frozen_stations(frame(rows)).collect())
    start = dt.datetime(2025, 3, 1)
    assert found == [(1, start + dt.timedelta(hours=1), start + dt.timedelta(hours=26), 5, 5, 15),
                     (2, start, start + dt.timedelta(hours=13), 2, 3, 17)]


@pytest.mark.parametrize("least", [0, 90 * MINUTE])
def test_runs_of_equal_readings_by_plain_python(frame, least):
    rng = random.Random(least)
    rows = [report(i, rng.choice([1, 1, 1, 1, 2, 3]), MARCH + rng.randrange(300) * 7 * MINUTE, rng.choice([4, 4, 4, 5])) for i in range(400)]
    rows += [report(500, 1, None, 4), report(501, 4, None, 4), report(502, 5, MARCH, 4), report(503, 5, MARCH, 9)]  # no time; one time twice
    first = {}
    for r in rows:
        if r[7] is not None:
            first.setdefault((int(r[1]), r[7]), int(r[6]))
    expected = []
    for (station, ms), bikes in sorted(first.items()):
        if expected and expected[-1][0] == station and expected[-1][4] == bikes:
            expected[-1][2:4] = ms, expected[-1][3] + 1
        else:
            expected.append([station, ms, ms, 1, bikes])
    found = analytics.frozen_stations(frame(rows), min_ms=least).collect()
    instant = lambda t: int(t.replace(tzinfo=dt.UTC).timestamp() * 1000)
    assert sorted([r.station_id, instant(r.frozen_from), instant(r.frozen_to), r.readings, r.num_bikes_available] for r in found) == [
        run for run in expected if run[2] - run[1] >= least]


def test_a_missing_time_is_a_key_of_its_own_in_incremental_loads(frame, tmp_path):
    rows = frame([report(1, 1, None, 1), report(2, 1, MARCH, 2)])
    sink = CatalogSink(rows.sparkSession, fresh_name("timeless"), location=str(tmp_path / "store"))
    loads.incremental_load([(0, rows)], sink)
    # 1970 began at 0 ms: a time like any other.
    later = frame([report(3, 1, None, 3), report(4, 1, 0, 4), report(5, 2, None, 5), report(6, 2, None, 6), report(7, 1, MARCH, 7)])
    report_rows = loads.incremental_load([(1, later), (2, later)], sink).where("table_name = 'releve'").collect()
    assert [r.rows_appended for r in report_rows] == [2, 0]
    found = {(r.station_id, r.releve_time, r.num_bikes_available) for r in sink.table("releve").collect()}
    assert found == {(1, None, 1), (1, dt.datetime(2025, 3, 1), 2), (1, dt.datetime(1970, 1, 1), 4), (2, None, 5)}


def test_no_readings_give_no_frozen_periods(frame):
    assert analytics.frozen_stations(frame([]), min_ms=0).count() == 0


def test_lost_demand_uses_the_rate_of_the_same_hour(frame):
    # From noon: 6 bikes leave in 30 minutes, then the station is empty for 20.
    rows = [report(1, 1, MARCH + 12 * HOUR, 6), report(2, 1, MARCH + 12 * HOUR + 30 * MINUTE, 0), report(3, 1, MARCH + 12 * HOUR + 50 * MINUTE, 1)]
    found = analytics.station_lost_demand(frame(rows)).first()
    assert tuple(found) == (1, 30.0, 20.0, 6, pytest.approx(4.0))


def test_heavy_stations_by_hand(frame):
    rows = [report(i, 1 if i < 30 else i, MARCH + i, 1) for i in range(60)]
    assert [tuple(r) for r in sketches.approx_heavy_stations(frame(rows)).collect()] == [(1, 30)]


def test_landing_is_redone_after_an_interruption(frame, tmp_path):
    rows, place = frame([report(i, 1, MARCH + i, 1) for i in range(9)]), str(tmp_path / "landing")
    # An interrupted landing leaves its files beside the place, never in it.
    rows.limit(2).write.parquet(f"{place}.0123.partial")
    assert land_once(rows, place) and not land_once(rows.limit(1), place)
    assert read_raw(rows.sparkSession, place).count() == 9
    incomplete = str(tmp_path / "foreign")
    rows.limit(2).write.parquet(incomplete)
    os.remove(f"{incomplete}/_SUCCESS")
    with pytest.raises(FileExistsError):
        land_once(rows, incomplete)


def test_only_a_missing_file_is_reported_as_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_raw(spark, str(tmp_path / "none"))
    (tmp_path / "broken.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception) as found:
        read_raw(spark, str(tmp_path / "broken.parquet")).count()
    assert not isinstance(found.value, FileNotFoundError)


def test_raw_file_without_delivery_positions(spark, frame, tmp_path):
    rows = [report(1, 1, MARCH + HOUR, 1), report(2, 1, MARCH, 2), report(3, 1, MARCH + HOUR, 9)]
    frame(rows).coalesce(1).drop("src_order").write.parquet(str(tmp_path / "raw"))
    raw = read_raw(spark, str(tmp_path / "raw"))
    late = quality.late_rows_report(raw).collect()
    assert [(r.station_id, r.ts_utc, r.lateness_ms) for r in late] == [(1, MARCH, HOUR)]
    assert {r.num_bikes_available for r in core.availability_readings(raw).collect()} == {1, 2}


def test_a_load_writes_few_files_for_each_day(spark, frame, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        sink = CatalogSink(spark, fresh_name("files"), location=str(tmp_path / "store"))
        loads.historical_load(frame([report(i, i % 50, MARCH + i * HOUR, 1) for i in range(240)]), sink)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    table = sink.table("releve")
    assert table.count() == 240 and len(table.inputFiles()) <= 20  # ten days


def test_a_delivery_of_many_days_reads_its_range_only(spark, frame, tmp_path):
    raw = frame([report(i, 1, MARCH + i * DAY, 1) for i in range(500)])
    bad, days = loads.inspect_delivery(raw)
    assert not bad and days == DayRange(dt.date(2025, 3, 1), dt.date(2026, 7, 13), False)
    held = spark.createDataFrame([(dt.date(2025, 2, 28),), (dt.date(2025, 3, 1),), (None,)], "day date")
    assert held.where(days.holds(F.col("day"))).count() == 1


def test_column_limits_hold_for_later_writes(spark, frame, tmp_path):
    sink = CatalogSink(spark, fresh_name("limits"), location=str(tmp_path / "store"))
    assert all(r.written for r in loads.strict_historical_load(frame([report(1, 1, MARCH, 1)]), sink).collect())
    too_long = core.station_dimension(frame([report(1, 2, MARCH, 1)])).withColumn("name", F.repeat(F.lit("n"), 101))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH|exceeds"):
        sink.save(too_long, "station", "append")
    assert sink.table("station").count() == 1


def test_a_load_beyond_the_limits_gets_tables_without_them(spark, frame, tmp_path):
    for bikes, wide in ((1, False), (2**31, True)):
        sink = CatalogSink(spark, fresh_name("auto"), location=str(tmp_path / f"store{wide}"))
        loads.historical_load(frame([report(1, 1, MARCH, bikes)]), sink)
        insert = f"INSERT INTO {sink.qualified('station')} (station_id, name) VALUES (2, repeat('n', 101))"
        if wide:
            spark.sql(insert)
        else:
            with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
                spark.sql(insert)


def test_command_line_modes(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(spark, "stop", lambda: None)
    paths = []
    for day in range(3):
        frame([report(day, 1, MARCH + day * DAY, 1)]).write.parquet(str(tmp_path / f"day{day}"))
        paths.append(str(tmp_path / f"day{day}"))
    database = fresh_name("cli")
    cli.main(["--mode", "historical", "--raw", paths[0], "--database", database])
    assert spark.table(f"{database}.releve").count() == 1
    cli.main(["--mode", "incremental", "--raw", paths[0], "--deliveries", *paths[1:], "--database", database])
    spark.catalog.refreshTable(f"{database}.releve")
    assert spark.table(f"{database}.releve").count() == 3
    database, aside = fresh_name("cli"), str(tmp_path / "aside")
    frame([report(1, 1, MARCH, 1), report(2, "x", MARCH, 1)]).write.parquet(str(tmp_path / "bad"))
    cli.main(["--raw", str(tmp_path / "bad"), "--database", database, "--quarantine", aside])
    assert spark.table(f"{database}.releve").count() == 1 and spark.read.parquet(aside).count() == 2


def test_neighbours_equal_comparing_all_points(spark):
    rng = random.Random(9)
    # Around the pole, the date line and a town.
    centres = [(89.999, 0.0), (0.0, 180.0), (46.0, 6.0)]
    points = [(i, *(c + rng.uniform(-0.006, 0.006) for c in centres[i % 3])) for i in range(120)]
    points = [(i, min(lat, 90.0), lon) for i, lat, lon in points]

    def metres(a, b):
        la, lb, d = math.radians(a[1]), math.radians(b[1]), math.radians(b[2] - a[2])
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(d / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))

    found = neighbours_within(spark.createDataFrame(points, "id bigint, lat double, lon double"), 500)
    wanted = {(a[0], b[0]) for a in points for b in points if a[0] != b[0] and metres(a, b) <= 500}
    assert {tuple(r) for r in found.collect()} == wanted and wanted


def test_an_alternative_needs_a_fresh_reading_with_bikes(spark):
    def at(order, station, lat, minute, bikes):
        return (order, str(station), "Made-up", lat, 6.0, 20.0, float(bikes), MARCH + minute * MINUTE, 1.0, 0.0, 1.0)

    # Station 2 is 333 m from station 1, station 3 is far away.
    rows = [at(1, 1, 46.0, 0, 0), at(2, 1, 46.0, 30, 0), at(3, 1, 46.0, 95, 0), at(4, 2, 46.003, 10, 4), at(5, 2, 46.003, 200, 0), at(6, 3, 47.0, 0, 9)]
    found = sorted(tuple(r)[:4] for r in network.empty_station_alternatives(spark.createDataFrame(rows, SCHEMA)).collect())
    # Minute 30 only: nothing is known at minute 0, and at 95 the reading is 85 minutes old.
    assert found == [(1, 1, 3, 1), (2, 1, 1, 0)]
