"""Failure, rerun and integrity cases of the loads, checks and raw-file handling.

All input rows are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stationflow.operators.checks import bound_violations
from stationflow.plans import core, loads, quality
from stationflow.session import fresh_name
from stationflow.sinks.catalog import CatalogSink
from stationflow.sources.raw import land_once, parquet_files, read_raw, require_columns
from stationflow.tables import RELEVE_SPEC, STATION_SPEC
from test_golden import RAW_ROWS, RAW_SCHEMA


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(RAW_ROWS, RAW_SCHEMA)


def _sink(spark):
    return CatalogSink(spark, fresh_name("t"), location=tempfile.mkdtemp(prefix="sink-"))


@pytest.mark.parametrize("bad", [None, float("nan"), float("inf")])
def test_uncastable_bikes_in_a_dropped_row_fails_before_any_write(spark, raw, bad):
    rows = [r if r[0] != 1 else r[:6] + (bad,) + r[7:] for r in RAW_ROWS]
    broken = spark.createDataFrame(rows, RAW_SCHEMA)
    sink = _sink(spark)
    with pytest.raises(loads.InvalidInput):
        loads.historical_load(broken, sink)
    assert not spark.catalog.tableExists(f"{sink.namespace}.station")


@pytest.mark.parametrize("bad_id", ["abc", "12.7", " 12", ""])
def test_non_digit_station_id_fails(spark, bad_id):
    rows = [(0, bad_id) + RAW_ROWS[0][2:]]
    broken = spark.createDataFrame(rows, RAW_SCHEMA)
    assert quality.snapshot_cast_check(broken).count() == 1
    with pytest.raises(Exception):
        core.station_dimension(broken).collect()


def test_missing_weather_column_stops_only_the_weather_table(raw):
    without_wind = raw.drop("wind_mps")
    with pytest.raises(ValueError):
        core.hourly_weather(without_wind)
    assert core.station_dimension(without_wind).count() == 4
    assert core.availability_readings(without_wind).count() == 6


def test_extra_columns_are_ignored(raw):
    extra = raw.withColumn("operator", F.lit("made-up"))
    assert core.station_dimension(extra).collect() == core.station_dimension(raw).collect()


def test_schema_report_flags_missing_and_bad_types(spark, raw):
    report = {r.column_name: r.status for r in
              quality_schema(spark, raw.drop("wind_mps").withColumn("name", F.lit(1)))}
    assert report["wind_mps"] == "missing"
    assert report["name"] == "bad_type"
    assert report["station_id"] == "ok"


def quality_schema(spark, df):
    from stationflow.sources.raw import schema_report
    return schema_report(spark, df.schema).collect()


def test_folder_without_parquet_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-only-")
    with open(os.path.join(folder, "stations.csv"), "w") as handle:
        handle.write("station_id,name\n1,made-up\n")
    with pytest.raises(FileNotFoundError):
        parquet_files(spark, folder)


def test_folder_with_other_files_reads_only_parquet(spark, raw):
    folder = tempfile.mkdtemp(prefix="mixed-")
    raw.repartition(3).write.mode("overwrite").parquet(os.path.join(folder, "part"))
    with open(os.path.join(folder, "part", "notes.txt"), "w") as handle:
        handle.write("made-up notes\n")
    assert read_raw(spark, os.path.join(folder, "part")).count() == len(RAW_ROWS)


def test_landing_twice_keeps_the_first_copy(spark, raw):
    landing = os.path.join(tempfile.mkdtemp(prefix="landing-"), "raw")
    assert land_once(raw, landing) is True
    assert land_once(raw.limit(1), landing) is False
    assert spark.read.parquet(landing).count() == len(RAW_ROWS)


def test_unregistered_table_name_is_refused_before_writing(spark, raw):
    sink = _sink(spark)
    with sink:
        with pytest.raises(ValueError):
            sink.save(core.station_dimension(raw), "stations_v2")
    assert not spark.catalog.tableExists(f"{sink.namespace}.stations_v2")


def test_historical_load_twice_duplicates_facts_only(spark, raw):
    sink = _sink(spark)
    first = {r.table_name: r.rows_written for r in loads.historical_load(raw, sink).collect()}
    assert first == {"station": 4, "meteo": 4, "releve": 6}
    loads.historical_load(raw, sink)
    counts = {name: sink.table(name).count() for name in ("station", "meteo", "releve")}
    assert counts == {"station": 4, "meteo": 8, "releve": 12}
    assert sink.table("releve").where(F.col("inserted_at").isNull()).count() == 0


def test_key_check_reports_null_keys_of_the_golden_tables(spark, raw):
    with _sink(spark) as sink:
        counts = loads.integrity_counts(loads.build_tables(raw), sink)
    assert counts["station"][0] == 0
    assert counts["meteo"][0] == 1
    assert counts["releve"][0] == 1


def test_strict_load_writes_nothing_when_a_check_fails(spark, raw):
    sink = _sink(spark)
    report = {r.table_name: r for r in loads.strict_historical_load(raw, sink).collect()}
    assert not report["station"].written
    assert all(sink.table(name).isEmpty() for name in ("station", "meteo", "releve"))


def test_strict_load_writes_clean_input(spark, raw):
    clean = raw.where("ts_utc is not null")
    sink = _sink(spark)
    report = {r.table_name: r for r in loads.strict_historical_load(clean, sink).collect()}
    assert all(r.written for r in report.values())
    assert sink.table("releve").count() == 5
    # The same file again would store every reading twice.
    again = {r.table_name: r for r in loads.strict_historical_load(clean, sink).collect()}
    assert not any(r.written for r in again.values())
    assert again["releve"].key_violations == 5 and sink.table("releve").count() == 5


def test_strict_load_refuses_readings_left_without_a_station(spark, raw):
    clean = raw.where("ts_utc is not null")
    sink = _sink(spark)
    loads.historical_load(clean, sink)
    # A later file with new times from which station 8 is gone.
    later = clean.where("station_id <> '8'").withColumn("ts_utc", F.col("ts_utc") + 86_400_000)
    report = {r.table_name: r for r in loads.strict_historical_load(later, sink).collect()}
    assert report["releve"].foreign_key_violations == 1 and report["releve"].key_violations == 0
    assert not report["releve"].written and sink.table("releve").count() == 5


def test_orphans_after_a_station_disappears(spark, raw):
    readings = core.availability_readings(raw)
    without_8 = raw.where("station_id <> '8'")
    orphans = quality.orphan_readings(without_8, readings.select("station_id", "releve_time"))
    assert {(r.station_id, r.readings) for r in orphans.collect()} == {(8, 2)}


def test_bounds_report_only_values_over_the_limit(spark):
    # Made-up stations with names of 100 and 101 characters and capacities around 2^31.
    stations = spark.createDataFrame([
        (1, "n" * 100, 0.0, 0.0, 2**31 - 1, "1"),
        (2, "n" * 101, 0.0, 0.0, 2**31, "2"),
    ], "station_id bigint, name string, lat double, lon double, capacity bigint, station_code string")
    found = {(r.station_id, r.column_name) for r in bound_violations(stations, STATION_SPEC).collect()}
    assert found == {(2, "name"), (2, "capacity")}


def test_decomposed_accent_counts_twice(spark):
    # "é" written as e + combining accent: 100 visible letters, 101 code points.
    name = "e\u0301" + "n" * 99
    stations = spark.createDataFrame([(1, name, 0.0, 0.0, 1, "1")],
                                     "station_id bigint, name string, lat double, lon double, "
                                     "capacity bigint, station_code string")
    assert bound_violations(stations, STATION_SPEC).count() == 1


def test_readings_bounds_name_the_time(raw):
    found = bound_violations(core.availability_readings(raw).withColumn(
        "num_docks_available", F.lit(2**31)), RELEVE_SPEC, time_column="releve_time").collect()
    assert len(found) == 6 and {r.column_name for r in found} == {"num_docks_available"}


def test_required_columns_check(raw):
    with pytest.raises(ValueError):
        require_columns(raw.drop("src_order"), ("station_id",))


def test_incremental_over_overlapping_slices_equals_one_load(spark, raw):
    one = _sink(spark)
    loads.incremental_load([(0, raw)], one)
    sliced = _sink(spark)
    loads.incremental_load([(0, raw.where("src_order < 5")), (1, raw.where("src_order >= 3")), (2, raw)], sliced)
    for name in ("station", "meteo", "releve"):
        a = one.table(name).drop("inserted_at")
        b = sliced.table(name).drop("inserted_at")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replaying_a_delivery_appends_nothing(spark, raw):
    sink = _sink(spark)
    loads.incremental_load([(0, raw)], sink)
    report = loads.incremental_load([(0, raw)], sink).collect()
    assert all(r.rows_appended == 0 for r in report)
