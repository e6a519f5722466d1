"""Historical loads that stop part-way, and lookups that leave most days unread."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from stationflow.functions.time import ntz_to_ms
from stationflow.plans import loads, lookups
from stationflow.session import fresh_name
from stationflow.sinks.catalog import CatalogSink

HOUR, DAY = 3_600_000, 86_400_000
MARCH = 1_740_787_200_000  # 2025-03-01 00:00 UTC
RAW = ("src_order long, station_id string, name string, lat double, lon double, capacity double, bikes double, "
       "ts_utc long, temp_C double, precip_mm double, wind_mps double")


def raw_rows(spark, n: int = 30):
    return spark.createDataFrame([(i, str(i % 3), "Made-up", 46.0, 6.0, 20.0, float(i % 5), None if i % 10 == 9 else MARCH + i * 7 * HOUR, 1.0, 0.0, 1.0)
                                  for i in range(n)], RAW)


class Stopped(RuntimeError):
    pass


@pytest.mark.parametrize("stop_in", loads.LOAD_ORDER)
@pytest.mark.parametrize("written", [0.5, 1.0])
def test_a_stopped_load_is_finished_without_repeating_rows(spark, tmp_path, stop_in, written):
    """The load stops when part or all of a table's rows are in place."""
    class Stopping(CatalogSink):
        def save(self, df, table_name, mode="append"):
            if table_name != stop_in:
                return super().save(df, table_name, mode)
            super().save(df.where(F.pmod(F.xxhash64(*df.columns), F.lit(100)) < 100 * written), table_name, mode)
            raise Stopped

    where = {"database": fresh_name("restart"), "location": str(tmp_path / "store")}
    sink, raw = CatalogSink(spark, **where), raw_rows(spark)
    loads.historical_load(raw, sink, source="earlier file")
    with pytest.raises(Stopped):
        loads.historical_load(raw, Stopping(spark, **where), source="file")
    report = loads.historical_load(raw, sink, source="file").collect()
    expected = {name: table.count() for name, table in loads.build_tables(raw).items()}
    assert {r["table_name"]: r["rows_written"] for r in report} == expected
    times = 2
    for _ in range(2):
        assert sink.table("station").count() == expected["station"]
        for name in ("meteo", "releve"):
            assert sink.table(name).count() == times * expected[name]
            assert sink.table(name).select("inserted_at").distinct().count() == times
        if times == 2:  # a load after a finished one is a new one
            loads.historical_load(raw, sink, source="file")
            times = 3


def test_runs_that_share_checked_tables_leave_the_file_alone(spark, tmp_path):
    class Stopping(CatalogSink):
        def save(self, df, table_name, mode="append"):
            super().save(df, table_name, mode)
            if table_name == "meteo":
                raise Stopped

    file = str(tmp_path / "raw")
    rows = raw_rows(spark)
    # Made-up odd rows: a report sent twice, one without name and position, and one with a capacity beyond 32 bits.
    odd = spark.createDataFrame([(40, "1", "Made-up", 46.0, 6.0, 20.0, 1.0, MARCH + 7 * HOUR, 1.0, 0.0, 1.0), (41, "8", None, None, float("nan"), 20.0, 1.0, MARCH, None, None, None),
                                 (42, "9", "Made-up", 46.0, 6.0, 4294967295.0, 1.0, None, 1.0, 0.0, 1.0)], RAW)
    rows.unionByName(odd).write.parquet(file)
    raw = spark.read.parquet(file)
    new = loads.check_tables(raw, keep=True)
    assert new.beyond and not {f for table in new.tables.values() for f in table.inputFiles()} & {*raw.inputFiles()}
    shared = {"database": fresh_name("shared"), "location": str(tmp_path / "shared")}
    with pytest.raises(Stopped):
        loads.historical_load(new, Stopping(spark, **shared), source="file")
    loads.historical_load(new, CatalogSink(spark, **shared), source="file")
    plain = CatalogSink(spark, fresh_name("plain"), location=str(tmp_path / "plain"))
    loads.historical_load(raw, plain)
    for name in loads.LOAD_ORDER:
        found, expected = (sink.table(name).drop("inserted_at") for sink in (CatalogSink(spark, **shared), plain))
        assert expected.count() and found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_checked_tables_refuse_a_value_that_is_no_number(spark):
    with pytest.raises(loads.InvalidInput):
        loads.check_tables(raw_rows(spark).withColumn("station_id", F.lit("seven")), keep=True)


@pytest.fixture(scope="module")
def daily(spark, tmp_path_factory):
    """Two stations with readings every eight hours for forty days; a third fell silent on the second day."""
    rows = [(s, i % 7, 20, dt.datetime(2025, 3, 1) + dt.timedelta(hours=8 * i)) for s in (1, 2) for i in range(120)]
    rows += [(3, 5, 1, dt.datetime(2025, 3, d, 23)) for d in (1, 2)] + [(4, 1, 1, None)]
    readings = spark.createDataFrame(rows, "station_id long, num_bikes_available long, num_docks_available long, releve_time timestamp_ntz")
    return readings.withColumn("ts_ms", ntz_to_ms(F.col("releve_time")))


def explained(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain(True)
    return out.getvalue()


def test_latest_readings_read_only_the_days_they_need(spark, daily, tmp_path):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # plans show whole filters
    last = dt.datetime(2025, 3, 1) + dt.timedelta(hours=8 * 119)
    for silent, days in ((False, 2), (True, 4)):
        path = str(tmp_path / f"silent-{silent}")
        lookups.write_readings_by_day(daily.where("station_id <> 3") if not silent else daily, path)
        found = lookups.latest_readings(spark, path, k=4)
        expected = {(s, r, last - dt.timedelta(hours=8 * (r - 1)), (119 - r + 1) % 7, 20) for s in (1, 2) for r in range(1, 5)}
        if silent:
            expected |= {(3, 1, dt.datetime(2025, 3, 2, 23), 5, 1), (3, 2, dt.datetime(2025, 3, 1, 23), 5, 1)}
        assert set(map(tuple, found.collect())) == expected
        filters = " ".join(re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", explained(found)))
        assert len(set(re.findall(r"\d{4}-\d\d-\d\d", filters))) == days, filters


def test_readings_of_a_range_of_days(spark, daily, tmp_path):
    sink = CatalogSink(spark, fresh_name("range"), location=str(tmp_path / "store"))
    with sink:
        sink.save(daily.drop("ts_ms"), "releve")

    def found(station: int, first: int, last: int) -> list[dt.datetime]:
        rows = lookups.readings_of_days(sink, station, dt.date(2025, 3, first), dt.date(2025, 3, last))
        return sorted(r["releve_time"] for r in rows.collect())

    assert found(1, 5, 6) == [dt.datetime(2025, 3, d, h) for d in (5, 6) for h in (0, 8, 16)]
    assert found(1, 5, 6) + found(1, 7, 9) == found(1, 5, 9)
    assert found(9, 1, 31) == found(1, 6, 5) == found(4, 1, 31) == []
