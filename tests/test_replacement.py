"""Stored days are replaced as a whole or not at all, wherever a job stops."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from stationflow.session import fresh_name
from stationflow.sinks.catalog import CatalogSink

SCHEMA = "station_id long, num_bikes_available long, num_docks_available long, releve_time timestamp_ntz"
DAYS = [None, *(dt.datetime(2025, 3, d, 12) for d in range(1, 6))]


@pytest.fixture
def sink(spark, tmp_path):
    made = CatalogSink(spark, fresh_name("replace"), location=str(tmp_path / "store"))
    with made:
        for part in range(3):
            made.save(spark.createDataFrame([(i, 1, part, day) for i, day in enumerate(DAYS)], SCHEMA), "releve")
    return made


def new_rows(spark, value: int = 2):
    return spark.createDataFrame([(i, value, 0, day) for i, day in enumerate(DAYS)], SCHEMA)


def bikes(sink) -> dict:
    """The values of ``num_bikes_available`` by day, with how often each is stored."""
    found = sink.table("releve").groupBy("releve_time").agg(F.sort_array(F.collect_list("num_bikes_available")).alias("n")).collect()
    return {r["releve_time"]: r["n"] for r in found}


class Stopped(BaseException):
    pass


def stopping(sink, monkeypatch, after: int, for_good: bool) -> None:
    """Let the catalog refuse one change of a location, the one after ``after`` others, or that and all later ones."""
    run, seen = sink.spark.sql, []

    def sql(text, *args, **kwargs):
        if text.startswith("ALTER TABLE"):
            seen.append(text)
            if len(seen) == after + 1 or for_good and len(seen) > after:
                raise Stopped
        return run(text, *args, **kwargs)

    monkeypatch.setattr(sink.spark, "sql", sql)


@pytest.mark.parametrize("after", [0, 1, 4])
def test_a_failed_replacement_leaves_the_table_as_it_was(spark, sink, monkeypatch, after):
    with monkeypatch.context() as patch:
        stopping(sink, patch, after, for_good=False)
        with pytest.raises(Stopped):
            sink.replace_days(new_rows(spark), "releve")
    assert bikes(sink) == dict.fromkeys(DAYS, [1, 1, 1])


@pytest.mark.parametrize("after", [0, 3, 5])
def test_a_job_killed_on_the_way_leaves_each_day_old_or_new(spark, sink, monkeypatch, after):
    with monkeypatch.context() as patch:
        stopping(sink, patch, after, for_good=True)
        with pytest.raises(Stopped):
            sink.replace_days(new_rows(spark), "releve")
    found = bikes(sink)
    assert set(found) == set(DAYS) and all(n in ([2], [1, 1, 1]) for n in found.values())
    assert list(found.values()).count([2]) == after
    sink.replace_days(new_rows(spark, 3), "releve")
    assert bikes(sink) == dict.fromkeys(DAYS, [3])


def test_a_failed_write_changes_nothing(spark, sink):
    broken = new_rows(spark).withColumn("num_bikes_available", F.raise_error(F.lit("broken row")).cast("long"))
    for replace in (lambda: sink.replace_days(broken, "releve"), lambda: sink.save(broken, "releve", "overwrite")):
        with pytest.raises(Exception, match="broken row"):
            replace()
        assert bikes(sink) == dict.fromkeys(DAYS, [1, 1, 1])
    assert {r["tableName"] for r in spark.sql(f"SHOW TABLES IN {sink.namespace}").collect()} == {"station", "meteo", "releve"}


def test_stations_are_replaced_in_one_step(spark, sink):
    for names in (["a"], ["b", "c"], ["d"]):
        rows = spark.createDataFrame([(i, n, 1.0, 2.0, 3, str(i)) for i, n in enumerate(names)],
                                     "station_id long, name string, lat double, lon double, capacity long, station_code string")
        assert sink.save(rows, "station", "overwrite") == len(names)
        assert sorted(r["name"] for r in sink.table("station").collect()) == names
