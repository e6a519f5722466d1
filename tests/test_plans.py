"""Physical plans: pruned scans, pushed filters, one shuffle where one is enough, no Python rows."""

from __future__ import annotations

import datetime as dt

from table_checks import sf_dir
from stationflow import jobs
from stationflow.plans import analytics, core, loads, lookups
from stationflow.sources.tables import load_table


def executed_plan(df) -> str:
    """The final adaptive plan after running the query (without the initial plan)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def raw(spark):
    return load_table(spark, sf_dir("sf0.001"), "snapshots")


def test_readings_prune_columns_and_thin_duplicates_before_one_shuffle(spark):
    plan = executed_plan(core.availability_readings(raw(spark)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "name" not in scan.split("ReadSchema")[1] and "temp_C" not in scan


def test_station_lookup_filter_reaches_the_scan(spark):
    plan = executed_plan(jobs.station_by_code(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(station_code), EqualTo(station_code,99001)]" in plan


def test_as_of_bound_reaches_the_scan(spark):
    plan = executed_plan(lookups.availability_asof(raw(spark), dt.datetime(2025, 3, 15, 8)))
    assert "LessThanOrEqual(ts_utc," in plan


def test_consecutive_readings_shuffle_the_rows_once(spark):
    plan = executed_plan(analytics.station_bike_flows(raw(spark)))
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len([line for line in shuffles if "ReusedExchange" not in line]) == 1
    assert any("ReusedExchange" in line for line in shuffles)


def test_frozen_periods_read_and_shuffle_the_rows_once(spark):
    plan = executed_plan(analytics.frozen_stations(raw(spark)))
    assert plan.count("FileScan parquet") == 1
    assert len([line for line in plan.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]) == 1


def test_new_readings_are_compared_with_stored_ones_where_the_dedup_left_them(spark):
    new = core.availability_readings(raw(spark), keep_key=True)
    held = core.with_time_key(load_table(spark, sf_dir("sf0.001"), "prior_releve")).hint("merge")
    plan = executed_plan(loads.unseen(new, held, core.READING_KEY, never_null=True))
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2  # one for each side


def test_core_tables_run_without_python(spark):
    for build in (core.station_dimension, core.hourly_weather, core.availability_readings,
                  analytics.station_empty_minutes, analytics.network_hourly_status):
        plan = executed_plan(build(raw(spark)))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
