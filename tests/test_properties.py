"""Property tests: the three tables equal a plain-Python statement of their rules.

Hypothesis draws small raw files (made-up rows) around the traps: padded ids,
null and NaN positions, ties of the 0.01-degree grid, hour edges and repeated
keys.  The results must also not depend on partitioning or on ANSI mode.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationflow.plans import core
from test_golden import RAW_ROWS, RAW_SCHEMA

IDS = ["1", "01", "001", "2", "7", "0007"]
COORDS = [None, float("nan"), 48.845, 48.8449, 2.345, 0.005, 0.015, -0.005, 46.123456]
TIMES = [None, 1704067200000, 1704070799999, 1704070800000, 1711852200123, 0, -1]
COUNTS = [0.0, 3.0, 12.7, 20.0, 4.5, 4294967295.0]

row = st.tuples(
    st.sampled_from(IDS), st.sampled_from([None, "A", "a ", "B"]),
    st.sampled_from(COORDS), st.sampled_from(COORDS),
    st.sampled_from(COUNTS), st.sampled_from(COUNTS), st.sampled_from(TIMES),
    st.sampled_from([None, -1.5, 4.0]),
)


def _raw_rows(rows):
    return [(i, sid, name, lat, lon, cap, bikes, ts, temp, None, 1.0)
            for i, (sid, name, lat, lon, cap, bikes, ts, temp) in enumerate(rows)]


def _zone(v):
    if v is None or math.isnan(v):
        return None
    return float(np.rint(v * 100) / 100)


def _ntz(ms):
    return None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def _hour(ms):
    return None if ms is None else _ntz(ms - ms % 3_600_000)


def _first(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(key(r), r)
    return list(seen.values())


def _canon(rows):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def expected_tables(raw_rows):
    stations = [(int(r[1]), r[2], r[3], r[4], int(r[5]), str(int(r[1])))
                for r in _first(raw_rows, lambda r: int(r[1]))]
    weather = [(_zone(r[3]), _zone(r[4]), _hour(r[7]), r[8], r[9], r[10])
               for r in _first(raw_rows, lambda r: (_zone(r[3]), _zone(r[4]), _hour(r[7])))]
    readings = [(int(r[1]), int(r[6]), int(r[5]) - int(r[6]), _ntz(r[7]))
                for r in _first(raw_rows, lambda r: (int(r[1]), r[7]))]
    return _canon(stations), _canon(weather), _canon(readings)


def spark_tables(df):
    return tuple(_canon(t.collect()) for t in
                 (core.station_dimension(df), core.hourly_weather(df), core.availability_readings(df)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_tables_follow_their_rules(spark, rows):
    raw_rows = _raw_rows(rows)
    df = spark.createDataFrame(raw_rows, RAW_SCHEMA)
    assert spark_tables(df) == expected_tables(raw_rows)
    assert spark_tables(df.repartition(5)) == expected_tables(raw_rows)


def test_ansi_mode_does_not_change_results(spark):
    df = spark.createDataFrame(RAW_ROWS, RAW_SCHEMA)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        with_ansi = spark_tables(df)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        without_ansi = spark_tables(df)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert with_ansi == without_ansi
