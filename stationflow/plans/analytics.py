"""Availability analytics over the readings table.

Every function takes the raw snapshot frame, builds the deduplicated
readings with ``plans.core`` and aggregates them with built-in Spark
expressions.  Hours and days come from epoch milliseconds, so results do not
depend on the session time zone.  Per-station sequences (consecutive
readings) go through ``operators.sequence.with_previous``, which slices each
station by hour so a station with a huge share of rows is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.time import MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, ms_hour_of_day, ms_to_day, ms_to_hour, ms_to_ntz
from stationflow.operators.sequence import with_previous
from stationflow.plans.core import (availability_readings, hourly_weather, readings_with_weather, station_cells,
                                    station_dimension, timed_readings)

# Reported as capacity by terminals that have lost contact with their docks.
CAPACITY_ERROR = 4294967295


def _timed(raw: DataFrame) -> DataFrame:
    """Readings that have a time, with ``ts_ms``; the null-time key of each station is dropped."""
    return availability_readings(raw, keep_ms=True).where(F.col("ts_ms").isNotNull())


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def station_hourly_availability(raw: DataFrame) -> DataFrame:
    """Per station and UTC hour: readings, mean/min/max bikes and mean free docks."""
    readings = _timed(raw).withColumn("hour", ms_to_hour(F.col("ts_ms")))
    return readings.groupBy("station_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("num_bikes_available").alias("avg_bikes"),
        F.min("num_bikes_available").alias("min_bikes"),
        F.max("num_bikes_available").alias("max_bikes"),
        F.avg("num_docks_available").alias("avg_docks"),
    )


def station_daily_empty_full(raw: DataFrame) -> DataFrame:
    """Per station and UTC day: share of readings with no bike, and with no free dock."""
    readings = _timed(raw).withColumn("day", ms_to_day(F.col("ts_ms")))
    daily = readings.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        _count_if(F.col("num_bikes_available") == 0).alias("empty_readings"),
        _count_if(F.col("num_docks_available") <= 0).alias("full_readings"),
    )
    return daily.select(
        "station_id", "day", "readings", "empty_readings", "full_readings",
        (F.col("empty_readings") / F.col("readings")).alias("empty_share"),
        (F.col("full_readings") / F.col("readings")).alias("full_share"),
    )


def top_per_day(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of each day in ``order``, numbered by ``rank``.

    Spark inserts a partial per-partition limit before the shuffle on
    ``day``, so at most ``k`` rows per day and map task are shuffled.
    """
    window = Window.partitionBy("day").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def top_empty_stations(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` stations most often found empty."""
    daily = station_daily_empty_full(raw)
    top = top_per_day(daily, k, F.col("empty_share").desc(), F.col("empty_readings").desc(),
                      F.col("station_id").asc())
    return top.select("day", "rank", "station_id", "empty_share", "empty_readings", "readings")


def consecutive_readings(raw: DataFrame, bucket_ms: int = MS_PER_HOUR, places: bool = False) -> DataFrame:
    """Each timed reading with the station's previous reading (``prev_*`` columns), and with ``places`` its place."""
    readings = timed_readings(raw, bucket_ms)
    return with_previous(readings, "station_id", "ts_ms",
                         ["num_bikes_available", "num_docks_available", "releve_time"], places=places)


def station_bike_flows(raw: DataFrame) -> DataFrame:
    """Per station and day of the later reading: bikes returned (arrivals) and taken (departures)."""
    pairs = consecutive_readings(raw).where(F.col("prev_ts_ms").isNotNull())
    delta = F.col("num_bikes_available") - F.col("prev_num_bikes_available")
    pairs = pairs.select("station_id", ms_to_day(F.col("ts_ms")).alias("day"), delta.alias("delta"))
    return pairs.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0)).cast("long").alias("arrivals"),
        F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0)).cast("long").alias("departures"),
    )


def top_flow_stations(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` busiest stations by arrivals plus departures."""
    flows = station_bike_flows(raw).withColumn("activity", F.col("arrivals") + F.col("departures"))
    top = top_per_day(flows, k, F.col("activity").desc(), F.col("station_id").asc())
    return top.select("day", "rank", "station_id", "activity")


def reading_gaps(raw: DataFrame, min_gap_ms: int = MS_PER_HOUR) -> DataFrame:
    """Consecutive readings of a station more than ``min_gap_ms`` apart."""
    pairs = consecutive_readings(raw)
    gap = F.col("ts_ms") - F.col("prev_ts_ms")
    return pairs.where(gap > min_gap_ms).select(
        "station_id",
        F.col("prev_releve_time").alias("gap_start"),
        F.col("releve_time").alias("gap_end"),
        (gap / F.lit(float(MS_PER_MINUTE))).alias("gap_minutes"),
    )


def station_first_last_seen(raw: DataFrame) -> DataFrame:
    """Per station: number of readings (the timeless one included), first and last reading time."""
    return availability_readings(raw).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("releve_time").alias("first_seen"),
        F.max("releve_time").alias("last_seen"),
    )


def latest_in_hour(raw: DataFrame) -> DataFrame:
    """Each station's latest reading in each UTC hour it reported in."""
    readings = _timed(raw).withColumn("hour", ms_to_hour(F.col("ts_ms")))
    # (station_id, releve_time) is unique, so the latest reading of an hour is unambiguous.
    return readings.groupBy("station_id", "hour").agg(
        F.max_by("num_bikes_available", "ts_ms").alias("bikes"),
        F.max_by("num_docks_available", "ts_ms").alias("docks"),
    )


def network_hourly_status(raw: DataFrame) -> DataFrame:
    """Per hour: stations reporting, and bikes and free docks summed over their latest readings."""
    return latest_in_hour(raw).groupBy("hour").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("bikes").alias("total_bikes"),
        F.sum("docks").alias("total_docks"),
    )


def cell_hourly_bikes(raw: DataFrame) -> DataFrame:
    """Per grid cell and hour: stations reporting and bikes summed over their latest readings."""
    cells = station_cells(station_dimension(raw))
    latest = latest_in_hour(raw).join(cells, "station_id", "left")
    return latest.groupBy("lat_zone", "lon_zone", "hour").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("bikes").alias("total_bikes"),
    )


def station_rebalancing_needs(raw: DataFrame, target_fill: float = 0.5) -> DataFrame:
    """Per station and UTC hour: bikes to bring (positive) or take away (negative).

    The hour's state is the station's latest reading in it; the target is
    ``target_fill`` of its docks (bikes plus free docks), rounded half up.  A
    state whose dock count is not positive or is the terminals' error code has
    no target and no move.
    """
    capacity = F.col("bikes") + F.col("docks")
    target = F.when((capacity > 0) & (capacity != CAPACITY_ERROR), F.round(capacity * F.lit(float(target_fill))).cast("long"))
    return latest_in_hour(raw).select(
        "station_id", "hour", "bikes", "docks",
        capacity.alias("capacity"),
        target.alias("target_bikes"),
        (target - F.col("bikes")).alias("bikes_to_move"),
    )


def hourly_bike_changes(raw: DataFrame) -> DataFrame:
    """Change in bikes from one UTC hour's latest reading to the next hour's, per station.

    Only stations that reported in both hours have a change.  The series is
    joined with itself shifted by one hour on (station_id, hour), a key that
    is unique on both sides, so a busy station spreads over all tasks.
    """
    hourly = latest_in_hour(raw)
    previous = hourly.select(
        "station_id",
        F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("hour"),
        F.col("bikes").alias("prev_bikes"),
    )
    return hourly.join(previous, ["station_id", "hour"]).select(
        "station_id", "hour", (F.col("bikes") - F.col("prev_bikes")).alias("bike_change"))


def weather_effect_by_cell(raw: DataFrame) -> DataFrame:
    """Per grid cell: mean hourly change in bikes in hours with and without rain.

    Each station-hour change (see ``hourly_bike_changes``) takes the first
    weather sample of its station's cell in the hour the change ends; it is
    rainy when precipitation is above zero.  Changes without a known cell or
    precipitation are left out.  The mean absolute change measures how much
    the stations are used, the mean change whether bikes pile up or drain.
    """
    cells = station_cells(station_dimension(raw))
    weather = hourly_weather(raw).where(F.col("precipitation").isNotNull()).select(
        "lat_zone", "lon_zone", F.col("meteo_time").alias("hour"), "precipitation")
    # Inner equi-joins drop null key parts before the shuffle, so stations
    # without a position do not pile up in one task.
    changes = hourly_bike_changes(raw).join(cells, "station_id").join(weather, ["lat_zone", "lon_zone", "hour"])
    rainy = F.col("precipitation") > 0
    change = F.col("bike_change")

    def when_rain(flag: Column, value: Column) -> Column:
        return F.when(rainy == flag, value)

    return changes.groupBy("lat_zone", "lon_zone").agg(
        F.count(when_rain(F.lit(True), change)).alias("rain_hours"),
        F.avg(when_rain(F.lit(True), change)).alias("avg_change_rain"),
        F.avg(when_rain(F.lit(True), F.abs(change))).alias("avg_abs_change_rain"),
        F.count(when_rain(F.lit(False), change)).alias("dry_hours"),
        F.avg(when_rain(F.lit(False), change)).alias("avg_change_dry"),
        F.avg(when_rain(F.lit(False), F.abs(change))).alias("avg_abs_change_dry"),
    )


def minutes_per_day(pairs: DataFrame, name: str) -> DataFrame:
    """Sum the intervals [prev_ts_ms, ts_ms) of ``pairs`` per station and UTC day.

    Intervals are cut at midnights and each piece counts toward its own day;
    days whose total is zero are left out.
    """
    start, end = F.col("prev_ts_ms"), F.col("ts_ms")
    first_day = F.floor(start / F.lit(MS_PER_DAY))
    last_day = F.floor((end - F.lit(1)) / F.lit(MS_PER_DAY))
    pieces = pairs.select(
        "station_id", start.alias("a"), end.alias("b"),
        F.explode(F.sequence(first_day, last_day)).alias("day_index"),
    )
    day_start = F.col("day_index") * F.lit(MS_PER_DAY)
    overlap = (F.least(F.col("b"), day_start + F.lit(MS_PER_DAY)) - F.greatest(F.col("a"), day_start))
    pieces = pieces.select(
        "station_id",
        ms_to_day(day_start).alias("day"),
        (overlap / F.lit(float(MS_PER_MINUTE))).alias("minutes"),
    )
    totals = pieces.groupBy("station_id", "day").agg(F.sum("minutes").alias(name))
    return totals.where(F.col(name) > 0)


def station_empty_minutes(raw: DataFrame) -> DataFrame:
    """Minutes per station and UTC day during which the latest reading showed no bikes.

    An empty reading opens an interval up to the station's next reading; the
    interval is cut at midnights and each piece counts toward its own day.
    """
    pairs = consecutive_readings(raw).where(
        F.col("prev_ts_ms").isNotNull() & (F.col("prev_num_bikes_available") == 0))
    return minutes_per_day(pairs, "empty_minutes")


def station_uptime_daily(raw: DataFrame, max_gap_ms: int = MS_PER_HOUR) -> DataFrame:
    """Per station and UTC day: minutes covered by reporting, and their share of the day.

    The time between two consecutive readings at most ``max_gap_ms`` apart
    counts as covered; longer silences are the outages ``reading_gaps`` lists.
    """
    pairs = consecutive_readings(raw).where(
        F.col("prev_ts_ms").isNotNull() & (F.col("ts_ms") - F.col("prev_ts_ms") <= max_gap_ms))
    covered = minutes_per_day(pairs, "covered_minutes")
    return covered.withColumn("covered_share", F.col("covered_minutes") / F.lit(24 * 60.0))


def station_occupancy_profile(raw: DataFrame) -> DataFrame:
    """Per station and UTC hour of the day: mean share of docks holding a bike."""
    readings = _timed(raw)
    total = F.col("num_bikes_available") + F.col("num_docks_available")
    counted = readings.where(total > 0).select(
        "station_id",
        ms_hour_of_day(F.col("ts_ms")).alias("hour_of_day"),
        (F.col("num_bikes_available") / total).alias("occupancy"),
    )
    return counted.groupBy("station_id", "hour_of_day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("occupancy").alias("avg_occupancy"),
    )


def grid_cell_station_counts(raw: DataFrame) -> DataFrame:
    """Stations and docks per 0.01 degree grid cell (missing positions form one cell)."""
    cells = station_cells(station_dimension(raw), "capacity")
    return cells.groupBy("lat_zone", "lon_zone").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("capacity").alias("total_capacity"),
    )


def weather_daily_summary(weather: DataFrame) -> DataFrame:
    """Daily weather per grid cell from the hourly weather table."""
    hourly = weather.where(F.col("meteo_time").isNotNull())
    # Casting a zone-less timestamp to DATE keeps its wall-clock day.
    hourly = hourly.withColumn("day", F.col("meteo_time").cast("date"))
    return hourly.groupBy("lat_zone", "lon_zone", "day").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def daily_load_summary(raw: DataFrame) -> DataFrame:
    """Per UTC day: readings, distinct stations, mean bikes and readings with negative docks."""
    readings = _timed(raw).withColumn("day", ms_to_day(F.col("ts_ms")))
    return readings.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        F.avg("num_bikes_available").alias("avg_bikes"),
        _count_if(F.col("num_docks_available") < 0).alias("negative_docks"),
    )


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation, null for fewer than two pairs or a constant side."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    # Rounding can leave a constant side with a tiny deviation, so its range decides.
    varied = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(varied, F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys)))


def occupancy_weather_correlation(raw: DataFrame) -> DataFrame:
    """Per station: how strongly available bikes move with temperature and with rain."""
    rows = readings_with_weather(raw)
    return rows.groupBy("station_id").agg(
        F.count("temperature").alias("pairs_temp"),
        _correlation("num_bikes_available", "temperature").alias("corr_temp"),
        F.count("precipitation").alias("pairs_rain"),
        _correlation("num_bikes_available", "precipitation").alias("corr_rain"),
    ).select(
        "station_id", "pairs_temp",
        F.when(F.col("pairs_temp") >= 2, F.col("corr_temp")).alias("corr_temp"),
        "pairs_rain",
        F.when(F.col("pairs_rain") >= 2, F.col("corr_rain")).alias("corr_rain"),
    )


def overfull_readings(raw: DataFrame) -> DataFrame:
    """Readings reporting more bikes than capacity (negative free docks), unchanged."""
    return availability_readings(raw).where(F.col("num_docks_available") < 0)


def capacity_mismatches(raw: DataFrame) -> DataFrame:
    """Readings whose own capacity differs from the capacity held in the station table."""
    readings = availability_readings(raw).select(
        "station_id", "releve_time",
        (F.col("num_bikes_available") + F.col("num_docks_available")).alias("reading_capacity"),
    )
    stations = station_dimension(raw).select("station_id", F.col("capacity").alias("station_capacity"))
    joined = readings.join(stations, "station_id")
    return joined.where(~F.col("reading_capacity").eqNullSafe(F.col("station_capacity"))).select(
        "station_id", "releve_time", "reading_capacity", "station_capacity")


def _numbered(readings: DataFrame) -> DataFrame:
    """Add ``nth``, each reading's place in its station's sequence, from 1, by way of its place in its slice."""
    return readings.withColumn("nth", F.col("before") + F.col("inside")).drop("before", "inside")


def frozen_stations(raw: DataFrame, min_ms: int = 12 * MS_PER_HOUR) -> DataFrame:
    """Periods of at least ``min_ms`` in which every reading of a station had the same bikes and docks.

    Only the readings that begin a run go on from the comparison of
    neighbours; a run ends with the reading before the next one that begins a
    run, or with the station's last.
    """
    values = ["num_bikes_available", "num_docks_available"]
    readings = _numbered(consecutive_readings(raw, places=True))
    same = F.lit(True)
    for value in values:
        same = same & F.col(value).eqNullSafe(F.col(f"prev_{value}"))
    begins = readings.where(F.col("prev_ts_ms").isNull() | ~same).select(
        "station_id", "ts_ms", "bucket", *values, "nth", "total", "final", F.col("prev_ts_ms").alias("ended_ms"))
    runs = with_previous(begins, "station_id", "ts_ms", ["ended_ms", "nth"], prefix="next_", backwards=True).select(
        "station_id", F.col("ts_ms").alias("from_ms"), F.coalesce("next_ended_ms", "final").alias("to_ms"),
        (F.coalesce("next_nth", F.col("total") + 1) - F.col("nth")).alias("readings"), *values)
    return runs.where(F.col("to_ms") - F.col("from_ms") >= min_ms).select(
        "station_id", ms_to_ntz(F.col("from_ms")).alias("frozen_from"), ms_to_ntz(F.col("to_ms")).alias("frozen_to"),
        "readings", *values)


def station_lost_demand(raw: DataFrame, max_gap_ms: int = MS_PER_HOUR) -> DataFrame:
    """Bikes that riders would have taken while a station was empty, at its usual rate for the hour of day.

    The rate is the fall in bikes between consecutive readings per minute in
    which the station had bikes.  Readings further apart than ``max_gap_ms``
    say nothing about the time between them.
    """
    length = F.col("ts_ms") - F.col("prev_ts_ms")
    pairs = consecutive_readings(raw).where(length <= max_gap_ms)
    empty = F.col("prev_num_bikes_available") == 0
    fall = F.greatest(F.col("prev_num_bikes_available") - F.col("num_bikes_available"), F.lit(0))
    by_hour = pairs.groupBy("station_id", ms_hour_of_day(F.col("prev_ts_ms")).alias("hour_of_day")).agg(
        F.sum(F.when(~empty, length).otherwise(0)).alias("open_ms"), F.sum(F.when(empty, length).otherwise(0)).alias("empty_ms"),
        F.sum(F.when(~empty, fall).otherwise(0)).alias("taken"))
    lost = F.col("empty_ms") * F.coalesce(F.try_divide("taken", "open_ms"), F.lit(0.0))
    return by_hour.groupBy("station_id").agg(
        (F.sum("open_ms") / float(MS_PER_MINUTE)).alias("open_minutes"), (F.sum("empty_ms") / float(MS_PER_MINUTE)).alias("empty_minutes"),
        F.sum("taken").alias("departures"), F.sum(lost).alias("lost_departures"))


# Equivalent SQL (DuckDB) over a view named ``snapshots``.  Each statement
# restates one analysis from the raw rows, so tests can compare the Spark
# plans with an independent formulation.

_READINGS = """
WITH r AS (
  SELECT id AS station_id,
         CAST(trunc(bikes) AS BIGINT) AS num_bikes_available,
         CAST(trunc(capacity) AS BIGINT) - CAST(trunc(bikes) AS BIGINT) AS num_docks_available,
         epoch_ms(ts_utc) AS releve_time, ts_utc AS ts_ms
  FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id, ts_utc ORDER BY src_order) = 1
),
t AS (SELECT * FROM r WHERE ts_ms IS NOT NULL),
cells AS (
  SELECT id AS station_id, capacity_l AS capacity,
         round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS lat_zone,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lon_zone
  FROM (SELECT *, CAST(station_id AS BIGINT) AS id, CAST(trunc(capacity) AS BIGINT) AS capacity_l FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_order) = 1
),
pairs AS (
  SELECT station_id, releve_time, ts_ms, num_bikes_available,
         lag(ts_ms) OVER w AS prev_ts_ms, lag(releve_time) OVER w AS prev_releve_time,
         lag(num_bikes_available) OVER w AS prev_bikes
  FROM t WINDOW w AS (PARTITION BY station_id ORDER BY ts_ms)
),
latest AS (
  SELECT station_id, date_trunc('hour', releve_time) AS hour,
         arg_max(num_bikes_available, ts_ms) AS bikes, arg_max(num_docks_available, ts_ms) AS docks
  FROM t GROUP BY 1, 2
)
"""

STATION_HOURLY_AVAILABILITY_SQL = _READINGS + """
SELECT station_id, date_trunc('hour', releve_time) AS hour, count(*) AS readings,
       avg(num_bikes_available) AS avg_bikes, min(num_bikes_available) AS min_bikes,
       max(num_bikes_available) AS max_bikes, avg(num_docks_available) AS avg_docks
FROM t GROUP BY 1, 2
"""

_DAILY_EMPTY_FULL = """
daily AS (
  SELECT station_id, CAST(releve_time AS DATE) AS day, count(*) AS readings,
         count(*) FILTER (WHERE num_bikes_available = 0) AS empty_readings,
         count(*) FILTER (WHERE num_docks_available <= 0) AS full_readings
  FROM t GROUP BY 1, 2
)
"""

STATION_DAILY_EMPTY_FULL_SQL = _READINGS + "," + _DAILY_EMPTY_FULL + """
SELECT station_id, day, readings, empty_readings, full_readings,
       empty_readings / readings AS empty_share, full_readings / readings AS full_share
FROM daily
"""

TOP_EMPTY_STATIONS_SQL = _READINGS + "," + _DAILY_EMPTY_FULL + """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY empty_readings / readings DESC,
                                    empty_readings DESC, station_id) AS INTEGER) AS rank,
       station_id, empty_readings / readings AS empty_share, empty_readings, readings
FROM daily
QUALIFY rank <= 10
"""

_FLOWS = """
flows AS (
  SELECT station_id, CAST(releve_time AS DATE) AS day, count(*) AS pairs,
         coalesce(sum(CASE WHEN num_bikes_available > prev_bikes THEN num_bikes_available - prev_bikes END), 0) AS arrivals,
         coalesce(sum(CASE WHEN num_bikes_available < prev_bikes THEN prev_bikes - num_bikes_available END), 0) AS departures
  FROM pairs WHERE prev_ts_ms IS NOT NULL GROUP BY 1, 2
)
"""

STATION_BIKE_FLOWS_SQL = _READINGS + "," + _FLOWS + """
SELECT station_id, day, pairs, CAST(arrivals AS BIGINT) AS arrivals, CAST(departures AS BIGINT) AS departures
FROM flows
"""

TOP_FLOW_STATIONS_SQL = _READINGS + "," + _FLOWS + """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY arrivals + departures DESC, station_id) AS INTEGER) AS rank,
       station_id, CAST(arrivals + departures AS BIGINT) AS activity
FROM flows
QUALIFY rank <= 10
"""

READING_GAPS_SQL = _READINGS + """
SELECT station_id, prev_releve_time AS gap_start, releve_time AS gap_end,
       (ts_ms - prev_ts_ms) / 60000.0 AS gap_minutes
FROM pairs WHERE ts_ms - prev_ts_ms > 3600000
"""

STATION_FIRST_LAST_SEEN_SQL = _READINGS + """
SELECT station_id, count(*) AS readings, min(releve_time) AS first_seen, max(releve_time) AS last_seen
FROM r GROUP BY 1
"""

NETWORK_HOURLY_STATUS_SQL = _READINGS + """
SELECT hour, count(*) AS stations, sum(bikes) AS total_bikes, sum(docks) AS total_docks
FROM latest GROUP BY 1
"""

CELL_HOURLY_BIKES_SQL = _READINGS + """
SELECT lat_zone, lon_zone, hour, count(*) AS stations, sum(bikes) AS total_bikes
FROM latest LEFT JOIN cells USING (station_id) GROUP BY 1, 2, 3
"""

STATION_EMPTY_MINUTES_SQL = _READINGS + """,
pieces AS (
  SELECT station_id, prev_ts_ms AS a, ts_ms AS b,
         unnest(range(prev_ts_ms // 86400000, (ts_ms - 1) // 86400000 + 1)) AS d
  FROM pairs WHERE prev_ts_ms IS NOT NULL AND prev_bikes = 0
)
SELECT station_id, CAST(epoch_ms(d * 86400000) AS DATE) AS day,
       sum((least(b, (d + 1) * 86400000) - greatest(a, d * 86400000)) / 60000.0) AS empty_minutes
FROM pieces GROUP BY 1, 2 HAVING empty_minutes > 0
"""

STATION_OCCUPANCY_PROFILE_SQL = _READINGS + """
SELECT station_id, CAST(hour(releve_time) AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg(num_bikes_available / (num_bikes_available + num_docks_available)) AS avg_occupancy
FROM t WHERE num_bikes_available + num_docks_available > 0 GROUP BY 1, 2
"""

GRID_CELL_STATION_COUNTS_SQL = _READINGS + """
SELECT lat_zone, lon_zone, count(*) AS stations, sum(capacity) AS total_capacity
FROM cells GROUP BY 1, 2
"""

DAILY_LOAD_SUMMARY_SQL = _READINGS + """
SELECT CAST(releve_time AS DATE) AS day, count(*) AS readings, count(DISTINCT station_id) AS stations,
       avg(num_bikes_available) AS avg_bikes, count(*) FILTER (WHERE num_docks_available < 0) AS negative_docks
FROM t GROUP BY 1
"""

OVERFULL_READINGS_SQL = _READINGS + """
SELECT station_id, num_bikes_available, num_docks_available, releve_time FROM r WHERE num_docks_available < 0
"""

CAPACITY_MISMATCHES_SQL = _READINGS + """
SELECT r.station_id, r.releve_time, r.num_bikes_available + r.num_docks_available AS reading_capacity,
       cells.capacity AS station_capacity
FROM r JOIN cells USING (station_id)
WHERE r.num_bikes_available + r.num_docks_available IS DISTINCT FROM cells.capacity
"""

_WEATHER = """
WITH w AS (
  SELECT round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS lat_zone,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lon_zone,
         date_trunc('hour', epoch_ms(ts_utc)) AS meteo_time,
         temp_C AS temperature, precip_mm AS precipitation, wind_mps AS wind_speed
  FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY lat_zone, lon_zone, meteo_time ORDER BY src_order) = 1
)
"""

WEATHER_DAILY_SUMMARY_SQL = _WEATHER + """
SELECT lat_zone, lon_zone, CAST(meteo_time AS DATE) AS day, count(*) AS hours,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       sum(precipitation) AS total_precipitation, max(wind_speed) AS max_wind_speed
FROM w WHERE meteo_time IS NOT NULL GROUP BY 1, 2, 3
"""

READINGS_WITH_WEATHER_SQL = _READINGS + """,
w AS (
  SELECT round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS lat_zone,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lon_zone,
         date_trunc('hour', epoch_ms(ts_utc)) AS meteo_time,
         temp_C AS temperature, precip_mm AS precipitation, wind_mps AS wind_speed
  FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY lat_zone, lon_zone, meteo_time ORDER BY src_order) = 1
)
SELECT r.station_id, r.releve_time, r.num_bikes_available, r.num_docks_available,
       cells.lat_zone, cells.lon_zone, w.temperature, w.precipitation, w.wind_speed
FROM r LEFT JOIN cells USING (station_id)
LEFT JOIN w ON w.lat_zone = cells.lat_zone AND w.lon_zone = cells.lon_zone
           AND w.meteo_time = date_trunc('hour', r.releve_time)
"""

OCCUPANCY_WEATHER_CORRELATION_SQL = _READINGS + """,
w AS (
  SELECT round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS lat_zone,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lon_zone,
         date_trunc('hour', epoch_ms(ts_utc)) AS meteo_time,
         temp_C AS temperature, precip_mm AS precipitation
  FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY lat_zone, lon_zone, meteo_time ORDER BY src_order) = 1
),
j AS (
  SELECT r.station_id, CAST(r.num_bikes_available AS DOUBLE) AS b, w.temperature AS t, w.precipitation AS p
  FROM r LEFT JOIN cells USING (station_id)
  LEFT JOIN w ON w.lat_zone = cells.lat_zone AND w.lon_zone = cells.lon_zone
             AND w.meteo_time = date_trunc('hour', r.releve_time)
)
SELECT station_id,
       count(t) AS pairs_temp,
       CASE WHEN count(t) >= 2 AND var_pop(t) > 0 AND var_pop(CASE WHEN t IS NOT NULL THEN b END) > 0
            THEN corr(b, t) END AS corr_temp,
       count(p) AS pairs_rain,
       CASE WHEN count(p) >= 2 AND var_pop(p) > 0 AND var_pop(CASE WHEN p IS NOT NULL THEN b END) > 0
            THEN corr(b, p) END AS corr_rain
FROM j GROUP BY station_id
"""

STATION_UPTIME_DAILY_SQL = _READINGS + """,
pieces AS (
  SELECT station_id, prev_ts_ms AS a, ts_ms AS b,
         unnest(range(prev_ts_ms // 86400000, (ts_ms - 1) // 86400000 + 1)) AS d
  FROM pairs WHERE prev_ts_ms IS NOT NULL AND ts_ms - prev_ts_ms <= 3600000
)
SELECT station_id, CAST(epoch_ms(d * 86400000) AS DATE) AS day,
       sum((least(b, (d + 1) * 86400000) - greatest(a, d * 86400000)) / 60000.0) AS covered_minutes,
       sum((least(b, (d + 1) * 86400000) - greatest(a, d * 86400000)) / 60000.0) / 1440.0 AS covered_share
FROM pieces GROUP BY 1, 2 HAVING covered_minutes > 0
"""

STATION_REBALANCING_NEEDS_SQL = _READINGS + """,
h AS (
  SELECT station_id, hour, bikes, docks, bikes + docks AS capacity,
         CASE WHEN bikes + docks > 0 AND bikes + docks <> 4294967295 THEN CAST(round((bikes + docks) * 0.5) AS BIGINT) END AS target_bikes
  FROM latest
)
SELECT station_id, hour, bikes, docks, capacity, target_bikes, target_bikes - bikes AS bikes_to_move FROM h
"""

WEATHER_EFFECT_BY_CELL_SQL = _READINGS + """,
w AS (
  SELECT round_even(CASE WHEN isnan(lat) THEN NULL ELSE lat END * 100, 0) / 100 AS lat_zone,
         round_even(CASE WHEN isnan(lon) THEN NULL ELSE lon END * 100, 0) / 100 AS lon_zone,
         date_trunc('hour', epoch_ms(ts_utc)) AS meteo_time, precip_mm AS precipitation
  FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY lat_zone, lon_zone, meteo_time ORDER BY src_order) = 1
),
c AS (
  SELECT cur.station_id, cur.hour, cur.bikes - prev.bikes AS d
  FROM latest cur JOIN latest prev
    ON prev.station_id = cur.station_id AND prev.hour + INTERVAL 1 HOUR = cur.hour
),
j AS (
  SELECT cells.lat_zone, cells.lon_zone, c.d, w.precipitation > 0 AS rainy
  FROM c JOIN cells USING (station_id)
  JOIN w ON w.lat_zone = cells.lat_zone AND w.lon_zone = cells.lon_zone AND w.meteo_time = c.hour
  WHERE w.precipitation IS NOT NULL
)
SELECT lat_zone, lon_zone,
       count(*) FILTER (WHERE rainy) AS rain_hours,
       avg(d) FILTER (WHERE rainy) AS avg_change_rain,
       avg(abs(d)) FILTER (WHERE rainy) AS avg_abs_change_rain,
       count(*) FILTER (WHERE NOT rainy) AS dry_hours,
       avg(d) FILTER (WHERE NOT rainy) AS avg_change_dry,
       avg(abs(d)) FILTER (WHERE NOT rainy) AS avg_abs_change_dry
FROM j GROUP BY 1, 2
"""

_TIMED_READINGS = """
WITH r AS (
  SELECT id AS station_id, epoch_ms(ts_utc) AS t, ts_utc AS ms, CAST(trunc(bikes) AS BIGINT) AS bikes,
         CAST(trunc(capacity) AS BIGINT) - CAST(trunc(bikes) AS BIGINT) AS docks
  FROM (SELECT *, CAST(station_id AS BIGINT) AS id FROM snapshots WHERE ts_utc IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id, ts_utc ORDER BY src_order) = 1
)"""

FROZEN_STATIONS_SQL = _TIMED_READINGS + """,
marked AS (
  SELECT *, (lag(bikes) OVER w IS NOT DISTINCT FROM bikes AND lag(docks) OVER w IS NOT DISTINCT FROM docks
             AND lag(ms) OVER w IS NOT NULL) AS same
  FROM r WINDOW w AS (PARTITION BY station_id ORDER BY ms)
),
runs AS (SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY station_id ORDER BY ms) AS run FROM marked)
SELECT station_id, min(t) AS frozen_from, max(t) AS frozen_to, count(*) AS readings,
       any_value(bikes) AS num_bikes_available, any_value(docks) AS num_docks_available
FROM runs GROUP BY station_id, run HAVING max(ms) - min(ms) >= 12 * 3600000
"""

STATION_LOST_DEMAND_SQL = _TIMED_READINGS + """,
pairs AS (
  SELECT station_id, lead(ms) OVER w - ms AS length, hour(t) AS h, bikes, greatest(bikes - lead(bikes) OVER w, 0) AS fall
  FROM r WINDOW w AS (PARTITION BY station_id ORDER BY ms)
),
hours AS (
  SELECT station_id, h, coalesce(sum(length) FILTER (WHERE bikes <> 0), 0) AS open_ms,
         coalesce(sum(length) FILTER (WHERE bikes = 0), 0) AS empty_ms, coalesce(sum(fall) FILTER (WHERE bikes <> 0), 0) AS taken
  FROM pairs WHERE length <= 3600000 GROUP BY 1, 2
)
SELECT station_id, sum(open_ms) / 60000 AS open_minutes, sum(empty_ms) / 60000 AS empty_minutes,
       CAST(sum(taken) AS BIGINT) AS departures, sum(CASE WHEN open_ms > 0 THEN empty_ms * taken / open_ms ELSE 0 END) AS lost_departures
FROM hours GROUP BY 1
"""
