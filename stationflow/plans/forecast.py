"""Learned hour-ahead models of station availability.

Both models work on an hourly state series per station: the bikes of the
station's latest reading at or before each full UTC hour, carried forward
over hours without readings.  The series is built from per-hour aggregates
(one row per station and hour), so a station with very many readings does
not make any task large.

* ``availability_forecast`` predicts the bikes one hour ahead as the current
  state plus the median hour-ahead change learned per station, hour of the
  day and whether it rains, from the training period; in weather that a
  station has not seen at that hour, per station and hour alone.  The median
  minimises absolute error, so on typical days it does no worse than
  repeating the current state.
* ``empty_risk_classifier`` estimates the probability that a station reports
  no bikes within the next hour from the training frequency of that outcome
  per station, hour of the day and current number of bikes, smoothed towards
  the overall frequency for the same hour and bike count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.time import MS_PER_HOUR, floor_ms, ms_hour_of_day, ms_to_ntz, ntz_to_ms
from stationflow.plans.core import readings_with_weather

EPOCH = dt.datetime(1970, 1, 1)
FORECAST_START = dt.datetime(2025, 3, 25, 0, 0)
FORECAST_END = dt.datetime(2025, 3, 31, 22, 0)
# Weight, in observations, of the overall frequency when smoothing a station's frequency.
PRIOR_WEIGHT = 5.0
# Hours of the same weather that a station needs before its change in that weather counts.
MIN_WEATHER_HOURS = 5


def _ms(t: dt.datetime) -> int:
    return int((t - EPOCH).total_seconds() * 1000)


def hourly_state(raw: DataFrame, end: dt.datetime) -> DataFrame:
    """Per station and full hour up to ``end`` + 1 h: bikes of the latest reading at or before it.

    ``rain`` tells whether it rained at that station at its latest report of
    the last two hours.  Also returns ``empty_next``: 1 when a reading in the following hour
    (after the hour, up to and including the next) shows no bikes.
    """
    readings = (readings_with_weather(raw).where(F.col("releve_time").isNotNull())
                .withColumn("ts_ms", ntz_to_ms(F.col("releve_time"))))
    # A reading at t is the state of every full hour H >= t; the first is ceil(t).
    ceil_hour = floor_ms(F.col("ts_ms") + F.lit(MS_PER_HOUR - 1), MS_PER_HOUR)
    per_hour = readings.groupBy("station_id", ceil_hour.alias("hour_ms")).agg(
        F.max_by("num_bikes_available", "ts_ms").alias("bikes"),
        F.min("num_bikes_available").alias("min_bikes"),
        F.max_by(F.col("precipitation") > 0, "ts_ms").alias("rain"),
    )
    last_ms = _ms(end) + MS_PER_HOUR
    # A station first seen after the last hour has no state to carry.
    spans = per_hour.groupBy("station_id").agg(F.min("hour_ms").alias("first_ms")).where(F.col("first_ms") <= last_ms)
    grid = spans.select("station_id", F.explode(F.sequence(
        F.col("first_ms"), F.lit(last_ms).cast("long"), F.lit(MS_PER_HOUR).cast("long"))).alias("hour_ms"))
    series = grid.join(per_hour, ["station_id", "hour_ms"], "left")
    ordered = Window.partitionBy("station_id").orderBy("hour_ms")
    state = F.last("bikes", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    # Readings in (H, H+1h] belong to hour bucket H+1h.
    next_min = F.lead("min_bikes").over(ordered)
    return series.select(
        "station_id", "hour_ms", state.alias("state"),
        F.coalesce(F.last("rain", ignorenulls=True).over(ordered.rowsBetween(-1, 0)), F.lit(False)).alias("rain"),
        F.coalesce((next_min == 0).cast("int"), F.lit(0)).alias("empty_next"),
    )


def _with_target(state: DataFrame) -> DataFrame:
    ordered = Window.partitionBy("station_id").orderBy("hour_ms")
    return state.withColumn("target", F.lead("state").over(ordered))


def availability_forecast(raw: DataFrame, start: dt.datetime = FORECAST_START,
                          end: dt.datetime = FORECAST_END) -> DataFrame:
    """Predicted bikes one hour after each full hour from ``start`` to ``end``, per station."""
    series = _with_target(hourly_state(raw, end)).withColumn("hod", ms_hour_of_day(F.col("hour_ms")))
    start_ms, end_ms = _ms(start), _ms(end)
    # Training pairs end at the first forecast hour, so they only use earlier readings.
    training = series.where((F.col("hour_ms") + MS_PER_HOUR <= start_ms)
                            & F.col("state").isNotNull() & F.col("target").isNotNull())
    median = F.percentile_approx(F.col("target") - F.col("state"), 0.5, 1000)
    model = training.groupBy("station_id", "hod").agg(median.alias("median_change"))
    by_weather = training.groupBy("station_id", "hod", "rain").agg(median.alias("weather_change"), F.count("*").alias("seen"))
    scoring = series.where(F.col("hour_ms").between(start_ms, end_ms) & F.col("state").isNotNull())
    scored = scoring.join(model, ["station_id", "hod"], "left").join(by_weather, ["station_id", "hod", "rain"], "left")
    change = F.coalesce(F.when(F.col("seen") >= MIN_WEATHER_HOURS, F.col("weather_change")), F.col("median_change"), F.lit(0))
    predicted = F.greatest(F.lit(0.0), (F.col("state") + change).cast("double"))
    return scored.select("station_id", ms_to_ntz(F.col("hour_ms")).alias("forecast_hour"),
                         predicted.alias("predicted_bikes"))


def empty_risk_classifier(raw: DataFrame, start: dt.datetime = FORECAST_START,
                          end: dt.datetime = FORECAST_END) -> DataFrame:
    """Probability that each station reports no bikes within the hour after each full hour."""
    series = hourly_state(raw, end).where(F.col("state").isNotNull()).withColumns({
        "hod": ms_hour_of_day(F.col("hour_ms")),
        "level": F.col("state"),
    })
    start_ms, end_ms = _ms(start), _ms(end)
    training = series.where(F.col("hour_ms") + MS_PER_HOUR <= start_ms)
    overall = training.groupBy("hod", "level").agg(
        ((F.sum("empty_next") + F.lit(1.0)) / (F.count(F.lit(1)) + F.lit(2.0))).alias("base_rate"))
    local = training.groupBy("station_id", "hod", "level").agg(
        F.sum("empty_next").alias("hits"), F.count(F.lit(1)).alias("seen"))
    scoring = series.where(F.col("hour_ms").between(start_ms, end_ms))
    scored = scoring.join(overall, ["hod", "level"], "left").join(local, ["station_id", "hod", "level"], "left")
    prior = F.coalesce(F.col("base_rate"), F.lit(0.5))
    probability = ((F.coalesce(F.col("hits"), F.lit(0)) + F.lit(PRIOR_WEIGHT) * prior)
                   / (F.coalesce(F.col("seen"), F.lit(0)) + F.lit(PRIOR_WEIGHT)))
    return scored.select("station_id", ms_to_ntz(F.col("hour_ms")).alias("forecast_hour"),
                         probability.alias("empty_probability"))


def hour_ahead_outcomes(raw: DataFrame, start: dt.datetime = FORECAST_START,
                        end: dt.datetime = FORECAST_END) -> DataFrame:
    """What happened after each forecast hour: the state one hour later and whether it emptied.

    Used to score the models on held-out hours.
    """
    series = _with_target(hourly_state(raw, end))
    window = series.where(F.col("hour_ms").between(_ms(start), _ms(end)) & F.col("state").isNotNull())
    return window.select("station_id", ms_to_ntz(F.col("hour_ms")).alias("forecast_hour"),
                         F.col("state").alias("current_bikes"), F.col("target").alias("actual_bikes"),
                         "empty_next")
