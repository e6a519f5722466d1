"""Streaming alerts for stations that run out of bikes, with keyed state.

An alert is a reading without bikes whose previous reading, in the order of
their times, had some or does not exist.  A late reading can therefore undo
an alert or bring one about, however old it is.  Spark's state store keeps
each station's readings by day; a micro-batch loads only the days that it has
readings of and their neighbours, and writes +1 or -1 for each alert it brings
or takes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from stationflow.functions.time import MS_PER_DAY, ms_to_ntz
from stationflow.plans.core import reading_rows
from stationflow.sources.raw import ORDER_COLUMN

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGES = "station_id bigint, ts_ms bigint, change int"
_READING = np.dtype([("ms", np.int64), ("order", np.int64), ("empty", np.bool_)])


def merge_readings(held: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Readings in the order of their times; of those of one time, the one delivered first."""
    both = np.concatenate([held, new])
    both = both[np.lexsort((both["order"], both["ms"]))]
    return both[np.diff(both["ms"], prepend=np.iinfo(np.int64).min) != 0]


def alert_times(readings: np.ndarray, empty_before: bool) -> np.ndarray:
    """Times of the readings that are alerts, given whether the reading before them was empty."""
    before = np.concatenate([[empty_before], readings["empty"][:-1]])
    return readings["ms"][readings["empty"] & ~before]


class StationReadings(StatefulProcessor):
    """One station's readings by day; yields the changes to its alerts."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # The numbers of all days with readings, in order, and each day's readings.
        self._days = handle.getValueState("days", "numbers binary")
        self._readings = handle.getMapState("readings", "day bigint", "readings binary")

    def close(self) -> None:
        pass

    def _load(self, day: int) -> np.ndarray:
        return np.frombuffer(self._readings.getValue((day,))[0], _READING)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        for part in rows:
            new = np.zeros(len(part), _READING)
            new["ms"], new["order"], new["empty"] = part["ts_ms"], part[ORDER_COLUMN], part["num_bikes_available"] == 0
            times, changes = self._add(new)
            yield pd.DataFrame({"station_id": np.full(len(times), key[0], np.int64), "ts_ms": times, "change": changes})

    def _add(self, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Store readings; the times whose alert comes (+1) or goes (-1)."""
        days_before = np.frombuffer(self._days.get()[0], np.int64) if self._days.exists() else np.zeros(0, np.int64)
        day_of = new["ms"] // MS_PER_DAY
        touched = np.unique(day_of)
        days_after = np.union1d(days_before, touched)
        # A day's first reading may change its status with what comes before it.
        places = np.searchsorted(days_after, touched)
        judged = np.union1d(touched, days_after[np.minimum(places + 1, len(days_after) - 1)])
        known = set(days_before.tolist())
        before = {int(d): self._load(int(d)) if int(d) in known else np.zeros(0, _READING) for d in judged}
        after = dict(before)
        for day in touched.tolist():
            after[day] = merge_readings(before[day], new[day_of == day])
            self._readings.updateValue((day,), (after[day].tobytes(),))
        self._days.update((days_after.tobytes(),))

        def alerts(days: np.ndarray, readings: dict[int, np.ndarray]) -> np.ndarray:
            found = [np.zeros(0, np.int64)]
            for day in judged.tolist():
                place = int(np.searchsorted(days, day))
                previous = int(days[place - 1]) if place else None
                # A day that is not judged holds the same readings before and after.
                last = [] if previous is None else readings[previous] if previous in readings else self._load(previous)
                found.append(alert_times(readings[day], bool(len(last)) and bool(last[-1]["empty"])))
            return np.concatenate(found)

        old, now = alerts(days_before, before), alerts(days_after, after)
        came, went = np.setdiff1d(now, old), np.setdiff1d(old, now)
        return np.concatenate([came, went]), np.repeat(np.array([1, -1], np.int32), [len(came), len(went)])


def follow_empty_stations(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Process all deliveries available now and write the changes to alerts to ``folder``.

    ``checkpoint`` keeps the position in the stream and the state.  Running
    again continues after the last finished micro-batch; one that is
    repeated writes its changes to the same place.
    """
    readings = reading_rows(stream).where(F.col("ts_ms").isNotNull()).select("station_id", "ts_ms", ORDER_COLUMN, "num_bikes_available")
    changes = readings.groupBy("station_id").transformWithStateInPandas(
        StationReadings(), outputStructType=_CHANGES, outputMode="Append", timeMode="None")

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={number}")

    conf = stream.sparkSession.conf
    before = conf.get(_PROVIDER)
    conf.set(_PROVIDER, _ROCKSDB)
    try:
        query = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(_PROVIDER, before)
    query.awaitTermination()


def empty_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """``station_id`` and ``releve_time`` of the alerts that stand after all changes in ``folder``."""
    changes = spark.read.schema(_CHANGES + ", batch bigint").parquet(folder)
    standing = changes.groupBy("station_id", "ts_ms").agg(F.sum("change").alias("n")).where("n > 0")
    return standing.select("station_id", ms_to_ntz(F.col("ts_ms")).alias("releve_time"))
