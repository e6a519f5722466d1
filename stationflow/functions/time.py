"""Time conversions that never depend on the session time zone.

Report times arrive as epoch milliseconds in UTC and are stored as
``TIMESTAMP_NTZ`` holding the UTC wall-clock time.  Spark's ``date_trunc`` and
``timestamp_diff`` on ``TIMESTAMP_NTZ`` go through the session zone and give
wrong hours around daylight-saving changes, so every helper here works on the
millisecond count or on wall-clock fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def ms_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds to UTC wall-clock ``TIMESTAMP_NTZ``, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", ms, epoch_ntz())


def floor_ms(ms: Column, unit_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``unit_ms`` (also before 1970)."""
    return ms - F.pmod(ms, F.lit(unit_ms))


def ms_to_hour(ms: Column) -> Column:
    """Start of the UTC hour holding the instant, as ``TIMESTAMP_NTZ``."""
    return ms_to_ntz(floor_ms(ms, MS_PER_HOUR))


def ms_to_day(ms: Column) -> Column:
    """UTC calendar day of the instant."""
    return F.date_add(epoch_date(), F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def ms_hour_of_day(ms: Column) -> Column:
    """UTC hour of the day, 0 to 23."""
    return (F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def ntz_to_ms(ts: Column) -> Column:
    """Epoch milliseconds of a UTC wall-clock ``TIMESTAMP_NTZ``, built from its fields."""
    days = F.date_diff(ts.cast("date"), epoch_date()).cast("long")
    seconds = F.extract(F.lit("SECOND"), ts)
    return (days * MS_PER_DAY + F.hour(ts).cast("long") * MS_PER_HOUR
            + F.minute(ts).cast("long") * MS_PER_MINUTE + (seconds * 1000).cast("long"))


def ntz_floor_hour(ts: Column) -> Column:
    """Start of the hour of a ``TIMESTAMP_NTZ`` as ``TIMESTAMP_NTZ``."""
    return ms_to_hour(ntz_to_ms(ts))
