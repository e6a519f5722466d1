"""Column expressions shared by the transforms: casts, time and grid helpers."""

from stationflow.functions.casts import long_to_text, strict_long, try_long
from stationflow.functions.geo import grid_zone, haversine_m, nan_to_null
from stationflow.functions.time import (
    floor_ms,
    ms_hour_of_day,
    ms_to_day,
    ms_to_hour,
    ms_to_ntz,
    ntz_floor_hour,
    ntz_to_ms,
)

__all__ = [
    "floor_ms", "grid_zone", "haversine_m", "long_to_text", "ms_hour_of_day", "ms_to_day",
    "ms_to_hour", "ms_to_ntz", "nan_to_null", "ntz_floor_hour", "ntz_to_ms", "strict_long",
    "try_long",
]
