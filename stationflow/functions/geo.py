"""Grid cells and distances on the Earth's surface."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that both count as one missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def grid_zone(c: Column) -> Column:
    """Snap a coordinate to the nearest 0.01 degree, ties to even after scaling.

    ``rint(x * 100) / 100`` in double arithmetic: 48.845 gives 48.84 and
    2.345 gives 2.35, which neither ``round`` nor ``bround`` reproduces.  NaN
    is treated as null.
    """
    return F.rint(nan_to_null(c) * 100.0) / 100.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
