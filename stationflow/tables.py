"""Declarations of the three output tables.

One spec per table drives the schemas, the key and bound checks, the catalog
DDL and the JDBC DDL, so the sinks and checks cannot disagree about a column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STATION = "station"
METEO = "meteo"
RELEVE = "releve"

INT32_MIN = -2_147_483_648
INT32_MAX = 2_147_483_647


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    # Column -> maximum length in characters (VARCHAR(n)).
    max_length: dict[str, int] = field(default_factory=dict)
    # Columns whose values must fit a 32-bit INTEGER.
    int32_columns: tuple[str, ...] = ()
    # Fact tables carry a load timestamp the sink fills in.
    stamped: bool = False
    # Column -> (referenced table, referenced column).
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    # Time column whose UTC day partitions the stored table (fact tables).
    time_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def stored_schema(self) -> T.StructType:
        """Schema of the stored table, with the load timestamp for fact tables."""
        if not self.stamped:
            return self.schema
        return T.StructType(self.schema.fields + [T.StructField("inserted_at", T.TimestampType())])


STATION_SPEC = TableSpec(
    name=STATION,
    schema=T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("station_code", T.StringType()),
    ]),
    key=("station_id",),
    max_length={"station_code": 60, "name": 100},
    int32_columns=("capacity",),
)

METEO_SPEC = TableSpec(
    name=METEO,
    schema=T.StructType([
        T.StructField("lat_zone", T.DoubleType()),
        T.StructField("lon_zone", T.DoubleType()),
        T.StructField("meteo_time", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
    ]),
    key=("lat_zone", "lon_zone", "meteo_time"),
    stamped=True,
    time_column="meteo_time",
)

RELEVE_SPEC = TableSpec(
    name=RELEVE,
    schema=T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("num_bikes_available", T.LongType()),
        T.StructField("num_docks_available", T.LongType()),
        T.StructField("releve_time", T.TimestampNTZType()),
    ]),
    key=("station_id", "releve_time"),
    int32_columns=("num_bikes_available", "num_docks_available"),
    stamped=True,
    references={"station_id": (STATION, "station_id")},
    time_column="releve_time",
)

# Partition column of the stored fact tables: the UTC day of their time column.
DAY_COLUMN = "day"

SPECS: dict[str, TableSpec] = {s.name: s for s in (STATION_SPEC, METEO_SPEC, RELEVE_SPEC)}


def spec_for(table_name: str) -> TableSpec:
    """The spec of a registered table; any other name is refused before any write."""
    try:
        return SPECS[table_name]
    except KeyError:
        raise ValueError(f"table {table_name!r} is not one of {sorted(SPECS)}") from None
