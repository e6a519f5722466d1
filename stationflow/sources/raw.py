"""Raw snapshot input: discovery, landing, schema checks and the scan.

Rows carry their delivery position in ``src_order``; every "first row wins"
rule orders by it, so the result never depends on how Spark splits files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.casts import INTEGRAL_TYPES

ORDER_COLUMN = "src_order"

# Columns the jobs read from a raw snapshot file, in file order.
REQUIRED_COLUMNS = ("station_id", "name", "lat", "lon", "capacity", "bikes", "ts_utc",
                    "temp_C", "precip_mm", "wind_mps")

STATION_COLUMNS = ("station_id", "name", "lat", "lon", "capacity")
METEO_COLUMNS = ("lat", "lon", "ts_utc", "temp_C", "precip_mm", "wind_mps")
RELEVE_COLUMNS = ("station_id", "bikes", "capacity", "ts_utc")


def _accepts(column: str, dtype: T.DataType) -> bool:
    if column in ("station_id", "capacity", "bikes"):
        return isinstance(dtype, INTEGRAL_TYPES + (T.DoubleType, T.StringType))
    if column == "name":
        return isinstance(dtype, T.StringType)
    if column == "ts_utc":
        return isinstance(dtype, INTEGRAL_TYPES + (T.TimestampType, T.TimestampNTZType))
    return isinstance(dtype, T.DoubleType)


def schema_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per required column: the type found and 'ok', 'bad_type' or 'missing'."""
    found = {f.name: f.dataType for f in schema.fields}
    rows = []
    for column in REQUIRED_COLUMNS:
        dtype = found.get(column)
        if dtype is None:
            rows.append((column, None, "missing"))
        else:
            rows.append((column, dtype.simpleString(), "ok" if _accepts(column, dtype) else "bad_type"))
    return spark.createDataFrame(rows, "column_name string, found_type string, status string")


def require_columns(df: DataFrame, columns) -> None:
    """Fail when a column needed by a transform is absent or of a type it cannot use."""
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in columns if c not in found]
    if missing:
        raise ValueError(f"raw input lacks required columns {missing}")
    bad = [f"{c}: {found[c].simpleString()}" for c in columns if c in REQUIRED_COLUMNS and not _accepts(c, found[c])]
    if bad:
        raise TypeError(f"raw input columns have unusable types: {bad}")
    if ORDER_COLUMN not in found:
        raise ValueError(f"raw input lacks the {ORDER_COLUMN!r} column that orders its rows")


def parquet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``.parquet`` file under ``path``, ignoring other files.

    Fails clearly when there is none; Spark alone reports a vague inference
    error.  Other errors, such as a lack of permission, are passed on.
    """
    reader = spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    try:
        df = reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise FileNotFoundError(f"no Parquet file found under {path}") from exc
    return df


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw snapshots (a file or a folder of files) with their delivery order.

    A file without ``src_order`` gets one from its path and row position, which
    keeps the file order of a single file and a path order across files.
    """
    df = parquet_files(spark, path)
    if ORDER_COLUMN not in df.columns:
        df = df.withColumn(ORDER_COLUMN, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    return df


def land_once(df: DataFrame, landing_path: str) -> bool:
    """Write the raw rows to ``landing_path`` unless a complete copy is already there.

    Returns True when this call wrote the copy.  The copy is written beside
    its place and moved there when complete, so an interrupted landing is done
    again in full.  A folder that holds no complete copy is not this function's
    work and is left alone: the landing fails.  ``src_order`` is stored
    with the rows, so the order survives the rewrite into new files.
    """
    if ORDER_COLUMN not in df.columns:
        raise ValueError(f"landing needs the {ORDER_COLUMN!r} column so that row order survives")
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    target, complete = path(landing_path), path(landing_path, "_SUCCESS")
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())

    def landed() -> bool:
        if fs.exists(target) and not fs.exists(complete):
            raise FileExistsError(f"{landing_path} holds something other than a complete copy")
        return fs.exists(target)

    if landed():
        return False
    beside = f"{landing_path.rstrip('/')}.{uuid.uuid4().hex[:12]}.partial"
    df.write.parquet(beside)
    # Another job may have landed the file meanwhile; its copy stays.
    if landed() or not fs.rename(path(beside), target):
        fs.delete(path(beside), True)
        return False
    return True


def ms_column(df: DataFrame) -> F.Column:
    """Report time as epoch milliseconds, whatever type the raw file uses for it."""
    dtype = df.schema["ts_utc"].dataType
    if isinstance(dtype, INTEGRAL_TYPES):
        return F.col("ts_utc").cast("long")
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(F.col("ts_utc"))
    if isinstance(dtype, T.TimestampNTZType):
        from stationflow.functions.time import ntz_to_ms
        return ntz_to_ms(F.col("ts_utc"))
    raise TypeError(f"ts_utc has type {dtype.simpleString()}, not epoch milliseconds or a timestamp")
