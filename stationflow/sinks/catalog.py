"""Catalog sink: the station, meteo and releve tables in a Spark catalog namespace.

The sink creates the namespace and the three typed tables if they are
missing, refuses any other table name before writing, stamps fact rows with
the load time, and reports the rows each write sent (counted while writing,
without a second scan).

Stored rows are never overwritten in place.  Their replacement is written to a
folder of its own first; then the catalog is told, day by day, to look there.
A job that stops at any point leaves each day with its old or its new rows,
and readers that began earlier finish on the old files.  Those stay in the
table's ``.versions`` folder, or where the day was before, until they are cleared away.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationflow.session import fresh_name
from stationflow.tables import DAY_COLUMN, SPECS, TableSpec, spec_for

WRITE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")
FILE_FORMATS = ("parquet", "orc", "json", "csv")
_VERSIONS = "/.versions/"
# Spark's name for the partition of rows without a value.
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _micros(instant: dt.datetime) -> int:
    return (instant.astimezone(dt.UTC) - dt.datetime(1970, 1, 1, tzinfo=dt.UTC)) // dt.timedelta(microseconds=1)


def _ddl_type(dtype) -> str:
    return dtype.simpleString().upper()


def create_table_sql(qualified: str, spec: TableSpec, fmt: str, limits: bool = True) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for a spec, its columns in spec order.

    With ``limits``, text columns get their greatest length and counts 32
    bits, and Spark refuses to write values beyond them.  The load time of fact
    rows defaults to the time of the statement that inserts them.

    Fact tables get a trailing ``day`` partition column (the UTC day of their
    time), so loads and lookups that know their days read only those folders.
    """
    bounded = {c: f"VARCHAR({n})" for c, n in spec.max_length.items()} | dict.fromkeys(spec.int32_columns, "INT") if limits else {}
    default = {"inserted_at": " DEFAULT current_timestamp()"} if fmt in FILE_FORMATS else {}
    columns = [f"{f.name} {bounded.get(f.name) or _ddl_type(f.dataType)}{default.get(f.name, '')}" for f in spec.stored_schema.fields]
    partitioning = ""
    if spec.time_column:
        columns.append(f"{DAY_COLUMN} DATE")
        partitioning = f" PARTITIONED BY ({DAY_COLUMN})"
    return f"CREATE TABLE IF NOT EXISTS {qualified} ({', '.join(columns)}) USING {fmt}{partitioning}"


def stored_columns(spec: TableSpec) -> list[str]:
    """Columns of the stored table in order, the partition column last."""
    return spec.stored_schema.fieldNames() + ([DAY_COLUMN] if spec.time_column else [])


@dataclass(frozen=True)
class DayRange:
    """The days from ``first`` to ``last`` (none if null), and rows without a time if ``timeless``."""

    first: dt.date | None
    last: dt.date | None
    timeless: bool = False

    def holds(self, day: Column) -> Column:
        dated = day.between(F.lit(self.first), F.lit(self.last)) if self.first else F.lit(False)
        return dated | day.isNull() if self.timeless else dated


class CatalogSink:
    """Writes the three tables into ``catalog.database`` as managed tables.

    ``fmt`` is any table format the session supports, Parquet by default.
    ``location`` puts the namespace on shared storage of the caller's choice.
    """

    def __init__(self, spark: SparkSession, database: str, catalog: str = "spark_catalog",
                 fmt: str = "parquet", location: str | None = None,
                 load_time: dt.datetime | None = None) -> None:
        self.spark = spark
        self.catalog = catalog
        self.database = database
        self.fmt = fmt
        self.location = location
        self.load_time = load_time

    def __enter__(self) -> "CatalogSink":
        self.ensure_namespace()
        self.ensure_tables()
        return self

    def __exit__(self, exc_type, exc, tb) -> None:
        return None

    @property
    def namespace(self) -> str:
        return f"{self.catalog}.{self.database}"

    def qualified(self, table_name: str) -> str:
        spec_for(table_name)
        return f"{self.namespace}.{table_name}"

    @property
    def _in_folders(self) -> bool:
        """Whether tables are plain folders of files, which have no transactions of their own."""
        return self.catalog == "spark_catalog" and self.fmt in FILE_FORMATS

    def ensure_namespace(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace}{where}")

    def ensure_tables(self, limits: bool = True) -> None:
        """Create the missing tables; without ``limits``, for rows that are known to exceed them."""
        for spec in SPECS.values():
            self.spark.sql(create_table_sql(self.qualified(spec.name), spec, self.fmt, limits))

    def table(self, table_name: str, days: DayRange | None = None) -> DataFrame:
        """The stored table as it is now, including writes made from other sessions.

        With ``days``, a fact table is read only in those day partitions and
        keeps its ``day`` column; otherwise the partition column is left out.
        """
        target = self.qualified(table_name)
        self.spark.catalog.refreshTable(target)
        table = self.spark.table(target)
        if not spec_for(table_name).time_column:
            return table
        if days is None:
            return table.drop(DAY_COLUMN)
        return table.where(days.holds(F.col(DAY_COLUMN)))

    def _stamp(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        if not spec.stamped or "inserted_at" in df.columns:
            return df
        stamp = F.lit(self.load_time).cast("timestamp") if self.load_time else F.current_timestamp()
        return df.withColumn("inserted_at", stamp)

    def _stored_rows(self, df: DataFrame, spec: TableSpec, dealt: bool = False) -> DataFrame:
        """``df`` with the columns of the stored table in their order, dealt out by day unless it is already."""
        rows = self._stamp(df, spec)
        if not spec.time_column:
            return rows.select(*stored_columns(spec))
        # Casting a zone-less timestamp to DATE keeps its UTC day.
        rows = rows.withColumn(DAY_COLUMN, F.col(spec.time_column).cast("date")).select(*stored_columns(spec))
        if dealt:
            return rows
        # Otherwise every task would write a file for every day.  Adaptive
        # execution puts small days together and splits large ones.
        return rows.hint("rebalance", DAY_COLUMN)

    def _location(self, target: str, partition: str = "") -> str:
        """Where the catalog looks for the files of a table, or of one of its partitions."""
        described = self.spark.sql(f"DESCRIBE EXTENDED {target} {partition}").where("col_name = 'Location'")
        return described.first()["data_type"]

    def _partitions(self, target: str) -> dict[str, str]:
        """Folder name (``day=...``) of each partition, and the clause that names it in SQL."""
        found = {}
        for row in self.spark.sql(f"SHOW PARTITIONS {target}").collect():
            value = row["partition"].split("=", 1)[1]
            found[row["partition"]] = f"PARTITION ({DAY_COLUMN} = {'null' if value == _NO_DAY else repr(value)})"
        return found

    def _switch_days(self, target: str, new: dict[str, str], folder: str) -> None:
        """Let each of the ``new`` partitions point to its folder; if one fails, all point back."""
        held, done = self._partitions(target), []
        try:
            for name, clause in new.items():
                before = self._location(target, clause) if name in held else None
                done.append((clause, before))
                self.spark.sql(f"ALTER TABLE {target} {clause} SET LOCATION '{folder}/{name}'" if before
                               else f"ALTER TABLE {target} ADD {clause} LOCATION '{folder}/{name}'")
        except BaseException:
            for clause, before in reversed(done):
                self.spark.sql(f"ALTER TABLE {target} {clause} SET LOCATION '{before}'" if before
                               else f"ALTER TABLE {target} DROP IF EXISTS {clause}")
            raise

    def _replace(self, rows: DataFrame, table_name: str, emptied: Collection[str] | None = ()) -> None:
        """Put stored rows in place of those of their days; they may come from the table itself.

        Of the ``emptied`` partitions, all if it is None, those without new rows go.
        """
        spec, target = spec_for(table_name), self.qualified(table_name)
        folder = f"{self._location(target).split(_VERSIONS)[0]}{_VERSIONS}{fresh_name(table_name)}"
        written = f"{self.database}.{fresh_name(table_name)}"
        # A table like the target, so that Spark applies its types and limits.  Dropping it leaves the files.
        self.spark.sql(f"CREATE TABLE {written} LIKE {self.database}.{table_name} USING {self.fmt} LOCATION '{folder}'")
        try:
            rows.write.insertInto(written)
            if spec.time_column:
                new = self._partitions(written)
                self._switch_days(target, new, folder)
                for name, clause in self._partitions(target).items():
                    if name not in new and (emptied is None or name in emptied):
                        self.spark.sql(f"ALTER TABLE {target} DROP {clause}")
            else:
                self.spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")
        finally:
            self.spark.sql(f"DROP TABLE {written}")
            self.spark.catalog.refreshTable(target)

    def replace_days(self, df: DataFrame, table_name: str, dealt: bool = False) -> None:
        """Put ``df`` in place of all stored rows of the days it has rows of.

        Rows of other days keep their files.  With ``dealt``, each partition
        of ``df`` becomes a file for each of its days.
        """
        rows = self._stored_rows(df, spec_for(table_name), dealt)
        if self._in_folders:
            self._replace(rows, table_name)
            return
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "dynamic")
        try:
            rows.write.insertInto(self.qualified(table_name), overwrite=True)
        finally:
            self.spark.conf.set(setting, before)

    def remove_load(self, table_name: str) -> None:
        """Take out the rows of a fact table that carry this sink's load time: what a stopped write left behind."""
        target, loaded = self.qualified(table_name), F.col("inserted_at") == F.lit(self.load_time).cast("timestamp")
        if not self._in_folders:
            self.spark.sql(f"DELETE FROM {target} WHERE inserted_at = timestamp_micros({_micros(self.load_time)})")
            return
        table = self.spark.table(target)
        days = [r[DAY_COLUMN] for r in table.where(loaded).select(DAY_COLUMN).distinct().collect()]
        if days:
            touched = F.col(DAY_COLUMN).isin([d for d in days if d]) | (F.col(DAY_COLUMN).isNull() if None in days else F.lit(False))
            rest = self._stored_rows(table.where(touched & ~loaded).drop(DAY_COLUMN), spec_for(table_name))
            self._replace(rest, table_name, {f"{DAY_COLUMN}={d or _NO_DAY}" for d in days})

    def save(self, df: DataFrame, table_name: str, mode: str = "append") -> int:
        """Write ``df`` into a registered table, matching columns by name; returns rows written."""
        spec = spec_for(table_name)
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}")
        target = self.qualified(table_name)
        exists = self.spark.catalog.tableExists(target)
        if exists and mode == "ignore":
            return 0
        if exists and mode in ("error", "errorifexists"):
            raise ValueError(f"table {target} already exists")
        observation = Observation(f"rows_{table_name}")
        observed = self._stored_rows(df, spec).observe(observation, F.count(F.lit(1)).alias("rows"))
        if mode == "overwrite" and self._in_folders and self.spark.table(target).inputFiles():
            self._replace(observed, table_name, emptied=None)
        else:
            observed.write.insertInto(target, overwrite=(mode == "overwrite"))
        self.spark.catalog.refreshTable(target)
        return int(observation.get["rows"])
