"""Inputs: raw snapshot files, stored tables and relational databases."""

from stationflow.sources.raw import land_once, parquet_files, read_raw, schema_report
from stationflow.sources.tables import load_table

__all__ = ["land_once", "load_table", "parquet_files", "read_raw", "schema_report"]
