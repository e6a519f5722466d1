"""Command line: ``python -m stationflow --mode historical|incremental``.

``historical`` (the default) lands the raw file once, validates it and
rebuilds the three tables in the target namespace; run again after a stop, it
finishes the load.  ``incremental`` applies
delivery files in order on top of the stored tables, appending unseen keys
only; it can be rerun after a stop.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stationflow.plans import loads
from stationflow.plans.quarantine import quarantining_load
from stationflow.sinks.catalog import CatalogSink
from stationflow.sources.raw import read_raw


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationflow", description="Load bike-share station snapshots.")
    parser.add_argument("--mode", choices=["historical", "incremental"], default="historical")
    parser.add_argument("--raw", required=True,
                        help="raw snapshot file or folder; in incremental mode the first delivery")
    parser.add_argument("--landing", help="landing location for the raw copy (historical mode)")
    parser.add_argument("--quarantine", help="historical mode: folder for raw rows that the tables cannot take")
    parser.add_argument("--catalog", default="spark_catalog")
    parser.add_argument("--database", default="velo")
    parser.add_argument("--format", default="parquet", help="table format of the catalog tables")
    parser.add_argument("--deliveries", nargs="*", default=[],
                        help="incremental mode: delivery folders in the order to apply them")
    return parser


def main(argv: list[str] | None = None) -> int:
    args, _ = build_parser().parse_known_args(argv)
    spark = SparkSession.builder.appName("stationflow").getOrCreate()
    sink = CatalogSink(spark, args.database, catalog=args.catalog, fmt=args.format)
    if args.mode == "historical":
        raw = loads.open_raw(spark, args.raw, args.landing)
        report = quarantining_load(raw, sink, args.quarantine) if args.quarantine else loads.historical_load(raw, sink, source=args.raw)
    else:
        folders = [args.raw, *args.deliveries]
        report = loads.incremental_load(((i, read_raw(spark, f)) for i, f in enumerate(folders)), sink)
    report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
