"""Command-line entry for scheduled runs (``spark-submit -m ordermart ...`` or
``python -m ordermart ...``).

    refresh  --input ROOT --output ROOT [--execution-id ID] [--run-time ISO]
             [--csv] [--strict] [--scorer MODULE:FUNCTION]
    ingest   (--archives TABLE | --zips FOLDER) --landing DIR [--execution-id ID]

``refresh`` reads the eight raw extracts (Parquet tables ``<name>.parquet`` or,
with ``--csv``, the CSV files ``orders.csv`` ... under ROOT), replaces the five
output tables and writes the run record last. ``ingest`` lands the expected
CSV members of every archive in a Parquet table of snapshot archives, or in a
folder of ZIP files, and writes one manifest per archive.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import sys

from ordermart.plans import refresh
from ordermart.session import build_session
from ordermart.sources import archives, csv_extracts
from ordermart.sources.tables import read_raw_inputs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermart")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="full refresh of the star schema")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--execution-id")
    r.add_argument("--run-time", help="ISO start time; default now")
    r.add_argument("--csv", action="store_true", help="inputs are CSV extracts")
    r.add_argument("--strict", action="store_true", help="fail when an output is empty or unreadable")
    r.add_argument("--scorer", help="function from comment to JSON text that scores the reviews, as module:function")
    i = sub.add_parser("ingest", help="land snapshot archives")
    source = i.add_mutually_exclusive_group(required=True)
    source.add_argument("--archives", help="Parquet table of snapshot archives")
    source.add_argument("--zips", help="folder of ZIP files")
    i.add_argument("--landing", required=True)
    i.add_argument("--execution-id", default="ingest")
    return parser


def _function(name: str | None):
    if name is None:
        return None
    module, _, function = name.partition(":")
    return getattr(importlib.import_module(module), function)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "refresh":
        run_time = dt.datetime.fromisoformat(args.run_time) if args.run_time else dt.datetime.now()
        execution_id = args.execution_id or refresh.run_stamp(run_time)[0]
        inputs = (csv_extracts.read_landed_extracts(spark, args.input) if args.csv
                  else read_raw_inputs(spark, args.input))
        result = refresh.refresh_star_schema(spark, inputs, args.output, execution_id, run_time, args.strict,
                                             _function(args.scorer))
        result.validation.show(truncate=False)
        return 0
    snapshots = (archives.read_archive_folder(spark, args.zips) if args.zips
                 else spark.read.parquet(args.archives))
    landed = archives.land_members(snapshots, f"{args.landing.rstrip('/')}/raw")
    landed.write.mode("overwrite").parquet(f"{args.landing.rstrip('/')}/_landed/execution_id={args.execution_id}")
    stored = spark.read.schema(archives.LANDED).parquet(
        f"{args.landing.rstrip('/')}/_landed/execution_id={args.execution_id}")
    archives.write_manifests(archives.manifests_from_landing(stored, snapshots, args.execution_id),
                             f"{args.landing.rstrip('/')}/_manifests", args.execution_id)
    stored.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
