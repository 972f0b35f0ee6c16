"""Command line: run the daily reconciliation or a backfill.

    python -m tallyline reconcile START_DATE END_DATE OUTPUT --data DATA_DIR [--single-file] [--from-pages]
    python -m tallyline reconcile START_DATE END_DATE OUTPUT --warehouse-csv PATH --store-url JDBC_URL
    python -m tallyline backfill OUTPUT --data DATA_DIR

DATA_DIR holds the landed tables (``<table>.parquet``); OUTPUT is any
Hadoop-compatible URI.  The manifest(s) are printed as JSON on stdout.  On a
cluster, submit with ``spark-submit`` and set ``spark.checkpoint.dir`` to a
shared folder.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tallyline.plans.backfill import publish_backfill
from tallyline.plans.publication import run_reconciliation


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyline")
    sub = parser.add_subparsers(dest="command", required=True)
    rec = sub.add_parser("reconcile", help="publish one window's reconciliation and manifest")
    rec.add_argument("start_date")
    rec.add_argument("end_date")
    rec.add_argument("output")
    rec.add_argument("--data", help="folder of landed tables")
    rec.add_argument("--warehouse-csv", help="read warehouse lines from these CSV files")
    rec.add_argument("--store-url", help="read store lines from this SQL database (JDBC)")
    rec.add_argument("--store-driver", help="JDBC driver class of the store database")
    rec.add_argument("--single-file", action="store_true")
    rec.add_argument("--from-pages", action="store_true",
                     help="read warehouse lines from landed report pages instead of the export")
    back = sub.add_parser("backfill", help="publish every requested run window")
    back.add_argument("output")
    back.add_argument("--data", required=True)
    args = parser.parse_args(argv)
    if args.command == "reconcile" and not (args.data or (args.warehouse_csv and args.store_url)):
        parser.error("give --data, or both --warehouse-csv and --store-url")

    spark = SparkSession.builder.appName(f"tallyline-{args.command}").getOrCreate()
    if args.command == "reconcile":
        result = run_reconciliation(spark, args.data, args.output, args.start_date, args.end_date,
                                    single_file=args.single_file,
                                    lines_source="pages" if args.from_pages else "export",
                                    warehouse_csv=args.warehouse_csv, store_url=args.store_url,
                                    store_properties={"driver": args.store_driver} if args.store_driver else None)
    else:
        result = publish_backfill(spark, args.data, args.output)
    json.dump(result, sys.stdout)
    sys.stdout.write("\n")
    return 0
