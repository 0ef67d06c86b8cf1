"""Command line: run the sales cleaning job.

    python -m marketlens --input DIR --output DIR [--format parquet|csv|quoted_csv]
        [--table shop_orders=exports/orders_2018.csv ...] [--categories a,b,c] [--status delivered] [--master local[8]]

Reads the seven raw tables from DIR (``<table>.parquet`` or ``<table>.csv``),
or from the files that ``--table`` names, writes the cleaned sales table and the three reports under the output folder,
and prints the written row counts, the quality checks and the cleaning log.
"""

from __future__ import annotations

import argparse
import dataclasses

from marketlens.config import DEFAULT_CONFIG
from marketlens.plans.batch_job import run_sales_cleaning_job
from marketlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    ap.add_argument("--input", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv", "quoted_csv"])
    ap.add_argument("--table", action="append", default=[], metavar="NAME=PATH",
                    help="file or folder of one table, where its name differs")
    ap.add_argument("--categories", default=",".join(DEFAULT_CONFIG.categories))
    ap.add_argument("--status", default=DEFAULT_CONFIG.status)
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    config = dataclasses.replace(DEFAULT_CONFIG, categories=tuple(args.categories.split(",")),
                                 status=args.status)
    spark = build_session(args.master)
    result = run_sales_cleaning_job(spark, args.input, args.output, config, args.format,
                                    dict(t.split("=", 1) for t in args.table))
    for row in result.outputs.collect():
        print(f"{row['output']}: {row['rows']} rows")
    for row in result.quality_report:
        print(f"check {row['check']}: {row['value']}")
    for row in result.cleaning_log:
        print(f"step {row['step_no']} {row['step']}: rows={row['rows']} value={row['value']}")


if __name__ == "__main__":
    main()
