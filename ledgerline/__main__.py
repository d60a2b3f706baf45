"""Run the whole landing-to-gold flow over one landing folder.

    python -m ledgerline /data/landing [--as-of 2026-05-31] [--format parquet|csv]

or, on a cluster, ``spark-submit`` this file with the same arguments. Lake outputs go to
``spark.ledgerline.lake.root``, or beside the checkpoints; the per-stage summary is printed.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from ledgerline.jobs.model import RetailTables
from ledgerline.plans.runs import run_landing_to_gold
from ledgerline.session import builder_with_defaults


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("landing_dir")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    spark = builder_with_defaults(SparkSession.builder.appName("ledgerline")).getOrCreate()
    tables = RetailTables(spark, args.landing_dir, fmt=args.format, as_of=args.as_of)
    run_id, summary = run_landing_to_gold(tables)
    print(f"run {run_id}")
    summary.show(truncate=False)


if __name__ == "__main__":
    main()
