"""Command line: run one job over a table folder.

    python -m ventana list
    python -m ventana run product_pareto /data/tables [--out /data/reports/pareto] [--master local[*]]

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
On a cluster, submit with ``spark-submit`` and leave ``--master`` out.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ventana.plans.catalog import jobs
from ventana.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ventana")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--master", help="Spark master for a session started here")
    run.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        print("\n".join(catalog))
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = catalog[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
