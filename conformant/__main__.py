"""Command line: run the Silver or Gold build, or any named query.

    python -m conformant silver-build --feeds /data/landing --out /data/silver
    python -m conformant warehouse-build --feeds /data/exports --out /data/warehouse --format csv
    python -m conformant gold-build --silver /data/silver --out /data/gold
    python -m conformant query report_monthly_sales --feeds /data/landing [--out /data/reports/monthly]

The Spark session comes from the environment (``spark-submit`` settings or
defaults); set ``spark.checkpoint.dir`` to a shared folder for jobs that
need work space.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _query(name: str):
    from conformant.plans import queries as batch
    from conformant.streaming import queries as incremental

    fn = getattr(batch, name, None) or getattr(incremental, name, None)
    if fn is None or name.startswith(("open_", "start_", "_")):
        raise SystemExit(f"unknown query {name!r}")
    return fn


def _feeds(spark: SparkSession, args: argparse.Namespace):
    from conformant.plans.feeds import RetailFeeds
    from conformant.plans.retail import ENTITIES, SHOPS
    from conformant.sources.tables import MISSING_TEXTS, TextFormat

    text = TextFormat(tuple(args.null_text or MISSING_TEXTS))
    return RetailFeeds(spark, args.feeds, args.format, {shop.feed_name(e): text for shop in SHOPS for e in ENTITIES})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="conformant", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sb = sub.add_parser("silver-build", help="check every rule and write the Silver tables")
    sb.add_argument("--feeds", required=True)
    sb.add_argument("--out", required=True)
    sb.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    wb = sub.add_parser("warehouse-build", help="write all Silver and Gold tables, whatever rules the feeds break")
    for build in (sb, wb):
        build.add_argument("--null-text", action="append", help="text that means null in CSV feeds; repeat for several")
    wb.add_argument("--feeds", required=True)
    wb.add_argument("--out", required=True)
    wb.add_argument("--format", default="csv", choices=["parquet", "csv"])
    gb = sub.add_parser("gold-build", help="write the Gold dimensions and fact from Silver tables")
    gb.add_argument("--silver", required=True)
    gb.add_argument("--out", required=True)
    q = sub.add_parser("query", help="run a named query; write it as Parquet or show it")
    q.add_argument("name")
    q.add_argument("--feeds", required=True)
    q.add_argument("--out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"conformant-{args.command}").getOrCreate()
    if args.command == "warehouse-build":
        from conformant.plans.jobs import run_warehouse_build

        run_warehouse_build(_feeds(spark, args), args.out).show()
    elif args.command == "silver-build":
        from conformant.operators.quality import RuleViolationError
        from conformant.plans.jobs import run_silver_build

        try:
            result = run_silver_build(_feeds(spark, args), args.out)
        except RuleViolationError as err:
            print(err, file=sys.stderr)
            return 1
        result.report.show(100, truncate=False)
        for info in result.written:
            print(f"{info['path']}: {info['rows']} rows, {info['cols']} columns")
    elif args.command == "gold-build":
        from conformant.plans.jobs import run_gold_build

        run_gold_build(spark, args.silver, args.out).show(truncate=False)
    else:
        df = _query(args.name)(spark, args.feeds)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
