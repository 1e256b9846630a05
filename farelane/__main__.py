"""Command line: run the layer jobs.

    python -m farelane full-refresh --raw <trip_records path> --root <lake folder>
    python -m farelane bronze --raw <path> --root <lake folder>
    python -m farelane silver --root <lake folder>
    python -m farelane gold --root <lake folder> [--marts trip_fact_daily,tip_profile]
    python -m farelane model --root <lake folder>

Layers live under <root>/bronze, <root>/silver and <root>/gold. The Spark
session comes from the environment (spark-submit or a local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from farelane.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farelane", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["full-refresh", "bronze", "silver", "gold", "model"])
    parser.add_argument("--raw", help="raw trip records (Parquet file or folder)")
    parser.add_argument("--root", required=True, help="folder holding the layers")
    parser.add_argument("--marts", help="comma-separated gold marts (default: all)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"farelane-{args.job}").getOrCreate()
    root = args.root.rstrip("/")
    if args.job in ("full-refresh", "bronze") and not args.raw:
        parser.error("--raw is required for this job")
    if args.job == "full-refresh":
        jobs.full_refresh_job(spark, args.raw, root).show(truncate=False)
    elif args.job == "bronze":
        run = jobs.bronze_job(spark, args.raw, f"{root}/bronze")
        print(f"bronze: {run.rows} rows in {run.version.path}")
    elif args.job == "silver":
        run = jobs.silver_job(spark, f"{root}/bronze", f"{root}/silver")
        print(f"silver: {run.rows} rows in {run.version.path}")
    elif args.job == "gold":
        marts = args.marts.split(",") if args.marts else None
        jobs.gold_job(spark, f"{root}/silver", f"{root}/gold", marts).summary(spark).show(truncate=False)
    else:
        run = jobs.ml_job(spark, f"{root}/gold", table="daily_ml_features")
        run.report.show(30, truncate=False)
        run.auc.show()


if __name__ == "__main__":
    main()
