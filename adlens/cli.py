"""Command-line jobs: ``python -m adlens JOB ARGS...``.

Each job reads the tables of an input folder (``adlog.parquet``,
``app_dict_lines.parquet``, ...) and writes its result. A wrong number of
arguments is an error.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from adlens.operators.profiles import profile_cells
from adlens.plans import daily, geo, ingest, profiles, reports
from adlens.session import read_table
from adlens.sources import sinks
from adlens.sources.logs import ingest_to_parquet
from adlens.sources.reply_lines import geo_replies, unusable_reply_lines

_REPORTS = {
    "location": reports.funnel_by_location,
    "carrier": reports.funnel_by_carrier,
    "network": reports.funnel_by_network,
    "device": reports.funnel_by_device,
    "os": reports.funnel_by_os,
    "platform": reports.funnel_by_platform,
    "app": reports.funnel_by_app,
    "city": reports.city_counts,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="adlens", description=__doc__)
    jobs = p.add_subparsers(dest="job", required=True)

    j = jobs.add_parser("ingest", help="raw log text to typed Snappy Parquet")
    j.add_argument("src")
    j.add_argument("dst")

    j = jobs.add_parser("report", help="a funnel report (or city counts) to a database table or Parquet")
    j.add_argument("name", choices=sorted(_REPORTS))
    j.add_argument("input_dir")
    out = j.add_mutually_exclusive_group(required=True)
    out.add_argument("--jdbc-url", help="replace the report's table in this database")
    out.add_argument("--out", help="write Parquet here instead")
    j.add_argument("--jdbc-user")
    j.add_argument("--jdbc-password-env", default="JDBC_PASSWORD", help="environment variable that holds the password")

    j = jobs.add_parser("report-sql", help="the location report through SQL, shown on the console")
    j.add_argument("input_dir")
    j.add_argument("--rows", type=int, default=20)

    j = jobs.add_parser("city-json", help="city counts as JSON lines")
    j.add_argument("input_dir")
    j.add_argument("out")

    j = jobs.add_parser("reconcile", help="compare the totals of all funnel reports; fails if one disagrees")
    j.add_argument("input_dir")

    j = jobs.add_parser("load-replies", help="raw geocoder reply lines to the reply table")
    j.add_argument("input_dir")
    j.add_argument("out")
    j.add_argument("unusable", help="where to write the lines that hold no reply")

    j = jobs.add_parser("refresh-cache", help="resolve missing area cells and write a new cache version")
    j.add_argument("input_dir")
    j.add_argument("cache_root")
    j.add_argument("version")
    j.add_argument("--previous", help="version of cache_root to start from instead of the area_cache table")

    j = jobs.add_parser("publish-lookup", help="upsert the app dictionary into a new lookup version")
    j.add_argument("input_dir")
    j.add_argument("lookup_root")
    j.add_argument("version")
    j.add_argument("--previous", help="version of lookup_root to start from instead of the app_lookup table")

    j = jobs.add_parser("profiles", help="refresh the area cache, build user profiles, write them")
    j.add_argument("input_dir")
    j.add_argument("out")

    j = jobs.add_parser("cells", help="export written profiles as cells of one snapshot (partitioned by snapshot)")
    j.add_argument("profiles", help="where the profiles job wrote them")
    j.add_argument("out")
    j.add_argument("snapshot")

    j = jobs.add_parser("daily", help="everything from a day's text files; goes on from the last run under root")
    for name in ("log", "app_dict", "stopwords", "replies", "root", "snapshot"):
        j.add_argument(name)
    return p


def run(argv: list[str], spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run one job; a wrong number of arguments exits with an error."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"adlens-{args.job}").getOrCreate()
    if args.job == "ingest":
        ingest_to_parquet(spark, args.src, args.dst)
    elif args.job == "report":
        report = _REPORTS[args.name](spark, args.input_dir)
        if args.jdbc_url:
            # From the environment, because arguments show in the list of processes.
            password = os.environ.get(args.jdbc_password_env)
            props = {k: v for k, v in {"user": args.jdbc_user, "password": password}.items() if v}
            sinks.write_jdbc(report, args.jdbc_url, sinks.REPORT_TABLES[args.name], props)
        else:
            report.write.mode("overwrite").parquet(args.out)
    elif args.job == "report-sql":
        reports.funnel_by_location_sql(spark, args.input_dir, preview=args.rows)
    elif args.job == "city-json":
        sinks.write_json_lines(reports.city_counts(spark, args.input_dir), args.out)
    elif args.job == "reconcile":
        # Reading the rows, at most one per report, evaluates the check.
        for row in reports.funnel_reconciliation(spark, args.input_dir).collect():
            print(row.report, row.n_groups, row.matches_location)
    elif args.job == "load-replies":
        lines = read_table(spark, args.input_dir, "geo_reply_lines")
        geo_replies(lines).write.parquet(args.out)
        unusable_reply_lines(lines).write.parquet(args.unusable)
    elif args.job == "refresh-cache":
        start = sinks.version_path(args.cache_root, args.previous) if args.previous else None
        sinks.write_version(geo.refresh_area_cache(spark, args.input_dir, start), args.cache_root, args.version)
    elif args.job == "publish-lookup":
        start = sinks.version_path(args.lookup_root, args.previous) if args.previous else None
        sinks.write_version(ingest.publish_app_lookup(spark, args.input_dir, start), args.lookup_root, args.version)
    elif args.job == "profiles":
        profiles.user_profiles(spark, args.input_dir).write.mode("errorifexists").parquet(args.out)
    elif args.job == "cells":
        cells = profile_cells(spark.read.parquet(args.profiles), args.snapshot)
        sinks.write_partitions(cells, args.out, "qualifier")
    elif args.job == "daily":
        inputs = daily.text_inputs(spark, args.log, args.app_dict, args.stopwords, args.replies)
        for row in daily.run_day(spark, inputs, args.root, args.snapshot).collect():
            print(row.output, row.n_rows)


def main() -> None:
    """Run the job named on the command line."""
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
