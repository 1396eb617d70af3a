"""Command line: run the refresh, or write one report or chart table as Parquet.

    python -m hirelake list
    python -m hirelake refresh --tables TABLES --lake LAKE [--start 2024-03-01 --end 2024-03-31] [--overwrite]
    python -m hirelake report NAME --tables TABLES --out OUT

The Spark session comes from the environment (``spark-submit`` settings or
``SPARK_*`` variables); nothing here sets cluster options.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from pyspark.sql import SparkSession

from hirelake.functions.calendar import date_spine
from hirelake.plans import charts, jobs, reports, searches

REPORTS = {
    "report_applies": reports.report_applies,
    "report_apply_attempts": reports.report_apply_attempts,
    "report_contacts": reports.report_contacts,
    "report_contacts_applies": reports.report_contacts_applies,
    "report_service_health": reports.report_service_health,
    "report_rank_positions": reports.report_rank_positions,
    "report_top_keywords_jobs": searches.report_top_keywords_jobs,
    "report_top_keywords_cvs": searches.report_top_keywords_cvs,
    "top_keywords_table": searches.top_keywords_table,
    "daily_applies_dense": reports.daily_applies_dense,
    "approx_monthly_applicants": reports.approx_monthly_applicants,
    "monthly_channel_share": charts.monthly_channel_share,
    "monthly_quality_share": charts.monthly_quality_share,
    "monthly_applies_volume": charts.monthly_applies_volume,
    "monthly_contacts_tier_share": charts.monthly_contacts_tier_share,
    "monthly_health_volume": charts.monthly_health_volume,
    "daily_applies_volume": charts.daily_applies_volume,
    "daily_channel_share": charts.daily_channel_share,
    "daily_health_status_share": charts.daily_health_status_share,
    "channel_share_total": charts.channel_share_total,
    "stacked_share_segments": charts.stacked_share_segments,
    "category_legend": charts.channel_legend,
}


def _parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m hirelake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report and chart tables")
    refresh = sub.add_parser("refresh", help="write every missing day of every lake layer")
    refresh.add_argument("--tables", required=True, help="folder holding the source tables")
    refresh.add_argument("--lake", required=True, help="root folder of the lake")
    refresh.add_argument("--start", type=_dt.date.fromisoformat, help="first day (default: the backfill window)")
    refresh.add_argument("--end", type=_dt.date.fromisoformat, help="last day")
    refresh.add_argument("--overwrite", action="store_true", help="rewrite days already stored")
    refresh.add_argument("--lookback-days", type=int, default=None, help="merge lookback, in days")
    report = sub.add_parser("report", help="write one report or chart table as Parquet")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True, help="folder holding the source tables")
    report.add_argument("--out", required=True, help="output folder (replaced)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = _parse(sys.argv[1:] if argv is None else argv)
    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    spark = SparkSession.builder.appName(f"hirelake-{args.command}").getOrCreate()
    if args.command == "refresh":
        dates = None
        if args.start or args.end:
            if not (args.start and args.end):
                raise SystemExit("--start and --end go together")
            dates = date_spine(args.start, args.end)
        counts = jobs.daily_refresh(spark, args.tables, args.lake, dates, args.overwrite, args.lookback_days)
        counts.groupBy("layer").sum("rows").orderBy("layer").show(truncate=False)
    else:
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
