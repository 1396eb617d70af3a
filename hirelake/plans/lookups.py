"""Lookup tables and rule outputs read straight from the source tables.

These are the classification rules and temporal joins of the enrichments, exposed
as jobs of their own so they can be inspected and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.functions.calendar import day_types as _day_types
from hirelake.functions.calendar import in_dates, month_label, month_year_label
from hirelake.functions.labels import si_label
from hirelake.operators.relational import canonical_type_ids
from hirelake.plans import charts, enrich, logs, searches
from hirelake.plans.reports import standard_calendar
from hirelake.sources.request_logs import request_log_scan as scan_logs
from hirelake.sources.tables import as_tables


def plan_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier and paid flag of every user-plan record."""
    return enrich.plan_tiers(as_tables(spark, tables_dir).plans)


def origin_channels(spark: SparkSession, tables_dir: str, filter_channel: str | None = None) -> DataFrame:
    """Report channel of every application origin, optionally keeping one channel."""
    return enrich.origin_channels(as_tables(spark, tables_dir).origins, filter_channel)


def apply_quality_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualification band of every distinct application."""
    return enrich.apply_quality_bands(as_tables(spark, tables_dir).applications)


def canonical_contact_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical type number of every contact type."""
    return canonical_type_ids(as_tables(spark, tables_dir).contact_types)


def contact_plan_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact event with the subscriptions valid at its instant."""
    t = as_tables(spark, tables_dir)
    return enrich.contact_plan_at_time(t.contact_events, t.subscriptions)


def day_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day type of every date of the date dimension."""
    return _day_types(as_tables(spark, tables_dir).date_dim, "data")


def si_labels(spark: SparkSession, tables_dir: str, decimals: int = 1) -> DataFrame:
    """Compact label of every distinct monthly application total."""
    stats = charts.monthly_applies_volume(spark, tables_dir).select("stats").distinct()
    return stats.select("stats", si_label("stats", decimals).alias("stats_label"))


def request_log_scan(
    spark: SparkSession,
    tables_dir: str,
    dates=None,
    engine: str = defaults.JOB_SEARCH_ENGINE,
    uri: str = defaults.JOB_SEARCH_URI,
    uri_is_pattern: bool = False,
    status: str = "200",
) -> DataFrame:
    """Request-log rows of a day set for one service, URI and status, with a body."""
    return scan_logs(as_tables(spark, tables_dir).request_logs, dates, engine, uri, uri_is_pattern, status)


def service_channel_and_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product channel and status class of every distinct health-rule match."""
    return logs.service_channel_and_status(as_tables(spark, tables_dir).request_logs)


def end_of_day_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans valid at the end of every (user, day) with job searches."""
    t = as_tables(spark, tables_dir)
    return searches.end_of_day_plan(logs.job_search_rows(t.request_logs), t.subscriptions, t.plan_history)


def classification_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag string of every distinct query-classification header."""
    return logs.classification_tags(as_tables(spark, tables_dir).request_logs)


def keyword_forms(spark: SparkSession, tables_dir: str, stopwords=None) -> DataFrame:
    """Normal and stemmed forms of every distinct job-search keyword text."""
    return searches.keyword_forms(logs.job_search_rows(as_tables(spark, tables_dir).request_logs), stopwords)


def strict_keyword_norm(spark: SparkSession, tables_dir: str, stopwords=None, stemming: bool = False) -> DataFrame:
    """Strict normal form of every distinct CV-search keyword text."""
    return searches.strict_keyword_norm(logs.extract_cv_searches(as_tables(spark, tables_dir).request_logs), stopwords, stemming)


def month_labels(spark: SparkSession, tables_dir: str, dates=None) -> DataFrame:
    """Names, chart labels and sort orders of the months of a calendar, by default the report window.

    ``month_order`` sorts the calendar months as they first appear, the same in every year, so that
    the two halves of a year-over-year chart line up; ``month_year_order`` sorts the rows in time.
    """
    dates = standard_calendar() if dates is None else dates
    days = as_tables(spark, tables_dir).date_dim.where(in_dates("data", dates))
    months = days.select(F.year("data").alias("year"), F.month("data").alias("month")).distinct()
    # A calendar has few months, so windows over all of them are small.
    first = F.min("year").over(Window.partitionBy("month")) * 12 + F.col("month")
    return months.withColumn("_first", first).select(
        "year",
        "month",
        month_label("month").alias("month_label"),
        month_label("month", tuple(defaults.MONTH_NAMES)).alias("month_name"),
        month_year_label("year", "month").alias("month_year"),
        F.dense_rank().over(Window.orderBy("_first")).alias("month_order"),
        F.row_number().over(Window.orderBy("year", "month")).alias("month_year_order"),
    )
