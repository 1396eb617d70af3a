"""The report summaries over the standard year-over-year windows.

Every report is one lazy plan from the source tables: the extract for the report
calendar (its day filter reaches the Parquet scan), the enrichment, the dataset's
scope rule and the summary. Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.functions.calendar import in_dates, report_calendar
from hirelake.functions.rules import score_band
from hirelake.operators.summary import summarise
from hirelake.plans import enrich, extracts, logs, merge, searches
from hirelake.session import materialize
from hirelake.sources.tables import Tables, as_tables


def standard_calendar(
    years_back: int = defaults.REPORT_YEARS_BACK,
    year: int = defaults.REPORT_YEAR,
    month: int = defaults.REPORT_MONTH,
) -> list[_dt.date]:
    """The main report window: a month and the five before it, and the same a year earlier."""
    return report_calendar(year, month, defaults.REPORT_MONTHS_BACK, years_back)


def enriched_applies(t: Tables, dates: Iterable[_dt.date] | None) -> DataFrame:
    """Application extract rows for ``dates`` with channel, tier, device channel and band."""
    ex = extracts.extract_applies(t.applications, t.plans, dates)
    out = enrich.enrich_applies(ex, t.origins, t.devices)
    return out.withColumn("apply_quali", score_band("score"))


def enriched_attempts(t: Tables, dates: Iterable[_dt.date] | None) -> DataFrame:
    ex = extracts.extract_apply_attempts(t.application_attempts, t.plans, dates)
    return enrich.enrich_apply_attempts(ex, t.origins)


def enriched_contacts(t: Tables, dates: Iterable[_dt.date] | None) -> DataFrame:
    """Contact extract rows for ``dates`` with canonical type and day plan.

    The extract feeds both the contact rows and the (user, day) pairs whose plans are
    looked up, so it is stored once rather than scanned twice.
    """
    ex = materialize(extracts.extract_contacts(t.contact_facts, t.date_dim, dates))
    return enrich.enrich_contacts(ex, t.contact_types, t.contact_events, t.subscriptions, t.plans)


def summarise_dataset(
    spark: SparkSession,
    tables_dir: str,
    dates: Sequence[_dt.date] | None = None,
    groups: Sequence[str] = ("report_channel", "year", "month", "day"),
    stat_id: str = "usr_id",
    filter_col: str | None = None,
    filter_values: Sequence | None = None,
    join_df: DataFrame | None = None,
    join_on: Sequence[str] | None = None,
) -> DataFrame:
    """Applications and distinct applicants per group over a calendar, with day fill."""
    dates = standard_calendar() if dates is None else dates
    rows = enriched_applies(as_tables(spark, tables_dir), dates)
    return summarise(
        rows, date_col="apply_date", dates=dates, groups=groups, measure="applies", stat_id=stat_id,
        filter_col=filter_col, filter_values=filter_values, join_df=join_df, join_on=join_on,
    )


def report_applies(
    spark: SparkSession, tables_dir: str, dates: Sequence[_dt.date] | None = None, stat_id: str | None = "usr_id"
) -> DataFrame:
    """Applications and distinct applicants by channel, device, tier, quality band and day.

    Without a ``stat_id`` only applications are counted, which spares a shuffle by user.
    """
    dates = standard_calendar() if dates is None else dates
    rows = enriched_applies(as_tables(spark, tables_dir), dates)
    return summarise(
        rows, date_col="apply_date", dates=dates,
        groups=["report_channel", "apply_device_channel", "subscription", "apply_quali", "year", "month", "day"],
        measure="applies", stat_id=stat_id,
    )


def report_apply_attempts(spark: SparkSession, tables_dir: str, dates: Sequence[_dt.date] | None = None) -> DataFrame:
    """Application attempts and distinct users by channel, tier and day."""
    dates = standard_calendar() if dates is None else dates
    rows = enriched_attempts(as_tables(spark, tables_dir), dates)
    return summarise(
        rows, date_col="apply_attempt_date", dates=dates,
        groups=["report_channel", "subscription", "year", "month", "day"], measure="apply_attempts", stat_id="usr_id",
    )


def contacts_scope(
    blocked_companies: Sequence[int] = tuple(defaults.BLOCKED_COMPANY_IDS),
    allowed_types: Sequence[str] = tuple(defaults.ALLOWED_CONTACT_TYPES),
):
    """Scope of the contacts report: not a blocked company (NULL kept) and an allowed type."""
    emp = F.col("emp_id")
    not_blocked = emp.isNull() | ~emp.isin(list(blocked_companies))
    desc = F.col("descricao")
    allowed = None
    for t in allowed_types:
        c = desc.contains(t)
        allowed = c if allowed is None else (allowed | c)
    return not_blocked & F.coalesce(allowed, F.lit(False))


def report_contacts(
    spark: SparkSession,
    tables_dir: str,
    dates: Sequence[_dt.date] | None = None,
    blocked_companies: Sequence[int] = tuple(defaults.BLOCKED_COMPANY_IDS),
    allowed_types: Sequence[str] = tuple(defaults.ALLOWED_CONTACT_TYPES),
    stat_id: str | None = "usr_id",
) -> DataFrame:
    """Scoped recruiter contacts by contact origin, tier and day."""
    dates = standard_calendar() if dates is None else dates
    rows = enriched_contacts(as_tables(spark, tables_dir), dates)
    return summarise(
        rows, date_col="contact_date", dates=dates, groups=["origem", "subscription", "year", "month", "day"],
        measure="contacts", stat_id=stat_id, scope=contacts_scope(blocked_companies, allowed_types),
    )


def merged_contacts_applies(t: Tables, dates: Sequence[_dt.date], lookback_days: int | None = None) -> DataFrame:
    """Merged contacts of ``dates`` with the latest earlier application to the same job.

    The enriched contacts are read several times (to pick the applications, and by the
    as-of join), so they are stored once.
    """
    contacts = materialize(enriched_contacts(t, dates))
    window = merge.application_window(dates, lookback_days, "DT_ENVO_CRRO")
    wanted = merge.of_contacts(t.applications.where(window), contacts, "ID_USRO", "ID_VAGA")
    applies = enrich.enrich_applies(extracts.extract_applies(wanted, t.plans), t.origins, t.devices)
    return merge.merge_contacts_applies(contacts, applies, lookback_days)


def report_contacts_applies(spark: SparkSession, tables_dir: str, dates: Sequence[_dt.date] | None = None) -> DataFrame:
    """Contacts that follow an application, by application channel, tier and day."""
    dates = standard_calendar() if dates is None else dates
    rows = merged_contacts_applies(as_tables(spark, tables_dir), dates)
    return summarise(
        rows, date_col="contact_date", dates=dates, groups=["report_channel", "subscription", "year", "month", "day"],
        measure="contacts", stat_id="usr_id",
    )


def report_service_health(spark: SparkSession, tables_dir: str, dates: Sequence[_dt.date] | None = None) -> DataFrame:
    """Request hits by product channel, status class and day over the last six months."""
    dates = standard_calendar(years_back=0) if dates is None else dates
    rows = logs.extract_service_health(as_tables(spark, tables_dir).request_logs, dates)
    return summarise(
        rows, date_col="log_date", dates=dates, groups=["channel", "status_label", "year", "month", "day"],
        measure="status_hits", sum_col="status_hit",
    )


def holidays_in(t: Tables, dates: Sequence[_dt.date]) -> list[_dt.date]:
    """Days of a calendar that the holidays table lists."""
    return [r[0] for r in t.holidays.select("date").where(in_dates("date", dates)).distinct().collect()]


def report_job_postings(spark: SparkSession, tables_dir: str, dates: Sequence[_dt.date] | None = None) -> DataFrame:
    """Job postings and distinct posting companies by inclusion source and day."""
    dates = standard_calendar() if dates is None else dates
    t = as_tables(spark, tables_dir)
    return summarise(
        extracts.extract_job_postings(t.posting_facts, t.attendants, dates), date_col="job_posting_date", dates=dates,
        groups=["organizacao_inclusao", "year", "month", "day"], measure="job_postings", stat_id="emp_id",
        holidays=holidays_in(t, dates),
    )


def report_active_jobs(spark: SparkSession, tables_dir: str, dates: Sequence[_dt.date] | None = None) -> DataFrame:
    """Stock of live jobs by inclusion source and day."""
    dates = standard_calendar() if dates is None else dates
    t = as_tables(spark, tables_dir)
    return summarise(
        extracts.extract_active_jobs(t.active_job_facts, t.date_dim, t.attendants, dates),
        date_col="job_active_date", dates=dates, groups=["organizacao_inclusao", "year", "month", "day"],
        measure="active_jobs", stat_id="vag_id", holidays=holidays_in(t, dates),
    )


def report_job_searches(spark: SparkSession, tables_dir: str, dates: Sequence[_dt.date] | None = None) -> DataFrame:
    """Job searches and distinct searchers by plan tier, paid flag, query tags and day."""
    dates = standard_calendar() if dates is None else dates
    t = as_tables(spark, tables_dir)
    found = logs.extract_job_searches(t.request_logs, dates).where("is_pja = 0")
    found = materialize(found.select("usr_id", "search_date", "query_classification", "year", "month", "day"))
    return summarise(
        searches.with_plans_and_tags(found, t.subscriptions, t.plan_history), date_col="search_date", dates=dates,
        groups=["subscription", "fl_paid_user", "query_classification_tags", "year", "month", "day"],
        measure="searches", stat_id="usr_id", holidays=holidays_in(t, dates),
    )


def report_rank_positions(spark: SparkSession, tables_dir: str, dates: Sequence[_dt.date] | None = None) -> DataFrame:
    """Ranked CV positions and distinct candidates by request origin, label and day."""
    dates = standard_calendar() if dates is None else dates
    rows = logs.extract_rank_positions(as_tables(spark, tables_dir).request_logs, dates)
    return summarise(
        rows, date_col="standout_date", dates=dates, groups=["origin", "label", "year", "month", "day"],
        measure="standouts", stat_id="user_id",
    )


def daily_applies_dense(spark: SparkSession, tables_dir: str, dates: Sequence[_dt.date] | None = None) -> DataFrame:
    """Daily applications and distinct applicants per channel, every requested day filled for every channel."""
    dates = standard_calendar() if dates is None else dates
    rows = enriched_applies(as_tables(spark, tables_dir), dates)
    return summarise(
        rows, date_col="apply_date", dates=dates, groups=["report_channel", "year", "month", "day"],
        measure="applies", stat_id="usr_id", fill="dense",
    )


def approx_monthly_applicants(
    spark: SparkSession, tables_dir: str, dates: Sequence[_dt.date] | None = None, rsd: float = 0.01
) -> DataFrame:
    """Applications (exact) and approximate distinct applicants per channel and month.

    Distinct users come from a HyperLogLog++ sketch with relative standard deviation
    ``rsd``: constant memory per group and a mergeable partial aggregate, for windows
    too large for exact distinct counts.
    """
    dates = standard_calendar() if dates is None else dates
    rows = enriched_applies(as_tables(spark, tables_dir), dates).where(in_dates("apply_date", dates))
    out = rows.groupBy("report_channel", "year", "month").agg(
        F.count(F.lit(1)).alias("applies"), F.approx_count_distinct("usr_id", rsd).cast("bigint").alias("ids")
    )
    return out.withColumn("applies_per_ids", F.try_divide(F.col("applies").cast("double"), F.col("ids").cast("double")))
