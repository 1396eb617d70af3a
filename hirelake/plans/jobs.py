"""Lake jobs: write the extracts, enrichments and the merge by day, incrementally.

Each ``run_*`` job writes the requested days that its dataset is missing (every
requested day with ``overwrite``) under ``lake_root`` and returns the dataset's rows
for those days, read back with the declared schema. Without ``lake_root`` a fresh
folder under the session's shared work root is used. Enrichments read the raw layer
and the merge reads the enriched layer, building what they need first.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.functions.calendar import in_dates, report_calendar
from hirelake.plans import datasets as D
from hirelake.plans import enrich, extracts, logs, merge, searches
from hirelake.session import new_work_folder
from hirelake.sources.lake import (
    Dataset,
    incremental_enrich,
    incremental_ingest,
    read_by_dates,
    read_dataset,
    stored_dates,
    write_daily_partitions,
)
from hirelake.sources.request_logs import arrival_date
from hirelake.sources.tables import Tables, as_tables

Builder = Callable[[Tables, list[_dt.date]], DataFrame]


RAW_BUILDERS: dict[str, Builder] = {
    D.RAW_APPLIES.key: lambda t, ds: extracts.extract_applies(t.applications, t.plans, ds),
    D.RAW_APPLY_ATTEMPTS.key: lambda t, ds: extracts.extract_apply_attempts(t.application_attempts, t.plans, ds),
    D.RAW_CONTACTS.key: lambda t, ds: extracts.extract_contacts(t.contact_facts, t.date_dim, ds),
    D.RAW_JOB_POSTINGS.key: lambda t, ds: extracts.extract_job_postings(t.posting_facts, t.attendants, ds),
    D.RAW_ACTIVE_JOBS.key: lambda t, ds: extracts.extract_active_jobs(t.active_job_facts, t.date_dim, t.attendants, ds),
    D.RAW_JOB_SEARCHES.key: lambda t, ds: logs.extract_job_searches(t.request_logs, ds),
    D.RAW_CV_SEARCHES.key: lambda t, ds: logs.extract_cv_searches(t.request_logs, ds),
    D.RAW_RANK_POSITIONS.key: lambda t, ds: logs.extract_rank_positions(t.request_logs, ds),
    D.RAW_SERVICE_HEALTH.key: lambda t, ds: logs.extract_service_health(t.request_logs, ds),
}

ENRICHERS: dict[str, tuple[Dataset, Callable[[Tables, DataFrame], DataFrame]]] = {
    D.ENRICHED_APPLIES.key: (D.RAW_APPLIES, lambda t, df: enrich.enrich_applies(df, t.origins, t.devices)),
    D.ENRICHED_APPLY_ATTEMPTS.key: (
        D.RAW_APPLY_ATTEMPTS, lambda t, df: enrich.enrich_apply_attempts(df, t.origins)
    ),
    D.ENRICHED_CONTACTS.key: (
        D.RAW_CONTACTS,
        lambda t, df: enrich.enrich_contacts(df, t.contact_types, t.contact_events, t.subscriptions, t.plans),
    ),
    D.ENRICHED_JOB_SEARCHES.key: (
        D.RAW_JOB_SEARCHES,
        lambda t, df: searches.enrich_job_searches(df, t.subscriptions, t.plan_history),
    ),
    D.ENRICHED_CV_SEARCHES.key: (D.RAW_CV_SEARCHES, lambda t, df: searches.enrich_cv_searches(df)),
}


def _root(spark: SparkSession, lake_root: str | None) -> str:
    return lake_root if lake_root is not None else new_work_folder(spark, "lake")


def read_days(spark: SparkSession, root: str, ds: Dataset, dates: Iterable[_dt.date] | None) -> DataFrame:
    """A dataset's stored rows for a date set (every stored day for None), with the
    declared columns in order."""
    if dates is None:
        rows = read_dataset(spark, ds.path(root), ds.schema)
    else:
        rows = read_by_dates(spark, ds.path(root), dates, schema=ds.schema)
    return rows.select(*D.column_names(ds))


def ingest(
    spark: SparkSession, t: Tables, root: str, ds: Dataset, dates: list[_dt.date] | None, overwrite: bool
) -> list[_dt.date] | None:
    """Writes the missing days of a raw dataset; returns the requested dates (None: every day)."""
    dates = None if dates is None else sorted(set(dates))
    build = RAW_BUILDERS[ds.key]
    incremental_ingest(spark, ds.path(root), lambda todo: build(t, todo), dates, overwrite, ds.date_col)
    return dates


def enrich_layer(
    spark: SparkSession, t: Tables, root: str, ds: Dataset, dates: list[_dt.date] | None, overwrite: bool
) -> list[_dt.date]:
    """Builds the raw days needed, then enriches the days missing from the enriched dataset."""
    source, transform = ENRICHERS[ds.key]
    dates = ingest(spark, t, root, source, dates, False)
    raw_columns = D.column_names(source)
    incremental_enrich(
        spark, source.path(root), ds.path(root), lambda df: transform(t, df.select(*raw_columns)), dates, overwrite,
        source_schema=source.schema,
    )
    return dates


def merge_layer(
    spark: SparkSession,
    t: Tables,
    root: str,
    dates: list[_dt.date] | None,
    overwrite: bool,
    lookback_days: int | None = None,
) -> list[_dt.date]:
    """Builds the merged layer for the contact days missing from it.

    It reads the enriched contacts of those days and the enriched applications of
    every day up to the last of them, as far as they are by the same candidates to the
    same jobs: days stored in the enriched layer are read from it, days outside the lake
    are enriched in the same plan without being written, so the lake holds only requested days.
    """
    ds = D.MERGED_CONTACTS_APPLIES
    enrich_layer(spark, t, root, D.ENRICHED_CONTACTS, dates, False)
    if dates is None:
        dates = sorted(stored_dates(spark, D.ENRICHED_CONTACTS.path(root)))
    if not dates:
        return dates
    enrich_layer(spark, t, root, D.ENRICHED_APPLIES, dates, False)
    apply_columns = D.column_names(D.ENRICHED_APPLIES)

    def build(todo: list[_dt.date]) -> DataFrame:
        contacts = read_days(spark, root, D.ENRICHED_CONTACTS, todo)
        window = merge.application_window(todo, lookback_days)
        stored = stored_dates(spark, D.ENRICHED_APPLIES.path(root))
        applies = read_dataset(spark, D.ENRICHED_APPLIES.path(root), D.ENRICHED_APPLIES.schema).where(window)
        outside = t.applications.where(merge.application_window(todo, lookback_days, "DT_ENVO_CRRO"))
        outside = outside.where(~in_dates(F.to_date("DT_ENVO_CRRO"), stored))
        outside = merge.of_contacts(outside, contacts, "ID_USRO", "ID_VAGA")
        earlier = enrich.enrich_applies(extracts.extract_applies(outside, t.plans), t.origins, t.devices)
        applies = merge.of_contacts(applies, contacts).select(*apply_columns)
        applies = applies.unionByName(earlier.select(*apply_columns))
        return merge.merge_contacts_applies(contacts, applies, lookback_days)

    incremental_ingest(spark, ds.path(root), build, dates, overwrite)
    return dates


def merge_searches_layer(
    spark: SparkSession,
    t: Tables,
    root: str,
    dates: list[_dt.date] | None,
    overwrite: bool,
    lookback_days: int | None = None,
) -> list[_dt.date]:
    """Builds the merged applications and searches for the application days missing from the layer.

    Searches of any earlier day count: days stored in the raw layer are read from it, all others
    from the request log, without being written.
    """
    ds = D.MERGED_APPLIES_SEARCHES
    ingest(spark, t, root, D.RAW_APPLIES, dates, False)
    if dates is None:
        dates = sorted(stored_dates(spark, D.RAW_APPLIES.path(root)))

    def build(todo: list[_dt.date]) -> DataFrame:
        applies = read_days(spark, root, D.RAW_APPLIES, todo)
        last, first = max(todo), None
        stored = {d for d in stored_dates(spark, D.RAW_JOB_SEARCHES.path(root)) if d <= last}
        if lookback_days is not None:
            first = min(todo) - _dt.timedelta(days=lookback_days)
            stored = {d for d in stored if d >= first}
        columns = ["usr_id", "search_datetime", "jobids", "keywords", "origin"]
        found = logs.job_search_rows(t.request_logs.where(logs.logged_between(first, last)))
        asked = F.lit(True) if first is None else F.col("search_date") >= F.lit(first)
        found = found.where(asked & (F.col("search_date") <= F.lit(last)) & ~in_dates("search_date", stored)).select(*columns)
        if stored:
            found = found.unionByName(read_days(spark, root, D.RAW_JOB_SEARCHES, stored).select(*columns))
        return merge.merge_applies_searches(applies, found, lookback_days).select(*D.column_names(ds))

    if dates:
        incremental_ingest(spark, ds.path(root), build, dates, overwrite)
    return dates


def _run_raw(ds: Dataset):
    def run(
        spark: SparkSession,
        tables_dir: str,
        lake_root: str | None = None,
        dates: Iterable[_dt.date] | None = None,
        overwrite: bool = False,
    ) -> DataFrame:
        root = _root(spark, lake_root)
        days = ingest(spark, as_tables(spark, tables_dir), root, ds, None if dates is None else list(dates), overwrite)
        return read_days(spark, root, ds, days)

    run.__name__ = f"run_{ds.name.replace('-', '_')}"
    run.__doc__ = f"Writes the missing days of {ds.key} and returns its rows for the requested days."
    return run


def _run_enriched(ds: Dataset):
    def run(
        spark: SparkSession,
        tables_dir: str,
        lake_root: str | None = None,
        dates: Iterable[_dt.date] | None = None,
        overwrite: bool = False,
    ) -> DataFrame:
        root = _root(spark, lake_root)
        t = as_tables(spark, tables_dir)
        days = enrich_layer(spark, t, root, ds, None if dates is None else list(dates), overwrite)
        return read_days(spark, root, ds, days)

    run.__name__ = f"run_enrich_{ds.name.replace('-', '_')}"
    run.__doc__ = f"Writes the missing days of {ds.key} (and of its raw layer) and returns its rows."
    return run


run_extract_applies = _run_raw(D.RAW_APPLIES)
run_extract_apply_attempts = _run_raw(D.RAW_APPLY_ATTEMPTS)
run_extract_contacts = _run_raw(D.RAW_CONTACTS)
run_extract_job_postings = _run_raw(D.RAW_JOB_POSTINGS)
run_extract_active_jobs = _run_raw(D.RAW_ACTIVE_JOBS)
run_extract_job_searches = _run_raw(D.RAW_JOB_SEARCHES)
run_extract_cv_searches = _run_raw(D.RAW_CV_SEARCHES)
run_extract_rank_positions = _run_raw(D.RAW_RANK_POSITIONS)
run_extract_service_health = _run_raw(D.RAW_SERVICE_HEALTH)
run_enrich_applies = _run_enriched(D.ENRICHED_APPLIES)
run_enrich_apply_attempts = _run_enriched(D.ENRICHED_APPLY_ATTEMPTS)
run_enrich_contacts = _run_enriched(D.ENRICHED_CONTACTS)
run_enrich_job_searches = _run_enriched(D.ENRICHED_JOB_SEARCHES)
run_enrich_cv_searches = _run_enriched(D.ENRICHED_CV_SEARCHES)


def run_merge_contacts_applies(
    spark: SparkSession,
    tables_dir: str,
    lake_root: str | None = None,
    dates: Iterable[_dt.date] | None = None,
    overwrite: bool = False,
    lookback_days: int | None = None,
) -> DataFrame:
    """Writes the missing days of the merged contacts-applies layer and returns its rows."""
    root = _root(spark, lake_root)
    t = as_tables(spark, tables_dir)
    days = merge_layer(spark, t, root, None if dates is None else list(dates), overwrite, lookback_days)
    return read_days(spark, root, D.MERGED_CONTACTS_APPLIES, days)


def run_merge_applies_searches(
    spark: SparkSession,
    tables_dir: str,
    lake_root: str | None = None,
    dates: Iterable[_dt.date] | None = None,
    overwrite: bool = False,
    lookback_days: int | None = None,
) -> DataFrame:
    """Writes the missing days of the merged applies-searches layer and returns its rows."""
    root = _root(spark, lake_root)
    t = as_tables(spark, tables_dir)
    days = merge_searches_layer(spark, t, root, None if dates is None else list(dates), overwrite, lookback_days)
    return read_days(spark, root, D.MERGED_APPLIES_SEARCHES, days)


def backfill_calendar() -> list[_dt.date]:
    """The refresh window: the report month, the eleven before it, and two years earlier."""
    return report_calendar(
        defaults.REPORT_YEAR, defaults.REPORT_MONTH, defaults.BACKFILL_MONTHS_BACK, defaults.BACKFILL_YEARS_BACK
    )


def layer_day_counts(spark: SparkSession, root: str, layers=tuple(D.ALL_LAYERS)) -> DataFrame:
    """One row per (layer, stored day) with its stored row count."""
    out = None
    for ds in layers:
        rows = read_dataset(spark, ds.path(root), ds.schema)
        counts = rows.groupBy(F.make_date("year", "month", "day").alias("date")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        counts = counts.select(F.lit(ds.key).alias("layer"), "date", "rows")
        out = counts if out is None else out.unionByName(counts)
    return out


def daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    lake_root: str | None = None,
    dates: Iterable[_dt.date] | None = None,
    overwrite: bool = False,
    lookback_days: int | None = None,
) -> DataFrame:
    """The refresh run: every extract, enrichment and the merge for each requested day,
    skipping days already stored. Restartable: a stopped run, rerun, completes the lake.

    Returns one row per (layer, stored day) with its row count.
    """
    root = _root(spark, lake_root)
    t = as_tables(spark, tables_dir)
    days = backfill_calendar() if dates is None else sorted(set(dates))
    for ds in D.RAW_LAYERS:
        ingest(spark, t, root, ds, days, overwrite)
    for ds in D.ENRICHED_LAYERS:
        enrich_layer(spark, t, root, ds, days, overwrite)
    merge_layer(spark, t, root, days, overwrite, lookback_days)
    return layer_day_counts(spark, root)


def write_layer(df: DataFrame, root: str, ds: Dataset) -> None:
    """Writes rows into a dataset of the lake, replacing the days present in them."""
    write_daily_partitions(df.select(*D.column_names(ds)), ds.path(root))


def ingest_applies(
    spark: SparkSession, tables_dir: str, lake_root: str, dates: Iterable[_dt.date], overwrite: bool = False
) -> DataFrame:
    """Writes the requested application days missing from the lake (all with ``overwrite``)
    and returns the whole raw applications dataset afterwards."""
    ingest(spark, as_tables(spark, tables_dir), lake_root, D.RAW_APPLIES, sorted(set(dates)), overwrite)
    ds = D.RAW_APPLIES
    return read_dataset(spark, ds.path(lake_root), ds.schema).select(*D.column_names(ds))


def enrich_applies_incrementally(
    spark: SparkSession, tables_dir: str, lake_root: str, dates: Iterable[_dt.date], overwrite: bool = False
) -> DataFrame:
    """Enriches the stored raw application days missing from the enriched lake (all requested
    days with ``overwrite``) and returns the whole enriched dataset afterwards."""
    source, transform = ENRICHERS[D.ENRICHED_APPLIES.key]
    t = as_tables(spark, tables_dir)
    raw_columns = D.column_names(source)
    incremental_enrich(
        spark, source.path(lake_root), D.ENRICHED_APPLIES.path(lake_root),
        lambda df: transform(t, df.select(*raw_columns)), dates, overwrite, source_schema=source.schema,
    )
    ds = D.ENRICHED_APPLIES
    return read_dataset(spark, ds.path(lake_root), ds.schema).select(*D.column_names(ds))
