"""Upkeep of a stored lake: bringing days up to date with their sources, and erasing candidates.

Both jobs rewrite only the days that have to change. A day whose last write was stopped doesn't count as
stored, so the next run builds it from the sources again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans import datasets as D
from hirelake.plans.jobs import RAW_BUILDERS
from hirelake.session import materialize
from hirelake.sources.lake import Dataset, partition_filter, read_dataset, replace_days, stored_dates, unfinished_dates
from hirelake.sources.tables import as_tables

#: Numbers that each run of an extract gives its rows anew; they say nothing about the source.
GENERATED_IDS = ["aux_id", "request_id"]


def _stored_rows(spark: SparkSession, root: str, ds: Dataset, days: Iterable[_dt.date]) -> DataFrame:
    rows = read_dataset(spark, ds.path(root), ds.schema).where(partition_filter(days))
    return rows.select(*D.column_names(ds))


def _date() -> Column:
    return F.make_date("year", "month", "day").alias("date")


def repair_days(
    spark: SparkSession, tables_dir: str, lake_root: str, ds: Dataset = D.RAW_APPLIES, dates: Iterable[_dt.date] | None = None
) -> DataFrame:
    """Compares the stored days of a raw dataset with its source and rewrites those that differ.

    Days are compared as bags of whole rows: NULL equals NULL, repeats count, the order doesn't. Returns a row for each day
    that either has: ``missing_rows`` are in the source but not stored, ``surplus_rows`` the other way
    round, and a changed row is both. Rows without a date are left alone. ``dates`` narrows the comparison.
    """
    t = as_tables(spark, tables_dir)
    asked = None if dates is None else sorted(set(dates))
    stored_days = stored_dates(spark, ds.path(lake_root))
    stored = _stored_rows(spark, lake_root, ds, stored_days if asked is None else stored_days & set(asked))
    source = RAW_BUILDERS[ds.key](t, asked).select(*D.column_names(ds)).where("year is not null")
    content = [c for c in D.column_names(ds) if c not in GENERATED_IDS]
    both = stored.select(*content, F.lit(1).alias("_stored"), F.lit(0).alias("_source")).union(
        source.select(*content, F.lit(0), F.lit(1))
    )
    # Equal rows meet after a partial count, so a row that is repeated a million times is no burden.
    rows = both.groupBy(*content).agg(F.sum("_stored").alias("_stored"), F.sum("_source").alias("_source"))
    more = F.col("_source") - F.col("_stored")
    found = rows.groupBy(_date()).agg(
        F.sum("_stored").alias("stored_rows"),
        F.sum("_source").alias("source_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-more, F.lit(0))).alias("surplus_rows"),
    )
    found = materialize(found.withColumn("rewritten", F.expr("missing_rows > 0 or surplus_rows > 0")))
    differing = {r.date: r.source_rows for r in found.where("rewritten").select("date", "source_rows").collect()}
    # Half-written days don't count as stored, but may hold rows that the source has no more.
    broken = unfinished_dates(spark, ds.path(lake_root))
    differing = dict.fromkeys(broken if asked is None else broken & set(asked), 0) | differing
    if differing:
        filled = [d for d, n in differing.items() if n]
        fresh = RAW_BUILDERS[ds.key](t, sorted(filled)).select(*D.column_names(ds))
        replace_days(fresh, ds.path(lake_root), filled, [d for d, n in differing.items() if not n])
    return found


#: Raw datasets that hold candidates, and the column with their id; for CV searches, lists of equal length.
CANDIDATE_COLUMNS: list[tuple[Dataset, str]] = [
    (D.RAW_APPLIES, "usr_id"),
    (D.RAW_APPLY_ATTEMPTS, "usr_id"),
    (D.RAW_CONTACTS, "usr_id"),
    (D.RAW_JOB_SEARCHES, "usr_id"),
    (D.RAW_CV_SEARCHES, "usr_ids"),
    (D.RAW_RANK_POSITIONS, "user_id"),
]
CV_LISTS = ["cv_ids", "usr_standoutLevel_ids", "usr_ids"]

Chosen = Callable[[Column], Column]


def _marked(rows: DataFrame, column: str, chosen: Chosen) -> DataFrame:
    """Adds ``_removed``, what a row loses: itself (1), or for lists so many entries, which are taken out."""

    def erased(value: Column) -> Column:
        return F.coalesce(chosen(value.try_cast("decimal(38,6)")), F.lit(False))

    if column != "usr_ids":
        return rows.withColumn("_removed", erased(F.col(column)).cast("int"))
    users = F.col("usr_ids")
    rows = rows.withColumn("_removed", F.coalesce(F.size(F.filter(users, erased)), F.lit(0)))
    some = F.col("_removed") > 0
    for name in CV_LISTS:  # the users come last, since the other lists are read by them
        kept = F.filter(name, lambda _, i: ~erased(F.get(users, i)))
        rows = rows.withColumn(name, F.when(some, kept).otherwise(F.col(name)))
    return rows


def forget_candidates(spark: SparkSession, tables_dir: str, lake_root: str, ids: Iterable[int] | Chosen) -> DataFrame:
    """Erases candidates from every raw dataset of a lake, rewriting only the days that hold them.

    ``ids`` are candidate ids, or a function that says of a numeric column whether its value is to go. Rows of such candidates are
    deleted; a recruiter's CV search stays, but loses the entries of these candidates. Rows without a candidate stay.
    Returns a row for each dataset and day that lost something: how many rows or entries, and the ``rows`` left.

    Days that a stopped run left half written are taken from the sources again, without these candidates.
    The sources themselves are not changed: erase candidates there too, or the next extract brings them back.
    """
    chosen = ids
    if not callable(ids):
        listed = sorted(set(ids))

        def chosen(value: Column) -> Column:
            return value.isin(listed)

    t = as_tables(spark, tables_dir)
    report = spark.createDataFrame([], "layer string, date date, removed bigint, rows bigint")
    for ds, column in CANDIDATE_COLUMNS:
        path = ds.path(lake_root)
        broken = sorted(unfinished_dates(spark, path))
        rows = _stored_rows(spark, lake_root, ds, stored_dates(spark, path))
        if broken:
            rows = rows.union(RAW_BUILDERS[ds.key](t, broken).select(*D.column_names(ds)))
        rows = _marked(rows, column, chosen)
        left = F.lit(1) if column == "usr_ids" else 1 - F.col("_removed")
        days = rows.groupBy(_date()).agg(F.sum("_removed").alias("removed"), F.sum(left).alias("rows"))
        days = materialize(days.where((F.col("removed") > 0) | F.col("date").isin(broken)))
        left_in = {r.date: r.rows for r in days.select("date", "rows").collect()}
        left_in = dict.fromkeys(broken, 0) | left_in
        if left_in:
            filled = [d for d, n in left_in.items() if n]
            kept = rows.where(partition_filter(filled))
            kept = kept if column == "usr_ids" else kept.where("_removed = 0")
            replace_days(kept.drop("_removed"), path, filled, [d for d, n in left_in.items() if not n])
        report = report.union(days.where("removed > 0").select(F.lit(ds.name), "date", "removed", "rows"))
    return report
