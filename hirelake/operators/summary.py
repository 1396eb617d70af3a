"""Report summaries: counts, exact distinct ids, ratios, gap fill and day tags.

The aggregation is a single ``groupBy``: Spark plans a partial (map-side) aggregate,
a shuffle on the group keys and a final aggregate, so a hot group costs one small
partial row per task. Exact distinct counts are planned as a two-step aggregate over
(group, id), which spreads a hot group over the id values.

Gap fill never materialises a product of the whole table: the dates missing from the
result come from a scalar subquery (bounded by the requested calendar) and are
exploded onto the distinct group combinations. The summary is stored once before
the fill reads it, so its input is not aggregated again for each consumer.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.functions.calendar import date_array, in_dates, padded_day
from hirelake.functions.rules import day_type, value_filter
from hirelake.session import materialize

DATE_GROUPS = ("year", "month", "day")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else (cond & c)
    return cond


def count_rows(df: DataFrame, groups: Sequence[str], measure: str) -> DataFrame:
    """Per group, ``<measure>`` rows."""
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias(measure))


def count_distinct_ratio(df: DataFrame, groups: Sequence[str], stat_id: str, measure: str) -> DataFrame:
    """Per group: ``<measure>`` rows, ``ids`` distinct ids (NULL counted as one value) and
    ``<measure>_per_ids``."""
    return (
        df.groupBy(*groups)
        .agg(
            F.count(F.lit(1)).alias(measure),
            F.count_distinct(F.struct(F.col(stat_id).alias("id"))).alias("ids"),
        )
        .withColumn(f"{measure}_per_ids", F.try_divide(F.col(measure).cast("double"), F.col("ids").cast("double")))
    )


def sum_rollup(df: DataFrame, groups: Sequence[str], value: str, measure: str) -> DataFrame:
    """Re-aggregates pre-counted rows by summing ``value`` into ``<measure>``."""
    return df.groupBy(*groups).agg(F.sum(value).cast("bigint").alias(measure))


def _date_of(df: DataFrame) -> Column:
    return F.make_date(F.col("year"), F.col("month"), F.col("day"))


def _zero_columns(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    out = []
    for m in measures:
        dtype = df.schema[m].dataType.simpleString()
        out.append(F.lit(0).cast(dtype).alias(m))
    return out


def fill_missing_days(
    summary: DataFrame, dates: Iterable[_dt.date], groups: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Adds zero rows for requested dates that have no row anywhere in ``summary``.

    Each such date gets one row per distinct combination of the other (non-date) group
    values seen in the summary; dates having some row get no fill.
    """
    others = [g for g in groups if g not in DATE_GROUPS]
    requested = date_array(dates)
    present = summary.select(F.collect_set(_date_of(summary)).alias("present")).scalar()
    missing = F.array_except(requested, present)
    combos = summary.select(*others).distinct() if others else summary.sparkSession.range(1).select()
    filled = combos.select(*others, F.explode(missing).alias("_date")).select(
        *others,
        F.year("_date").alias("year"),
        F.month("_date").alias("month"),
        F.dayofmonth("_date").alias("day"),
    )
    filled = filled.select(*groups, *_zero_columns(summary, measures))
    return summary.unionByName(filled)


def fill_dense_days(
    summary: DataFrame, dates: Iterable[_dt.date], groups: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Adds zero rows so every requested date has a row for every combination of the
    other group values seen in the summary (NULL included)."""
    others = [g for g in groups if g not in DATE_GROUPS]
    requested = date_array(dates)
    grid = summary.select(*others).distinct().select(*others, F.explode(requested).alias("_date"))
    grid = grid.select(
        *others, F.year("_date").alias("year"), F.month("_date").alias("month"), F.dayofmonth("_date").alias("day")
    )
    keys = list(others) + list(DATE_GROUPS)
    missing = grid.join(summary, on=_null_safe_on(grid, summary, keys), how="left_anti")
    filled = missing.select(*groups, *_zero_columns(summary, measures))
    return summary.unionByName(filled)


def summarise(
    rows: DataFrame,
    *,
    date_col: str,
    dates: Iterable[_dt.date] | None,
    groups: Sequence[str],
    measure: str,
    stat_id: str | None = None,
    sum_col: str | None = None,
    scope: Column | None = None,
    filter_col: str | None = None,
    filter_values: Sequence | None = None,
    join_df: DataFrame | None = None,
    join_on: Sequence[str] | Column | None = None,
    fill: str | None = "whole_day",
    holidays: Sequence = tuple(defaults.HOLIDAYS),
) -> DataFrame:
    """The generic report query.

    Keeps ``rows`` dated in ``dates`` that pass the dataset's ``scope`` rule and the
    optional value filter, left-joins an optional table, then per group counts rows
    (or sums ``sum_col``) and, with a ``stat_id``, its distinct values. When ``day`` is a group, days
    are filled (``fill`` is ``"whole_day"``, ``"dense"`` or ``None``), ``day`` becomes a
    two-digit string and ``day_type`` is added.

    With a fill, the summary is computed and stored when this is called (the fill
    reads it twice); the returned DataFrame reads the stored summary.
    """
    dates = None if dates is None else sorted(set(dates))
    df = rows.where(in_dates(date_col, dates))
    if scope is not None:
        df = df.where(scope)
    if filter_col is not None and filter_values is not None:
        df = df.where(value_filter(filter_col, filter_values))
    if join_df is not None:
        df = df.join(join_df, on=join_on, how="left")

    if sum_col is not None:
        summary = sum_rollup(df, groups, sum_col, measure)
        measures = [measure]
    elif stat_id is None:
        summary = count_rows(df, groups, measure)
        measures = [measure]
    else:
        summary = count_distinct_ratio(df, groups, stat_id, measure)
        measures = [measure, "ids", f"{measure}_per_ids"]

    has_days = all(g in groups for g in DATE_GROUPS)
    if not has_days:
        return summary
    if fill is not None and dates is not None:
        filler = fill_dense_days if fill == "dense" else fill_missing_days
        summary = filler(materialize(summary), dates, groups, measures)
    dated = summary.withColumn("_day_date", _date_of(summary))
    return dated.select(
        *[padded_day("day").alias("day") if g == "day" else F.col(g) for g in groups],
        *measures,
        day_type("_day_date", tuple(holidays)).alias("day_type"),
    )
