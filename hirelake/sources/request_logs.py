"""Scans of the request-log lake.

The lake holds one row per logged HTTP request with string columns and string
``year``, ``month``, ``day`` arrival-day keys. Filters on those keys and on the
service, URI and status columns are plain predicates, so Spark prunes partitions
(when the lake is Hive-partitioned) and pushes the rest into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.functions.calendar import in_dates

LOG_COLUMNS = [
    "logged_at", "engine", "appname", "uri", "status", "request_body", "response_body_custom", "x_solr_jobids",
    "x_solr_numresults", "x_query_classification", "x_is_subscriber", "year", "month", "day",
]


def arrival_day() -> Column:
    """The arrival-day key ``YYYY-MM-DD`` of a log row."""
    return F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))


def arrival_date() -> Column:
    """The arrival day as a date; malformed keys give NULL."""
    return arrival_day().try_cast("date")


def arrival_day_filter(dates: Iterable[_dt.date] | None) -> Column:
    """Rows whose arrival day is one of ``dates``; ``None`` keeps all rows.

    Plain ``year`` and ``month`` set tests come first: they prune Hive partitions and
    let Parquet skip row groups; the exact day test follows.
    """
    if dates is None:
        return F.lit(True)
    ds = sorted(set(dates))
    if not ds:
        return F.lit(False)
    years = sorted({f"{d.year:04d}" for d in ds})
    months = sorted({f"{d.month:02d}" for d in ds})
    return F.col("year").isin(years) & F.col("month").isin(months) & in_dates(arrival_date(), ds)


def request_log_scan(
    logs: DataFrame,
    dates: Iterable[_dt.date] | None = None,
    engine: str = defaults.JOB_SEARCH_ENGINE,
    uri: str = defaults.JOB_SEARCH_URI,
    uri_is_pattern: bool = False,
    status: str = "200",
    service_column: str = "engine",
) -> DataFrame:
    """Log rows of a day set for one service, one URI (exact or SQL ``LIKE``) and a status,
    with a non-NULL request body. Repeated rows stay repeated."""
    uri_test = F.col("uri").like(uri) if uri_is_pattern else (F.col("uri") == uri)
    cond = (
        arrival_day_filter(dates)
        & (F.col(service_column) == engine)
        & uri_test
        & (F.col("status") == str(status))
        & F.col("request_body").isNotNull()
    )
    return logs.where(cond).select(*LOG_COLUMNS)
