"""Reading a relational table one slice per requested day over JDBC.

Each requested day becomes one JDBC predicate, so each day is read by its own task
and the database filters the rows; the date column should be indexed there.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def day_predicates(ts_column: str, dates: Iterable[_dt.date]) -> list[str]:
    """One half-open day range predicate per date (a timestamp at 23:59:59.5 stays in its day)."""
    out = []
    for d in sorted(set(dates)):
        nxt = d + _dt.timedelta(days=1)
        out.append(f"{ts_column} >= '{d.isoformat()} 00:00:00' AND {ts_column} < '{nxt.isoformat()} 00:00:00'")
    return out


def jdbc_daily_source(
    spark: SparkSession,
    url: str,
    table: str,
    ts_column: str,
    dates: Iterable[_dt.date],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` (a table name or a parenthesised subquery with an alias) whose
    ``ts_column`` falls on one of ``dates``, read with one partition per day."""
    preds = day_predicates(ts_column, dates)
    if not preds:
        raise ValueError("no dates requested")
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})


# Timestamp column of each fact table that is read one day per partition.
FACT_TIME_COLUMNS = {
    "applications": "DT_ENVO_CRRO",
    "application_attempts": "DT_ENVO_CRRO",
    "contact_events": "DT_CNTO",
}


class JdbcTables:
    """Source tables served from a relational database, by attribute like ``Tables``.

    Fact tables with a known timestamp column are read one partition per requested
    day (so the database filters and each day is its own task); other tables are read
    whole, which suits dimensions. Timestamps are read without a time zone, as
    wall-clock values, like the Parquet sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        dates: Iterable[_dt.date] | None = None,
        time_columns: dict[str, str] | None = None,
        table_names: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = {"preferTimestampNTZ": "true", **(properties or {})}
        self.dates = None if dates is None else sorted(set(dates))
        self.time_columns = FACT_TIME_COLUMNS if time_columns is None else time_columns
        self.table_names = table_names or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table = self.table_names.get(name, name)
        ts = self.time_columns.get(name)
        if ts is not None and self.dates:
            return jdbc_daily_source(self.spark, self.url, table, ts, self.dates, self.properties)
        return self.spark.read.jdbc(self.url, table, properties=self.properties)
