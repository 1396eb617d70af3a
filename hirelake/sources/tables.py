"""Reading the source tables by name from a folder of Parquet files.

Each source is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy, so
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables of the warehouse and the log lake.
APPLICATIONS = "applications"
APPLICATION_ATTEMPTS = "application_attempts"
PLANS = "plans"
PLAN_HISTORY = "plan_history"
SUBSCRIPTIONS = "subscriptions"
ORIGINS = "origins"
DEVICES = "devices"
CONTACT_FACTS = "contact_facts"
CONTACT_EVENTS = "contact_events"
CONTACT_TYPES = "contact_types"
DATE_DIM = "date_dim"
ATTENDANTS = "attendants"
POSTING_FACTS = "posting_facts"
ACTIVE_JOB_FACTS = "active_job_facts"
HOLIDAYS = "holidays"
REQUEST_LOGS = "request_logs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily reads one source table."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Source tables of one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def as_tables(spark: SparkSession, source) -> "Tables":
    """The tables of ``source``: a folder path, or an object that already serves tables by
    attribute (such as ``hirelake.sources.jdbc.JdbcTables``)."""
    return Tables(spark, source) if isinstance(source, str) else source
