"""Outages of services, from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.functions.rules import status_class
from hirelake.functions.timefn import local_event_time, micros_between
from hirelake.sources.tables import as_tables


def find_outages(logs: DataFrame, zone: str = defaults.LOCAL_TIME_ZONE) -> DataFrame:
    """Stretches of time in which a service answered every request with a server error.

    Requests of the same instant fail together or not at all. An outage ends with the service's next instant that
    doesn't fail, so all failing instants before the same one belong together. That instant is looked for in
    the same hour first, then among the first good instants of later hours: a service's
    requests are never sorted in one task, only those of an hour, and its hours.
    """
    requests = logs.select(
        "engine", local_event_time("logged_at", "UTC").alias("_at"), status_class("status").alias("_class")
    ).where("_at is not null and _class is not null")
    instants = requests.groupBy("engine", F.date_trunc("hour", "_at").cast("timestamp_ntz").alias("_hour"), "_at").agg(
        F.bool_and(F.col("_class") == "Server Error").alias("_fails"), F.count(F.lit(1)).alias("_requests")
    )
    good = F.when(~F.col("_fails"), F.col("_at"))
    later = Window.partitionBy("engine", "_hour").orderBy(F.desc("_at"))
    failing = instants.withColumn("_next", F.min(good).over(later)).where("_fails")

    hours = instants.groupBy("engine", "_hour").agg(F.min(good).alias("_good"))
    later = Window.partitionBy("engine").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("engine", "_hour", F.min("_good").over(later).alias("_later"))
    failing = failing.join(hours, ["engine", "_hour"])

    outages = failing.groupBy("engine", F.coalesce("_next", "_later").alias("_end")).agg(
        F.min("_at").alias("_start"), F.sum("_requests").alias("failed_requests")
    )
    return outages.select(
        "engine",
        F.convert_timezone(F.lit("UTC"), F.lit(zone), "_start").alias("started_at"),
        F.convert_timezone(F.lit("UTC"), F.lit(zone), "_end").alias("ended_at"),
        "failed_requests",
        (micros_between("_start", "_end") / 1_000_000).alias("seconds"),
    )


def service_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages of every service in the request log, in local time."""
    return find_outages(as_tables(spark, tables_dir).request_logs)
