"""Structured Streaming versions of the log extracts.

Both read the request-log lake as a file stream, so new files are picked up as they
arrive, and keep their progress in a checkpoint folder: a restart resumes from the
last committed batch without losing or repeating rows.

* Job searches are stateless: rows are parsed and filtered as in the batch extract
  and appended through the file sink, whose commit log makes the output exactly-once.
  Rows are partitioned by their own local search day, so late rows land in the
  right day.
* Service health is a stateful count per (log_date, channel, status_label). Each
  micro-batch emits the new totals of the keys it changed; they are merged into the
  result table, which holds one row per key however many batches there were. No
  watermark is used because rows may arrive in any order; the state holds one row
  per day, channel and class.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.rules import service_channel, status_class
from hirelake.plans import logs
from hirelake.plans.datasets import RAW_JOB_SEARCHES
from hirelake.session import new_work_folder
from hirelake.sources import files, tables
from hirelake.sources.lake import read_dataset

HEALTH_KEYS = ["log_date", "channel", "status_label"]


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request-log lake as a stream of arriving rows.

    ``path`` is a folder of Parquet files, or one Parquet file (then its folder is
    watched for that file name).
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_folder(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def start_job_search_stream(
    stream: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Appends parsed, filtered job searches to a day-partitioned table.

    ``aux_id`` is a content hash of the log row here (a stream has no row positions),
    so repeated log rows share it. Searches whose time cannot be read go to a partition without a day.
    """
    rows = logs.job_search_rows(stream).withColumn(
        "aux_id",
        F.xxhash64("usr_id", "search_datetime", "keywords", "filters", "jobids", "query_classification", "origin"),
    ).select(*logs.JOB_SEARCH_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("year", "month", "day")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _complete_tables(spark: SparkSession, output_path: str) -> dict[int, str]:
    """The complete copies of the health table: the batch after which each was written, and its folder."""
    done = files.matching(spark, f"{output_path.rstrip('/')}/copy-*/_SUCCESS")
    found = {}
    for copy in (path.rsplit("/", 1)[0] for path in done):
        after = [name for name in files.names(spark, copy) if name.startswith("batch_id=")]
        found.update({int(name.split("=")[1]): f"{copy}/{name}" for name in after})
    return found


def merge_totals(changed: DataFrame, batch_id: int, output_path: str) -> None:
    """Writes the health table as it is after a batch: the table before it, with the changed totals.

    Two copies take turns, so the one before stays whole while the new one is written, and a batch
    that is run again after a stop starts from the same table.
    """
    spark = changed.sparkSession
    before = {n: path for n, path in _complete_tables(spark, output_path).items() if n < batch_id}
    changed = changed.select(*HEALTH_KEYS, "status_hit")
    if before:
        last = spark.read.schema(changed.schema).parquet(before[max(before)])
        same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in HEALTH_KEYS]
        changed = changed.unionByName(last.alias("old").join(changed.alias("new"), same, "left_anti"))
    # A shuffle keeps the counting in tasks of its own; the few merged rows then go into as few files as they fill.
    rows = changed.hint("rebalance").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    other = "b" if before and "/copy-a/" in before[max(before)] else "a"
    copy = f"{output_path.rstrip('/')}/copy-{other}"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(copy)


def start_service_health_stream(
    stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps per-(log_date, channel, status_label) hit counts current as log rows arrive.

    Every row counts however late it arrives; the state keeps one row per day, channel and class.
    """
    matches = logs.health_rule_matches(stream)
    labelled = matches.select(
        "log_date",
        service_channel("origin", "engine").alias("channel"),
        status_class("status").alias("status_label"),
    ).where(F.col("status_label").isNotNull())
    counts = labelled.groupBy(*HEALTH_KEYS).agg(F.count(F.lit(1)).alias("status_hit"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_totals(batch, batch_id, output_path)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_service_health(spark: SparkSession, output_path: str) -> DataFrame:
    """The current health table: the total of every key after the last batch."""
    found, schema = _complete_tables(spark, output_path), "log_date date, channel string, status_label string, status_hit bigint"
    rows = spark.read.schema(schema).parquet(found[max(found)]) if found else spark.createDataFrame([], schema)
    d = F.col("log_date")
    return rows.select(
        *HEALTH_KEYS, "status_hit", F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")
    )


def run_service_health_stream(
    spark: SparkSession,
    logs_path: str,
    work_folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Processes everything that has arrived at ``logs_path`` and returns the current health table.

    Rerunning with the same ``work_folder`` resumes from its checkpoint.
    """
    stream = read_log_stream(spark, logs_path, max_files_per_trigger)
    query = start_service_health_stream(stream, f"{work_folder}/table", f"{work_folder}/checkpoint")
    query.awaitTermination()
    return current_service_health(spark, f"{work_folder}/table")


def run_job_search_stream(
    spark: SparkSession, logs_path: str, work_folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Processes everything that has arrived at ``logs_path`` and returns the searches table.

    Rerunning with the same ``work_folder`` resumes from its checkpoint.
    """
    stream = read_log_stream(spark, logs_path, max_files_per_trigger)
    query = start_job_search_stream(stream, f"{work_folder}/table", f"{work_folder}/checkpoint")
    query.awaitTermination()
    rows = read_dataset(spark, f"{work_folder}/table", RAW_JOB_SEARCHES.schema)
    return rows.select(*logs.JOB_SEARCH_COLUMNS)


def service_health_stream(spark: SparkSession, tables_dir: str, work_folder: str | None = None) -> DataFrame:
    """The health stream over the request logs of a tables folder, in a fresh work folder by default."""
    work = work_folder or new_work_folder(spark, "health-stream")
    return run_service_health_stream(spark, tables.table_path(tables_dir, tables.REQUEST_LOGS), work)


def job_search_stream(spark: SparkSession, tables_dir: str, work_folder: str | None = None) -> DataFrame:
    """The job-search stream over the request logs of a tables folder, in a fresh work folder by default."""
    work = work_folder or new_work_folder(spark, "search-stream")
    return run_job_search_stream(spark, tables.table_path(tables_dir, tables.REQUEST_LOGS), work)
