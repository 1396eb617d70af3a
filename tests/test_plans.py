"""Plan shapes: filters reach the scans, the nine health rules read the logs once, temporal
joins keep an equi-key, and report plans have no Python stage."""

from __future__ import annotations

import datetime as dt
import re

from hirelake.functions.calendar import date_spine
from hirelake.plans import datasets as D
from hirelake.plans import jobs, logs, lookups, reports
from hirelake.session import new_work_folder
from hirelake.sources import lake
from hirelake.sources.tables import Tables


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


def test_report_pushes_day_range_and_has_no_python_or_nested_loops(spark, small_dir):
    rows = reports.enriched_applies(Tables(spark, small_dir), reports.standard_calendar())
    text = _formatted(rows)
    assert "GreaterThanOrEqual(DT_ENVO_CRRO" in text and "LessThan(DT_ENVO_CRRO" in text
    assert "BroadcastHashJoin" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    report = _formatted(reports.report_applies(spark, small_dir))
    assert "ArrowEvalPython" not in report and "BatchEvalPython" not in report


def test_health_rules_read_the_logs_once(spark, small_dir):
    df = logs.extract_service_health(Tables(spark, small_dir).request_logs)
    text = _formatted(df)
    assert _scans(text) == 1
    assert re.search(r"^\(\d+\) Generate", text, flags=re.M)


def test_rank_positions_are_parsed_a_few_texts_at_a_time(spark, small_dir):
    # An Arrow batch would hold the positions of 10,000 responses in a Python worker.
    text = _formatted(logs.extract_rank_positions(Tables(spark, small_dir).request_logs))
    assert "BatchEvalPython" in text and "ArrowEvalPython" not in text


def test_temporal_joins_keep_the_user_key(spark, small_dir):
    for df in (lookups.contact_plan_at_time(spark, small_dir), lookups.end_of_day_plan(spark, small_dir)):
        text = _formatted(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_lake_reads_prune_partitions(spark, small_dir):
    root = new_work_folder(spark, "test-prune")
    days = date_spine(dt.date(2023, 10, 1), dt.date(2023, 10, 5))
    jobs.run_extract_applies(spark, small_dir, lake_root=root, dates=days)
    df = lake.read_by_dates(spark, D.RAW_APPLIES.path(root), days[:2], schema=D.RAW_APPLIES.schema)
    text = _formatted(df)
    assert "PartitionFilters: [" in text and "PartitionFilters: []" not in text


def test_top_k_limits_each_task_before_the_shuffle(spark, small_dir):
    from hirelake.plans import searches

    text = searches.top_keywords_table(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
