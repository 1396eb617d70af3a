"""Log extracts against DuckDB with their generated ids left out, and the ids' own rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.plans import datasets as D
from hirelake.plans import jobs, logs, searches, sql
from hirelake.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize(
    "run,part,ids",
    [
        (jobs.run_extract_job_searches, "_job_searches_without_ids", ["aux_id"]),
        (jobs.run_extract_cv_searches, "_cv_searches_without_ids", ["aux_id"]),
        (jobs.run_extract_rank_positions, "_rank_positions_without_ids", ["request_id", "aux_id"]),
    ],
)
@pytest.mark.parametrize("scale", SCALES)
def test_log_extract_matches_duckdb_apart_from_ids(spark, run, part, ids, scale):
    folder = data_dir(scale)
    df = run(spark, folder)
    assert df.select("aux_id").distinct().count() == df.count()
    assert_same_rows(df.drop(*ids), folder, sql.load(part))


def test_rank_positions_share_one_request_id_per_request(spark, small_dir):
    df = jobs.run_extract_rank_positions(spark, small_dir)
    per_request = df.groupBy("request_id").agg(
        F.countDistinct("standout_datetime", "daystamp", "origin").alias("n"),
    )
    assert per_request.where("n > 1").count() == 0


@pytest.mark.parametrize(
    "run,part",
    [
        (jobs.run_enrich_cv_searches, "_cv_searches_enriched_without_ids"),
        (jobs.run_enrich_job_searches, "_job_searches_enriched_without_ids"),
    ],
)
@pytest.mark.parametrize("scale", SCALES)
def test_search_enrichment_matches_duckdb_apart_from_ids_and_keywords(spark, run, part, scale):
    folder = data_dir(scale)
    df = run(spark, folder).drop("aux_id", "keywords_norm", "keywords_stem")
    assert_same_rows(df, folder, sql.load(part))


def test_searches_with_a_column_for_every_filter(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = logs.extract_job_searches(t.request_logs, [dt.date(2023, 10, d) for d in range(1, 8)])
    # Made-up filters: an undeclared key, one with the name of a column, and two that differ in case.
    odd = rows.limit(1).withColumn("filters", F.lit('{"Shift": "night", "shift": 2, "origin": [1], "none": null}'))
    rows = rows.union(odd)
    keys = searches.all_filter_keys(rows, defaults.JOB_FILTER_KEYS)
    assert {"Shift", "shift", "origin"} <= set(keys) and "none" not in keys
    wide = searches.enrich_job_searches(rows, t.subscriptions, t.plan_history, filter_keys=keys)
    found = wide.where("Shift = 'night'").select("Shift", "filter_shift", "filter_origin", "state_id").distinct()
    assert [tuple(r) for r in found.collect()] == [("night", "2", "[1]", None)]
    assert set(D.column_names(D.ENRICHED_JOB_SEARCHES)) <= set(wide.columns)
