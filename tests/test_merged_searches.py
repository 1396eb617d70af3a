"""Applications with earlier searches, against a comparison of all pairs, and row ids over several runs.

All searches and applications here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hirelake.functions.calendar import date_spine
from hirelake.plans import datasets as D
from hirelake.plans import jobs, logs, merge
from hirelake.session import new_work_folder
from hirelake.sources.tables import Tables

APPLY = "ID_ENVO_CRRO bigint, apply_datetime timestamp_ntz, usr_id bigint, vag_id bigint"
SEARCH = "usr_id bigint, search_datetime timestamp_ntz, jobids string, keywords string, origin string"
START = dt.datetime(2024, 3, 1, 22)


def made_up_rows() -> tuple[list[tuple], list[tuple]]:
    pick = random.Random(4)

    def when():
        return START + dt.timedelta(hours=pick.randint(0, 90), seconds=pick.choice([0, 0, 1]), microseconds=pick.choice([0, 500_000]))

    applies = [(i, when(), pick.choice([1, 1, 1, 2, None]), pick.choice([10, 11, 12, None])) for i in range(120)]
    lists = ["10,11", " 10 , 12", "11,11,10", "12", "010,11x", "", None, "10,\t12,10"]
    searches = [
        (pick.choice([1, 1, 2, None]), pick.choice([when(), when(), None]), pick.choice(lists),
         pick.choice([None, "a", "B", "é"]), pick.choice([None, "web", "ios"]))
        for _ in range(150)
    ]
    return applies, searches + searches[:20]


def all_pairs(applies, searches, days):
    found = set()
    for i, at, user, job in applies:
        matches = []
        for other, then, listed, keywords, origin in searches:
            pieces = [p.strip() for p in (listed or "").split(",")]
            if None in (user, job, then) or other != user or str(job) not in pieces or then > at:
                continue
            if days is None or then >= at - dt.timedelta(days=days):
                text = [(x is None, (x or "").encode()) for x in (keywords, origin)]
                matches.append((at - then, pieces.index(str(job)) + 1, text, then, keywords, origin))
        if matches:
            _, place, _, then, keywords, origin = min(matches, key=lambda m: m[:3])
            found.add((i, then, place, keywords, origin, len(matches)))
    return found


@pytest.mark.parametrize("days", [None, 1, 0])
def test_latest_search_and_count_equal_those_of_all_pairs(spark, days):
    applies, searches = made_up_rows()
    one, two = spark.createDataFrame(applies, APPLY), spark.createDataFrame(searches, SEARCH)
    got = merge.merge_applies_searches(one, two, days).select("ID_ENVO_CRRO", *merge.SEARCH_COLUMNS).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == all_pairs(applies, searches, days)


def test_days_filled_in_two_runs_equal_one_run(spark, small_dir):
    days = date_spine(dt.date(2023, 10, 1), dt.date(2023, 10, 20))
    one, two = new_work_folder(spark, "test-merge"), new_work_folder(spark, "test-merge")
    whole = jobs.run_merge_applies_searches(spark, small_dir, one, days, lookback_days=30)
    jobs.run_extract_job_searches(spark, small_dir, two, days[5:9])  # these searches are read from the lake
    jobs.run_merge_applies_searches(spark, small_dir, two, days[:8], lookback_days=30)
    again = jobs.run_merge_applies_searches(spark, small_dir, two, days, lookback_days=30)
    assert sorted(map(str, whole.collect())) == sorted(map(str, again.collect())) != []


def test_row_ids_stay_distinct_between_runs(spark, small_dir):
    root, days = new_work_folder(spark, "test-ids"), date_spine(dt.date(2023, 10, 1), dt.date(2023, 10, 28))
    for run in (jobs.run_extract_job_searches, jobs.run_extract_cv_searches, jobs.run_extract_rank_positions):
        run(spark, small_dir, root, days[:14])
        run(spark, small_dir, root, days[14:])
        rows = run(spark, small_dir, root, [days[3]], overwrite=True)
    for ds in (D.RAW_JOB_SEARCHES, D.RAW_CV_SEARCHES, D.RAW_RANK_POSITIONS):
        rows = jobs.read_days(spark, root, ds, days)
        assert 0 < rows.count() == rows.select("aux_id").distinct().count()
    one_request = rows.groupBy("request_id").agg(F.count_distinct("standout_datetime", "origin").alias("n"))
    assert one_request.where("n > 1").count() == 0
    requests = logs.extract_rank_positions(Tables(spark, small_dir).request_logs, days).select("request_id").distinct()
    assert one_request.count() == requests.count()
