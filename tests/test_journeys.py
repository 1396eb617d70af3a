"""Medians of groups, outages across hours, and searches without results, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from statistics import median

from hirelake.operators.median import grouped_median
from hirelake.plans.outages import find_outages
from hirelake.plans.searches import empty_searches


def test_grouped_median(spark):
    draw = random.Random(3)
    groups = {None: 1, "a": 2, "b": 7, "c": 100, "d": 101}
    rows = [(g, draw.choice([draw.randint(-50, 50), draw.randint(0, 10**12)])) for g, n in groups.items() for _ in range(n)]
    df = spark.createDataFrame([*rows, ("a", None), ("none", None)], "g string, v bigint")
    got = {r.g: r.median for r in grouped_median(df, ["g"], "v", width=10).collect()}
    assert got == {g: median(v for h, v in rows if h == g) for g in groups}


def test_outages_across_hours(spark):
    rows = [
        ("api", "2024-03-01T10:59:59.500Z", "500"),
        ("api", "2024-03-01T11:00:00Z", "503"),
        ("api", "2024-03-01T11:00:00.000+00:00", "503"),
        ("api", "2024-03-03T02:00:00.250Z", "404"),
        ("api", "2024-03-03T02:30:00Z", "500"),  # the same instant as a success, written differently
        ("api", "2024-03-02T23:30:00-03:00", "200"),
        ("api", "2024-03-03T05:00:00Z", "500"),
        ("api", "2024-03-03T06:00:00Z", "2OO"),  # no readable status
        ("api", "not a time", "200"),
        ("other", "2024-03-01T11:00:00Z", "200"),
    ]
    got = find_outages(spark.createDataFrame(rows, "engine string, logged_at string, status string")).orderBy("started_at").collect()
    assert [tuple(r) for r in got] == [
        ("api", dt.datetime(2024, 3, 1, 7, 59, 59, 500000), dt.datetime(2024, 3, 2, 23, 0, 0, 250000), 3, 140400.75),
        ("api", dt.datetime(2024, 3, 3, 2), None, 1, None),
    ]


def test_empty_searches(spark):
    def search(keywords, user, jobids, found, premium=False):
        body = {
            "user": {"candidate_id": user}, "api": {"service": "search", "origin": "job-search-web"},
            "query": {"keywords": keywords, "filters": {"jobs": {"is_premium_job_ad": premium}}},
        }
        return ("2024-03-01T10:00:00Z", "jobsearch-api", "/1.0/search/jobs", "200", json.dumps(body), jobids, found, None, None)

    rows = [
        search("Médico", 1, "1,2", '{"jobAds": 2}'),
        search("medico", 1, "", '{"jobAds": 0}'),
        search("MEDICO", 1, None, None),
        search("medico", None, "5", '{"jobAds": -1}'),
        search("medico", None, "5", "unreadable"),
        search("medico", 9, "", '{"jobAds": 0}', premium=True),
        search("piloto", 2, "7", '{"jobAds": 1}'),
        search(None, 3, "7", '{"jobAds": 0}'),
    ]
    columns = "logged_at engine uri status request_body x_solr_jobids x_solr_numresults x_query_classification x_is_subscriber"
    logs = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))

    class Tables:
        request_logs = logs

    got = {r.keywords_stem: tuple(r)[1:] for r in empty_searches(spark, Tables()).collect()}
    assert len(got) == 2 and got.pop(None) == (1, 1, 1.0, 1)
    assert list(got.values()) == [(5, 4, 0.8, 2)]
