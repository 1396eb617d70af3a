"""The JDBC day source against an embedded, in-process Derby database (no server).

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from hirelake.sources.jdbc import day_predicates, jdbc_daily_source


def test_day_predicates_are_half_open():
    preds = day_predicates("ts", [dt.date(2024, 1, 2), dt.date(2024, 1, 1)])
    assert preds == [
        "ts >= '2024-01-01 00:00:00' AND ts < '2024-01-02 00:00:00'",
        "ts >= '2024-01-02 00:00:00' AND ts < '2024-01-03 00:00:00'",
    ]


def test_reads_one_partition_per_day(spark):
    url = f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [
        (1, dt.datetime(2024, 1, 1, 0, 0)), (2, dt.datetime(2024, 1, 1, 23, 59, 59, 500000)),
        (3, dt.datetime(2024, 1, 2, 0, 0)), (4, dt.datetime(2024, 1, 3, 12, 0)),
    ]
    try:
        spark.createDataFrame(rows, "id int, ts timestamp").write.jdbc(url, "EVENTS", properties=props)
    except Exception as exc:  # the embedded driver may be missing from a deployment
        pytest.skip(f"embedded Derby unavailable: {exc}")
    # The writer keeps the lower-case column names, which the database then needs quoted.
    df = jdbc_daily_source(spark, url, "EVENTS", '"ts"', [dt.date(2024, 1, 1), dt.date(2024, 1, 3)], props)
    assert df.rdd.getNumPartitions() == 2
    assert sorted(r.id for r in df.collect()) == [1, 2, 4]


def test_extract_from_a_database_equals_extract_from_parquet(spark, small_dir):
    from hirelake.functions.rules import nan_to_null
    from hirelake.plans import extracts
    from hirelake.sources.jdbc import JdbcTables
    from hirelake.sources.tables import Tables
    from tests.compare import as_bag

    days = [dt.date(2023, 10, 1), dt.date(2023, 10, 2), dt.date(2023, 10, 9)]
    url = f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    files = Tables(spark, small_dir)
    window = files.applications.where("DT_ENVO_CRRO >= '2023-09-30' AND DT_ENVO_CRRO < '2023-10-11'")
    # Databases store no NaN; the extract reads NaN as NULL, so load NaN as NULL.
    window = window.withColumn("score", nan_to_null("score"))
    plans = files.plans.withColumn("VL_PLNO", nan_to_null("VL_PLNO"))
    try:
        window.write.jdbc(url, "applications", properties=props)
        plans.write.jdbc(url, "plans", properties=props)
    except Exception as exc:  # the embedded driver may be missing from a deployment
        pytest.skip(f"embedded Derby unavailable: {exc}")
    db = JdbcTables(spark, url, props, dates=days)
    got = extracts.extract_applies(db.applications, db.plans, days)
    want = extracts.extract_applies(files.applications, files.plans, days)
    assert db.applications.rdd.getNumPartitions() == len(days)
    assert as_bag(got.collect()) == as_bag(want.collect()) and got.count() > 0
