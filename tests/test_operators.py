"""Operator checks on small hand-built tables, against brute-force answers.

All input rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hirelake.operators import chartdata, relational, summary
from hirelake.plans import enrich, logs, merge, searches

D = dt.date
T = dt.datetime


def test_canonical_type_ids_example(spark):
    df = spark.createDataFrame([(3, "x", "a"), (1, "y", "b"), (2, " x\t", "a ")], "dim_tipo_contato_id long, descricao string, origem string")
    got = {r.dim_tipo_contato_id: (r.contact_type_id, r.descricao, r.origem) for r in relational.canonical_type_ids(df).collect()}
    assert got == {3: (2, "x", "a"), 1: (1, "y", "b"), 2: (2, "x", "a")}


def test_interval_join_end_exclusive_and_end_of_day_inclusive(spark):
    events = spark.createDataFrame(
        [(1, T(2024, 1, 10, 0, 0)), (1, T(2024, 1, 5, 12, 0)), (2, T(2024, 1, 1, 0, 0)), (1, T(2024, 1, 5, 12, 0))],
        "ID_USRO long, DT_CNTO timestamp_ntz",
    )
    subs = spark.createDataFrame(
        [(1, 7, T(2024, 1, 1), T(2024, 1, 10)), (1, 8, T(2024, 1, 5), None), (1, 9, T(2024, 1, 4), T(2024, 1, 6))],
        "ID_USRO long, ID_PLNO long, DT_INI_VGNA timestamp_ntz, DT_FIM_VGNA timestamp_ntz",
    )
    rows = enrich.contact_plan_at_time(events, subs).collect()
    got = sorted((r.ID_USRO, r.DT_CNTO, r.ID_PLNO) for r in rows)
    assert got == sorted([
        (1, T(2024, 1, 10), None), (1, T(2024, 1, 5, 12), 7), (1, T(2024, 1, 5, 12), 9),
        (1, T(2024, 1, 5, 12), 7), (1, T(2024, 1, 5, 12), 9), (2, T(2024, 1, 1), None),
    ])
    searches_df = spark.createDataFrame([(1, D(2024, 1, 9)), (1, D(2024, 1, 10))], "usr_id long, search_date date")
    closed = spark.createDataFrame(
        [(1, 7, T(2024, 1, 1), T(2024, 1, 9, 23, 59, 59))], "ID_USRO long, ID_PLNO long, DT_INI_VGNA timestamp_ntz, DT_FIM_VGNA timestamp_ntz"
    )
    history = spark.createDataFrame(
        [(7, "Pro+ Mensal", 10.0, T(2020, 1, 1), T(9999, 12, 31, 23, 59, 59))],
        "plano_id long, nome string, valor double, date_from timestamp_ntz, date_to timestamp_ntz",
    )
    eod = searches.end_of_day_plan(searches_df, closed, history).collect()
    assert [(r.search_date, r.plano_id, r.user_plan, r.subscription) for r in eod] == [
        (D(2024, 1, 9), 7, "pro+ mensal", "Pro+")
    ]


def test_counts_with_null_ids_and_whole_day_fill(spark):
    rows = spark.createDataFrame(
        [("A", 1, D(2024, 1, 1)), ("A", 1, D(2024, 1, 1)), ("A", None, D(2024, 1, 1)), ("A", None, D(2024, 1, 1)),
         ("A", 2, D(2024, 1, 2)), ("B", 3, D(2024, 1, 1))],
        "g string, u long, d date",
    ).withColumns({"year": F.year("d"), "month": F.month("d"), "day": F.dayofmonth("d")})
    dates = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)]
    out = summary.summarise(rows, date_col="d", dates=dates, groups=["g", "year", "month", "day"], measure="n", stat_id="u", holidays=[])
    got = {(r.g, r.day): (r.n, r.ids, r.n_per_ids) for r in out.collect()}
    assert got == {
        ("A", "01"): (4, 2, 2.0), ("B", "01"): (1, 1, 1.0), ("A", "02"): (1, 1, 1.0),
        ("A", "03"): (0, 0, 0.0), ("B", "03"): (0, 0, 0.0),
    }
    dense = summary.summarise(rows, date_col="d", dates=dates, groups=["g", "year", "month", "day"], measure="n", stat_id="u", fill="dense", holidays=[])
    got = {(r.g, r.day): r.n for r in dense.collect()}
    assert len(got) == 6 and got[("B", "02")] == 0
    totals = {r.g: r["sum(n)"] for r in dense.groupBy("g").agg(F.sum("n")).collect()}
    assert totals == {"A": 5, "B": 1}


def test_health_rules_overlap(spark):
    logs_df = spark.createDataFrame(
        [
            ("jobsearch-api", "/1.0/search/jobs/auto-apply", "200", "{}", "2024", "01", "02"),
            ("jobsearch-api", "/1.0/search/jobs/auto-apply", "200", None, "2024", "01", "02"),
            ("jobsearch-api", "/1.0/search/jobs", "503", '{"x":"comm_jobalert"}', "2024", "01", "02"),
            ("recommendation-b2c-api", "/v1/recommendations", "200", '{"context":{"origin":null}}', "2024", "01", "02"),
            ("recommendation-b2c-delivery", "/v2/delivery/registry/aviso_de_vagas/1", "200", None, "2024", "01", "02"),
            ("jobsearch-api", "/1.0/search/jobs/related-search", "2OO", "{}", "2024", "01", "02"),
        ],
        "engine string, uri string, status string, request_body string, year string, month string, day string",
    )
    got = sorted(
        (r.channel, r.status_label, r.status_hit) for r in logs.extract_service_health(logs_df).collect()
    )
    assert got == sorted([
        ("Busca de Vagas", "Success", 1), ("Auto-Apply", "Success", 2), ("Aviso de Vagas", "Server Error", 1),
        ("Outros", "Success", 1), ("Aviso de Vagas", "Success", 1),
    ])


def test_empty_positions_give_no_rows(spark):
    df = spark.createDataFrame(
        [
            ("2024-01-02T12:00:00Z", "recommendation-b2b-cv-position", "/cv_rank_position/", "200", '{"origin":"o"}',
             '{"positions":[],"errors":[{"job_id":1,"error_id":"E"}]}', "2024", "01", "02"),
            ("2024-01-02T12:00:00Z", "recommendation-b2b-cv-position", "/cv_rank_position/", "200", '{"origin":"o"}',
             '{"positions":[{"job_id":5,"non-paying_position":3,"position":{"100":1}}]}', "2024", "01", "02"),
        ],
        "logged_at string, engine string, uri string, status string, request_body string, response_body_custom string, year string, month string, day string",
    )
    rows = logs.extract_rank_positions(df).collect()
    assert [(r.job_id, r.non_paying_position, r.position_100, r.job_ids_error) for r in rows] == [("5", "3", "1", None)]


def _brute_force_merge(contacts, applies, lookback):
    out = {}
    for c in contacts:
        if c["usr_id"] is None or c["vag_id"] is None:
            continue
        cands = [
            a for a in applies
            if a["usr_id"] == c["usr_id"] and a["vag_id"] == c["vag_id"] and a["apply_date"] <= c["contact_date"]
            and (lookback is None or a["apply_date"] >= c["contact_date"] - dt.timedelta(days=lookback))
        ]
        if cands:
            best = max(cands, key=lambda a: (a["apply_datetime"], a["ID_ENVO_CRRO"]))
            out[c["f_contatos_id"]] = (best["ID_ENVO_CRRO"], best["report_channel"])
    return out


def test_merge_matches_brute_force(spark):
    rnd = random.Random(7)
    applies = []
    for i in range(400):
        t = T(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        applies.append({
            "ID_ENVO_CRRO": i, "apply_datetime": t, "apply_date": t.date(), "usr_id": rnd.choice([1, 2, 3, None]),
            "vag_id": rnd.choice([10, 11]), "report_channel": rnd.choice(["A", "B", None]),
        })
    applies.append(dict(applies[5]))  # an exact repeated row
    contacts = []
    for i in range(300):
        d = D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 25))
        contacts.append({
            "f_contatos_id": i, "usr_id": rnd.choice([1, 2, 3, 4, None]), "vag_id": rnd.choice([10, 11, None]),
            "emp_id": 1, "contact_date": d, "origem": "o", "subscription": "s", "year": d.year, "month": d.month,
            "day": d.day,
        })
    a_df = spark.createDataFrame(applies, "ID_ENVO_CRRO long, apply_datetime timestamp_ntz, apply_date date, usr_id long, vag_id long, report_channel string")
    c_df = spark.createDataFrame(contacts, "f_contatos_id long, usr_id long, vag_id long, emp_id long, contact_date date, origem string, subscription string, year int, month int, day int")
    for lookback in (None, 3):
        got = {r.f_contatos_id: (r.ID_ENVO_CRRO, r.report_channel) for r in merge.merge_contacts_applies(c_df, a_df, lookback).collect()}
        assert got == _brute_force_merge(contacts, applies, lookback)


def test_shares_sum_to_one_and_segments_stack(spark):
    df = spark.createDataFrame(
        [(2024, 1, "b", 3), (2024, 1, "a", 1), (2024, 1, None, 4), (2024, 2, "a", 0)],
        "year int, month int, c string, n long",
    )
    shares = chartdata.category_share(df, "n", "c", ["year", "month"])
    jan = {r.category: r for r in shares.where("month = 1").collect()}
    assert abs(sum(r.share for r in jan.values()) - 1) < 1e-12
    assert jan["Indefinido"].stats == 4 and jan["a"].share_label == "12.5%"
    feb = shares.where("month = 2").first()
    assert feb.share is None and feb.share_label is None and feb.total == 0
    seg = {r.category: r for r in chartdata.stacked_segments(shares, ["year", "month"]).collect() if r.share is not None}
    # Binary order puts "Indefinido" before "a", so it is the top segment.
    assert abs(seg["Indefinido"].ymax - 1.0) < 1e-12 and seg["b"].ymin == 0.0 and seg["a"].ymax == 0.5


def test_top_k_order_and_legend(spark):
    df = spark.createDataFrame(
        [("p", "x", 5, 1), ("p", "y", 5, 2), ("p", "z", 9, 1), ("p", "w", 5, 2), ("q", "x", 1, 1)],
        "period string, keywords_stem string, searches long, ids long",
    )
    top = searches.top_keywords(df, 3).orderBy("period", "rank").collect()
    assert [(r.period, r.rank, r.keywords_stem) for r in top] == [("p", 1, "z"), ("p", 2, "w"), ("p", 3, "y"), ("q", 1, "x")]
    pal = spark.createDataFrame([("b", "#2"), ("a", "#1")], "category string, color string")
    cats = spark.createDataFrame([("b",), ("a",), ("Indefinido",), ("a",)], "category string")
    legend = chartdata.category_legend(cats, pal).orderBy("legend_order").collect()
    assert [(r.category, r.color, r.legend_order) for r in legend] == [("a", "#1", 1), ("b", "#2", 2)]


def test_key_set_lookup_and_latest_per_key(spark):
    big = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d")], "k long, v string")
    ids = spark.createDataFrame([(2,), (2,), (3,), (9,)], "k long")
    assert sorted(r.v for r in relational.key_set_lookup(big, ids, ["k"]).collect()) == ["b", "c", "d"]
    last = relational.latest_per_key(big, ["k"], [F.col("v").desc()])
    assert sorted((r.k, r.v) for r in last.collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_small_relational_helpers(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id long, att long")
    dim = spark.createDataFrame([(10, "site"), (20, "other")], "att long, src string")
    kept = relational.dimension_filtered_join(fact, dim, ["att"], F.col("src") == "site").collect()
    assert [(r.id, r.src) for r in kept] == [(1, "site")]
    u = relational.union_by_name([fact, spark.createDataFrame([(4, "x")], "id long, extra string")])
    assert u.count() == 4 and u.where("extra IS NULL").count() == 3
    ids = relational.with_row_ids(fact.union(fact))
    assert ids.select("aux_id").distinct().count() == 6
    arr = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "k long, a array<long>")
    assert sorted((r.k, r.e) for r in relational.unnest(arr, "a", "e").collect()) == [(1, 1), (1, 2)]


def test_stored_steps_are_read_back_and_need_a_shared_folder(spark, monkeypatch):
    from types import SimpleNamespace

    from hirelake import session

    df = spark.range(10).withColumn("twice", F.col("id") * 2)
    stored = session.materialize(df)
    assert sorted(r.twice for r in stored.collect()) == [2 * i for i in range(10)]
    assert any("stage-" in f for f in stored.inputFiles())
    monkeypatch.setattr(session, "checkpoint_dir", lambda s: None)
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_work_root(cluster)
