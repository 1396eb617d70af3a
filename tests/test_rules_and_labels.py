"""Branch-by-branch checks of the rule columns, labels, calendars and text forms.

All input rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from hirelake.functions import calendar, jsonops, labels, rules, text, timefn
from hirelake.functions.snowball_pt import stem
from hirelake.plans import extracts


def _values(df, col):
    return [r[col] for r in df.collect()]


def test_plan_tier_branches(spark):
    rows = [
        (1, "Ilimitado", 50.0), (2, "Basic", 10.0), (3, "Básico", 10.0), (4, "PRO+", 0.0), (5, "x", None),
        (6, None, 10.0), (7, "  None  ", 10.0), (8, "Pro+ anual", 9.9), (9, "Upgrade", 1.0), (10, "Antigo", 5.0),
        (11, "Antigo", float("nan")), (12, "Antigo", -1.0), (13, "Limitado", 0.0),
    ]
    df = spark.createDataFrame(rows, "k int, name string, price double")
    out = df.select("k", rules.plan_tier("name", "price").alias("t"), rules.paid_user_flag(rules.plan_tier("name", "price")).alias("f"))
    got = {r.k: (r.t, r.f) for r in out.collect()}
    assert got == {
        1: ("Gratuito", 0), 2: ("Pro Básico", 1), 3: ("Pagantes (antigo)", 1), 4: ("Gratuito (antigo)", 0),
        5: ("Não Consta", None), 6: ("Não Consta", None), 7: ("Não Consta", None), 8: ("Pro+", 1), 9: ("Pro", 1),
        10: ("Pagantes (antigo)", 1), 11: ("Não Consta", None), 12: ("Não Consta", None), 13: ("Gratuito", 0),
    }


def test_score_bands_are_inclusive(spark):
    df = spark.createDataFrame([(0.75,), (0.65,), (0.649,), (float("nan"),), (None,), (1.0,)], "s double")
    assert _values(df.select(rules.score_band("s").alias("b")), "b") == [
        rules.BAND_HIGH, rules.BAND_MIDDLE, rules.BAND_LOW, None, None, rules.BAND_HIGH,
    ]


def test_origin_channel_stages(spark):
    rows = [
        ("aviso", "email", None), ("AVISO-x", "site", None), ("aviso", None, None), ("app-busca", None, None),
        ("Sugestao", "E-MAIL-email", None), ("", None, None), ("auto-apply", None, "super-apply"),
        ("qualquer", None, "Super-Apply"), (None, None, None), ("vagas-similares-x", None, None),
    ]
    df = spark.createDataFrame(rows, "o string, a string, s string")
    ch = rules.acquisition_channel("o", "a")
    out = df.select(rules.report_channel(ch, "s").alias("r"))
    assert _values(out, "r") == [
        "Aviso de Vagas", "Aviso de Vagas", "Outros", "Busca de Vagas", "Sugestão Delivery", "Outros", "Auto-Apply",
        "Super-Apply", "Outros", "Vagas Similares",
    ]


def test_status_class_and_service_channel(spark):
    df = spark.createDataFrame([("99",), ("100",), ("599",), ("600",), ("2OO",), ("",), (None,), ("204",)], "s string")
    assert _values(df.select(rules.status_class("s").alias("c")), "c") == [
        None, "Information", "Server Error", None, None, None, None, "Success",
    ]
    pairs = [
        ("aviso_de_vagas", "jobsearch-api"), ("aviso_de_vagas", "recommendation-b2c-delivery"),
        ("registry_aviso_de_vagas", "recommendation-b2c-delivery"), ("aviso_de_vagas", "other"),
        ("sugestao_delivery_inativos", "recommendation-b2c-delivery"), (None, "x"), ("talent_search", "x"),
    ]
    df = spark.createDataFrame(pairs, "o string, e string")
    assert _values(df.select(rules.service_channel("o", "e").alias("c")), "c") == [
        "Aviso de Vagas", "Aviso de Vagas", "Aviso de Vagas", "Outros", "Outros", "Outros", "Recrutamento Perfeito",
    ]


def test_day_type_weekend_wins_over_holiday(spark):
    holidays = [dt.date(2023, 10, 15), dt.date(2023, 10, 12)]
    df = spark.createDataFrame([(dt.date(2023, 10, 15),), (dt.date(2023, 10, 12),), (dt.date(2023, 10, 13),)], "d date")
    assert _values(df.select(rules.day_type("d", holidays).alias("t")), "t") == ["Fim de Semana", "Feriado", "Dia Útil"]


def test_value_filter_null_only_when_listed(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    assert _values(df.where(rules.value_filter("v", ["a"])), "v") == ["a"]
    assert _values(df.where(rules.value_filter("v", ["a", None])), "v") == ["a", None]


def test_report_calendar_sizes():
    assert len(calendar.report_calendar(2024, 3, 5, 1)) == 365
    assert len(calendar.report_calendar(2024, 3, 2, 1)) == 181
    assert len(calendar.report_calendar(2024, 3, 11, 2)) == 1096
    assert dt.date(2023, 2, 29 - 1) in calendar.report_calendar(2024, 3, 5, 1)
    with pytest.raises(ValueError):
        calendar.date_spine(dt.date(2024, 1, 2), dt.date(2024, 1, 1))


def test_si_and_percent_labels(spark):
    df = spark.createDataFrame([(1500,), (1_000_000,), (950,), (-5,), (999_960,), (2_000_000,), (0,)], "v bigint")
    out = df.select(labels.si_label("v", 1).alias("a"), labels.si_label("v", 0).alias("b"))
    assert [(r.a, r.b) for r in out.collect()] == [
        ("1.5K", "2K"), ("1.0M", "1M"), ("950.0", "950"), ("-5.0", "-5"), ("1000.0K", "1000K"), ("2.0M", "2M"),
        ("0.0", "0"),
    ]
    shares = spark.createDataFrame([(0.5,), (0.03,), (1 / 3,), (1.0,), (0.125,)], "s double")
    assert _values(shares.select(labels.percent_label("s").alias("p")), "p") == ["50%", "3%", "33.3%", "100%", "12.5%"]


def test_local_event_time(spark):
    df = spark.createDataFrame(
        [("2024-03-01T01:30:00Z",), ("2024-03-01T01:30:00.250+00:00",), ("2024-03-01T00:30:00-02:00",), ("bad",), (None,)],
        "t string",
    )
    got = _values(df.select(timefn.local_event_time("t").alias("l")), "l")
    assert got == [
        dt.datetime(2024, 2, 29, 22, 30), dt.datetime(2024, 2, 29, 22, 30, 0, 250000),
        dt.datetime(2024, 2, 29, 23, 30), None, None,
    ]


def test_half_open_day_filter(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 59, 59, 500000),), (dt.datetime(2024, 1, 2, 0, 0),)], "ts timestamp_ntz"
    )
    kept = df.where(extracts.local_day_filter("ts", [dt.date(2024, 1, 1)])).collect()
    assert [r.ts for r in kept] == [dt.datetime(2024, 1, 1, 23, 59, 59, 500000)]


def test_json_flags_and_tags(spark):
    df = spark.createDataFrame([("{}",), (None,), ('{"a":1}',), ("[]",), ("[1]",)], "f string")
    assert _values(df.select(jsonops.json_nonempty_flag("f").alias("n")), "n") == [0, 0, 1, 0, 1]
    tags = spark.createDataFrame([("cargo:dev,livre,profissão:x",), ("livre",), (None,)], "q string")
    assert _values(tags.select(jsonops.classification_tags("q").alias("t")), "t") == ["cargo--profissão", "", None]
    widened = spark.createDataFrame([('{"a": true, "b": [1, 2], "c": {"d": 1}, "e": null, "f": "x"}',), (None,)], "j string")
    row = widened.select(*[c.alias(k) for k, c in jsonops.widen_keys("j", ["a", "b", "c", "e", "f", "g"]).items()]).first()
    assert (row.a, row.b, row.c, row.e, row.f, row.g) == ("true", "[1,2]", '{"d":1}', None, "x", None)


def test_keyword_forms(spark):
    stop = text.default_stopwords()
    df = spark.createDataFrame(
        [("Técnico de Front-End, não 2",), ("  ",), (None,), ("C++ e Java!",), ("Técnico",)], "k string"
    )
    norm = df.select(text.normalize_keywords("k", stop).alias("n"))
    assert _values(norm, "n") == ["tecnico frontend nao 2", "", None, "c++ java", "tecnico"]
    strict = df.select(text.strict_normalize("k", stop).alias("n"))
    assert _values(strict, "n") == ["tecnico frontend", "", None, "c java", "tecnico"]
    stems = norm.select(text.stem_text("n").alias("s"))
    assert _values(stems, "s") == ["tecnic frontend nao 2", "", None, "c + + jav", "tecnic"]


@pytest.mark.parametrize(
    "word,expected",
    [
        ("administração", "administr"), ("engenharia", "engenh"), ("analista", "anal"), ("chegue", "cheg"),
        ("felizmente", "feliz"), ("nacionalidade", "nacional"), ("abandonada", "abandon"), ("bons", "bons"),
    ],
)
def test_portuguese_stems(word, expected):
    assert stem(word) == expected


def test_tokenize_matches_python_pattern(spark):
    samples = ["c++ e java", "", "front-end/dev 2", "ação_x!"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r.k for r in df.select(text.tokenize("t").alias("k")).collect()]
    assert got == [text.TOKEN_PATTERN.findall(s) for s in samples]


def test_labels_are_exact_at_ties(spark):
    rows = spark.createDataFrame([(1_050_000_001, 11, 2000)], "n long, part long, total long")
    got = rows.select(labels.si_label("n").alias("n"), labels.percent_label(labels.exact_share("part", "total")).alias("p"))
    assert tuple(got.first()) == ("1.1G", "0.6%")
