"""Keyword forms against a plain-Python version, and the approximate applicant counts against exact ones."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import functions as F

from hirelake.functions.snowball_pt import stem
from hirelake.functions.text import default_stopwords
from hirelake.plans import logs, reports, searches
from hirelake.sources.tables import Tables


def _norm(text: str, stop: set[str]) -> str:
    t = re.sub(r'[!/,.\-"]', "", text).lower().strip()
    t = unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode("ascii")
    return " ".join(w for w in t.split() if w not in stop)


def _stem(norm: str) -> str:
    return " ".join(stem(t) for t in re.findall(r"\w+|[^\w\s]", norm))


def test_keyword_forms_match_plain_python(spark, small_dir):
    stop = set(default_stopwords())
    rows = searches.keyword_forms(logs.job_search_rows(Tables(spark, small_dir).request_logs)).collect()
    assert rows
    for r in rows:
        assert r.keywords_norm == _norm(r.keywords, stop), r.keywords
        assert r.keywords_stem == _stem(r.keywords_norm), r.keywords


def test_approximate_applicants_within_five_percent(spark, small_dir):
    approx = {(r.report_channel, r.year, r.month): r for r in reports.approx_monthly_applicants(spark, small_dir).collect()}
    rows = reports.enriched_applies(Tables(spark, small_dir), reports.standard_calendar())
    exact = rows.groupBy("report_channel", "year", "month").agg(
        F.count(F.lit(1)).alias("applies"), F.countDistinct("usr_id").alias("ids")
    )
    exact = {(r.report_channel, r.year, r.month): r for r in exact.collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a.applies == e.applies
        assert abs(a.ids - e.ids) <= 0.05 * e.ids
        assert abs(a.applies_per_ids - e.applies / a.ids) < 1e-9


def _brute_keyword_report(rows, stat_id, recent, window, scope=lambda r: True):
    out = {}
    for r in rows:
        if r.search_date not in window or not scope(r):
            continue
        period = "3 Months" if r.search_date in recent else "YoY"
        n, ids = out.get((r.keywords_stem, period), (0, set()))
        ids.add(r[stat_id])
        out[(r.keywords_stem, period)] = (n + 1, ids)
    return {k: (n, len(ids)) for k, (n, ids) in out.items()}


def test_keyword_reports_and_top_table_match_brute_force(spark, small_dir):
    t = Tables(spark, small_dir)
    window, recent = searches.keyword_calendars()
    window, recent = set(window), set(recent)
    jobs_rows = searches.enrich_job_searches(logs.extract_job_searches(t.request_logs), t.subscriptions, t.plan_history).collect()
    want = _brute_keyword_report(jobs_rows, "usr_id", recent, window, lambda r: r.is_pja == 0)
    got = {(r.keywords_stem, r.period): (r.searches, r.ids) for r in searches.report_top_keywords_jobs(spark, small_dir).collect()}
    assert got == want
    cv_rows = searches.enrich_cv_searches(logs.extract_cv_searches(t.request_logs)).collect()
    want_cv = _brute_keyword_report(cv_rows, "emp_id", recent, window)
    got_cv = {(r.keywords_stem, r.period): (r.searches, r.ids) for r in searches.report_top_keywords_cvs(spark, small_dir).collect()}
    assert got_cv == want_cv
    top = searches.top_keywords_table(spark, small_dir, "jobs", 5).collect()
    for period in {p for (_, p) in want}:
        ranked = sorted(
            ((k, n, i) for (k, p), (n, i) in want.items() if p == period and k not in (None, "")),
            key=lambda x: (-x[1], -x[2], x[0].encode()),
        )[:5]
        assert [(r.keywords_stem, r.searches, r.ids) for r in sorted(top, key=lambda r: r.rank) if r.period == period] == ranked


def _strict(text: str, stop: set[str]) -> str:
    from hirelake.functions.text import LATIN_EXTRA

    t = "".join(LATIN_EXTRA.get(c, c) for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    t = t.lower()
    t = "".join(c for c in t if unicodedata.category(c)[0] not in "PS" and unicodedata.category(c) != "Nd")
    return " ".join(w for w in t.split() if w not in stop)


def test_strict_keyword_norm_matches_plain_python(spark, small_dir):
    stop = {unicodedata.normalize("NFKD", w.lower()).encode("ascii", "ignore").decode("ascii") for w in default_stopwords()}
    rows = searches.strict_keyword_norm(logs.extract_cv_searches(Tables(spark, small_dir).request_logs)).collect()
    assert rows
    for r in rows:
        assert r.norm == _strict(r.keywords, stop), r.keywords
