"""Enrichment and reports of the job and CV search extracts.

Keyword forms are computed per row with Arrow-batched Python helpers that cache
per worker, so there is no shuffle to deduplicate keywords first. Plans valid at the
end of a search day are joined on (user, day) pairs, not on every search.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.functions.calendar import in_dates, report_calendar
from hirelake.functions.jsonops import classification_tags, keys_in_use, widen_keys
from hirelake.functions.rules import nan_to_null, paid_user_flag, plan_tier
from hirelake.functions.text import default_stopwords, normalize_keywords, stem_text, strict_normalize
from hirelake.operators.chartdata import top_k_per_group
from hirelake.operators.relational import left_join_skipping_nulls
from hirelake.operators.summary import summarise
from hirelake.plans import logs
from hirelake.session import broadcast_if_small, materialize
from hirelake.sources.tables import as_tables


def end_of_day_instant(date: Column | str) -> Column:
    """23:59:59 of a day, as wall-clock time."""
    d = F.col(date) if isinstance(date, str) else date
    return F.to_timestamp_ntz(F.concat(d.cast("string"), F.lit(" 23:59:59")))


def end_of_day_plan(searches: DataFrame, subscriptions: DataFrame, plan_history: DataFrame) -> DataFrame:
    """Subscriptions and plan versions valid at 23:59:59 of each (user, search day).

    Subscriptions match with both ends inclusive (a NULL end never matches); plan
    versions are left-joined the same way. Users without a valid subscription give no
    row; overlaps and repeated rows fan out.
    """
    pairs = searches.where(F.col("usr_id").isNotNull()).select("usr_id", "search_date").distinct()
    pairs = pairs.withColumn("_instant", end_of_day_instant("search_date"))
    subs = subscriptions.select(F.col("ID_USRO").alias("_user"), "ID_PLNO", "DT_INI_VGNA", "DT_FIM_VGNA")
    valid = pairs.join(
        subs,
        (pairs["usr_id"] == subs["_user"])
        & (subs["DT_INI_VGNA"] <= pairs["_instant"])
        & (pairs["_instant"] <= subs["DT_FIM_VGNA"]),
        "inner",
    )
    versions = broadcast_if_small(plan_history.select("plano_id", "nome", "valor", "date_from", "date_to"))
    priced = valid.join(
        versions,
        (valid["ID_PLNO"] == versions["plano_id"])
        & (versions["date_from"] <= valid["_instant"])
        & (valid["_instant"] <= versions["date_to"]),
        "left",
    )
    name = F.lower("nome")
    price = nan_to_null("valor")
    return priced.select(
        "usr_id",
        "search_date",
        F.col("ID_PLNO").alias("plano_id"),
        name.alias("user_plan"),
        price.alias("user_plan_price"),
        plan_tier(name, price).alias("subscription"),
    )


def with_keyword_forms(df: DataFrame, keywords: str, stopwords: Sequence[str] | None = None) -> DataFrame:
    """Adds ``<keywords>_norm`` and ``<keywords>_stem``; the stem is taken from the normal form."""
    stopwords = default_stopwords() if stopwords is None else stopwords
    df = df.withColumn(f"{keywords}_norm", normalize_keywords(keywords, stopwords))
    return df.withColumn(f"{keywords}_stem", stem_text(f"{keywords}_norm"))


def with_plans_and_tags(rows: DataFrame, subscriptions: DataFrame, plan_history: DataFrame) -> DataFrame:
    """Adds the searcher's end-of-day plans (a row for each valid one), the paid flag and the query's tags.

    ``rows`` are read twice: for themselves, and for the (user, day) pairs whose plans are looked up.
    """
    plans = end_of_day_plan(rows, subscriptions, plan_history)
    out = left_join_skipping_nulls(rows, plans, ["usr_id", "search_date"])
    tags = classification_tags("query_classification")
    return out.withColumns({"fl_paid_user": paid_user_flag("subscription"), "query_classification_tags": tags})


#: Names that the enrichment gives its own columns, besides those of the searches.
_TAKEN = {
    "keywords_norm", "keywords_stem", "join_date", "plano_id", "user_plan", "user_plan_price", "subscription",
    "fl_paid_user", "query_classification_tags",
}


def _with_filters(searches: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Adds a column for each filter key, and returns their names; a key whose name is taken becomes ``filter_<key>``.

    Column names don't tell cases apart, so of keys that differ only in case, later ones are numbered.
    """
    taken, named = {c.lower() for c in (*searches.columns, *_TAKEN)}, {}
    for key in keys:
        name = key if key.lower() not in taken else f"filter_{key}"
        while name.lower() in taken:
            name += "_2"
        taken.add(name.lower())
        named[key] = name
    wide = widen_keys("filters", keys)
    return searches.select("*", *[wide[k].alias(name) for k, name in named.items()]), [f"`{n.replace('`', '``')}`" for n in named.values()]


def enrich_job_searches(
    searches: DataFrame,
    subscriptions: DataFrame,
    plan_history: DataFrame,
    stopwords: Sequence[str] | None = None,
    filter_keys: Sequence[str] = tuple(defaults.JOB_FILTER_KEYS),
) -> DataFrame:
    """Adds filter columns, keyword forms, end-of-day plan, paid flag and tags to job searches.

    For a column of every filter that occurs, pass ``all_filter_keys(searches, ...)`` as ``filter_keys``.
    """
    base = searches.select(*logs.JOB_SEARCH_COLUMNS)
    out, filter_keys = _with_filters(base, filter_keys)
    out = with_keyword_forms(out, "keywords", stopwords)
    out = out.withColumn("join_date", F.to_timestamp_ntz(F.concat(F.col("search_date").cast("string"), F.lit(" 23:59:59.999"))))
    out = with_plans_and_tags(out, subscriptions, plan_history)
    return out.select(
        *logs.JOB_SEARCH_COLUMNS, *filter_keys, "keywords_norm", "keywords_stem", "join_date", "plano_id",
        "user_plan", "user_plan_price", "subscription", "fl_paid_user", "query_classification_tags",
    )


def enrich_cv_searches(
    searches: DataFrame,
    stopwords: Sequence[str] | None = None,
    filter_keys: Sequence[str] = tuple(defaults.CV_FILTER_KEYS),
) -> DataFrame:
    """Adds the CV filter columns and keyword forms to CV searches; ``filter_keys`` as for job searches."""
    base = searches.select(*logs.CV_SEARCH_COLUMNS)
    out, filter_keys = _with_filters(base, filter_keys)
    out = with_keyword_forms(out, "keywords", stopwords)
    return out.select(*logs.CV_SEARCH_COLUMNS, *filter_keys, "keywords_norm", "keywords_stem")


def filter_usage(rows: DataFrame, id_col: str, declared: Sequence[str]) -> DataFrame:
    """How often each filter key occurs in searches, whoever declared it; ``rows`` have ``filters`` and ``search_date``.

    A row counts once for each key that it holds with a value. ``ids`` counts different ``id_col``, NULL being one.
    """
    # Each row also counts under no key, which gives the number of all rows in the same pass.
    keys = F.concat(F.coalesce(keys_in_use("filters"), F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    each = rows.select(F.explode(keys).alias("filter_key"), F.col(id_col).alias("_id"), "search_date")
    # By key and id first, so that a key which most searches have is spread over many tasks.
    by_id = each.groupBy("filter_key", "_id").agg(
        F.count(F.lit(1)).alias("searches"), F.min("search_date").alias("first"), F.max("search_date").alias("last")
    )
    by_key = by_id.groupBy("filter_key").agg(
        F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("ids"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"),
    )
    all_rows = F.max(F.when(F.isnull("filter_key"), F.col("searches"))).over(Window.partitionBy())
    shares = by_key.withColumn("share", F.col("searches").cast("double") / all_rows).where("filter_key is not null")
    return shares.select(
        "filter_key", F.col("filter_key").isin(list(declared)).alias("declared"), "searches", "share", "ids",
        "first_date", "last_date",
    )


def search_filter_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which filters candidates (``jobs``) and recruiters (``cvs``) use in searches, found in the data."""
    found = as_tables(spark, tables_dir).request_logs
    sides = [
        ("jobs", logs.extract_job_searches(found), "usr_id", defaults.JOB_FILTER_KEYS),
        ("cvs", logs.extract_cv_searches(found), "emp_id", defaults.CV_FILTER_KEYS),
    ]
    jobs, cvs = (filter_usage(rows, i, keys).select(F.lit(side).alias("side"), "*") for side, rows, i, keys in sides)
    return jobs.union(cvs)


def empty_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What candidates look for and don't find: job searches without any result, for each keyword stem.

    One row for each stem with an empty search; searches without keywords, and keywords without a stem, are
    stems of their own. ``ids`` counts the different searchers of empty searches, unknown ones as one.
    """
    rows = logs.job_search_rows(as_tables(spark, tables_dir).request_logs, with_empty=True).where("is_pja = 0")
    # Equal keywords of a searcher are put together before they are stemmed, and a stem's searchers before it is summed up.
    rows = rows.groupBy("keywords", "usr_id").agg(F.count(F.lit(1)).alias("_all"), F.count_if("is_empty").alias("_empty"))
    by_user = with_keyword_forms(rows, "keywords").groupBy("keywords_stem", "usr_id").agg(
        F.sum("_all").alias("_all"), F.sum("_empty").alias("_empty")
    )
    stems = by_user.groupBy("keywords_stem").agg(
        F.sum("_all").alias("searches"), F.sum("_empty").alias("empty"), F.count_if(F.col("_empty") > 0).alias("ids")
    )
    return stems.where("empty > 0").select(
        "keywords_stem", "searches", "empty", (F.col("empty") / F.col("searches")).alias("empty_share"), "ids"
    )


def all_filter_keys(searches: DataFrame, declared: Sequence[str], most: int = 1000) -> list[str]:
    """The declared filter keys, then all others that the searches hold, in order.

    They become columns, so more than ``most`` are an error: then keys carry data, such as ids.
    """
    keys = searches.select(F.explode(keys_in_use("filters")).alias("key")).distinct()
    found = [r.key for r in keys.where(~F.col("key").isin(list(declared))).limit(most + 1).collect()]
    if len(found) > most:
        raise ValueError(f"the searches hold more than {most} filter keys")
    return [*declared, *sorted(found)]


def keyword_forms(searches: DataFrame, stopwords: Sequence[str] | None = None) -> DataFrame:
    """Normalised and stemmed form of every distinct keyword text."""
    kw = searches.select("keywords").where(F.col("keywords").isNotNull()).distinct()
    return with_keyword_forms(kw, "keywords", stopwords)


def strict_keyword_norm(
    searches: DataFrame, stopwords: Sequence[str] | None = None, stemming: bool = False
) -> DataFrame:
    """Strict normal form of every distinct keyword text."""
    kw = searches.select("keywords").where(F.col("keywords").isNotNull()).distinct()
    stopwords = default_stopwords() if stopwords is None else stopwords
    return kw.select("keywords", strict_normalize("keywords", stopwords, stemming).alias("norm"))


def period_tagging(date: Column | str, periods: dict[str, Sequence[_dt.date]], otherwise: str) -> Column:
    """Period label of a date from explicit date sets; the first set holding it wins."""
    d = F.col(date) if isinstance(date, str) else date
    expr = None
    for label, dates in periods.items():
        cond = in_dates(d, dates)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def keyword_calendars(
    year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH
) -> tuple[list[_dt.date], list[_dt.date]]:
    """The keyword report window (three months and a year earlier) and its recent part."""
    back = defaults.KEYWORD_MONTHS_BACK
    return report_calendar(year, month, back, defaults.REPORT_YEARS_BACK), report_calendar(year, month, back, 0)


def _keyword_summary(rows: DataFrame, stat_id: str, scope: Column | None, dates, recent) -> DataFrame:
    tagged = rows.withColumn(
        "period", period_tagging("search_date", {defaults.RECENT_PERIOD_LABEL: recent}, defaults.YOY_PERIOD_LABEL)
    )
    return summarise(
        tagged, date_col="search_date", dates=dates, groups=["keywords_stem", "period"], measure="searches",
        stat_id=stat_id, scope=scope, fill=None,
    )


def report_top_keywords_jobs(
    spark: SparkSession, tables_dir: str, year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH
) -> DataFrame:
    """Job searches and distinct searchers per keyword stem, last three months and a year earlier."""
    t = as_tables(spark, tables_dir)
    dates, recent = keyword_calendars(year, month)
    # The searches feed both the rows and the (user, day) pairs of the plan join; store
    # them once so the logs are scanned and parsed once.
    found = logs.extract_job_searches(t.request_logs, dates).where("is_pja = 0")
    found = materialize(found.select("usr_id", "search_date", "keywords"))
    plans = end_of_day_plan(found, t.subscriptions, t.plan_history)  # a search counts once for each valid plan
    rows = left_join_skipping_nulls(found, plans, ["usr_id", "search_date"])
    return _keyword_summary(with_keyword_forms(rows, "keywords"), "usr_id", None, dates, recent)


def report_top_keywords_cvs(
    spark: SparkSession, tables_dir: str, year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH
) -> DataFrame:
    """CV searches and distinct searching companies per keyword stem, last three months and a year earlier."""
    t = as_tables(spark, tables_dir)
    dates, recent = keyword_calendars(year, month)
    rows = enrich_cv_searches(logs.extract_cv_searches(t.request_logs, dates))
    return _keyword_summary(rows, "emp_id", None, dates, recent)


def top_keywords(summary: DataFrame, k: int = defaults.TOP_KEYWORDS) -> DataFrame:
    """The ``k`` most searched non-empty stems per period, ranked 1..k."""
    stems = summary.where(F.col("keywords_stem").isNotNull() & (F.col("keywords_stem") != ""))
    ranked = top_k_per_group(
        stems, ["period"], [F.col("searches").desc(), F.col("ids").desc(), F.col("keywords_stem").asc()], k
    )
    return ranked.select("period", "rank", "keywords_stem", "searches", "ids")


def top_keywords_table(
    spark: SparkSession,
    tables_dir: str,
    side: str = "jobs",
    k: int = defaults.TOP_KEYWORDS,
    year: int = defaults.REPORT_YEAR,
    month: int = defaults.REPORT_MONTH,
) -> DataFrame:
    """Most searched keyword stems per period for the job side or the CV side."""
    if side == "jobs":
        summary = report_top_keywords_jobs(spark, tables_dir, year, month)
    elif side == "cvs":
        summary = report_top_keywords_cvs(spark, tables_dir, year, month)
    else:
        raise ValueError(f"side must be 'jobs' or 'cvs', not {side!r}")
    return top_keywords(summary, k)
