"""Daily extracts of the request-log lake: searches, rank positions and service health.

Each extract filters on plain columns first (pushed into the Parquet scan), parses a
request body once against the fields it reads, and dates rows by their local event
time. A row id holds the row's day and a number within the run, so ids stay distinct
in a lake that many runs fill: a day is always written by one run as a whole.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.functions.calendar import in_dates
from hirelake.functions.jsonops import array_field_texts, header_flag, json_nonempty_flag, parse_json, pluck
from hirelake.functions.jsonops import classification_tags as tags_of
from hirelake.functions.rules import delivery_uri_origin, service_channel, status_class
from hirelake.functions.timefn import local_event_time
from hirelake.operators.rulecounts import rule_matches
from hirelake.sources.request_logs import arrival_date, arrival_day, arrival_day_filter

JOB_SEARCH_BODY = (
    "struct<user:struct<candidate_id:bigint>,api:struct<origin:string,service:string>,"
    "browser:struct<device:string>,query:struct<keywords:string,filters:struct<jobs:string>>>"
)
CV_SEARCH_BODY = (
    "struct<user:struct<id:bigint,company:struct<id:bigint,subscriptions:array<struct<id:string,name:string>>>>,"
    "query:struct<keywords:string,filters:struct<cvs:string>>,api:struct<origin:string>>"
)
CV_SEARCH_RESPONSE = "struct<cvs:array<struct<cv_id:string,usr_id:string,standoutLevel:string>>>"

# Fields of a ranked position, output name and key path, read as text exactly as written.
RANK_POSITION_FIELDS = [
    ("job_id", ["job_id"]),
    ("user_id", ["candidate_id"]),
    ("profile_id", ["cv_profile_id"]),
    ("paying_position", ["paying_position"]),
    ("non_paying_position", ["non-paying_position"]),
    ("score", ["score"]),
    ("position_100", ["position", "100"]),
    ("position_200", ["position", "200"]),
    ("position_300", ["position", "300"]),
    ("position_400", ["position", "400"]),
    ("label", ["label"]),
    ("total_cvs", ["total_of_cvs"]),
]
RANK_ERRORS = "struct<errors:array<struct<job_id:string,error_id:string>>>"

JOB_SEARCH_COLUMNS = [
    "usr_id", "is_subscriber", "jobids", "is_pja", "search_datetime", "query_classification", "keywords", "filters",
    "origin", "browser_device", "search_date", "year", "month", "day", "aux_id",
]
CV_SEARCH_COLUMNS = [
    "search_datetime", "origin", "recruiter_id", "emp_id", "emp_plans", "emp_plan_ids", "keywords", "has_filters",
    "filters", "num_cvs", "cv_ids", "usr_ids", "usr_standoutLevel_ids", "search_date", "year", "month", "day", "aux_id",
]
RANK_POSITION_COLUMNS = [
    "request_id", "standout_datetime", "daystamp", "origin", "job_id", "user_id", "profile_id", "paying_position",
    "non_paying_position", "score", "position_100", "position_200", "position_300", "position_400", "label",
    "total_cvs", "job_ids_error", "erro_ids", "standout_date", "year", "month", "day", "aux_id",
]
SERVICE_HEALTH_COLUMNS = ["log_date", "channel", "status_label", "status_hit", "year", "month", "day"]


def _date_parts(date_col: str) -> dict:
    d = F.col(date_col)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def with_row_id(rows: DataFrame, name: str, date_col: str) -> DataFrame:
    """Adds a bigint that no other row of any run has, if a run writes whole days; nothing is shuffled.

    From the highest bit: 15 bits for the day (rows without a date: 0), 20 for the task and 28 for the row in it.
    A task with more rows than that is an error.
    """
    number = F.col("_number")
    day = F.coalesce(F.date_diff(date_col, F.lit(_dt.date(1970, 1, 1))), F.lit(0)).cast("bigint")
    place = F.shiftleft(F.shiftright(number, 33), 28) + number.bitwiseAND(F.lit(2**28 - 1))
    fits = (F.shiftright(number, 53) == 0) & (number.bitwiseAND(F.lit(2**33 - 1)) < 2**28)
    place = F.when(fits, place).otherwise(F.raise_error(F.lit("too many rows in a task to number them")).cast("bigint"))
    numbered = rows.withColumn("_number", F.monotonically_increasing_id())
    return numbered.withColumn(name, F.shiftleft(day, 48) + place).drop("_number")


def job_search_rows(
    logs: DataFrame,
    origins: Sequence[str] = tuple(defaults.JOB_SEARCH_ORIGINS),
    zone: str = defaults.LOCAL_TIME_ZONE,
    with_empty: bool = False,
) -> DataFrame:
    """Successful organic job searches, parsed, for every day (no date restriction, no row id).

    ``with_empty`` also keeps searches without any result, and tells them apart in a column ``is_empty``.
    """
    base = logs.where(
        (F.col("engine") == defaults.JOB_SEARCH_ENGINE)
        & (F.col("status") == "200")
        & F.col("request_body").isNotNull()
        & (F.col("uri") == defaults.JOB_SEARCH_URI)
    )
    lists_jobs = F.length("x_solr_jobids") > 0
    if not with_empty:
        base = base.where(lists_jobs)
    parsed = base.select(
        "logged_at", "x_solr_jobids", "x_solr_numresults", "x_query_classification", "x_is_subscriber",
        parse_json("request_body", JOB_SEARCH_BODY).alias("_b"),
    )
    job_ads = F.get_json_object("x_solr_numresults", "$.jobAds").try_cast("int")
    kept = parsed.where((F.col("_b.api.service") == "search") & F.col("_b.api.origin").isin(list(origins)))
    if not with_empty:
        kept = kept.where(job_ads > 0)
    filters = F.col("_b.query.filters.jobs")
    premium = F.lower(F.get_json_object(filters, "$.is_premium_job_ad")) == "true"
    out = kept.select(
        F.col("_b.user.candidate_id").alias("usr_id"),
        header_flag("x_is_subscriber").alias("is_subscriber"),
        F.col("x_solr_jobids").alias("jobids"),
        F.when(premium, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("is_pja"),
        local_event_time("logged_at", zone).alias("search_datetime"),
        F.col("x_query_classification").alias("query_classification"),
        F.col("_b.query.keywords").alias("keywords"),
        filters.alias("filters"),
        F.col("_b.api.origin").alias("origin"),
        F.col("_b.browser.device").alias("browser_device"),
        *([(~F.coalesce(lists_jobs & (job_ads > 0), F.lit(False))).alias("is_empty")] if with_empty else []),
    )
    out = out.withColumn("search_date", F.to_date("search_datetime"))
    return out.withColumns(_date_parts("search_date"))


def logged_near(dates: Iterable[_dt.date] | None) -> Column:
    """Rows logged within a day of a date set, by the text of their time, so that Parquet can skip old data.

    It only narrows the scan: texts that do not start with a digit pass, and the exact test of the
    local day follows.
    """
    days = None if dates is None else sorted(set(dates))
    if not days:
        return F.lit(dates is None)
    return logged_between(days[0], days[-1])


def logged_between(first: _dt.date | None, last: _dt.date) -> Column:
    """The same for a first local day, if there is one, and a last."""
    text = F.col("logged_at")
    near = text < (last + _dt.timedelta(days=2)).isoformat()
    if first is not None:
        near &= text >= (first - _dt.timedelta(days=1)).isoformat()
    return (text < "0") | (text >= ":") | near


def extract_job_searches(logs: DataFrame, dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """Successful organic job searches of the requested local days with typed fields and a row id."""
    rows = job_search_rows(logs.where(logged_near(dates))).where(in_dates("search_date", dates))
    return with_row_id(rows, "aux_id", "search_date").select(*JOB_SEARCH_COLUMNS)


def extract_cv_searches(
    logs: DataFrame,
    dates: Iterable[_dt.date] | None = None,
    origin: str = defaults.CV_SEARCH_ORIGIN,
    zone: str = defaults.LOCAL_TIME_ZONE,
) -> DataFrame:
    """Recruiter CV searches of the requested local days with company plans, returned CVs and a filter flag."""
    base = logs.where(logged_near(dates)).where(
        (F.col("appname") == defaults.CV_SEARCH_APP)
        & F.col("request_body").isNotNull()
        & F.col("uri").endswith(defaults.CV_SEARCH_URI_SUFFIX)
        & (F.col("status") == "200")
    )
    parsed = base.select(
        "logged_at", "x_solr_numresults",
        parse_json("request_body", CV_SEARCH_BODY).alias("_b"),
        parse_json("response_body_custom", CV_SEARCH_RESPONSE).alias("_r"),
    ).where(F.col("_b.api.origin") == origin)
    filters = F.col("_b.query.filters.cvs")
    out = parsed.select(
        local_event_time("logged_at", zone).alias("search_datetime"),
        F.col("_b.api.origin").alias("origin"),
        F.col("_b.user.id").alias("recruiter_id"),
        F.col("_b.user.company.id").alias("emp_id"),
        pluck("_b.user.company.subscriptions", "name").alias("emp_plans"),
        pluck("_b.user.company.subscriptions", "id").alias("emp_plan_ids"),
        F.col("_b.query.keywords").alias("keywords"),
        json_nonempty_flag(filters).alias("has_filters"),
        filters.alias("filters"),
        F.col("x_solr_numresults").try_cast("int").alias("num_cvs"),
        pluck("_r.cvs", "cv_id").alias("cv_ids"),
        pluck("_r.cvs", "usr_id").alias("usr_ids"),
        pluck("_r.cvs", "standoutLevel").alias("usr_standoutLevel_ids"),
    )
    out = out.withColumn("search_date", F.to_date("search_datetime")).where(in_dates("search_date", dates))
    out = out.withColumns(_date_parts("search_date"))
    return with_row_id(out, "aux_id", "search_date").select(*CV_SEARCH_COLUMNS)


def extract_rank_positions(
    logs: DataFrame, dates: Iterable[_dt.date] | None = None, zone: str = defaults.LOCAL_TIME_ZONE
) -> DataFrame:
    """One row per ranked CV position of each rank-position response, with the request's error lists."""
    base = logs.where(logged_near(dates)).where(
        (F.col("engine") == defaults.RANK_POSITION_ENGINE)
        & (F.col("uri") == defaults.RANK_POSITION_URI)
        & (F.col("status") == "200")
        & F.col("request_body").isNotNull()
    )
    requests = base.select(
        local_event_time("logged_at", zone).alias("standout_datetime"),
        arrival_day().alias("daystamp"),
        F.get_json_object("request_body", "$.origin").alias("origin"),
        parse_json("response_body_custom", RANK_ERRORS).alias("_r"),
        array_field_texts("response_body_custom", "positions", RANK_POSITION_FIELDS).alias("_positions"),
    )
    requests = requests.withColumn("standout_date", F.to_date("standout_datetime")).where(
        in_dates("standout_date", dates)
    )
    exploded = with_row_id(requests, "request_id", "standout_date").select(
        "request_id", "standout_datetime", "daystamp", "origin", "standout_date",
        pluck("_r.errors", "job_id").alias("job_ids_error"),
        pluck("_r.errors", "error_id").alias("erro_ids"),
        F.explode("_positions").alias("_p"),
    )
    out = exploded.select(
        "request_id", "standout_datetime", "daystamp", "origin",
        *[F.col("_p").getField(name).alias(name) for name, _ in RANK_POSITION_FIELDS],
        "job_ids_error", "erro_ids", "standout_date",
    )
    out = out.withColumns(_date_parts("standout_date"))
    return with_row_id(out, "aux_id", "standout_date").select(*RANK_POSITION_COLUMNS)


def health_rules() -> list[tuple]:
    """The nine service-health rules as (condition, origin) pairs; they may overlap."""
    engine = F.col("engine")
    uri = F.col("uri")
    body = F.col("request_body")
    job_search = engine == defaults.JOB_SEARCH_ENGINE
    alert = body.contains(defaults.JOB_ALERT_MARKER)
    delivery_origin = delivery_uri_origin(uri)
    recs = engine.isin(defaults.CANDIDATE_RECS_ENGINE, defaults.RECRUITER_RECS_ENGINE)
    context_origin = F.when(recs, F.get_json_object(body, "$.context.origin"))
    return [
        (job_search & (uri != defaults.RELATED_SEARCH_URI) & body.isNotNull() & ~alert, F.lit("busca_de_vagas")),
        ((engine == defaults.DELIVERY_ENGINE) & delivery_origin.isNotNull(), delivery_origin),
        (engine == defaults.CANDIDATE_RECS_ENGINE, context_origin),
        (engine == defaults.RECRUITER_RECS_ENGINE, context_origin),
        (engine == defaults.SIMILAR_JOBS_ENGINE, F.lit("similar_jobs")),
        (engine == defaults.SCORER_ENGINE, F.lit("vagas_gratis")),
        (engine == defaults.TALENT_SEARCH_ENGINE, F.lit("talent_search")),
        (job_search & (uri == defaults.AUTO_APPLY_URI), F.lit("auto_apply")),
        (job_search & alert, F.lit("aviso_de_vagas")),
    ]


def health_rule_matches(logs: DataFrame, dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """One row per (log row, health rule it meets): arrival date, engine, status and origin."""
    base = logs.where(arrival_day_filter(dates)).select(
        arrival_date().alias("log_date"), "engine", "uri", "status", "request_body"
    )
    return rule_matches(base, health_rules(), ["log_date", "engine", "status"])


def extract_service_health(logs: DataFrame, dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """Daily request counts per product channel and status class under the nine rules, in one scan."""
    matches = health_rule_matches(logs, dates)
    labelled = matches.select(
        "log_date",
        service_channel("origin", "engine").alias("channel"),
        status_class("status").alias("status_label"),
    ).where(F.col("status_label").isNotNull())
    counts = labelled.groupBy("log_date", "channel", "status_label").agg(F.count(F.lit(1)).alias("status_hit"))
    return counts.withColumns(_date_parts("log_date")).select(*SERVICE_HEALTH_COLUMNS)


def service_channel_and_status(logs: DataFrame) -> DataFrame:
    """Product channel and status class of every distinct (engine, origin, status) rule match."""
    distinct = health_rule_matches(logs).select("engine", "origin", "status").distinct()
    return distinct.select(
        "engine", "origin", "status",
        service_channel("origin", "engine").alias("channel"),
        status_class("status").alias("status_label"),
    )


def classification_tags(logs: DataFrame) -> DataFrame:
    """Tag string of every distinct query-classification header."""
    headers = logs.select(F.col("x_query_classification").alias("query_classification")).where(
        F.col("query_classification").isNotNull()
    ).distinct()
    return headers.select("query_classification", tags_of("query_classification").alias("query_classification_tags"))
