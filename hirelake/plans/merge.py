"""The merged layers: contacts that follow an application by the same candidate to the same job, and
applications that follow a search whose results listed the job."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.asof import asof_latest, latest_until
from hirelake.session import materialize

MERGED_COLUMNS = [
    "f_contatos_id", "usr_id", "vag_id", "emp_id", "contact_date", "origem", "subscription", "ID_ENVO_CRRO",
    "apply_date", "report_channel", "year", "month", "day",
]

SEARCH_COLUMNS = ["search_datetime", "job_position", "keywords", "search_origin", "searches"]


def listed_jobs(searches: DataFrame) -> DataFrame:
    """One row for each search and job that its results listed, with the job's first place in the list (from 1)."""
    pieces = F.transform(F.split("jobids", ","), lambda p: F.btrim(p, F.lit(" \t\r\n")))
    split = searches.where("usr_id is not null and search_datetime is not null").withColumn("_pieces", pieces)
    each = split.select(
        "usr_id", "search_datetime", "keywords", F.col("origin").alias("search_origin"), "_pieces",
        F.explode(F.array_distinct("_pieces")).alias("_piece"),
    )
    job = F.col("_piece").try_cast("bigint")
    position = F.array_position("_pieces", F.col("_piece")).cast("int")
    return each.where(job.cast("string") == F.col("_piece")).select(
        "usr_id", job.alias("vag_id"), "search_datetime", position.alias("job_position"), "keywords", "search_origin"
    )


def merge_applies_searches(applies: DataFrame, searches: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """Each application with the latest search by the same candidate, not after it, that listed the job.

    ``searches`` counts all such searches (within ``lookback_days`` times 24 hours when given),
    repeated log rows included. Of several searches at the same time, the one that lists the job
    first counts as the latest, then the one with the smallest keywords and origin. Applications
    without such a search are dropped.
    """
    pairs = applies.select("usr_id", "vag_id").distinct()
    # Stored, since it is read twice; few listed jobs are ever applied to.
    listed = materialize(listed_jobs(searches).join(pairs, ["usr_id", "vag_id"], "left_semi"))
    return latest_until(
        applies,
        listed,
        keys=["usr_id", "vag_id"],
        event_time="apply_datetime",
        candidate_time="search_datetime",
        payload=["job_position", "keywords", "search_origin"],
        count="searches",
        lookback_days=lookback_days,
    )


def merge_contacts_applies(contacts: DataFrame, applies: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """Each contact with the latest application by the same candidate to the same job made on
    or before the contact day (within ``lookback_days`` when given).

    The latest application has the latest ``apply_datetime``, then the largest id.
    Contacts without such an application, or with a NULL candidate or job, are dropped.
    """
    events = contacts.select(
        "f_contatos_id", "usr_id", "vag_id", "emp_id", "contact_date", "origem", "subscription", "year", "month", "day"
    )
    cands = applies.select("usr_id", "vag_id", "apply_date", "apply_datetime", "ID_ENVO_CRRO", "report_channel")
    matched = asof_latest(
        events,
        cands,
        keys=["usr_id", "vag_id"],
        event_day="contact_date",
        candidate_day="apply_date",
        candidate_order=["apply_datetime", "ID_ENVO_CRRO"],
        payload=["ID_ENVO_CRRO", "apply_date", "report_channel"],
        lookback_days=lookback_days,
    )
    return matched.select(*MERGED_COLUMNS)


def of_contacts(applies: DataFrame, contacts: DataFrame, user: str = "usr_id", job: str = "vag_id") -> DataFrame:
    """Applications whose candidate and job occur together in the contacts.

    There are far fewer contacts than applications, so this comes before all other work on
    applications; copies of an application may still be among them.
    """
    pairs = contacts.select(F.col("usr_id").alias("_user"), F.col("vag_id").alias("_job")).distinct()
    return applies.join(pairs, (F.col(user) == F.col("_user")) & (F.col(job) == F.col("_job")), "left_semi")


def application_window(contact_dates, lookback_days: int | None, made: str = "apply_date") -> Column:
    """Predicate on an application's day or time selecting those that a merge of ``contact_dates`` can use."""
    cond = F.col(made) < F.lit(max(contact_dates) + _dt.timedelta(days=1))
    if lookback_days is not None:
        cond = cond & (F.col(made) >= F.lit(min(contact_dates) - _dt.timedelta(days=int(lookback_days))))
    return cond
