"""What becomes of candidates, jobs and subscribers over time.

Users and jobs may be very active, so events are first reduced to what a later step needs of them
(a user's first application of a month, the last contact of a user and job) in partial aggregates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions.calendar import date_spine
from hirelake.functions.rules import nan_to_null, plan_tier
from hirelake.functions.timefn import micros_between
from hirelake.operators.median import grouped_median
from hirelake.plans import enrich, extracts, logs
from hirelake.plans.merge import listed_jobs
from hirelake.session import broadcast_if_small, materialize
from hirelake.sources.tables import as_tables

#: Months of the subscriber movements unless others are asked for.
MOVEMENT_MONTHS = [d for d in date_spine(_dt.date(2022, 10, 1), _dt.date(2024, 3, 1)) if d.day == 1]


def _month_number(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date)


def applicant_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new applicants, by the channel of their first application, who apply again later.

    One row per cohort and number of months after its own in which any of its candidates applied.
    """
    t = as_tables(spark, tables_dir)
    channels = enrich.origin_channels(t.origins).select("ID_ORGM_ENVO_CRRO", "report_channel")
    application = F.struct("DT_ENVO_CRRO", "ID_ENVO_CRRO", "ID_ORGM_ENVO_CRRO")
    months = t.applications.groupBy("ID_USRO", F.trunc("DT_ENVO_CRRO", "month").alias("_month")).agg(
        F.min(application).alias("_first")
    )
    # A user has one row for each month with applications, so this window stays small.
    months = months.withColumn("_first", F.min("_first").over(Window.partitionBy("ID_USRO")))
    months = months.select(
        F.trunc("_first.DT_ENVO_CRRO", "month").alias("cohort_month"), "_first.ID_ORGM_ENVO_CRRO", "_month"
    )
    cohorts = months.join(broadcast_if_small(channels), "ID_ORGM_ENVO_CRRO", "left")
    since = (_month_number("_month") - _month_number("cohort_month")).cast("int")
    active = cohorts.groupBy("cohort_month", "report_channel", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )
    # Every candidate of a cohort applied in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month", "report_channel"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "report_channel", "months_since", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def search_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many jobs that candidates saw in searches they applied to, how fast, and how many of these led to a contact.

    A job counts once for each candidate, in the month in which they first saw it.
    """
    t = as_tables(spark, tables_dir)
    seen = listed_jobs(logs.job_search_rows(t.request_logs)).groupBy("usr_id", "vag_id").agg(
        F.min("search_datetime").alias("seen_at")
    )
    applications = t.applications.where("ID_VAGA is not null").select(
        F.col("ID_USRO").alias("usr_id"), F.col("ID_VAGA").alias("vag_id"), "DT_ENVO_CRRO"
    )
    # Only jobs that were seen and applied to go on to the later joins.
    applied = seen.join(applications, ["usr_id", "vag_id"]).where("DT_ENVO_CRRO >= seen_at")
    applied = applied.groupBy("usr_id", "vag_id", "seen_at").agg(F.min("DT_ENVO_CRRO").alias("applied_at"))
    contacts = extracts.extract_contacts(t.contact_facts, t.date_dim).where("usr_id is not null and vag_id is not null")
    last_contact = contacts.groupBy("usr_id", "vag_id").agg(F.max("contact_date").alias("last_contact"))
    month = {"year": F.year("seen_at"), "month": F.month("seen_at")}
    # Both the counts and the median read these.
    applied = materialize(
        applied.join(last_contact, ["usr_id", "vag_id"], "left").withColumns(month).select(
            "year", "month", micros_between("seen_at", "applied_at").alias("wait"),
            F.coalesce(F.col("last_contact") >= F.to_date("applied_at"), F.lit(False)).alias("contacted"),
        )
    )
    all_seen = seen.withColumns(month).groupBy("year", "month").agg(F.count(F.lit(1)).alias("seen"))
    counts = applied.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("applied"), F.count_if("contacted").alias("contacted")
    )
    waits = grouped_median(applied, ["year", "month"], "wait", width=60_000_000)
    out = all_seen.join(counts, ["year", "month"], "left").join(waits, ["year", "month"], "left")
    out = out.fillna(0, ["applied", "contacted"])
    return out.select(
        "year", "month", "seen", "applied", "contacted",
        (F.col("applied") / F.col("seen")).alias("apply_rate"),
        F.try_divide("contacted", "applied").alias("contact_rate"),
        (F.col("median") / 3_600_000_000).alias("median_hours"),
    )


def job_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each posted job since its first posting: days live, applications, contacts and the wait for them.

    Days are local dates; the day of the first posting counts. Jobs to which nothing happened stay, with zeros.
    """
    t = as_tables(spark, tables_dir)
    posted = extracts.extract_job_postings(t.posting_facts, t.attendants)
    first = F.min(F.struct("job_posting_date", "organizacao_inclusao")).alias("_first")
    # Read by all three joins below.
    jobs = materialize(
        posted.groupBy("vag_id").agg(first).select(
            "vag_id", "_first.organizacao_inclusao", F.col("_first.job_posting_date").alias("first_date")
        )
    )
    first_dates = jobs.select("vag_id", "first_date")

    live = extracts.extract_active_jobs(t.active_job_facts, t.date_dim, t.attendants).select("vag_id", "job_active_date")
    live = live.distinct().join(first_dates, "vag_id").where("job_active_date >= first_date")
    live = live.groupBy("vag_id").agg(F.count(F.lit(1)).alias("live_days"))

    made = t.applications.where("ID_VAGA is not null").dropDuplicates(["ID_ENVO_CRRO"]).select(
        F.col("ID_VAGA").alias("vag_id"), "ID_USRO", F.to_date("DT_ENVO_CRRO").alias("_date"),
        (nan_to_null("score") >= 0.75).alias("_qualified"),
    )
    made = made.join(first_dates, "vag_id").where("_date >= first_date")
    # By applicant first, so that a popular job is spread over many tasks.
    by_user = made.groupBy("vag_id", "ID_USRO").agg(
        F.count(F.lit(1)).alias("_applies"), F.count_if("_qualified").alias("_qualified"), F.min("_date").alias("_date")
    )
    applies = by_user.groupBy("vag_id").agg(
        F.sum("_applies").alias("applies"), F.count(F.lit(1)).alias("applicants"),
        F.sum("_qualified").alias("qualified"), F.min("_date").alias("_first_apply"),
    )

    contacts = extracts.extract_contacts(t.contact_facts, t.date_dim).where("vag_id is not null")
    contacts = contacts.join(first_dates, "vag_id").where("contact_date >= first_date")
    contacts = contacts.groupBy("vag_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.min("contact_date").alias("_first_contact")
    )

    out = jobs.join(live, "vag_id", "left").join(applies, "vag_id", "left").join(contacts, "vag_id", "left")
    counts = ["live_days", "applies", "applicants", "qualified", "contacts"]
    return out.fillna(0, counts).select(
        "vag_id", "organizacao_inclusao", "first_date", *counts,
        F.date_diff("_first_apply", "first_date").alias("days_to_apply"),
        F.date_diff("_first_contact", "first_date").alias("days_to_contact"),
    )


def _at_month_ends(rows: DataFrame, start: str, end: str, months: Iterable[_dt.date]) -> DataFrame:
    """One row for each month (its number in ``_month``) at whose last second a row is valid, both ends inclusive."""
    instants = F.array(*[
        F.struct(
            F.lit(m.year * 12 + m.month).alias("_month"),
            F.expr(f"last_day(DATE'{m.isoformat()}')::timestamp_ntz + INTERVAL '23:59:59' HOUR TO SECOND").alias("_at"),
        )
        for m in months
    ])
    valid = F.filter(instants, lambda i: (F.col(start) <= i["_at"]) & (i["_at"] <= F.col(end)))
    return rows.withColumn("_valid", F.explode(valid)).select("*", "_valid._month").drop("_valid")


def plan_movements(spark: SparkSession, tables_dir: str, months: Iterable[_dt.date] | None = None) -> DataFrame:
    """Subscribers who joined, left or changed between plan tiers since the month before, and those who stayed.

    ``months`` are first days of months. A user's tier is that of the subscription valid at the month's last
    second: the one that started last, then the one that ends last, then the smallest plan id.
    """
    t = as_tables(spark, tables_dir)
    months = sorted({m.replace(day=1) for m in (MOVEMENT_MONTHS if months is None else months)})
    wanted = [m.year * 12 + m.month for m in months]
    needed = sorted({*months, *((m - _dt.timedelta(days=1)).replace(day=1) for m in months)})

    subs = _at_month_ends(t.subscriptions, "DT_INI_VGNA", "DT_FIM_VGNA", needed)
    order = F.struct("DT_INI_VGNA", "DT_FIM_VGNA", (-F.col("ID_PLNO")).alias("_plan"))
    subs = subs.groupBy("ID_USRO", "_month").agg(F.max(order).alias("_last"))
    subs = subs.select("ID_USRO", "_month", (-F.col("_last._plan")).alias("plano_id"))
    versions = _at_month_ends(t.plan_history, "date_from", "date_to", needed)
    versions = versions.groupBy("plano_id", "_month").agg(F.max_by(F.struct("nome", "valor"), "date_from").alias("_plan"))
    tiers = subs.join(broadcast_if_small(versions), ["plano_id", "_month"], "left").select(
        "ID_USRO", "_month", plan_tier("_plan.nome", "_plan.valor").alias("_tier")
    )

    # A month's tier is where its user came to, and where they come from in the next month.
    none = F.lit(None).cast("string")
    both = F.array(
        F.struct("_month", none.alias("from_tier"), F.col("_tier").alias("to_tier")),
        F.struct((F.col("_month") + 1).alias("_month"), F.col("_tier").alias("from_tier"), none.alias("to_tier")),
    )
    moves = tiers.select("ID_USRO", F.inline(both)).where(F.col("_month").isin(wanted))
    moves = moves.groupBy("ID_USRO", "_month").agg(F.max("from_tier").alias("from_tier"), F.max("to_tier").alias("to_tier"))
    counts = moves.groupBy("_month", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("users"))
    return counts.select(
        F.floor((F.col("_month") - 1) / 12).cast("int").alias("year"), ((F.col("_month") - 1) % 12 + 1).cast("int").alias("month"),
        "from_tier", "to_tier", "users",
    )
