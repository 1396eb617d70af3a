"""Enrichments of the daily extracts: channels, plan tiers, contact types and plans.

Each function takes extract rows (from the lake or straight from an extract plan)
and returns the enriched rows; the lake jobs write them by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.rules import (
    acquisition_channel,
    nan_to_null,
    paid_user_flag,
    plan_tier,
    report_channel,
    score_band,
)
from hirelake.operators.relational import canonical_type_ids, dimension_lookup, interval_join
from hirelake.session import broadcast_if_small

APPLY_COLUMNS = [
    "ID_ENVO_CRRO", "apply_datetime", "usr_id", "vag_id", "ID_ORGM_ENVO_CRRO", "user_plan", "user_plan_price",
    "ID_DSPO_ENVO_CRRO", "score", "apply_date", "year", "month", "day",
]
ATTEMPT_COLUMNS = [
    "ID_EVE_METRICAS_CANDIDATURA", "apply_attempt_datetime", "usr_id", "vag_id", "ID_ORGM_ENVO_CRRO", "user_plan",
    "user_plan_price", "ID_DSPO_ENVO_CRRO", "apply_score", "apply_attempt_date", "year", "month", "day",
]
CONTACT_COLUMNS = [
    "f_contatos_id", "usr_id", "vag_id", "emp_id", "recrutador_id", "dim_tipo_contato_id", "cur_id", "contact_date",
    "year", "month", "day",
]


def origin_channels(origins: DataFrame, filter_channel: str | None = None) -> DataFrame:
    """Report channel of every origin id, in two ordered stages, optionally keeping one channel."""
    channel = acquisition_channel("CD_ORGM_ENVO_CRRO", "CD_ORGM_ACSO")
    out = origins.select("ID_ORGM_ENVO_CRRO", channel.alias("channel"), "CD_CNAL_ENVO_CRRO")
    out = out.select(
        "ID_ORGM_ENVO_CRRO", "channel", report_channel("channel", "CD_CNAL_ENVO_CRRO").alias("report_channel")
    )
    if filter_channel is not None:
        out = out.where(F.col("report_channel") == filter_channel)
    return out


def plan_tiers(plans: DataFrame) -> DataFrame:
    """Tier and paid flag of every user-plan record."""
    price = nan_to_null("VL_PLNO")
    tier = plan_tier("DS_PLNO", price)
    return plans.select(
        "ID_SJT_PLNO_ASSA_USRO",
        F.col("DS_PLNO").alias("user_plan"),
        price.alias("user_plan_price"),
        tier.alias("subscription"),
        paid_user_flag(tier).alias("fl_paid_user"),
    )


def apply_quality_bands(applications: DataFrame) -> DataFrame:
    """Qualification band of each distinct application's score."""
    apps = applications.select("ID_ENVO_CRRO", nan_to_null("score").alias("score")).dropDuplicates(["ID_ENVO_CRRO"])
    return apps.withColumn("apply_quali", score_band("score"))


def _channel_lookup(origins: DataFrame) -> DataFrame:
    return broadcast_if_small(origin_channels(origins).select("ID_ORGM_ENVO_CRRO", "report_channel"))


def enrich_applies(applies: DataFrame, origins: DataFrame, devices: DataFrame) -> DataFrame:
    """Adds report channel, plan tier and device channel to application extract rows.

    A device pair listed twice gives one row per listing.
    """
    base = applies.select(*APPLY_COLUMNS)
    out = base.join(_channel_lookup(origins), "ID_ORGM_ENVO_CRRO", "left")
    out = out.withColumn("subscription", plan_tier("user_plan", "user_plan_price"))
    dev = devices.select("ID_ORGM_ENVO_CRRO", "ID_DSPO_ENVO_CRRO", "apply_device_channel")
    out = dimension_lookup(out, dev, ["ID_ORGM_ENVO_CRRO", "ID_DSPO_ENVO_CRRO"])
    return out.select(*APPLY_COLUMNS, "report_channel", "subscription", "apply_device_channel")


def enrich_apply_attempts(attempts: DataFrame, origins: DataFrame) -> DataFrame:
    """Adds report channel and plan tier to application-attempt extract rows."""
    base = attempts.select(*ATTEMPT_COLUMNS)
    out = base.join(_channel_lookup(origins), "ID_ORGM_ENVO_CRRO", "left")
    out = out.withColumn("subscription", plan_tier("user_plan", "user_plan_price"))
    return out.select(*ATTEMPT_COLUMNS, "report_channel", "subscription")


def contact_plan_at_time(contact_events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each contact event with the user's subscriptions valid at its instant.

    ``DT_INI_VGNA <= DT_CNTO < DT_FIM_VGNA``; events with none keep NULL columns;
    overlaps and repeated rows fan out.
    """
    ev = contact_events.select("ID_USRO", "DT_CNTO")
    subs = subscriptions.select(
        F.col("ID_USRO").alias("_sub_user"), "ID_PLNO", "DT_INI_VGNA", "DT_FIM_VGNA"
    )
    joined = interval_join(
        ev, subs, event_key="ID_USRO", interval_key="_sub_user", event_time="DT_CNTO", start="DT_INI_VGNA",
        end="DT_FIM_VGNA",
    )
    return joined.select(
        "ID_USRO", "DT_CNTO", F.to_date("DT_CNTO").alias("contact_date"), "ID_PLNO", "DT_INI_VGNA", "DT_FIM_VGNA"
    )


def contact_day_plans(
    contacts: DataFrame, contact_events: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """One plan per (usr_id, contact_date) among the candidate's contact events that day.

    Events are matched to subscriptions valid at the event instant and then to the
    plan catalogue by plan id. The survivor has the latest event time, then the latest
    subscription start, then the smallest plan id, then the smallest plan key.

    Only events at the day's latest instant can survive, so events are first reduced
    to that instant per (user, day) with a partial aggregate; the interval join then
    sees at most one event per user and day, however many contacts a user has.
    """
    wanted = contacts.where(F.col("usr_id").isNotNull()).select("usr_id", "contact_date").distinct()
    ev = contact_events.select("ID_USRO", "DT_CNTO").withColumn("_day", F.to_date("DT_CNTO"))
    ev = ev.join(wanted, (ev["ID_USRO"] == wanted["usr_id"]) & (ev["_day"] == wanted["contact_date"]), "left_semi")
    last = ev.groupBy("ID_USRO", "_day").agg(F.max("DT_CNTO").alias("DT_CNTO"))
    subs = subscriptions.select(F.col("ID_USRO").alias("_sub_user"), "ID_PLNO", "DT_INI_VGNA", "DT_FIM_VGNA")
    matched = interval_join(
        last, subs, event_key="ID_USRO", interval_key="_sub_user", event_time="DT_CNTO", start="DT_INI_VGNA",
        end="DT_FIM_VGNA",
    )
    catalogue = broadcast_if_small(
        plans.select(F.col("ID_PLNO").alias("_plan_id"), "ID_SJT_PLNO_ASSA_USRO", "DS_PLNO", "VL_PLNO")
    )
    matched = matched.join(catalogue, matched["ID_PLNO"] == catalogue["_plan_id"], "left")
    # max_by over (latest start, smallest plan id, smallest key); NULL fields compare
    # lowest, so a missing subscription or plan row never wins a tie.
    ranked = matched.groupBy(F.col("ID_USRO").alias("usr_id"), F.col("_day").alias("contact_date")).agg(
        F.max_by(
            F.struct("DS_PLNO", "VL_PLNO"),
            F.struct(
                F.col("DT_INI_VGNA").alias("s"),
                (-F.col("ID_PLNO")).alias("p"),
                (-F.col("ID_SJT_PLNO_ASSA_USRO")).alias("k"),
            ),
        ).alias("_plan")
    )
    name = F.coalesce(F.lower(F.col("_plan.DS_PLNO")), F.lit("none"))
    price = nan_to_null("_plan.VL_PLNO")
    return ranked.select(
        "usr_id",
        "contact_date",
        price.alias("user_plan_price"),
        name.alias("user_plan"),
        plan_tier(name, price).alias("subscription"),
    )


def enrich_contacts(
    contacts: DataFrame,
    contact_types: DataFrame,
    contact_events: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Adds the canonical contact type and the candidate's plan on the contact day."""
    base = contacts.select(*CONTACT_COLUMNS)
    types = broadcast_if_small(canonical_type_ids(contact_types))
    out = base.join(types, "dim_tipo_contato_id", "left")
    day_plans = contact_day_plans(base, contact_events, subscriptions, plans)
    out = out.join(day_plans, ["usr_id", "contact_date"], "left")
    return out.select(
        *CONTACT_COLUMNS, "contact_type_id", "descricao", "origem", "user_plan_price", "user_plan", "subscription"
    )
