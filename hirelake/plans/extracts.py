"""Daily extracts of the warehouse tables.

Each extract is a DataFrame transformation of the source tables for a set of local
days; the lake jobs in ``hirelake.plans.jobs`` write them by day. Day filters are
half-open ranges (00:00 inclusive to the next 00:00 exclusive) that also reach the
Parquet scan as a pushed range filter.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.calendar import date_ranges, in_dates
from hirelake.functions.rules import nan_to_null
from hirelake.session import broadcast_if_small


def local_day_filter(ts: Column | str, dates: Iterable[_dt.date] | None) -> Column:
    """Rows whose wall-clock timestamp falls on one of ``dates``.

    The outer range lets Parquet skip row groups; the exact test handles gaps.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if dates is None:
        return c.isNotNull()
    ds = sorted(set(dates))
    if not ds:
        return F.lit(False)
    lo = F.lit(ds[0]).cast("timestamp_ntz")
    hi = F.lit(ds[-1] + _dt.timedelta(days=1)).cast("timestamp_ntz")
    if len(date_ranges(ds)) == 1:
        return (c >= lo) & (c < hi)
    return (c >= lo) & (c < hi) & in_dates(F.to_date(c), ds)


def _with_date_parts(df: DataFrame, date_col: str) -> DataFrame:
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def _applications_like(
    events: DataFrame,
    plans: DataFrame,
    dates: Iterable[_dt.date] | None,
    id_col: str,
    prefix: str,
    score_name: str,
) -> DataFrame:
    src = events.where(local_day_filter("DT_ENVO_CRRO", dates)).select(
        id_col,
        "DT_ENVO_CRRO",
        "ID_USRO",
        "ID_VAGA",
        "ID_ORGM_ENVO_CRRO",
        "ID_DSPO_ENVO_CRRO",
        "ID_SJT_PLNO_ASSA_USRO",
        "score",
    )
    # Rows sharing an id are copies, so one row per id is the distinct set.
    src = src.dropDuplicates([id_col])
    plan_names = broadcast_if_small(plans.select("ID_SJT_PLNO_ASSA_USRO", "DS_PLNO", "VL_PLNO"))
    joined = src.join(plan_names, "ID_SJT_PLNO_ASSA_USRO", "left")
    out = joined.select(
        F.col(id_col),
        F.col("DT_ENVO_CRRO").alias(f"{prefix}_datetime"),
        F.col("ID_USRO").alias("usr_id"),
        F.col("ID_VAGA").alias("vag_id"),
        F.col("ID_ORGM_ENVO_CRRO"),
        F.col("DS_PLNO").alias("user_plan"),
        nan_to_null("VL_PLNO").alias("user_plan_price"),
        F.col("ID_DSPO_ENVO_CRRO"),
        nan_to_null("score").alias(score_name),
        F.to_date("DT_ENVO_CRRO").alias(f"{prefix}_date"),
    )
    return _with_date_parts(out, f"{prefix}_date")


def extract_applies(applications: DataFrame, plans: DataFrame, dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """Distinct applications of the requested local days with the applicant's plan name and price."""
    return _applications_like(applications, plans, dates, "ID_ENVO_CRRO", "apply", "score")


def extract_apply_attempts(
    attempts: DataFrame, plans: DataFrame, dates: Iterable[_dt.date] | None = None
) -> DataFrame:
    """Distinct application attempts of the requested local days with plan name and price."""
    return _applications_like(attempts, plans, dates, "ID_EVE_METRICAS_CANDIDATURA", "apply_attempt", "apply_score")


def extract_contacts(
    contact_facts: DataFrame, date_dim: DataFrame, dates: Iterable[_dt.date] | None = None
) -> DataFrame:
    """Recruiter contacts dated through the date dimension; no deduplication.

    Contacts whose date key is NULL, unknown or the dateless member give no row.
    """
    dims = date_dim.select("dim_data_id", F.col("data").alias("contact_date")).where(F.col("contact_date").isNotNull())
    if dates is not None:
        dims = dims.where(in_dates("contact_date", dates))
    dims = broadcast_if_small(dims)
    facts = contact_facts.select(
        "f_contatos_id", "usr_id", "vag_id", "emp_id", "recrutador_id", "dim_tipo_contato_id", "cur_id",
        "dim_data_contato_id",
    )
    joined = facts.join(dims, facts["dim_data_contato_id"] == dims["dim_data_id"], "inner")
    out = joined.select(
        "f_contatos_id", "usr_id", "vag_id", "emp_id", "recrutador_id", "dim_tipo_contato_id", "cur_id", "contact_date"
    )
    return _with_date_parts(out, "contact_date")


# Inclusion sources of the job postings counted by the postings extract.
POSTING_SOURCES = ["Espontânea", "Interna", "API", "Agregador", "Convertida"]


def extract_job_postings(
    posting_facts: DataFrame,
    attendants: DataFrame,
    dates: Iterable[_dt.date] | None = None,
    sources: list[str] | None = None,
) -> DataFrame:
    """Distinct jobs activated on the requested days whose attendant's inclusion source is allowed.

    The attendant join is written as an inner join on the filtered dimension, which
    is what a left join followed by a filter on the dimension means.
    """
    sources = POSTING_SOURCES if sources is None else sources
    dim = broadcast_if_small(
        attendants.where(F.col("organizacao_inclusao").isin(sources)).select("dim_atendente_id", "organizacao_inclusao")
    )
    facts = posting_facts.where(local_day_filter("data_ativacao", dates)).select(
        "vag_id", "emp_id", "data_ativacao", "dim_atendente_id"
    )
    joined = facts.join(dim, "dim_atendente_id", "inner")
    out = joined.select(
        "vag_id", "emp_id", F.to_date("data_ativacao").alias("job_posting_date"), "organizacao_inclusao"
    ).distinct()
    return _with_date_parts(out, "job_posting_date")


def extract_active_jobs(
    active_job_facts: DataFrame,
    date_dim: DataFrame,
    attendants: DataFrame,
    dates: Iterable[_dt.date] | None = None,
) -> DataFrame:
    """Daily snapshot of live jobs with their entry and activation dates.

    One date dimension plays three roles: snapshot, entry and activation day. Rows without a
    snapshot date are dropped; a missing entry or activation date is NULL.
    """
    dims = broadcast_if_small(date_dim.select("dim_data_id", "data").where("data is not null"))
    snap = dims.select(F.col("dim_data_id").alias("_snap_id"), F.col("data").alias("job_active_date"))
    if dates is not None:
        snap = snap.where(in_dates("job_active_date", dates))
    entry = dims.select(F.col("dim_data_id").alias("_entry_id"), F.col("data").alias("data_entrada"))
    activation = dims.select(F.col("dim_data_id").alias("_act_id"), F.col("data").alias("data_ativacao"))
    att = broadcast_if_small(attendants.select("dim_atendente_id", "organizacao_inclusao"))
    f = active_job_facts.select(
        "vag_id", "dim_data_id_extracao", "dim_data_id_entrada", "dim_data_id_ativacao", "dim_atendente_id"
    )
    out = f.join(snap, f["dim_data_id_extracao"] == snap["_snap_id"], "inner")
    out = out.join(entry, out["dim_data_id_entrada"] == entry["_entry_id"], "left")
    out = out.join(activation, out["dim_data_id_ativacao"] == activation["_act_id"], "left")
    out = out.join(att, "dim_atendente_id", "left")
    out = out.select(
        "vag_id", "organizacao_inclusao", "dim_data_id_entrada", "dim_data_id_ativacao", "job_active_date",
        "data_entrada", "data_ativacao",
    ).distinct()
    return _with_date_parts(out, "job_active_date")
