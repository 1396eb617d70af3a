"""As-of joins: for each event, the latest earlier match of the same key, by day or to the instant.

The join by day never pairs every event with every candidate of its key. Candidates are first
reduced to the best one per (key, day) with a partially aggregated ``max_by``, events
to their distinct (key, day); the two are unioned and a running ``last`` over each
key, ordered by day, carries the latest candidate forward. A key's window holds at
most two rows per day, however many rows share the key. Events then get their
(key, day) answer through an equi-join on a unique right side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    events: DataFrame,
    candidates: DataFrame,
    *,
    keys: Sequence[str],
    event_day: str,
    candidate_day: str,
    candidate_order: Sequence[str],
    payload: Sequence[str],
    lookback_days: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Attaches to each event the payload of the latest candidate with the same keys and
    ``candidate_day <= event_day`` (and, with ``lookback_days``, not older than that).

    Candidates are ranked by ``candidate_order`` descending (latest first). Events
    with a NULL key or no candidate are dropped for ``how="inner"``.
    """
    keys = list(keys)
    carried = list(payload) + ([candidate_day] if candidate_day not in payload else [])
    order_struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(candidate_order)])
    best = (
        candidates.where(F.col(candidate_day).isNotNull() & _not_null(keys))
        .groupBy(*keys, F.col(candidate_day).alias("_day"))
        .agg(F.max_by(F.struct(*[F.col(p) for p in carried]), order_struct).alias("_best"))
    )
    days = events.where(F.col(event_day).isNotNull() & _not_null(keys)).select(
        *keys, F.col(event_day).alias("_day")
    ).distinct()
    stream = best.select(*keys, "_day", F.lit(0).alias("_kind"), "_best").unionByName(
        days.select(*keys, "_day", F.lit(1).alias("_kind"), F.lit(None).cast(best.schema["_best"].dataType).alias("_best"))
    )
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_day"), F.col("_kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = stream.withColumn("_latest", F.last("_best", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    answers = latest.select(*keys, F.col("_day").alias("_event_day"), "_latest").where(F.col("_latest").isNotNull())
    if lookback_days is not None:
        first_day = F.date_sub(F.col("_event_day"), int(lookback_days))
        answers = answers.where(F.col(f"_latest.{candidate_day}") >= first_day)
    answers = answers.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        "_event_day",
        *[F.col(f"_latest.{p}").alias(f"_c_{p}") for p in payload],
    )
    cond = F.col(event_day) == F.col("_event_day")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_k_{k}"))
    joined = events.join(answers, cond, how)
    return joined.select(*events.columns, *[F.col(f"_c_{p}").alias(p) for p in payload])


def latest_until(
    events: DataFrame,
    candidates: DataFrame,
    *,
    keys: Sequence[str],
    event_time: str,
    candidate_time: str,
    payload: Sequence[str],
    count: str,
    lookback_days: int | None = None,
) -> DataFrame:
    """Attaches to each event the latest candidate with the same keys that is not later, to the instant.

    Adds ``candidate_time`` and ``payload`` of that candidate (of several at one instant, the one with
    the smallest ``payload``, nulls last) and ``count``: how many candidates are not later than the
    event and, with ``lookback_days``, not more than so many times 24 hours older. Events without any are
    dropped, as are those with a null key or time.

    Events and candidates are not paired. Both are sorted by time within a key and day, where a
    running total counts the candidates so far; one number for each earlier day adds the rest. So a
    key with very many rows is spread over its days. With a lookback, the total at its start is
    taken off.
    """
    keys = list(keys)
    ordered = [c for p in payload for c in (F.isnull(p).alias(f"no_{p}"), F.col(p))]
    found = candidates.where(_not_null([*keys, candidate_time])).groupBy(*keys, F.col(candidate_time).alias("_at"))
    found = found.agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*ordered)).alias("_best"))
    found = found.select(*keys, "_at", F.lit(1).alias("_turn"), "_n", F.struct("_at", "_best").alias("_match"))

    # At one instant, a lookback starts before the candidates (turn 0) and an event comes after them (2).
    instants = events.where(_not_null([*keys, event_time])).select(*keys, F.col(event_time).alias("_event")).distinct()
    ends = [F.struct(F.col("_event").alias("_at"), F.lit(2).alias("_turn"))]
    if lookback_days is not None:
        start = F.col("_event") - F.expr(f"INTERVAL '{int(lookback_days)}' DAY")
        ends.append(F.struct(start.alias("_at"), F.lit(0).alias("_turn")))
    asked = instants.select(*keys, "_event", F.explode(F.array(*ends)).alias("_end")).select(*keys, "_event", "_end.*")
    rows = found.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))

    by_day = rows.groupBy(*keys, "_day").agg(F.sum("_n").alias("_n"), F.max("_match").alias("_match"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.select(
        *keys, "_day", F.sum("_n").over(earlier).alias("_n_before"),
        F.last("_match", ignorenulls=True).over(earlier).alias("_match_before"),
    )
    so_far = Window.partitionBy(*keys, "_day").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.withColumns(
        {"_n": F.sum("_n").over(so_far), "_match": F.last("_match", ignorenulls=True).over(so_far)}
    ).where("_turn != 1").join(by_day, [*keys, "_day"])
    total = F.coalesce("_n", F.lit(0)) + F.coalesce("_n_before", F.lit(0))
    answers = seen.groupBy(*keys, F.col("_event").alias(event_time)).agg(
        F.sum(F.when(F.col("_turn") == 2, total).otherwise(-total)).alias(count),
        F.max(F.when(F.col("_turn") == 2, F.coalesce("_match", "_match_before"))).alias("_match"),
    ).where(F.col(count) > 0)
    answers = answers.select(
        *keys, event_time, F.col("_match._at").alias(candidate_time),
        *[F.col(f"_match._best.{p}").alias(p) for p in payload], count,
    )
    return events.join(answers, [*keys, event_time])


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
