"""Joins, deduplication and ids used by the enrichments.

Temporal joins always keep the user equi-key, so Spark plans a hash or sort-merge
join on the user with a range residual; no nested-loop join is needed. Dimensions
are broadcast only after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import broadcast_if_small

# Leading and trailing white space, tabs and newlines included.
_EDGE_SPACE = r"^\s+|\s+$"


def trim_space(c: Column | str) -> Column:
    """Removes leading and trailing white space of any kind (``trim`` keeps tabs)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def dimension_lookup(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Left equi-join of a fact to a dimension; duplicate dimension keys fan out."""
    return fact.join(broadcast_if_small(dim), list(on), how)


def canonical_type_ids(contact_types: DataFrame) -> DataFrame:
    """Trims contact-type labels and numbers each distinct (origem, descricao) pair.

    Pairs are numbered 1, 2, 3... in order of the smallest id carrying them; each raw
    id maps to its pair's number. NULL labels form their own value.
    """
    trimmed = contact_types.select(
        "dim_tipo_contato_id",
        trim_space("descricao").alias("descricao"),
        trim_space("origem").alias("origem"),
    )
    pairs = trimmed.groupBy("origem", "descricao").agg(F.min("dim_tipo_contato_id").alias("_first_id"))
    # The dimension is small; numbering needs one global order over its distinct pairs.
    numbered = pairs.select(
        F.col("origem").alias("_origem"),
        F.col("descricao").alias("_descricao"),
        F.row_number().over(Window.orderBy("_first_id")).cast("bigint").alias("contact_type_id"),
    )
    joined = trimmed.join(
        numbered,
        F.col("origem").eqNullSafe(F.col("_origem")) & F.col("descricao").eqNullSafe(F.col("_descricao")),
        "left",
    )
    return joined.select("dim_tipo_contato_id", "descricao", "origem", "contact_type_id")


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    *,
    event_key: str,
    interval_key: str,
    event_time: str,
    start: str,
    end: str,
    end_inclusive: bool = False,
    how: str = "left",
) -> DataFrame:
    """Attaches the intervals of the same key that contain the event instant.

    ``start <= t < end`` (or ``<= end`` when ``end_inclusive``); a NULL end never
    matches. Unmatched events are kept with NULL interval columns for a left join.
    """
    t = events[event_time]
    upper = (t <= intervals[end]) if end_inclusive else (t < intervals[end])
    cond = (events[event_key] == intervals[interval_key]) & (intervals[start] <= t) & upper
    return events.join(intervals, cond, how)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row per key in the given order (one survivor, chosen explicitly)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def left_join_skipping_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join where rows with a NULL key bypass the shuffle.

    NULL keys can never match, and hashing them would send them all to one task; they
    are unioned back with NULL right-side columns instead.
    """
    has_keys = None
    for k in keys:
        c = F.col(k).isNotNull()
        has_keys = c if has_keys is None else (has_keys & c)
    matched = left.where(has_keys).join(right, list(keys), "left")
    extra = [f for f in right.schema.fields if f.name not in keys]
    unmatched = left.where(~has_keys).select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra]
    )
    return matched.unionByName(unmatched)


def key_set_lookup(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of a large table whose key occurs in ``keys`` (a semi join, so no fan-out).

    Replaces fetching a table by id lists in batches: Spark plans a broadcast or
    shuffled semi join and may add a runtime filter on the scan.
    """
    return table.join(keys.select(*on).distinct(), list(on), "left_semi")


def dimension_filtered_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], predicate: Column) -> DataFrame:
    """A left join followed by a predicate on the dimension, written as the inner join it is."""
    return fact.join(broadcast_if_small(dim.where(predicate)), list(on), "inner")


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns missing from a frame become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def with_row_ids(df: DataFrame, name: str = "aux_id") -> DataFrame:
    """Adds a distinct bigint per row without a shuffle (stable when a task reruns on its split)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def unnest(df: DataFrame, array_col: str, as_name: str) -> DataFrame:
    """One row per array element with the parent columns repeated; NULL or empty arrays give no row."""
    others = [c for c in df.columns if c != array_col]
    return df.select(*others, F.explode(array_col).alias(as_name))
