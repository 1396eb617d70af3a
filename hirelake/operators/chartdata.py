"""Tables behind the report charts: shares, labels, stacked segments, legends, top-k.

They run on already aggregated summaries, so windows partitioned by the chart's
group keys (or by none, for a grand total) see small inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.functions.labels import exact_share, percent_label, si_label


def category_share(
    df: DataFrame,
    measure: str,
    category: str,
    groups: Sequence[str] = (),
    *,
    min_share_label: float | None = defaults.MIN_SHARE_LABEL,
    mask_total: bool = False,
    decimals: int = 1,
    undefined: str = defaults.UNDEFINED_CATEGORY,
) -> DataFrame:
    """Sum of ``measure`` per group and category with its share of the group total.

    NULL categories become ``undefined``. ``share`` is NULL when the total is 0.
    ``share_label`` and ``stats_label`` are NULL below ``min_share_label`` (no masking
    when it is None); with ``mask_total`` the total is NULL there too, but
    ``total_label`` is kept.
    """
    cat = F.coalesce(F.col(category).cast("string"), F.lit(undefined)).alias("category")
    stats = df.groupBy(*groups, cat).agg(F.sum(measure).cast("bigint").alias("stats"))
    w = Window.partitionBy(*groups) if groups else Window.partitionBy()
    stats = stats.withColumn("total", F.sum("stats").over(w).cast("bigint"))
    share = F.try_divide(F.col("stats").cast("double"), F.col("total").cast("double"))
    stats = stats.withColumn("share", share)
    shown = F.lit(True) if min_share_label is None else (F.col("share") >= F.lit(min_share_label))
    total = F.col("total")
    if mask_total:
        total = F.when(shown, total)
    return stats.select(
        *groups,
        "category",
        "stats",
        "share",
        F.when(shown, percent_label(exact_share("stats", "total"), decimals)).alias("share_label"),
        F.when(shown, si_label("stats", decimals)).alias("stats_label"),
        total.cast("bigint").alias("total"),
        si_label("total", decimals).alias("total_label"),
    )


def stacked_segments(
    shares: DataFrame, groups: Sequence[str], category: str = "category", share: str = "share"
) -> DataFrame:
    """Start, end and middle of each category's segment in a stacked bar.

    Categories are stacked in descending order, so the first category ends on top.
    Rows with a NULL share get NULL positions and do not move the others.
    """
    w = (
        Window.partitionBy(*groups)
        .orderBy(F.col(category).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ymax = F.sum(F.coalesce(F.col(share), F.lit(0.0))).over(w)
    out = shares.select(*groups, category, share, ymax.alias("_ymax"))
    defined = F.col(share).isNotNull()
    return out.select(
        *groups,
        category,
        share,
        F.when(defined, F.col("_ymax") - F.col(share)).alias("ymin"),
        F.when(defined, F.col("_ymax")).alias("ymax"),
        F.when(defined, F.col("_ymax") - F.col(share) / 2).alias("ymid"),
    )


def category_legend(shares: DataFrame, palette: DataFrame, category: str = "category") -> DataFrame:
    """Sorted distinct categories with their palette colour; unknown categories are left out."""
    cats = shares.select(F.col(category).alias("category")).distinct()
    legend = cats.join(palette.select("category", "color"), "category", "inner")
    w = Window.orderBy(F.col("category").asc())
    return legend.select("category", "color", F.row_number().over(w).cast("int").alias("legend_order"))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per group in the given order, numbered 1..k.

    Planned as a group-limited window, so each task keeps only its local top ``k``
    per group before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def period_totals(
    df: DataFrame, measure: str, groups: Sequence[str], decimals: int = 1
) -> DataFrame:
    """Sum of ``measure`` per group with its compact label."""
    out = df.groupBy(*groups).agg(F.sum(measure).cast("bigint").alias("stats"))
    return out.withColumn("stats_label", si_label("stats", decimals))
