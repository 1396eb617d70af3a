"""Chart tables built on the report summaries: shares, volumes, segments and legends.

Drawing is left to the caller; these are the rows a chart needs, with its labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.functions.calendar import month_label, month_year_label, year_period
from hirelake.operators.chartdata import category_legend, category_share, period_totals, stacked_segments
from hirelake.plans import reports


def _applies(spark: SparkSession, tables_dir: str, year: int, month: int) -> DataFrame:
    return reports.report_applies(spark, tables_dir, reports.standard_calendar(year=year, month=month), stat_id=None)


def _health(spark: SparkSession, tables_dir: str, year: int, month: int) -> DataFrame:
    return reports.report_service_health(spark, tables_dir, reports.standard_calendar(0, year, month))


def _month_columns(df: DataFrame, year: int, month: int) -> DataFrame:
    return df.withColumns(
        {
            "month_label": month_label("month"),
            "month_year": month_year_label("year", "month"),
            "period": year_period("year", "month", year, month),
        }
    )


def monthly_share(
    summary: DataFrame,
    measure: str,
    category: str,
    groups: Sequence[str] = (),
    year: int = defaults.REPORT_YEAR,
    month: int = defaults.REPORT_MONTH,
) -> DataFrame:
    """Monthly share of ``measure`` by ``category`` within ``groups``, with month and period labels.

    ``year`` and ``month`` end the current period.
    """
    shares = category_share(summary, measure, category, [*groups, "year", "month"])
    shares = _month_columns(shares, year, month)
    return shares.select(
        *groups, "year", "month", "month_label", "month_year", "period", "category", "stats", "share",
        "share_label", "stats_label", "total", "total_label",
    )


def monthly_channel_share(
    spark: SparkSession, tables_dir: str, year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH
) -> DataFrame:
    """Share of each month's applications by report channel, six months and a year earlier."""
    return monthly_share(_applies(spark, tables_dir, year, month), "applies", "report_channel", (), year, month)


def monthly_quality_share(
    spark: SparkSession,
    tables_dir: str,
    channels: Sequence[str] = tuple(defaults.CANDIDATE_CHANNELS),
    year: int = defaults.REPORT_YEAR,
    month: int = defaults.REPORT_MONTH,
) -> DataFrame:
    """Per candidate channel, the monthly share of applications in each qualification band."""
    summary = _applies(spark, tables_dir, year, month).where(F.col("report_channel").isin(list(channels)))
    return monthly_share(summary, "applies", "apply_quali", ["report_channel"], year, month)


def monthly_contacts_tier_share(
    spark: SparkSession,
    tables_dir: str,
    products: Sequence[str] = tuple(defaults.RECRUITER_CHANNELS),
    year: int = defaults.REPORT_YEAR,
    month: int = defaults.REPORT_MONTH,
) -> DataFrame:
    """Per recruiter product, the monthly share of contacts by candidate tier."""
    dates = reports.standard_calendar(year=year, month=month)
    summary = reports.report_contacts(spark, tables_dir, dates, stat_id=None).where(F.col("origem").isin(list(products)))
    return monthly_share(summary, "contacts", "subscription", ["origem"], year, month)


def monthly_volume(
    summary: DataFrame,
    measure: str,
    groups: Sequence[str],
    with_period: bool = True,
    year: int = defaults.REPORT_YEAR,
    month: int = defaults.REPORT_MONTH,
) -> DataFrame:
    """Monthly totals of ``measure`` per group with compact labels."""
    out = period_totals(summary, measure, [*groups, "year", "month"])
    cols = [*groups, "year", "month", month_label("month").alias("month_label")]
    if with_period:
        period = year_period("year", "month", year, month).alias("period")
        cols += [month_year_label("year", "month").alias("month_year"), period]
    return out.select(*cols, "stats", "stats_label")


def monthly_applies_volume(
    spark: SparkSession, tables_dir: str, year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH
) -> DataFrame:
    """Monthly application totals per report channel with labels and the YoY split."""
    return monthly_volume(_applies(spark, tables_dir, year, month), "applies", ["report_channel"], True, year, month)


def daily_share(
    summary: DataFrame, measure: str, category: str, groups: Sequence[str] = (), mask_total: bool = False
) -> DataFrame:
    """Daily share of ``measure`` by ``category`` within ``groups``."""
    return category_share(summary, measure, category, [*groups, "year", "month", "day"], mask_total=mask_total)


def daily_applies_volume(
    spark: SparkSession, tables_dir: str, year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH
) -> DataFrame:
    """Daily application volume per channel stacked by tier; small segments lose labels and total."""
    return daily_share(_applies(spark, tables_dir, year, month), "applies", "subscription", ["report_channel"], True)


def daily_channel_share(
    spark: SparkSession, tables_dir: str, year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH
) -> DataFrame:
    """Daily share of applications by report channel."""
    return daily_share(_applies(spark, tables_dir, year, month), "applies", "report_channel")


def channel_share_total(
    spark: SparkSession, tables_dir: str, year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH
) -> DataFrame:
    """Share of all applications in the report window by report channel; labels not masked."""
    return category_share(
        _applies(spark, tables_dir, year, month), "applies", "report_channel", [], min_share_label=None
    )


def stacked_share_segments(
    spark: SparkSession, tables_dir: str, year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH
) -> DataFrame:
    """Segments of the stacked monthly channel-share bars, first category on top."""
    shares = monthly_channel_share(spark, tables_dir, year, month)
    return stacked_segments(shares, ["year", "month"])


def default_palette(spark: SparkSession) -> DataFrame:
    """Colours of the report channels, one per category."""
    # Report channel colours of the chart legends.
    rows = [
        ("Busca de Vagas", "#1B9E77"),
        ("Sugestão de Vagas", "#D95F02"),
        ("Sugestão Delivery", "#7570B3"),
        ("Aviso de Vagas", "#E7298A"),
        ("Vagas Similares", "#66A61E"),
        ("Auto-Apply", "#E6AB02"),
        ("Super-Apply", "#A6761D"),
        ("Push Notification", "#1F78B4"),
        ("Outros", "#666666"),
    ]
    return spark.createDataFrame(rows, "category string, color string")


def channel_legend(spark: SparkSession, tables_dir: str, palette: DataFrame | None = None) -> DataFrame:
    """Legend of the monthly channel-share chart: sorted categories with their colour."""
    palette = default_palette(spark) if palette is None else palette
    return category_legend(monthly_channel_share(spark, tables_dir), palette)



def monthly_health_volume(
    spark: SparkSession, tables_dir: str, year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH
) -> DataFrame:
    """Monthly request hits per product channel over the last six months, with compact labels."""
    return monthly_volume(_health(spark, tables_dir, year, month), "status_hits", ["channel"], False)


def daily_health_status_share(
    spark: SparkSession, tables_dir: str, year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH
) -> DataFrame:
    """Per product channel, the daily share of request hits in each status class."""
    return daily_share(_health(spark, tables_dir, year, month), "status_hits", "status_label", ["channel"])
