"""The report run and the chart run of a month: tables that are built together and published together.

Tables live under ``<lake root>/reports/<year>-<month>/run-<n>/<name>``, those of charts under ``charts``. A run gets the next number
and writes one table after the other; when all are there, it leaves a ``_FINISHED`` file, and
from then on readers get its tables. So they never see tables of two runs side by side, and a
run of one month touches no other month. A run that was stopped has no such file: the next one
takes up its number and builds only the tables that are missing. Tables of earlier runs stay
until someone removes them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.plans import charts, reports, searches
from hirelake.session import materialize, new_work_folder
from hirelake.sources import files
from hirelake.sources.tables import as_tables

#: A report table: what builds it for a year and month, and the column that its total adds up.
REPORTS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "applies": (lambda s, t, y, m: reports.report_applies(s, t, reports.standard_calendar(1, y, m)), "applies"),
    "contacts-applies": (
        lambda s, t, y, m: reports.report_contacts_applies(s, t, reports.standard_calendar(1, y, m)), "contacts"
    ),
    "contacts": (lambda s, t, y, m: reports.report_contacts(s, t, reports.standard_calendar(1, y, m)), "contacts"),
    "logs-health-check": (
        lambda s, t, y, m: reports.report_service_health(s, t, reports.standard_calendar(0, y, m)), "status_hits"
    ),
    "job-keywords": (searches.report_top_keywords_jobs, "searches"),
    "cv-keywords": (searches.report_top_keywords_cvs, "searches"),
}
FINISHED = "_FINISHED"


def _month_folder(lake_root: str, year: int, month: int, kind: str = "reports") -> str:
    return f"{lake_root.rstrip('/')}/{kind}/{year:04d}-{month:02d}"


def _runs(spark: SparkSession, folder: str) -> dict[int, bool]:
    """Numbers of a month's runs, and whether each is finished."""
    numbers = [int(name[4:]) for name in files.names(spark, folder) if name.startswith("run-")]
    return {n: files.exists(spark, f"{folder}/run-{n}/{FINISHED}") for n in numbers}


def publish(
    spark: SparkSession, folder: str, builders: dict[str, Callable[[], DataFrame]], resume: bool = True, by: str | None = None
) -> None:
    """Builds and publishes tables as the next run in a month's folder, partitioned ``by`` a column if one is given.

    With ``resume``, a run that was stopped is completed; without it, or if the last run is
    finished, all tables are built anew.
    """
    runs = _runs(spark, folder)
    last = max(runs, default=0)
    run = last if resume and runs and not runs[last] else last + 1
    for name, build in builders.items():
        path = f"{folder}/run-{run}/{name}"
        if not files.exists(spark, f"{path}/_SUCCESS"):
            build().write.mode("overwrite").parquet(path, partitionBy=by)
    files.touch(spark, f"{folder}/run-{run}/{FINISHED}")


def published(spark: SparkSession, folder: str, name: str) -> str:
    """Path of a table in the last finished run of a month's folder."""
    finished = [n for n, done in _runs(spark, folder).items() if done]
    if not finished:
        raise FileNotFoundError(f"no finished run in {folder}")
    return f"{folder}/run-{max(finished)}/{name}"


def build_month(
    spark: SparkSession, tables_dir: str, lake_root: str, year: int, month: int, resume: bool = True
) -> None:
    """Builds and publishes the six report tables of a month."""
    tables = as_tables(spark, tables_dir)
    builders = {name: lambda b=build: b(spark, tables, year, month) for name, (build, _) in REPORTS.items()}
    publish(spark, _month_folder(lake_root, year, month), builders, resume)


def read_report(spark: SparkSession, lake_root: str, name: str, year: int, month: int) -> DataFrame:
    """A published report table of a month, from its last finished run."""
    return spark.read.parquet(published(spark, _month_folder(lake_root, year, month), name))


def monthly_report(
    spark: SparkSession,
    tables_dir: str,
    lake_root: str | None = None,
    year: int = defaults.REPORT_YEAR,
    month: int = defaults.REPORT_MONTH,
    resume: bool = True,
) -> DataFrame:
    """Runs the report of a month; returns each table's name, ``rows`` and the ``total`` of its measure."""
    root = new_work_folder(spark, "reports") if lake_root is None else lake_root
    build_month(spark, tables_dir, root, year, month, resume)
    summary = None
    for name, (_, measure) in REPORTS.items():
        one = read_report(spark, root, name, year, month).agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias("total"),
        )
        summary = one if summary is None else summary.union(one)
    return summary


#: Charts by the name of their table, and the channels that each is drawn for.
CHARTS: dict[str, list[str]] = {
    **dict.fromkeys(["applies/volume", "applies/qualified", "applies/daily"], defaults.CANDIDATE_CHANNELS),
    **dict.fromkeys(["contacts-applies/volume", "contacts-applies/daily"], defaults.CANDIDATE_CHANNELS),
    **dict.fromkeys(["contacts/volume", "contacts/daily"], defaults.RECRUITER_CHANNELS),
    "logs/volume": [*defaults.CANDIDATE_CHANNELS, *defaults.RECRUITER_CHANNELS],
    "top-keywords/volume": ["Busca de Vagas", "Recrutamento Perfeito"],
}


def chart_builders(spark: SparkSession, tables_dir: str, year: int, month: int) -> dict[str, Callable[[], DataFrame]]:
    """What builds the table of each kind of chart, for all channels at once; they are in a column ``channel``.

    Charts of the same report share its summary, which is computed when the first of them needs it.
    """
    tables = as_tables(spark, tables_dir)
    dates = reports.standard_calendar(1, year, month)

    @cache
    def applies() -> DataFrame:
        return materialize(reports.report_applies(spark, tables, dates, stat_id=None).withColumnRenamed("report_channel", "channel"))

    @cache
    def merged() -> DataFrame:
        return materialize(reports.report_contacts_applies(spark, tables, dates).withColumnRenamed("report_channel", "channel"))

    @cache
    def contacts() -> DataFrame:
        return materialize(reports.report_contacts(spark, tables, dates, stat_id=None).withColumnRenamed("origem", "channel"))

    def volume(summary: Callable[[], DataFrame], measure: str) -> Callable[[], DataFrame]:
        return lambda: charts.monthly_volume(summary(), measure, ["channel"], True, year, month)

    def daily(summary: Callable[[], DataFrame], measure: str) -> Callable[[], DataFrame]:
        return lambda: charts.daily_share(summary(), measure, "subscription", ["channel"], True)

    def keywords() -> DataFrame:
        sides = zip(CHARTS["top-keywords/volume"], ["jobs", "cvs"])
        jobs, cvs = (
            searches.top_keywords_table(spark, tables, side, year=year, month=month).withColumn("channel", F.lit(channel))
            for channel, side in sides
        )
        return jobs.union(cvs)

    return {
        "applies/volume": volume(applies, "applies"),
        "applies/qualified": lambda: charts.monthly_share(applies(), "applies", "apply_quali", ["channel"], year, month),
        "applies/daily": daily(applies, "applies"),
        "contacts-applies/volume": volume(merged, "contacts"),
        "contacts-applies/daily": daily(merged, "contacts"),
        "contacts/volume": volume(contacts, "contacts"),
        "contacts/daily": daily(contacts, "contacts"),
        "logs/volume": lambda: charts.monthly_health_volume(spark, tables, year, month),
        "top-keywords/volume": keywords,
    }


def read_chart(spark: SparkSession, lake_root: str, name: str, channel: str, year: int, month: int) -> DataFrame:
    """The published data of a channel's chart; ``name`` is one of ``CHARTS``."""
    return _chart_rows(spark, lake_root, name, year, month).where(F.col("channel") == channel)


def _chart_rows(spark: SparkSession, lake_root: str, name: str, year: int, month: int) -> DataFrame:
    path = published(spark, _month_folder(lake_root, year, month, "charts"), name)
    # Nothing is written for a kind of chart without any data, not even its columns.
    empty = not any(name.startswith("channel=") for name in files.names(spark, path))
    return spark.createDataFrame([], "channel string") if empty else spark.read.parquet(path)


def monthly_charts(
    spark: SparkSession,
    tables_dir: str,
    lake_root: str | None = None,
    year: int = defaults.REPORT_YEAR,
    month: int = defaults.REPORT_MONTH,
    resume: bool = True,
) -> DataFrame:
    """Builds and publishes the data of every chart of a month, for every channel.

    Each kind of chart is one table with a partition for each channel. Returns a row for each chart: how many ``points`` it
    has, and their ``total``, which rankings of keywords don't have.
    """
    root = new_work_folder(spark, "charts") if lake_root is None else lake_root
    builders = {
        name: lambda b=build, n=name: b().where(F.col("channel").isin(CHARTS[n]))
        for name, build in chart_builders(spark, tables_dir, year, month).items()
    }
    publish(spark, _month_folder(root, year, month, "charts"), builders, resume, by="channel")
    wanted = [(*name.split("/"), channel) for name, channels in CHARTS.items() for channel in channels]
    counts = None
    for name in CHARTS:
        rows = _chart_rows(spark, root, name, year, month)
        total = F.sum("stats").cast("bigint") if "stats" in rows.columns else F.lit(None).cast("bigint")
        dataset, chart = name.split("/")
        one = rows.groupBy("channel").agg(F.count(F.lit(1)).alias("points"), total.alias("total"))
        one = one.select(F.lit(dataset).alias("dataset"), F.lit(chart).alias("chart"), "channel", "points", "total")
        counts = one if counts is None else counts.union(one)
    out = spark.createDataFrame(wanted, "dataset string, chart string, channel string").join(counts, ["dataset", "chart", "channel"], "left")
    ranking = F.col("dataset") == "top-keywords"
    return out.withColumns({
        "points": F.coalesce("points", F.lit(0)), "total": F.when(~ranking, F.coalesce("total", F.lit(0)))
    })
