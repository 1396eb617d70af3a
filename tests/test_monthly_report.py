"""The report run: months of their own, and a stop in the middle."""

from __future__ import annotations

import pytest

from hirelake.plans import charts, monthly, reports, searches
from hirelake.session import new_work_folder
from tests.compare import as_bag
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables() -> str:
    return data_dir("sf0.001")


def stored(spark, root, year, month):
    return {name: as_bag(monthly.read_report(spark, root, name, year, month).collect()) for name in monthly.REPORTS}


def test_stopped_run_and_other_months(spark, tables, monkeypatch):
    root = new_work_folder(spark, "test-reports")
    summary = {r.report: (r.rows, r.total) for r in monthly.monthly_report(spark, tables, root, 2024, 3).collect()}
    march = stored(spark, root, 2024, 3)
    assert summary["applies"][0] == sum(march["applies"].values()) == reports.report_applies(spark, tables).count()
    assert summary["job-keywords"][1] > 0 and len(summary) == 6

    # December stops before its fourth table; until a run is finished, there is nothing to read.
    build, measure = monthly.REPORTS["logs-health-check"]

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setitem(monthly.REPORTS, "logs-health-check", (stop, measure))
    with pytest.raises(KeyboardInterrupt):
        monthly.monthly_report(spark, tables, root, 2023, 12)
    with pytest.raises(FileNotFoundError):
        monthly.read_report(spark, root, "applies", 2023, 12)

    # The next run only builds what is missing and leaves what one full run does.
    monkeypatch.setitem(monthly.REPORTS, "logs-health-check", (build, measure))
    applies = monthly.REPORTS["applies"]
    monkeypatch.setitem(monthly.REPORTS, "applies", (stop, "applies"))
    monthly.monthly_report(spark, tables, root, 2023, 12)
    monkeypatch.setitem(monthly.REPORTS, "applies", applies)
    december = stored(spark, root, 2023, 12)
    other = new_work_folder(spark, "test-reports")
    monthly.monthly_report(spark, tables, other, 2023, 12)
    assert december == stored(spark, other, 2023, 12) != march
    assert stored(spark, root, 2024, 3) == march
    assert {(r.year, r.month) for r in monthly.read_report(spark, root, "logs-health-check", 2023, 12).collect()} == {
        (2023, m) for m in range(7, 13)
    }


def test_chart_run(spark, tables, monkeypatch):
    """Every chart equals its channel's rows of the chart tables; a stop leaves nothing to read and nothing twice."""
    root = new_work_folder(spark, "test-charts")
    volume = monthly.charts.monthly_health_volume

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(monthly.charts, "monthly_health_volume", stop)
    with pytest.raises(KeyboardInterrupt):
        monthly.monthly_charts(spark, tables, root)
    with pytest.raises(FileNotFoundError):
        monthly.read_chart(spark, root, "applies/volume", "Auto-Apply", 2024, 3)
    monkeypatch.setattr(monthly.charts, "monthly_health_volume", volume)
    found = {(f"{r.dataset}/{r.chart}", r.channel): (r.points, r.total) for r in monthly.monthly_charts(spark, tables, root).collect()}
    assert len(found) == 47 and set(found) == {(n, c) for n, channels in monthly.CHARTS.items() for c in channels}
    for channel in monthly.CHARTS["applies/volume"]:
        assert len({found[name, channel][1] for name in ("applies/volume", "applies/qualified", "applies/daily")}) == 1

    def same(name, channel, wanted):
        got = monthly.read_chart(spark, root, name, channel, 2024, 3)
        columns = [c for c in got.columns if c != "channel"]
        rows = as_bag(wanted.select(columns).collect())
        assert as_bag(got.select(columns).collect()) == rows and found[name, channel][0] == sum(rows.values()) > 0

    one = "report_channel = 'Busca de Vagas'"
    same("applies/qualified", "Busca de Vagas", charts.monthly_quality_share(spark, tables).where(one))
    same("applies/daily", "Busca de Vagas", charts.daily_applies_volume(spark, tables).where(one))
    same("logs/volume", "Triagem", volume(spark, tables).where("channel = 'Triagem'"))
    same("top-keywords/volume", "Recrutamento Perfeito", searches.top_keywords_table(spark, tables, "cvs"))


def test_charts_without_data(spark, tables, monkeypatch):
    nothing = {name: lambda: spark.createDataFrame([], "channel string, stats bigint") for name in monthly.CHARTS}
    monkeypatch.setattr(monthly, "chart_builders", lambda *_: nothing)
    found = monthly.monthly_charts(spark, tables).collect()
    assert len(found) == 47 and {(r.points, r.total) for r in found} == {(0, 0), (0, None)}


def test_charts_of_another_month(spark, tables):
    rows = charts.monthly_channel_share(spark, tables, 2023, 12).select("year", "month", "period").distinct().collect()
    periods = {(r.year, r.month): r.period for r in rows}
    assert max(periods) == (2023, 12)
    assert {p for (year, month), p in periods.items() if (year, month) >= (2023, 7)} != {
        p for (year, month), p in periods.items() if (year, month) < (2023, 7)
    }
