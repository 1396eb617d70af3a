"""Report calendars, month labels and day tags.

A calendar is an explicit, possibly non-contiguous set of dates. Calendars are
parameters of a job (at most a few thousand dates), so they are built as Python
lists and turned into literal filters or small DataFrames.
"""

from __future__ import annotations

import calendar as _calendar
import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import defaults
from hirelake.functions.rules import day_type, reusable


def date_spine(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    """Every day from ``start`` to ``end``, both included."""
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _shift_months(d: _dt.date, months: int) -> _dt.date:
    """Moves a date by whole months, clamping the day to the month's last day."""
    idx = d.year * 12 + (d.month - 1) + months
    y, m = divmod(idx, 12)
    last = _calendar.monthrange(y, m + 1)[1]
    return _dt.date(y, m + 1, min(d.day, last))


def report_calendar(year: int, month: int, months_back: int = 0, years_back: int = 0) -> list[_dt.date]:
    """All days of a month and the ``months_back`` months before it, repeated for 0 to
    ``years_back`` years earlier; sorted and distinct.

    A leap day shifted into a non-leap year lands on 28 February, which is already in
    the set, so a non-leap window never gains 29 February.
    """
    first = _dt.date(year, month, 1)
    last = _shift_months(first, 1) - _dt.timedelta(days=1)
    window = date_spine(_shift_months(first, -months_back), last)
    out = {_shift_months(d, -12 * k) for k in range(years_back + 1) for d in window}
    return sorted(out)


def month_window(year: int, month: int, months_back: int = 0) -> tuple[int, int]:
    """First and last month index (``year * 12 + month - 1``) of a report window."""
    last = year * 12 + month - 1
    return last - months_back, last


def month_index(year: Column | str, month: Column | str) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


@reusable
def month_label(month: Column | str, names: Sequence[str] = tuple(defaults.MONTH_ABBREVIATIONS)) -> Column:
    """Month name from a month number 1-12."""
    m = F.col(month) if isinstance(month, str) else month
    return F.element_at(F.array(*[F.lit(n) for n in names]), m.cast("int"))


@reusable
def month_year_label(year: Column | str, month: Column | str, sep: str = "/") -> Column:
    """Label such as ``Mar/24``: month abbreviation and two-digit year."""
    y = F.col(year) if isinstance(year, str) else year
    return F.concat(month_label(month), F.lit(sep), F.lpad((y % 100).cast("string"), 2, "0"))


@reusable
def year_period(
    year: Column | str,
    month: Column | str,
    report_year: int = defaults.REPORT_YEAR,
    report_month: int = defaults.REPORT_MONTH,
    months_back: int = defaults.REPORT_MONTHS_BACK,
    current_label: str = defaults.CURRENT_PERIOD_LABEL,
    earlier_label: str = defaults.YOY_PERIOD_LABEL,
) -> Column:
    """Splits a year-over-year table into the current window and the earlier months.

    The split is on the calendar, not on row positions, so it stays right when the two
    halves hold different numbers of rows.
    """
    first, last = month_window(report_year, report_month, months_back)
    idx = month_index(year, month)
    return F.when(idx.between(first, last), F.lit(current_label)).otherwise(F.lit(earlier_label))


def date_parts(date: Column | str) -> dict[str, Column]:
    """Integer ``year``, ``month`` and ``day`` of a date."""
    d = F.col(date) if isinstance(date, str) else date
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def padded_day(day: Column | str) -> Column:
    d = F.col(day) if isinstance(day, str) else day
    return F.lpad(d.cast("string"), 2, "0")


def day_types(dates: DataFrame, date_col: str = "data", holidays: Sequence = tuple(defaults.HOLIDAYS)) -> DataFrame:
    """Tags every non-NULL date of a date dimension as weekend, holiday or working day."""
    d = F.col(date_col)
    return dates.where(d.isNotNull()).select(
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        padded_day(F.dayofmonth(d)).alias("day"),
        day_type(d, holidays).alias("day_type"),
    )


def date_ranges(dates: Iterable[_dt.date]) -> list[tuple[_dt.date, _dt.date]]:
    """A date set as sorted, non-overlapping runs of consecutive days."""
    runs: list[tuple[_dt.date, _dt.date]] = []
    for d in sorted(set(dates)):
        if runs and d == runs[-1][1] + _dt.timedelta(days=1):
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


def date_array(dates: Iterable[_dt.date]) -> Column:
    """A literal array of dates, built as one SQL expression (cheap for long calendars)."""
    items = ", ".join(f"DATE'{d.isoformat()}'" for d in sorted(set(dates)))
    return F.expr(f"CAST(array({items}) AS array<date>)")


def in_dates(date: Column | str, dates: Iterable[_dt.date] | None) -> Column:
    """Predicate keeping rows dated in a calendar; ``None`` keeps every row.

    The days are tested as runs of consecutive ones, within the range from the first to the last;
    Parquet and partition pruning can use both.
    """
    d = F.col(date) if isinstance(date, str) else date
    if dates is None:
        return F.lit(True)
    runs = date_ranges(dates)
    if not runs:
        return F.lit(False)
    tests = [d.between(F.lit(start), F.lit(end)) for start, end in runs]
    while len(tests) > 1:  # pairwise, so that many runs stay a shallow expression
        tests = [a | b for a, b in zip(tests[::2], tests[1::2])] + tests[len(tests) & ~1 :]
    return tests[0] if len(runs) == 1 else d.between(F.lit(runs[0][0]), F.lit(runs[-1][1])) & tests[0]
