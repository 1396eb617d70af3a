"""Chart labels: compact magnitudes and percentages.

Both are computed in decimal arithmetic so that half-to-even rounding is exact for the
integer counts they label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.rules import reusable

# Magnitude suffixes and their divisors, largest first.
SI_STEPS = [(1e12, "T"), (1e9, "G"), (1e6, "M"), (1e3, "K")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@reusable
def si_label(value: Column | str, decimals: int = 1) -> Column:
    """Compact magnitude label: ``1.5K``, ``1.0M``; with 0 decimals ``2M``.

    The value is rounded half-to-even to ``decimals``. Below 1,000 (negatives and
    fractions included) the rounded number is printed with no suffix. Otherwise it is
    divided by the largest of 1e3, 1e6, 1e9, 1e12 not above it, rounded again and
    printed with K, M, G or T. No thousands separators, no blanks.
    """
    v = _col(value).cast("decimal(26,6)")
    expr = None
    for div, suffix in SI_STEPS:
        scaled = F.concat(F.bround(v / F.lit(div).cast("decimal(13,0)"), decimals).cast("string"), F.lit(suffix))
        cond = v >= F.lit(div).cast("decimal(13,0)")
        expr = F.when(cond, scaled) if expr is None else expr.when(cond, scaled)
    plain = F.bround(v, decimals).cast(f"decimal(38,{decimals})").cast("string")
    return expr.otherwise(plain)


@reusable
def percent_label(share: Column | str, decimals: int = 1) -> Column:
    """``share`` x 100 rounded half-to-even, trailing ``.0`` dropped, plus ``%``.

    Ties are exact for decimal shares; see ``exact_share``.
    """
    pct = F.bround(_col(share) * 100, decimals)
    text = F.format_string(f"%.{decimals}f", pct.cast("double"))
    if decimals > 0:
        text = F.regexp_replace(text, r"\.0+$", "")
    return F.concat(text, F.lit("%"))


def exact_share(part: Column | str, total: Column | str) -> Column:
    """``part`` of ``total``, both whole numbers, as a decimal that keeps ties exact; NULL when the total is 0."""
    return F.try_divide(_col(part).cast("decimal(18,0)"), _col(total).cast("decimal(18,0)"))
