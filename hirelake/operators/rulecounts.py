"""Counting rows under several overlapping rules in one scan.

Each rule is a condition and an origin expression. A row yields one (rule, origin)
element per rule it meets; the elements are exploded and counted. The explode and
the partial aggregate run in the scan's stage, so the shuffle carries only partial
counts, and the table is read once however many rules there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_matches(df: DataFrame, rules: Sequence[tuple[Column, Column]], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, rule it meets) with ``rule`` (1-based) and ``origin``.

    An origin may be NULL; the rule still counts.
    """
    elements = [
        F.when(cond, F.struct(F.lit(i + 1).alias("rule"), origin.cast("string").alias("origin")))
        for i, (cond, origin) in enumerate(rules)
    ]
    matched = df.select(*keep, F.explode(F.array_compact(F.array(*elements))).alias("_m"))
    return matched.select(*keep, "_m.rule", "_m.origin")


def multi_rule_counts(
    df: DataFrame, rules: Sequence[tuple[Column, Column]], keep: Sequence[str], groups: Sequence[str], name: str
) -> DataFrame:
    """Counts rule matches per group; a row counts once per rule it meets."""
    return rule_matches(df, rules, keep).groupBy(*groups).agg(F.count(F.lit(1)).alias(name))
