"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_median(rows: DataFrame, groups: Sequence[str], value: str, width: int) -> DataFrame:
    """The exact ``median`` of a bigint column for each group; for an even number of values, the mean of the middle two.

    NULL values don't count; a group without any other value gives no row. Spark's own median keeps all different
    values of a group in one task. Here values are counted in buckets of ``width``, and only the
    bucket or two in the middle are sorted, so that a task holds the group's buckets or one bucket's values.
    """
    values = rows.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_value"))
    # Equal values travel as one row with their number.
    counted = values.groupBy(*groups, "_value").agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("_bucket", F.floor(F.col("_value") / width))
    buckets = counted.groupBy(*groups, "_bucket").agg(F.sum("_n").alias("_in"))
    group = Window.partitionBy(*groups)
    buckets = buckets.withColumns({
        "_all": F.sum("_in").over(group),
        "_before": F.sum("_in").over(group.orderBy("_bucket")) - F.col("_in"),
    })
    # Ranks of the middle two, from 1; the same one twice for an odd number.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = buckets.where((F.col("_before") < high) & (F.col("_before") + F.col("_in") >= low))
    named = middle.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_bucket").alias("_b"), "_all", "_before")
    same = F.col("_bucket") == F.col("_b")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    inside = counted.join(named, same)
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*groups, "_bucket").orderBy("_value"))
    inside = inside.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)

    def at(rank):
        return F.max(F.when((F.col("_first") <= rank) & (rank <= F.col("_last")), F.col("_value")))

    return inside.groupBy(*groups).agg(((at(low) + at(high)) / 2).alias("median"))
