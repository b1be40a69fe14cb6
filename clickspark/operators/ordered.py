"""Prefix counts over a descending order, computed in parallel.

A running sum over an unpartitioned window puts every row in one task. Here
the rows (one per distinct value) are cut into ranges of roughly equal size by
approximate quantiles, each range is summed in its own task, and the small
table of range totals supplies each range's starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def descending_prefix_counts(df: DataFrame, value: str, weight: str, ranges: int | None = None,
                             output: str = "before") -> DataFrame:
    """Add ``output``: the total ``weight`` of rows whose ``value`` is strictly larger.

    ``df`` must hold one row per distinct ``value``. The range table has at most
    ``ranges`` rows, which bounds what is broadcast; by default there are as many
    ranges as the session has shuffle partitions.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = df.agg(F.percentile_approx(F.col(value), probs, 10_000).alias("cuts"))
    ranged = df.crossJoin(F.broadcast(cuts)).withColumn(
        "_range", F.size(F.filter(F.col("cuts"), lambda c: c > F.col(value)))).drop("cuts")

    totals = ranged.groupBy("_range").agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_total").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))

    inside = Window.partitionBy("_range").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(output, F.col("_offset") + F.col("_local"))
            .drop("_range", "_offset", "_local"))
