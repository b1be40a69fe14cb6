"""Gap filling for time series.

Aggregate first, then left-join the aggregate onto a spine of every bucket, so
the join input is one row per bucket rather than one per event. Spines are
generated by Spark from the bounds, day by day and then per step inside each
day, so a long range never becomes one huge array in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: str, end: str, name: str = "day") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive (ISO dates)."""
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))
    return spark.range(1).select(F.explode(days).alias(name))


def fill_gaps(aggregated: DataFrame, time_column: str, step_seconds: int,
              fill: dict[str, Column], start: Column | None = None,
              end: Column | None = None) -> DataFrame:
    """Add a row for every missing bucket between the first and last bucket.

    ``aggregated`` has one row per bucket start in ``time_column`` (aligned to
    ``step_seconds`` since the epoch). ``fill`` maps value columns to the value
    used in empty buckets. ``start``/``end`` widen the range to fixed bounds.
    Empty input with no fixed bounds gives no rows.
    """
    secs = F.unix_seconds(F.col(time_column))
    bounds = aggregated.agg(F.min(secs).alias("lo"), F.max(secs).alias("hi"))
    if start is not None:
        bounds = bounds.withColumn("lo", F.unix_seconds(start))
    if end is not None:
        bounds = bounds.withColumn("hi", F.unix_seconds(end))
    bounds = bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull())

    day = 86_400
    days = bounds.select(
        "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / day) * day, F.floor(F.col("hi") / day) * day,
                             F.lit(day).cast("long"))).alias("d"))
    first = F.greatest(F.col("lo"), F.col("d") + F.pmod(F.col("lo") - F.col("d"), F.lit(step_seconds)))
    last = F.least(F.col("hi"), F.col("d") + F.lit(day - 1))
    spine = (days.repartition("d")
             .where(first <= last)
             .select(F.explode(F.sequence(first, last, F.lit(step_seconds).cast("long"))).alias("_s"))
             .select(F.timestamp_seconds("_s").alias(time_column)))

    filled = spine.join(aggregated, time_column, "left")
    return filled.select(time_column, *[
        F.coalesce(F.col(c), value).alias(c) for c, value in fill.items()])
