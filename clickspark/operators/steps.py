"""Position and gap of every row within its key, without one task per key.

A window over a whole key puts a hot key (a crawler session, a guest user) in
one task. Instead rows are numbered inside ``(key, minute)`` buckets, bucket
sizes are turned into offsets with a second window over the much smaller
per-bucket summaries, and the offsets are joined back on ``(key, minute)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions.time import whole_seconds


def number_within(rows: DataFrame, key: str, order_by: Sequence[str],
                  time_column: str = "event_time") -> DataFrame:
    """Add ``step`` (1-based position in ``order_by`` within ``key``) and
    ``secs_since_prev`` (whole seconds since the previous row, NULL at step 1).

    ``order_by`` must start with ``time_column``.
    """
    if order_by[0] != time_column:
        raise ValueError("the order must start with the time column")
    secs = whole_seconds(time_column)
    bucketed = rows.withColumn("_minute", F.floor(secs / F.lit(60)).cast("long"))

    w = Window.partitionBy(key, "_minute").orderBy(*order_by)
    local = (bucketed
             .withColumn("_rn", F.row_number().over(w))
             .withColumn("_prev", F.lag(time_column).over(w)))

    # Bucket sizes straight from the rows: a map-side-combined aggregate, so the
    # window above is not computed a second time for them.
    sizes = bucketed.groupBy(key, "_minute").agg(
        F.count(F.lit(1)).alias("_n"), F.max(time_column).alias("_last"))
    wk = Window.partitionBy(key).orderBy("_minute")
    offsets = sizes.select(
        key, "_minute",
        F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(wk).alias("_bucket_prev"))

    joined = local.join(offsets, [key, "_minute"], "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_bucket_prev"))
    return (joined
            .withColumn("step", (F.col("_offset") + F.col("_rn")).cast("int"))
            .withColumn("secs_since_prev", (secs - whole_seconds(prev)).cast("long"))
            .drop("_minute", "_rn", "_prev", "_offset", "_bucket_prev"))
