"""Ordered conversion funnel per key within a time window.

For each key (a session), the level is the largest ``i`` such that the key has
rows ``r1..ri`` of steps ``1..i`` with ``t(r1) <= ... <= t(ri)`` and
``t(ri) - t(r1) <= window_seconds``, where ``t`` is whole seconds. Any step-1
row may start a chain and rows of the same second may follow in step order.

How it runs without a self-join and without one task per hot key:

1. Step rows are reduced to distinct ``(key, step, second)``; repeats change
   nothing, and the reduction is a map-side-combined aggregate, so even a key
   holding a third of all rows shrinks to at most ``steps * seconds`` rows.
2. Time is cut into buckets of several windows. A chain that ends in bucket
   ``b`` starts in ``b`` or within one window before it, so non-final step
   rows in the last window of a bucket are also copied into the next bucket,
   and each ``(key, bucket)`` is solved alone.
3. Inside a bucket one window, ordered by second with a RANGE frame up to the
   current second (same-second rows are peers), carries the latest usable
   anchor: ``a1`` is the newest step-1 second so far, ``a(i)`` the newest
   ``a(i-1)`` seen on a step-``i`` row within the window. The latest anchor is
   always the best one, as it leaves the most time for later steps.
4. The deepest level per key is a max over buckets. Rows that are not steps
   are reduced in the same pass to one level-0 row per key, so keys without
   step rows are kept and the events are scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions.time import whole_seconds
from clickspark.schema import FUNNEL_STEPS

# Time buckets span this many windows: only rows in a bucket's last window
# can start a chain that ends in the next bucket, so only they are copied.
BUCKET_WINDOWS = 8


def funnel_levels(events: DataFrame, window_seconds: int = 3600, key: str = "session_id",
                  steps: Sequence[str] = FUNNEL_STEPS, step_column: str = "event_type",
                  time_column: str = "event_time",
                  first_of: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``key`` with its funnel ``level`` (0 to ``len(steps)``).

    ``first_of`` names columns whose value on the key's earliest row (by time,
    then ``event_id``, then the value) is returned beside the level, e.g. the
    device a session started on.
    """
    if window_seconds < 0:
        raise ValueError("window_seconds must be >= 0")
    n = len(steps)
    width = max(int(window_seconds), 1) * BUCKET_WINDOWS

    step_index = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(steps, start=1))):
        step_index = F.when(F.col(step_column) == F.lit(name), F.lit(i)).otherwise(step_index)

    # One scan: rows that are not steps collapse to one (key, 0, NULL) row per
    # key, which keeps keys without steps at level 0.
    is_step = F.col(step_column).isin(list(steps))
    rows = events.select(F.col(key).alias("k"),
                         F.when(is_step, step_index).otherwise(F.lit(0)).alias("s"),
                         F.when(is_step, whole_seconds(time_column)).alias("t"),
                         *[F.struct(F.col(time_column).alias("t"), F.col("event_id").alias("id"),
                                    F.col(c).alias("v")).alias(f"first_{c}") for c in first_of])
    if first_of:
        step_rows = rows.groupBy("k", "s", "t").agg(*[F.min(f"first_{c}").alias(f"first_{c}") for c in first_of])
    else:
        step_rows = rows.distinct()

    bucket = F.floor(F.col("t") / F.lit(width)).cast("long")
    reaches_next = (F.col("s") > 0) & (F.col("s") < F.lit(n)) & \
        (F.pmod(F.col("t"), F.lit(width)) >= F.lit(width - int(window_seconds)))
    carried = step_rows.withColumn(
        "b", F.explode(F.when(reaches_next, F.array(bucket, bucket + 1)).otherwise(F.array(bucket))))

    w = (Window.partitionBy("k", "b").orderBy("t")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    solved = carried.withColumn("a1", F.max(F.when(F.col("s") == 1, F.col("t"))).over(w))
    level = F.when(F.col("s") == 1, F.lit(1)).otherwise(F.lit(0))
    for i in range(2, n + 1):
        prev = F.col(f"a{i - 1}")
        usable = (F.col("s") == i) & prev.isNotNull() & (F.col("t") - prev <= F.lit(window_seconds))
        solved = solved.withColumn(f"c{i}", F.when(usable, prev))
        solved = solved.withColumn(f"a{i}", F.max(F.col(f"c{i}")).over(w))
        level = F.when(F.col(f"c{i}").isNotNull(), F.lit(i)).otherwise(level)

    combined = solved.select(F.col("k"), level.alias("level"), *[f"first_{c}" for c in first_of])
    aggs = [F.max("level").cast("int").alias("level")]
    aggs += [F.min(f"first_{c}").getField("v").alias(c) for c in first_of]
    return combined.groupBy(F.col("k").alias(key)).agg(*aggs)
