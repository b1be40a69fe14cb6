"""Counting "first, directly followed by then" matches in time order.

Rows matching ``first`` or ``then`` (mutually exclusive conditions) form one
sequence per key, ordered by the given columns. A match is a ``then`` row whose
immediate predecessor is a ``first`` row, which counts non-overlapping
occurrences of the pattern "first, later then".

The ordered scan is split so that no task holds a whole key or, without a key,
the whole table:

1. Rows are cut into buckets of a minute, or of a second without a key (time
   leads the order, so buckets are contiguous runs of the sequence). A window per
   ``(key, bucket)`` finds the matches inside it and its first and last kinds.
2. Bucket summaries ``(first kind, last kind, matches)`` compose in order:
   ``a + b`` adds one match when ``a`` ends with ``first`` and ``b`` starts
   with ``then``. With a key they are folded per key (bounded by the key's
   active minutes); without one, per day and then over the days, so no array
   grows beyond seconds per day or days of history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions.time import whole_seconds

_FIRST, _THEN = 1, 2


def _fold(summaries: Column) -> Column:
    """Compose sorted ``(pos, f, l, m)`` summaries into one ``(f, l, m)``."""
    init = F.struct(F.lit(None).cast("int").alias("f"), F.lit(None).cast("int").alias("l"),
                    F.lit(0).cast("long").alias("m"))

    def merge(acc, x):
        joined = F.when((acc["l"] == F.lit(_FIRST)) & (x["f"] == F.lit(_THEN)), F.lit(1)).otherwise(F.lit(0))
        return F.struct(F.coalesce(acc["f"], x["f"]).alias("f"), F.coalesce(x["l"], acc["l"]).alias("l"),
                        (acc["m"] + x["m"] + joined).cast("long").alias("m"))

    return F.aggregate(F.array_sort(summaries), init, merge)


def sequence_matches(events: DataFrame, first: Column, then: Column,
                     order_by: Sequence[str] = ("event_time", "event_id", "event_type"),
                     key: str | None = None, time_column: str = "event_time",
                     output: str = "matches") -> DataFrame:
    """Matches per distinct ``key`` (every key kept, 0 if none), or one row without a key."""
    keys = [key] if key else []
    kind = F.when(first, F.lit(_FIRST)).when(then, F.lit(_THEN))
    width = 60 if key else 1
    rows = (events.where(first | then)
            .select(*keys, *[c for c in order_by if c not in keys],
                    kind.alias("kind"),
                    F.floor(whole_seconds(time_column) / F.lit(width)).cast("long").alias("bucket")))

    w = Window.partitionBy(*keys, "bucket").orderBy(*order_by)
    prev = F.lag("kind").over(w)
    marked = rows.withColumn(
        "hit", F.when((F.col("kind") == F.lit(_THEN)) & (prev == F.lit(_FIRST)), F.lit(1)).otherwise(F.lit(0)))
    order_struct = F.struct(*[F.col(c) for c in order_by])
    per_bucket = marked.groupBy(*keys, "bucket").agg(
        F.min_by("kind", order_struct).alias("f"),
        F.max_by("kind", order_struct).alias("l"),
        F.sum("hit").cast("long").alias("m"))

    bucket_struct = F.struct("bucket", "f", "l", "m")
    if key:
        # Per key, the summaries are bounded by the key's active minutes,
        # so they fold in one step; every key joins the same aggregate so keys
        # without matching rows are kept with 0.
        every_key = events.select(F.col(key))
        folded = (per_bucket.select(key, bucket_struct.alias("d"))
                  .unionByName(every_key, allowMissingColumns=True)
                  .groupBy(key).agg(_fold(F.collect_list("d")).alias("s")))
        return folded.select(key, F.coalesce(F.col("s.m"), F.lit(0)).cast("long").alias(output))

    per_day = (per_bucket
               .withColumn("day", F.floor(F.col("bucket") / F.lit(86_400)).cast("long"))
               .groupBy("day")
               .agg(_fold(F.collect_list(bucket_struct)).alias("s"))
               .select("day", "s.f", "s.l", "s.m"))
    total = per_day.agg(_fold(F.collect_list(F.struct("day", "f", "l", "m"))).alias("s"))
    return total.select(F.coalesce(F.col("s.m"), F.lit(0)).cast("long").alias(output))
