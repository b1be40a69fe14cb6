"""How the topic delivers: redelivered messages and event lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.sources.wire import decode


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Messages sent more than once: the same key and value at several offsets.

    Hashes are counted first, so only messages that may repeat are compared in
    full. Both are map-side-combined aggregates, so even a message repeated very
    many times never reaches one task row by row.
    """
    digest = F.xxhash64("key", "value")
    repeated = (messages.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("digest"))
    return (messages.withColumn("digest", digest).join(repeated, "digest", "left_semi").groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("partition").alias("partitions"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen"))
            .where(F.col("copies") > 1))


REDELIVERED_MESSAGES_SQL = """
SELECT key, value, count(*) AS copies, count(DISTINCT partition) AS partitions,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM event_messages GROUP BY key, value HAVING count(*) > 1
"""


def message_lateness(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic partition, how late accepted events reach the broker.

    Lateness is whole seconds of broker time minus whole seconds of event
    time. Counts of events over an hour, over a day and over 90 days late (the
    last would already be past retention when they land), approximate p50 and
    p99 (a mergeable quantile summary) and the maximum.
    """
    accepted = decode(messages).where(F.col("reason").isNull())
    late = accepted.select("partition", (F.unix_seconds("broker_time") - F.unix_seconds("event_time"))
                           .alias("lateness_seconds"))
    q = F.percentile_approx("lateness_seconds", [0.5, 0.99], accuracy)
    return (late.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum((F.col("lateness_seconds") > 3600).cast("long")).alias("over_1_hour"),
                 F.sum((F.col("lateness_seconds") > 86_400).cast("long")).alias("over_1_day"),
                 F.sum((F.col("lateness_seconds") > 90 * 86_400).cast("long")).alias("over_90_days"),
                 q.alias("q"), F.max("lateness_seconds").alias("max_seconds"))
            .select("partition", "events", "over_1_hour", "over_1_day", "over_90_days",
                    F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p99_seconds"), "max_seconds"))


OFFSET_BUCKET = 1 << 20


def offset_gaps(messages: DataFrame, bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    """Ranges of offsets missing inside each topic partition.

    A partition can hold a large share of all messages, so offsets are cut
    into buckets (2^20 offsets by default): gaps inside a bucket come from a window per
    ``(partition, bucket)``, and gaps between buckets from a window over the
    bucket summaries (one row per bucket), so no task holds a whole partition.
    """
    from pyspark.sql import Window
    rows = messages.select("partition", "offset",
                           F.floor(F.col("offset") / F.lit(bucket_size)).cast("long").alias("bucket"))
    w = Window.partitionBy("partition", "bucket").orderBy("offset")
    inside = (rows.withColumn("prev", F.lag("offset").over(w))
              .where(F.col("offset") - F.col("prev") > 1)
              .select("partition", (F.col("prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end")))
    buckets = rows.groupBy("partition", "bucket").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wb = Window.partitionBy("partition").orderBy("bucket")
    between = (buckets.withColumn("prev_hi", F.lag("hi").over(wb))
               .where(F.col("lo") - F.col("prev_hi") > 1)
               .select("partition", (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end")))
    return (inside.unionByName(between)
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)
            .orderBy("partition", "gap_start"))


OFFSET_GAPS_SQL = """
SELECT partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT partition, "offset", lag("offset") OVER (PARTITION BY partition ORDER BY "offset") AS prev
      FROM event_messages)
WHERE "offset" - prev > 1 ORDER BY partition, gap_start
"""
