"""Each user's latest page, device and time plus event count, kept current.

The state is a merge-on-read table: every micro-batch upserts by writing one
partial row per user seen in the batch under the batch's tag, and readers (or
a compaction) merge partial rows per ``user_id``: the latest row wins by
``(event_time, event_id, url, device)`` and counts add up. A batch costs work
proportional to the batch, not to the whole state, and a replay replaces its
own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.streaming.partials import PartialTable

STATE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("last_event_id", T.StringType()),
    T.StructField("last_page", T.StringType()),
    T.StructField("last_device", T.StringType()),
    T.StructField("events", T.LongType()),
])


def partial_state(events: DataFrame) -> DataFrame:
    """One partial state row per user in ``events``."""
    latest = F.max(F.struct(F.col("event_time").alias("t"), F.col("event_id").alias("i"),
                            F.col("url").alias("u"), F.col("device").alias("d")))
    return (events.groupBy("user_id").agg(latest.alias("s"), F.count(F.lit(1)).alias("events"))
            .select("user_id", F.col("s.t").alias("last_seen"), F.col("s.i").alias("last_event_id"),
                    F.col("s.u").alias("last_page"), F.col("s.d").alias("last_device"), "events"))


def merge_state(partials: DataFrame) -> DataFrame:
    latest = F.max(F.struct(F.col("last_seen").alias("t"), F.col("last_event_id").alias("i"),
                            F.col("last_page").alias("u"), F.col("last_device").alias("d")))
    merged = partials.groupBy("user_id").agg(latest.alias("s"), F.sum("events").cast("long").alias("events"))
    return merged.select("user_id", F.col("s.t").alias("last_seen"), F.col("s.i").alias("last_event_id"),
                         F.col("s.u").alias("last_page"), F.col("s.d").alias("last_device"), "events")


def state_table(spark: SparkSession, path: str) -> PartialTable:
    return PartialTable(spark, path, STATE_SCHEMA, merge_state)


def read_user_state(spark: SparkSession, path: str) -> DataFrame:
    """The current state: ``user_id, last_page, last_device, last_seen, events``."""
    return state_table(spark, path).read().select("user_id", "last_page", "last_device", "last_seen", "events")


def erase_users(spark: SparkSession, path: str, users: DataFrame) -> None:
    """Remove the users in the first column of ``users`` from the state, and all files that still hold them."""
    listed = users.select(F.col(f"`{users.columns[0]}`").cast("long").alias("user_id")).distinct()
    state = state_table(spark, path)
    state.compact(lambda rows: rows.join(listed, "user_id", "left_anti"))
    state.purge()
