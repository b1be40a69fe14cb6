"""Distinct users and sessions for any span of hours, kept current without reading events again.

Distinct counts do not add up, but sketches of the values do: each load stores one
sketch of its users and one of its sessions for every UTC hour, and readers merge
those of the hours they ask for. A repeated value leaves a sketch as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.functions import utc_date, whole_seconds
from clickspark.streaming.partials import PartialTable

VISITOR_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("events", T.LongType()),
    T.StructField("users", T.BinaryType()), T.StructField("sessions", T.BinaryType())])
#: Sketches are exact up to 2^18 values, and off by 0.2% (standard error) beyond.
LG_ENTRIES = 18


def partial_visitors(events: DataFrame) -> DataFrame:
    """Events and sketches of users and sessions per UTC hour."""
    seconds = whole_seconds("event_time")
    return (events.groupBy(F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"))
            .agg(F.count("*").alias("events"), F.theta_sketch_agg("user_id", LG_ENTRIES).alias("users"),
                 F.theta_sketch_agg("session_id", LG_ENTRIES).alias("sessions")))


def _merged(partials: DataFrame, *keys: str) -> DataFrame:
    return partials.groupBy(*keys).agg(F.sum("events").alias("events"), F.theta_union_agg("users", LG_ENTRIES).alias("users"),
                                       F.theta_union_agg("sessions", LG_ENTRIES).alias("sessions"))


def visitor_table(spark: SparkSession, path: str) -> PartialTable:
    return PartialTable(spark, path, VISITOR_SCHEMA, lambda partials: _merged(partials, "hour"))


def count_visitors(hours: DataFrame, *keys: str) -> DataFrame:
    """Events, distinct users and distinct sessions of the hours under each key; ``hours`` are rows of the table."""
    return _merged(hours, *keys).select(*keys, "events", F.theta_sketch_estimate("users").cast("long").alias("users"),
                                        F.theta_sketch_estimate("sessions").cast("long").alias("sessions"))


def visitors_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Visitors per UTC day, per month and for all time (``grain``), with the first date of each period."""
    day = utc_date("hour")
    periods = F.array(F.struct(F.lit("day").alias("grain"), day.alias("start")),
                      F.struct(F.lit("month").alias("grain"), F.trunc(day, "month").alias("start")),
                      F.struct(F.lit("all").alias("grain"), F.lit(None).cast("date").alias("start")))
    hours = visitor_table(spark, path).partial_rows()
    return count_visitors(hours.select("events", "users", "sessions", F.explode(periods).alias("period"))
                          .select("events", "users", "sessions", "period.*"), "grain", "start")
