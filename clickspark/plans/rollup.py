"""The per-minute rollup: building partial rows, reading them, reconciling.

The rollup holds partial sums per ``(minute, event_type)``; a key may have
several rows (one per micro-batch, backfill or rebuild) and readers add them
up, so the answer never depends on how rows were split or merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.functions import trunc_minute
from clickspark.plans.reports import now_literal
from clickspark.plans.sqltext import instant, utc_minute
from clickspark.schema import REVENUE_TYPE

ROLLUP_COLUMNS = ["minute", "event_type", "events", "revenue"]


def minute_rollup_of(events: DataFrame) -> DataFrame:
    """Rows per UTC minute and event type as stored, with the price sum of
    every type (cart value included, as the rollup has always counted it)."""
    return (events.groupBy(trunc_minute("event_time").alias("minute"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum("price"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue")))


def read_minute_rollup(rollup: DataFrame) -> DataFrame:
    """Sum partial rows into one row per ``(minute, event_type)``."""
    return (rollup.groupBy("minute", "event_type")
            .agg(F.sum("events").cast("long").alias("events"),
                 F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")))


READ_MINUTE_ROLLUP_SQL = """
SELECT minute, event_type, CAST(sum(events) AS BIGINT) AS events,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM minute_rollup GROUP BY minute, event_type
"""

RAW_MINUTE_ROLLUP_SQL = f"""
SELECT {utc_minute('event_time')} AS minute, event_type, count(*) AS events,
       CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM clickstream_events GROUP BY 1, 2
"""


def newest_minutes(summed: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` by minute (newest first), then events, then event type."""
    return (summed.orderBy(F.col("minute").desc(), F.col("events").desc(), F.col("event_type"))
            .limit(n).select(*ROLLUP_COLUMNS))


def rollup_dashboard(rollup: DataFrame, n: int = 20) -> DataFrame:
    """Newest per-minute counts and revenue from the pre-aggregated rollup."""
    return newest_minutes(read_minute_rollup(rollup), n)


ROLLUP_DASHBOARD_SQL = f"""
SELECT * FROM ({READ_MINUTE_ROLLUP_SQL}) ORDER BY minute DESC, events DESC, event_type LIMIT 20
"""

RAW_DASHBOARD_SQL = f"""
SELECT * FROM ({RAW_MINUTE_ROLLUP_SQL}) ORDER BY minute DESC, events DESC, event_type LIMIT 20
"""


def hourly_rollup(rollup: DataFrame) -> DataFrame:
    """Hour-level counts and revenue per event type, read from the minute rollup.

    Partial rows are reduced straight to hours in one aggregate; the result is
    what the raw events give per UTC hour when the rollup ties out.
    """
    secs = F.unix_seconds("minute")
    return (rollup.groupBy(F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600))).alias("hour"), "event_type")
            .agg(F.sum("events").cast("long").alias("events"),
                 F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")))


HOURLY_ROLLUP_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', minute))) AS hour, event_type,
       CAST(sum(events) AS BIGINT) AS events, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM minute_rollup GROUP BY 1, 2
"""


def reconcile(events: DataFrame, rollup: DataFrame, since=None) -> DataFrame:
    """Keys where the rollup and the raw aggregate disagree.

    Both sides are reduced to one row per key before the full outer join, so
    the join input is bounded by the number of minutes, not of events. With
    ``since``, only minutes starting strictly after it are compared.
    """
    raw = minute_rollup_of(events).select(
        "minute", "event_type", F.col("events").alias("raw_events"), F.col("revenue").alias("raw_revenue"))
    summed = read_minute_rollup(rollup).select(
        "minute", "event_type", F.col("events").alias("rollup_events"),
        F.col("revenue").alias("rollup_revenue"))
    if since is not None:
        raw = raw.where(F.col("minute") > since)
        summed = summed.where(F.col("minute") > since)
    joined = raw.join(summed, ["minute", "event_type"], "full_outer")
    same = (F.col("raw_events").eqNullSafe(F.col("rollup_events"))
            & F.col("raw_revenue").eqNullSafe(F.col("rollup_revenue")))
    return joined.where(~same).select(
        "minute", "event_type", "raw_events", "raw_revenue", "rollup_events", "rollup_revenue")


RECONCILE_MINUTE_ROLLUP_SQL = f"""
SELECT coalesce(r.minute, m.minute) AS minute, coalesce(r.event_type, m.event_type) AS event_type,
       r.events AS raw_events, r.revenue AS raw_revenue,
       m.events AS rollup_events, m.revenue AS rollup_revenue
FROM ({RAW_MINUTE_ROLLUP_SQL}) r
FULL OUTER JOIN ({READ_MINUTE_ROLLUP_SQL}) m ON r.minute = m.minute AND r.event_type = m.event_type
WHERE r.events IS DISTINCT FROM m.events OR r.revenue IS DISTINCT FROM m.revenue
"""


def reconcile_retained(events: DataFrame, rollup: DataFrame, now=None, days: int = 90) -> DataFrame:
    """Reconcile after retention: the raw side loses rows whose second-truncated
    time plus ``days`` is at or before ``now``; only minutes starting strictly
    after ``now - days`` are compared, as the cutoff minute is partly expired."""
    from clickspark.sources.event_table import retained
    cutoff = now_literal(now) - F.expr(f"INTERVAL {int(days)} DAYS")
    return reconcile(retained(events, now, days), rollup, since=cutoff)


RECONCILE_RETAINED_MINUTES_SQL = f"""
WITH raw AS (
  SELECT {utc_minute('event_time')} AS minute, event_type, count(*) AS events,
         CAST(sum(price) AS DECIMAL(18,2)) AS revenue
  FROM clickstream_events
  WHERE date_trunc('second', event_time) + INTERVAL 90 DAY > {instant('2024-05-01 00:00:00')}
  GROUP BY 1, 2),
roll AS ({READ_MINUTE_ROLLUP_SQL}),
r AS (SELECT * FROM raw WHERE minute > {instant('2024-05-01 00:00:00')} - INTERVAL 90 DAY),
m AS (SELECT * FROM roll WHERE minute > {instant('2024-05-01 00:00:00')} - INTERVAL 90 DAY)
SELECT coalesce(r.minute, m.minute) AS minute, coalesce(r.event_type, m.event_type) AS event_type,
       r.events AS raw_events, r.revenue AS raw_revenue,
       m.events AS rollup_events, m.revenue AS rollup_revenue
FROM r FULL OUTER JOIN m ON r.minute = m.minute AND r.event_type = m.event_type
WHERE r.events IS DISTINCT FROM m.events OR r.revenue IS DISTINCT FROM m.revenue
"""
