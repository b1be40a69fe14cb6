"""Gap-free time series of events and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.functions import count_if, exact_type, trunc_minute, utc_date, utc_day_range
from clickspark.operators import date_spine, fill_gaps
from clickspark.plans.reports import now_literal
from clickspark.plans.sqltext import instant, utc_date as sql_utc_date, utc_minute


def minute_series(events: DataFrame, now=None, lookback_minutes: int = 60) -> DataFrame:
    """Events and purchases per minute since ``now - lookback`` (no upper bound),
    every minute from the first to the last non-empty one, empty ones as 0."""
    since = now_literal(now) - F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES")
    per_minute = (events.where(F.col("event_time") >= since)
                  .groupBy(trunc_minute("event_time").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("events"), count_if(exact_type("purchase")).alias("purchases")))
    return fill_gaps(per_minute, "minute", 60, {"events": F.lit(0).cast("long"),
                                                "purchases": F.lit(0).cast("long")}).orderBy("minute")


MINUTE_SERIES_LAST_HOUR_SQL = f"""
WITH m AS (
  SELECT {utc_minute('event_time')} AS minute, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM clickstream_events WHERE event_time >= {instant('2024-05-01 00:00:00')} - INTERVAL 1 HOUR GROUP BY 1),
s AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM m)
SELECT s.minute, coalesce(m.events, 0) AS events, coalesce(m.purchases, 0) AS purchases
FROM s LEFT JOIN m USING (minute) ORDER BY minute
"""


def daily_series(events: DataFrame, start: str = "2024-02-01", end: str = "2024-04-30") -> DataFrame:
    """Events and purchases for every UTC date from ``start`` to ``end``, zeros included."""
    day = utc_date("event_time")
    per_day = (events.where(utc_day_range("event_time", start, end))
               .groupBy(day.alias("day"))
               .agg(F.count(F.lit(1)).alias("events"), count_if(exact_type("purchase")).alias("purchases")))
    return (date_spine(events.sparkSession, start, end).join(per_day, "day", "left")
            .select("day", F.coalesce("events", F.lit(0)).alias("events"),
                    F.coalesce("purchases", F.lit(0)).alias("purchases"))
            .orderBy("day"))


DAILY_EVENT_SERIES_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-02-01', DATE '2024-05-01', INTERVAL 1 DAY) t(d)),
agg AS (SELECT {sql_utc_date('event_time')} AS day, count(*) AS events,
               count(*) FILTER (WHERE event_type = 'purchase') AS purchases
        FROM clickstream_events GROUP BY 1)
SELECT days.day, coalesce(events, 0) AS events, coalesce(purchases, 0) AS purchases
FROM days LEFT JOIN agg USING (day) ORDER BY day
"""
