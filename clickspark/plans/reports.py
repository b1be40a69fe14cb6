"""Everyday reports on the event table: landing checks, mixes, revenue,
recent activity, freshness, one-pass KPIs, sketches and top values.

All of them are single aggregations (or top-N) that Spark runs with map-side
partial aggregation, so a hot key such as the guest user never reaches one
task with all of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions import (
    approx_distinct, approx_top_values, count_if, exact_type, hll_distinct, mean_price, readable_quantity,
    round_half_up, trunc_minute, utc_date, whole_seconds,
)
from clickspark.plans.sqltext import avg_price_half_up, instant, utc_date as sql_utc_date, utc_minute



def now_literal(now: dt.datetime | str | None = None):
    """``now`` as a timestamp column; defaults to the current time."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, str):
        return F.to_timestamp(F.lit(now.replace(" ", "T") + ("" if "+" in now or now.endswith("Z") else "Z")))
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.to_timestamp(F.lit(now.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")))


def landing_check(events: DataFrame) -> DataFrame:
    """Total rows and the newest event time: is data arriving?"""
    return events.agg(F.count(F.lit(1)).alias("rows"), F.max("event_time").alias("latest_event"))


LANDING_CHECK_SQL = """
SELECT count(*) AS rows, max(event_time) AS latest_event FROM clickstream_events
"""


def recent_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest events (a top-N, so no global sort is materialized)."""
    return (events.orderBy(F.col("event_time").desc(), F.col("event_id").desc())
            .limit(n)
            .select("event_time", "event_type", "user_id", "country", "url", "price"))


RECENT_EVENTS_SQL = """
SELECT event_time, event_type, user_id, country, url, price
FROM clickstream_events ORDER BY event_time DESC, event_id DESC LIMIT 20
"""


def event_mix(events: DataFrame) -> DataFrame:
    """Events per type as stored, largest first."""
    return (events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.col("events").desc(), F.col("event_type")))


EVENT_MIX_SQL = """
SELECT event_type, count(*) AS events FROM clickstream_events
GROUP BY event_type ORDER BY events DESC, event_type
"""


def revenue_by_country(events: DataFrame) -> DataFrame:
    """Purchase revenue and purchases per country, highest revenue first."""
    return (events.where(exact_type("purchase"))
            .groupBy("country")
            .agg(round_half_up(F.sum("price"), 2, 20).alias("revenue"),
                 F.count(F.lit(1)).alias("purchases"))
            .orderBy(F.col("revenue").desc(), F.col("country")))


REVENUE_BY_COUNTRY_SQL = """
SELECT country, CAST(round(sum(price), 2) AS DECIMAL(20,2)) AS revenue, count(*) AS purchases
FROM clickstream_events WHERE event_type = 'purchase'
GROUP BY country ORDER BY revenue DESC, country
"""


def events_per_minute(events: DataFrame, now=None, lookback_minutes: int = 60) -> DataFrame:
    """Events per minute since ``now - lookback``; empty minutes are absent.

    There is no upper bound, so future-dated rows count. The time filter is a
    plain comparison with a constant, which Parquet min/max statistics skip on.
    """
    since = now_literal(now) - F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES")
    return (events.where(F.col("event_time") >= since)
            .groupBy(trunc_minute("event_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("events"))
            .orderBy("minute"))


EVENTS_PER_MINUTE_LAST_HOUR_SQL = f"""
SELECT {utc_minute('event_time')} AS minute, count(*) AS events
FROM clickstream_events
WHERE event_time >= {instant('2024-05-01 00:00:00')} - INTERVAL 1 HOUR
GROUP BY 1 ORDER BY 1
"""


def stage_reach(events: DataFrame) -> DataFrame:
    """Distinct sessions that reached each stage, in any order.

    One aggregate per session (partially combined before the shuffle) and one
    sum, instead of three distinct-count expansions of the raw rows.
    """
    flags = events.groupBy("session_id").agg(
        F.max(exact_type("page_view").cast("int")).alias("v"),
        F.max(exact_type("add_to_cart").cast("int")).alias("c"),
        F.max(exact_type("purchase").cast("int")).alias("p"))
    return flags.agg(F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("viewed"),
                     F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("carted"),
                     F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("purchased"))


STAGE_REACH_SQL = """
SELECT count(DISTINCT CASE WHEN event_type = 'page_view' THEN session_id END) AS viewed,
       count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN session_id END) AS carted,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END) AS purchased
FROM clickstream_events
"""


def freshness(events: DataFrame, now=None) -> DataFrame:
    """Readable row count, newest event and whole seconds behind ``now``."""
    base = events.agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("latest_event"))
    return base.select(
        readable_quantity(F.col("n")).alias("total_rows"),
        "latest_event",
        (whole_seconds(now_literal(now)) - whole_seconds("latest_event")).cast("long").alias("seconds_behind"))


def kpi_summary(events: DataFrame) -> DataFrame:
    """One pass: events, approximate users and sessions, purchases, revenue, AOV."""
    purchase = exact_type("purchase")
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        approx_distinct("user_id").alias("unique_users"),
        approx_distinct("session_id").alias("sessions"),
        count_if(purchase).alias("purchases"),
        round_half_up(F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0)), 2, 20).alias("revenue"),
        mean_price(F.when(purchase, F.col("price"))).alias("avg_order_value"))


KPI_SUMMARY_SQL = f"""
SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(round(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0), 2) AS DECIMAL(20,2)) AS revenue,
       {avg_price_half_up("event_type = 'purchase'")} AS avg_order_value
FROM clickstream_events
"""


def distinct_comparison(events: DataFrame) -> DataFrame:
    """Exact distinct users and sessions beside theta and HyperLogLog estimates.

    The sketches run in their own aggregate so they are not evaluated over the
    row expansion Spark uses for several exact distinct counts.
    """
    exact = events.agg(F.count_distinct("user_id").alias("users_exact"),
                       F.count_distinct("session_id").alias("sessions_exact"))
    sketches = events.agg(approx_distinct("user_id").alias("users_approx"),
                          approx_distinct("session_id").alias("sessions_approx"),
                          hll_distinct("session_id").alias("sessions_hll"))
    return exact.crossJoin(sketches).select(
        "users_exact", "users_approx", "sessions_exact", "sessions_approx", "sessions_hll")


def top_values(events: DataFrame) -> DataFrame:
    """Top 5 pages, top 5 referrers and top 3 countries in one scan."""
    return events.agg(approx_top_values("url", 5).alias("top_pages"),
                      approx_top_values("referrer", 5).alias("top_referrers"),
                      approx_top_values("country", 3).alias("top_countries"))


def price_distribution(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count, mean and approximate p50/p90/p99 of positive prices per type."""
    return (events.where(F.col("price") > 0)
            .groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 mean_price(F.col("price")).alias("avg_price"),
                 F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("event_type", "n", "avg_price",
                    F.transform("q", lambda x: F.round(x.cast("double"), 2)).alias("p50_p90_p99"))
            .orderBy(F.col("n").desc(), F.col("event_type")))


def price_quantiles_exact(events: DataFrame) -> DataFrame:
    """Exact p50/p90/p99: the smallest price with at least ``p * n`` prices at or below it."""
    q = {p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY price)") for p in (0.5, 0.9, 0.99)}
    return (events.where(F.col("price") > 0)
            .groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 q[0.5].cast("double").alias("p50"), q[0.9].cast("double").alias("p90"),
                 q[0.99].cast("double").alias("p99")))


PRICE_QUANTILES_EXACT_SQL = """
SELECT event_type, count(*) AS n,
       CAST(quantile_disc(price, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_disc(price, 0.9) AS DOUBLE) AS p90,
       CAST(quantile_disc(price, 0.99) AS DOUBLE) AS p99
FROM clickstream_events WHERE price > 0 GROUP BY event_type
"""


def country_device_subtotals(events: DataFrame) -> DataFrame:
    """Counts per (country, device), per country, and overall.

    Subtotal rows have NULL keys and a ``grouping_id`` (1 per country, 3 for the
    total), because ``''`` is a real value here and cannot mark a subtotal.
    """
    return (events.rollup("country", "device")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("events"))
            .select("country", "device", "grouping_id", "events"))


COUNTRY_DEVICE_SUBTOTALS_SQL = """
SELECT country, device, CAST(grouping(country, device) AS INTEGER) AS grouping_id, count(*) AS events
FROM clickstream_events GROUP BY ROLLUP (country, device)
"""


def busiest_sessions(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sessions with the most rows, with first and last event times."""
    return (events.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event"))
            .orderBy(F.col("events").desc(), F.col("session_id"))
            .limit(n))


BUSIEST_SESSIONS_SQL = """
SELECT session_id, count(*) AS events, min(event_time) AS first_event, max(event_time) AS last_event
FROM clickstream_events GROUP BY session_id ORDER BY events DESC, session_id LIMIT 10
"""


def top_pages_by_country(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most visited urls per country.

    The rank filter lets Spark keep only the top ``k`` per country in each
    partition before the shuffle (a window group limit), so a dominant country
    with many distinct urls does not ship them all to one task.
    """
    counts = events.groupBy("country", "url").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("country").orderBy(F.col("events").desc(), F.col("url"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("country", F.col("rank").cast("int"), "url", "events"))


TOP_PAGES_BY_COUNTRY_SQL = """
SELECT country, CAST(rank AS INTEGER) AS rank, url, events FROM (
  SELECT country, url, count(*) AS events,
         row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, url) AS rank
  FROM clickstream_events GROUP BY country, url) WHERE rank <= 3
"""


def daily_kpis(events: DataFrame) -> DataFrame:
    """Per UTC day: events, exact users and sessions, purchases, revenue, AOV."""
    purchase = exact_type("purchase")
    return (events.groupBy(utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct("session_id").alias("sessions"),
                 count_if(purchase).alias("purchases"),
                 round_half_up(F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0)), 2, 20).alias("revenue"),
                 mean_price(F.when(purchase, F.col("price"))).alias("avg_order_value")))


DAILY_KPIS_SQL = f"""
SELECT {sql_utc_date('event_time')} AS day, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(round(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0), 2) AS DECIMAL(20,2)) AS revenue,
       {avg_price_half_up("event_type = 'purchase'")} AS avg_order_value
FROM clickstream_events GROUP BY 1
"""


def daily_active_users(events: DataFrame) -> DataFrame:
    """Approximate (theta sketch) and exact distinct users per UTC day."""
    days = events.select(utc_date("event_time").alias("day"), "user_id")
    # Apart, since an exact distinct count beside it would build a sketch for each user and day.
    exact = days.groupBy("day").agg(F.count_distinct("user_id").alias("users_exact"))
    sketched = days.groupBy(F.col("day").alias("sketched_day")).agg(approx_distinct("user_id").alias("users_approx"))
    return (exact.join(sketched, F.col("day").eqNullSafe(F.col("sketched_day")))
            .select("day", "users_approx", "users_exact"))


def raw_dashboard(events: DataFrame, n: int = 20) -> DataFrame:
    """Newest per-minute counts and revenue by type, straight from raw events."""
    from clickspark.plans.rollup import minute_rollup_of, newest_minutes
    return newest_minutes(minute_rollup_of(events), n)
