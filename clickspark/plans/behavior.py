"""Behavioral questions: funnels, sequences, retention, session timelines and
each user's latest state.

None of these uses a self-join. Per-session and per-user work is keyed so that
Spark shuffles once per key, and the operators split hot keys (a crawler
session, the guest user 0) into time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions import exact_type, utc_date
from clickspark.operators import funnel_levels, number_within, sequence_matches
from clickspark.plans.sqltext import utc_date as sql_utc_date

STEP_ORDER = ["event_time", "event_id", "event_type", "url"]


def _percent(part, whole) -> F.Column:
    """``100 * part / whole`` rounded half up to one decimal, as a double.

    Computed as ``floor((2000 * part + whole) / (2 * whole)) / 10`` on integers,
    which rounds exactly where a scaled decimal could lose the last digit.
    """
    tenths = F.floor((F.lit(2000) * part.cast("long") + whole.cast("long"))
                     / (F.lit(2) * whole.cast("long")))
    return (tenths / F.lit(10)).cast("double")


def session_funnel_levels(events: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Per session, the longest prefix of view, cart, purchase done in order within the window."""
    return funnel_levels(events, window_seconds)


def funnel_report(events: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Sessions by deepest funnel level with their percent of all sessions."""
    per_level = funnel_levels(events, window_seconds).groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"))
    # At most one row per level reaches this window.
    total = F.sum("sessions").over(Window.partitionBy())
    return (per_level.select(F.col("level").cast("int"), "sessions",
                             _percent(F.col("sessions"), total).alias("pct_of_sessions"))
            .orderBy("level"))


def funnel_by(events: DataFrame, column: str, window_seconds: int = 3600,
              pct_name: str | None = None) -> DataFrame:
    """Funnel levels split by the value of ``column`` on each session's first row."""
    levels = funnel_levels(events, window_seconds, first_of=[column])
    per = levels.groupBy(column, "level").agg(F.count(F.lit(1)).alias("sessions"))
    # One row per (value, level): at most four per value reach this window.
    total = F.sum("sessions").over(Window.partitionBy(column))
    return per.select(column, F.col("level").cast("int"), "sessions",
                      _percent(F.col("sessions"), total).alias(pct_name or f"pct_of_{column}"))


def funnel_by_device(events: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Funnel levels split by the device each session started on."""
    return funnel_by(events, "device", window_seconds)


def funnel_by_referrer(events: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Funnel levels split by the referrer each session started from ('' is direct)."""
    return funnel_by(events, "referrer", window_seconds)


def view_then_purchase(events: DataFrame) -> DataFrame:
    """Page views directly followed by a purchase, over the whole table in time order."""
    return sequence_matches(events, exact_type("page_view"), exact_type("purchase"),
                            output="view_then_purchase_sequences")


def view_then_purchase_by_session(events: DataFrame) -> DataFrame:
    """The same count within each session; every session kept, 0 if none."""
    return sequence_matches(events, exact_type("page_view"), exact_type("purchase"),
                            key="session_id", output="sequences")


VIEW_THEN_PURCHASE_SQL = """
SELECT count(*) FILTER (WHERE event_type = 'purchase' AND prev = 'page_view') AS view_then_purchase_sequences
FROM (SELECT event_type,
             lag(event_type) OVER (ORDER BY event_time, event_id, event_type) AS prev
      FROM clickstream_events WHERE event_type IN ('page_view', 'purchase'))
"""

VIEW_THEN_PURCHASE_BY_SESSION_SQL = """
SELECT s.session_id, coalesce(m.sequences, 0) AS sequences
FROM (SELECT DISTINCT session_id FROM clickstream_events) s
LEFT JOIN (
  SELECT session_id, count(*) FILTER (WHERE event_type = 'purchase' AND prev = 'page_view') AS sequences
  FROM (SELECT session_id, event_type,
               lag(event_type) OVER (PARTITION BY session_id ORDER BY event_time, event_id, event_type) AS prev
        FROM clickstream_events WHERE event_type IN ('page_view', 'purchase'))
  GROUP BY session_id) m USING (session_id)
"""


def _active_days(events: DataFrame) -> DataFrame:
    """Sorted distinct UTC days per user; the set is bounded by days of history,
    and partial aggregation collapses a hot user's rows before the shuffle."""
    return events.groupBy("user_id").agg(
        F.array_sort(F.collect_set(utc_date("event_time"))).alias("active_days"))


def user_active_days(events: DataFrame) -> DataFrame:
    """Per user, the first active day and every distinct active day, ascending."""
    return _active_days(events).select(
        "user_id", F.element_at("active_days", 1).alias("first_day"), "active_days")


USER_ACTIVE_DAYS_SQL = f"""
SELECT user_id, min({sql_utc_date('event_time')}) AS first_day,
       list(DISTINCT {sql_utc_date('event_time')} ORDER BY {sql_utc_date('event_time')}) AS active_days
FROM clickstream_events GROUP BY user_id
"""


def retention_curve(events: DataFrame) -> DataFrame:
    """Users active exactly N calendar days after their own first day."""
    offsets = _active_days(events).select(F.explode(F.transform(
        "active_days", lambda d: F.datediff(d, F.element_at("active_days", 1)))).alias("days_since_first"))
    return (offsets.groupBy(F.col("days_since_first").cast("int").alias("days_since_first"))
            .agg(F.count(F.lit(1)).alias("users")).orderBy("days_since_first"))


RETENTION_CURVE_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {sql_utc_date('event_time')} AS day FROM clickstream_events),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id)
SELECT CAST(d.day - f.first_day AS INTEGER) AS days_since_first, count(*) AS users
FROM d JOIN f USING (user_id) GROUP BY 1 ORDER BY 1
"""


def session_steps(events: DataFrame) -> DataFrame:
    """Every event numbered within its session, with the gap to the previous one."""
    return number_within(events, "session_id", STEP_ORDER).select(
        "session_id", "step", "event_id", "event_time", "event_type", "url", "secs_since_prev")


SESSION_STEPS_SQL = """
SELECT session_id,
       CAST(row_number() OVER w AS INTEGER) AS step, event_id, event_time, event_type, url,
       CAST(epoch(date_trunc('second', event_time)) - epoch(date_trunc('second', lag(event_time) OVER w)) AS BIGINT)
         AS secs_since_prev
FROM clickstream_events
WINDOW w AS (PARTITION BY session_id ORDER BY event_time, event_id, event_type, url)
"""


def busiest_session(events: DataFrame) -> DataFrame:
    """One-row DataFrame naming the session with the most rows (ties: smallest id)."""
    return (events.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("session_id")).limit(1).select("session_id"))


def session_timeline(events: DataFrame) -> DataFrame:
    """Steps and gaps of the busiest session.

    The session is chosen by a top-1 aggregate and applied with a semi join
    against that single broadcast row, so nothing is collected to the driver.
    """
    chosen = events.join(F.broadcast(busiest_session(events)), "session_id", "left_semi")
    return (number_within(chosen, "session_id", STEP_ORDER)
            .select("event_time", "event_type", "url", "step", "secs_since_prev"))


SESSION_TIMELINE_SQL = """
WITH top AS (SELECT session_id FROM clickstream_events GROUP BY session_id
             ORDER BY count(*) DESC, session_id LIMIT 1)
SELECT event_time, event_type, url, CAST(row_number() OVER w AS INTEGER) AS step,
       CAST(epoch(date_trunc('second', event_time)) - epoch(date_trunc('second', lag(event_time) OVER w)) AS BIGINT)
         AS secs_since_prev
FROM clickstream_events WHERE session_id = (SELECT session_id FROM top)
WINDOW w AS (ORDER BY event_time, event_id, event_type, url)
"""


def user_latest_state(events: DataFrame) -> DataFrame:
    """Latest page, device and time plus event count for every user.

    The latest row is the maximum of ``(event_time, event_id, url, device)``,
    an ordinary aggregate that combines partially before the shuffle.
    """
    latest = F.max(F.struct("event_time", "event_id", "url", "device"))
    return (events.groupBy("user_id")
            .agg(latest.alias("s"), F.count(F.lit(1)).alias("events"))
            .select("user_id", F.col("s.url").alias("last_page"), F.col("s.device").alias("last_device"),
                    F.col("s.event_time").alias("last_seen"), "events"))


USER_LATEST_STATE_SQL = """
SELECT user_id, arg_max(url, (event_time, event_id, url, device)) AS last_page,
       arg_max(device, (event_time, event_id, url, device)) AS last_device,
       max(event_time) AS last_seen, count(*) AS events
FROM clickstream_events GROUP BY user_id
"""


def last_seen_users(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently seen users with their latest state."""
    return (user_latest_state(events)
            .orderBy(F.col("last_seen").desc(), F.col("user_id")).limit(n))


LAST_SEEN_USERS_SQL = f"""
SELECT * FROM ({USER_LATEST_STATE_SQL}) ORDER BY last_seen DESC, user_id LIMIT 10
"""

# Reference funnel by brute force: chains of view -> cart -> purchase rows in
# whole seconds, found with self-joins (a different method from the operator).
_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT session_id, event_type, CAST(epoch(date_trunc('second', event_time)) AS BIGINT) AS t
           FROM clickstream_events WHERE event_type IN ('page_view', 'add_to_cart', 'purchase')),
v AS (SELECT session_id, t FROM e WHERE event_type = 'page_view'),
c AS (SELECT session_id, t FROM e WHERE event_type = 'add_to_cart'),
p AS (SELECT session_id, t FROM e WHERE event_type = 'purchase'),
l2 AS (SELECT DISTINCT v.session_id, v.t AS t1, c.t AS t2 FROM v JOIN c
       ON v.session_id = c.session_id AND c.t >= v.t AND c.t - v.t <= {w}),
l3 AS (SELECT DISTINCT l2.session_id FROM l2 JOIN p
       ON l2.session_id = p.session_id AND p.t >= l2.t2 AND p.t - l2.t1 <= {w}),
lv AS (SELECT s.session_id,
              CASE WHEN s.session_id IN (SELECT session_id FROM l3) THEN 3
                   WHEN s.session_id IN (SELECT session_id FROM l2) THEN 2
                   WHEN s.session_id IN (SELECT session_id FROM v) THEN 1 ELSE 0 END AS level
       FROM (SELECT DISTINCT session_id FROM clickstream_events) s)
"""

SESSION_FUNNEL_LEVELS_SQL = _FUNNEL_SQL.format(w=3600) + """
SELECT session_id, CAST(level AS INTEGER) AS level FROM lv
"""

FUNNEL_REPORT_SQL = _FUNNEL_SQL.format(w=3600) + """
SELECT CAST(level AS INTEGER) AS level, count(*) AS sessions,
       CAST((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) AS DOUBLE) / 10
         AS pct_of_sessions
FROM lv GROUP BY level ORDER BY level
"""

FUNNEL_REPORT_ONE_DAY_SQL = _FUNNEL_SQL.format(w=86400) + """
SELECT CAST(level AS INTEGER) AS level, count(*) AS sessions,
       CAST((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) AS DOUBLE) / 10
         AS pct_of_sessions
FROM lv GROUP BY level ORDER BY level
"""

_FUNNEL_BY_SQL = _FUNNEL_SQL.format(w=3600) + """
, first_value AS (
  SELECT session_id, arg_min({c}, (event_time, event_id, {c})) AS {c}
  FROM clickstream_events GROUP BY session_id)
SELECT {c}, CAST(level AS INTEGER) AS level, count(*) AS sessions,
       CAST((2000 * count(*) + sum(count(*)) OVER (PARTITION BY {c}))
            // (2 * sum(count(*)) OVER (PARTITION BY {c})) AS DOUBLE) / 10 AS pct_of_{c}
FROM lv JOIN first_value USING (session_id) GROUP BY {c}, level
"""

FUNNEL_BY_DEVICE_SQL = _FUNNEL_BY_SQL.replace("{c}", "device")
FUNNEL_BY_REFERRER_SQL = _FUNNEL_BY_SQL.replace("{c}", "referrer")


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: its user, start, end, length, events, views,
    purchases and purchase revenue, in a single map-side-combined aggregate."""
    purchase = exact_type("purchase")
    first = F.min(F.struct("event_time", "event_id", "user_id"))
    return (events.groupBy("session_id")
            .agg(first.alias("f"), F.max("event_time").alias("last_event"),
                 F.count(F.lit(1)).alias("events"),
                 F.sum(exact_type("page_view").cast("long")).alias("page_views"),
                 F.sum(purchase.cast("long")).alias("purchases"),
                 F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
            .select("session_id", F.col("f.user_id").alias("user_id"), F.col("f.event_time").alias("first_event"),
                    "last_event",
                    (F.unix_seconds("last_event") - F.unix_seconds(F.col("f.event_time"))).alias("duration_seconds"),
                    "events", "page_views", "purchases", "revenue"))


SESSION_SUMMARY_SQL = """
SELECT session_id, arg_min(user_id, (event_time, event_id, user_id)) AS user_id,
       min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(epoch(date_trunc('second', max(event_time))) - epoch(date_trunc('second', min(event_time))) AS BIGINT)
         AS duration_seconds,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(20,2)) AS revenue
FROM clickstream_events GROUP BY session_id
"""


def _monday(day):
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Weekly cohorts: users by the Monday-starting UTC week of their first
    active day, and how many of them are active in each later calendar week.

    Works from each user's distinct active days (bounded by days of history),
    so only one row per user crosses the shuffle.
    """
    per_user = _active_days(events).withColumn("cohort_week", _monday(F.element_at("active_days", 1)))
    weeks = per_user.select("cohort_week", F.explode(F.array_distinct(F.transform(
        "active_days", lambda d: F.floor(F.datediff(d, F.col("cohort_week")) / F.lit(7)).cast("int"))))
        .alias("weeks_since_first"))
    counts = weeks.groupBy("cohort_week", "weeks_since_first").agg(F.count(F.lit(1)).alias("users"))
    # One row per (cohort, week) reaches this window: a few thousand at most per decade.
    size = F.max(F.when(F.col("weeks_since_first") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_since_first", "users", size.alias("cohort_users"),
                         (F.col("users") / size).alias("retention"))


COHORT_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {sql_utc_date('event_time')} AS day FROM clickstream_events),
f AS (SELECT user_id, CAST(date_trunc('week', min(day)) AS DATE) AS cohort_week FROM d GROUP BY user_id),
w AS (SELECT DISTINCT d.user_id, f.cohort_week, CAST(floor((d.day - f.cohort_week) / 7) AS INTEGER) AS weeks_since_first
      FROM d JOIN f USING (user_id)),
c AS (SELECT cohort_week, weeks_since_first, count(*) AS users FROM w GROUP BY 1, 2)
SELECT cohort_week, weeks_since_first, users,
       max(users) FILTER (WHERE weeks_since_first = 0) OVER (PARTITION BY cohort_week) AS cohort_users,
       users / max(users) FILTER (WHERE weeks_since_first = 0) OVER (PARTITION BY cohort_week) AS retention
FROM c
"""


def cohort_conversion(events: DataFrame) -> DataFrame:
    """Purchase conversion per weekly first-visit cohort and week since first visit.

    Events are first reduced to one row per (user, UTC day) with view and
    purchase counts (combined map-side, so the guest user's rows never travel
    one by one); each user's cohort is the Monday of the first of those days,
    found with a window over the user's days, which are bounded by history.
    """
    day = utc_date("event_time")
    per_day = events.groupBy("user_id", day.alias("day")).agg(
        F.sum(exact_type("page_view").cast("long")).alias("views"),
        F.sum(exact_type("purchase").cast("long")).alias("purchases"))
    first = F.min("day").over(Window.partitionBy("user_id"))
    placed = (per_day.withColumn("cohort_week", _monday(first))
              .withColumn("weeks_since_first",
                          F.floor(F.datediff("day", "cohort_week") / F.lit(7)).cast("int")))
    return (placed.groupBy("cohort_week", "weeks_since_first")
            .agg(F.count_distinct("user_id").alias("users"),
                 F.sum("views").cast("long").alias("views"),
                 F.sum("purchases").cast("long").alias("purchases"))
            .withColumn("conversion", F.try_divide(F.col("purchases").cast("double") * F.lit(100.0),
                                                   F.col("views").cast("double"))))


COHORT_CONVERSION_SQL = f"""
WITH d AS (SELECT user_id, {sql_utc_date('event_time')} AS day,
                  count(*) FILTER (WHERE event_type = 'page_view') AS views,
                  count(*) FILTER (WHERE event_type = 'purchase') AS purchases
           FROM clickstream_events GROUP BY 1, 2),
f AS (SELECT user_id, CAST(date_trunc('week', min(day)) AS DATE) AS cohort_week FROM d GROUP BY user_id),
w AS (SELECT d.user_id, f.cohort_week, CAST(floor((d.day - f.cohort_week) / 7) AS INTEGER) AS weeks_since_first,
             d.views, d.purchases FROM d JOIN f USING (user_id))
SELECT cohort_week, weeks_since_first, count(DISTINCT user_id) AS users,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(purchases) AS BIGINT) AS purchases,
       CASE WHEN sum(views) > 0 THEN 100.0 * sum(purchases) / sum(views) END AS conversion
FROM w GROUP BY 1, 2
"""
