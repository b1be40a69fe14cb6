"""Where visitors come from, how they move, and how many come back.

Work per user or session is cut into UTC hours. Each hour is solved by itself, and
only one row per hour is looked at across hours, so a guest crawler with a large part
of all rows is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions import count_if, exact_type, utc_date, utc_day_range, whole_seconds
from clickspark.operators import date_spine
from clickspark.plans.sqltext import utc_date as sql_utc_date

GUEST = 0


def _hour() -> Column:
    return F.floor(whole_seconds("event_time") / F.lit(3600)).alias("hour")


def attribute_revenue(events: DataFrame) -> DataFrame:
    """Purchases and revenue by the referrer that last brought the buyer in.

    A purchase goes to the latest non-empty referrer of the same user at or before
    it (the largest on equal times), or to ``''`` if there is none. Guests share a
    user id, so theirs is looked up within the session. ``direct_purchases`` are
    those whose own row has no referrer.
    """
    bought, referred = exact_type("purchase"), F.col("referrer") != ""
    guest = F.col("user_id") == GUEST
    moments = (events.where(bought | referred)
               .groupBy("user_id", F.when(guest, F.col("session_id")).otherwise("").alias("visit"), _hour(), "event_time")
               .agg(F.max(F.when(referred, F.col("referrer"))).alias("brought"), count_if(bought).alias("purchases"),
                    F.sum(F.when(bought, F.col("price"))).alias("revenue"), count_if(bought & ~referred).alias("direct")))
    latest = F.max(F.when(F.col("brought").isNotNull(), F.struct("event_time", "brought")))
    buyer = ["user_id", "visit"]
    before = latest.over(Window.partitionBy(*buyer, "hour").orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0))
    hours = moments.groupBy(*buyer, "hour").agg(latest.alias("last"), F.sum("purchases").alias("bought"))
    earlier = F.max("last").over(Window.partitionBy(*buyer).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.withColumn("earlier", earlier["brought"]).where("bought > 0").select(*buyer, "hour", "earlier")
    credited = moments.withColumn("here", before["brought"]).where("purchases > 0").join(hours, [*buyer, "hour"])
    return (credited.groupBy(F.coalesce("here", "earlier", F.lit("")).alias("referrer"))
            .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                 F.sum("direct").alias("direct_purchases")))


ATTRIBUTE_REVENUE_SQL = """
WITH named AS (
  SELECT *, user_id || '/' || CASE WHEN user_id = 0 THEN session_id ELSE '' END AS buyer FROM clickstream_events),
visits AS (SELECT buyer, event_time, max(referrer) AS brought FROM named WHERE referrer <> '' GROUP BY ALL)
SELECT coalesce(brought, '') AS referrer, count(*) AS purchases, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE p.referrer = '') AS direct_purchases
FROM (SELECT * FROM named WHERE event_type = 'purchase') p
ASOF LEFT JOIN visits v ON p.buyer = v.buyer AND p.event_time >= v.event_time
GROUP BY 1
"""


def rolling_active_users(events: DataFrame, start: str, end: str, weekly: int = 7, monthly: int = 30) -> DataFrame:
    """Distinct users of each date from ``start`` to ``end``, and of the 7 and 30 dates that end with it; exact.

    An active date keeps a user counted until the window has passed or the next
    active date takes over. So each active date adds one where that begins and
    takes one off where it ends, and running totals give the counts.
    """
    first = (dt.date.fromisoformat(start) - dt.timedelta(monthly - 1)).isoformat()
    seen = events.where(utc_day_range("event_time", first, end))
    days = seen.select("user_id", utc_date("event_time").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    counted = {"daily": 1, "weekly": weekly, "monthly": monthly}
    steps = days.withColumn("following", following).select(F.explode(F.flatten(F.array(*[
        F.array(F.struct("day", F.lit(name).alias("span"), F.lit(1).alias("change")),
                F.struct(F.least("following", F.date_add("day", length)).alias("day"), F.lit(name).alias("span"), F.lit(-1).alias("change")))
        for name, length in counted.items()]))).alias("step")).select("step.*")
    changes = steps.groupBy("day").agg(*[F.sum(F.when(F.col("span") == name, F.col("change"))).alias(name) for name in counted])
    # From here on there is one row per date.
    dates = date_spine(events.sparkSession, first, end)
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = dates.join(changes, "day", "left").select("day", *[F.coalesce(F.sum(name).over(upto), F.lit(0)).alias(name) for name in counted])
    return totals.where(F.col("day") >= F.to_date(F.lit(start)))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-02-01', DATE '2024-05-01', INTERVAL 1 DAY) t(d)),
seen AS (SELECT DISTINCT user_id, {sql_utc_date('event_time')} AS active FROM clickstream_events)
SELECT day, count(DISTINCT user_id) FILTER (WHERE active = day) AS daily,
       count(DISTINCT user_id) FILTER (WHERE active > day - 7) AS weekly, count(DISTINCT user_id) AS monthly
FROM days LEFT JOIN seen ON active <= day AND active > day - 30 GROUP BY day
"""


def page_flow(events: DataFrame) -> DataFrame:
    """How often each page follows another within a session, and its share of all that follows the same page.

    A page is the url without its query string. ``from_page`` is null where a
    session begins, ``to_page`` where it ends. Repeated rows count once; views follow
    each other by time, event id and url.
    """
    hour = ["session_id", "hour"]
    views = events.where(exact_type("page_view")).select("*", _hour()).repartition(*hour).distinct()
    views = views.select(*hour, F.struct("event_time", "event_id", "url").alias("at"), F.substring_index("url", "?", 1).alias("page"))
    after = F.lead(F.struct("page")).over(Window.partitionBy(*hour).orderBy("at"))
    inside = views.withColumn("next", after).where("next IS NOT NULL").select(F.col("page").alias("from_page"), F.col("next.page").alias("to_page"))
    ends = views.groupBy(*hour).agg(F.min(F.struct("at", "page")).alias("first"), F.max(F.struct("at", "page")).alias("last"))
    by_hour = Window.partitionBy("session_id").orderBy("hour")
    ends = ends.select("first", "last", F.lag("last").over(by_hour).alias("previous"), F.lead("first").over(by_hour).alias("following"))
    into = ends.select(F.col("previous.page").alias("from_page"), F.col("first.page").alias("to_page"))
    out = ends.where("following IS NULL").select(F.col("last.page").alias("from_page"), F.lit(None).cast("string").alias("to_page"))
    pairs = inside.union(into).union(out).groupBy("from_page", "to_page").agg(F.count("*").alias("transitions"))
    totals = pairs.groupBy(F.col("from_page").alias("page")).agg(F.sum("transitions").alias("total"))
    return (pairs.join(totals, F.col("from_page").eqNullSafe(F.col("page")))
            .select("from_page", "to_page", "transitions", (F.col("transitions") / F.col("total")).alias("share")))


PAGE_FLOW_SQL = """
WITH views AS (SELECT DISTINCT * FROM clickstream_events WHERE event_type = 'page_view'),
pages AS (SELECT session_id, event_time, event_id, url, split_part(url, '?', 1) AS page FROM views),
steps AS (
  SELECT page, lag(page) OVER w AS previous, lead(event_id) OVER w AS following
  FROM pages WINDOW w AS (PARTITION BY session_id ORDER BY event_time, event_id, url)),
pairs AS (
  SELECT previous AS from_page, page AS to_page FROM steps
  UNION ALL SELECT page, NULL FROM steps WHERE following IS NULL),
counted AS (SELECT from_page, to_page, count(*) AS transitions FROM pairs GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_page) AS share FROM counted
"""


def automated_sessions(events: DataFrame, least_events: int = 20, gap_ms: int = 5000) -> DataFrame:
    """Sessions of ``least_events`` or more rows whose median time between rows is below ``gap_ms``.

    People pause between steps, crawlers do not. Repeated rows count in ``events`` and
    ``share_of_events`` only.
    """
    hour = ["session_id", "hour"]
    rows = events.select("*", _hour()).repartition(*hour).groupBy(*hour, *[c for c in events.columns if c != "session_id"]).agg(F.count("*").alias("copies"))
    previous = F.lag("event_time").over(Window.partitionBy(*hour).orderBy("event_time"))
    rows = rows.select(*hour, "event_time", "copies", previous.alias("previous"))
    ends = rows.groupBy(*hour).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("rows"), F.sum("copies").alias("events"))
    before = F.lag("last").over(Window.partitionBy("session_id").orderBy("hour"))
    ends = ends.withColumn("before", before)
    totals = ends.groupBy("session_id").agg(F.sum("events").alias("events"), F.min("first").alias("first_event"), F.max("last").alias("last_event"),
                                            F.sum("rows").alias("rows")).where(F.col("rows") >= least_events)
    gaps = rows.select("session_id", "previous", "event_time").union(ends.select("session_id", "before", "first")).where("previous IS NOT NULL")
    gap = (F.unix_micros("event_time") - F.unix_micros("previous")) / 1000
    median = gaps.groupBy("session_id").agg(F.percentile(gap, 0.5).alias("median_gap_ms")).where(F.col("median_gap_ms") < gap_ms)
    every = events.agg(F.count("*").alias("total"))
    return (totals.join(median, "session_id").crossJoin(F.broadcast(every))  # one row
            .select("session_id", "events", "first_event", "last_event", "median_gap_ms", (F.col("events") / F.col("total")).alias("share_of_events")))


def without_automated_sessions(events: DataFrame, **limits) -> DataFrame:
    """The events of all other sessions, for reports on what people do."""
    return events.join(automated_sessions(events, **limits).select("session_id"), "session_id", "left_anti").select(*events.columns)


AUTOMATED_SESSIONS_SQL = """
WITH rows AS (SELECT *, count(*) AS copies FROM clickstream_events GROUP BY ALL),
gaps AS (
  SELECT *, (epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY session_id ORDER BY event_time)) / 1000.0 AS gap FROM rows)
SELECT session_id, CAST(sum(copies) AS BIGINT) AS events, min(event_time) AS first_event, max(event_time) AS last_event,
       quantile_cont(gap, 0.5) AS median_gap_ms, sum(copies) / (SELECT count(*) FROM clickstream_events) AS share_of_events
FROM gaps GROUP BY session_id HAVING count(*) >= 20 AND quantile_cont(gap, 0.5) < 5000
"""
