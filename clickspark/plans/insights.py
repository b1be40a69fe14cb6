"""Business questions: which segment converts worst, which channel is best,
when to run a sale, which days are outliers, how concentrated revenue is.

Conversion is purchases divided by page views, as a percent: the definition
that reproduces the per-device rates the shop reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions import conversion_pct, count_if, exact_type, utc_date, utc_day_range, utc_hour
from clickspark.operators import date_spine, descending_prefix_counts
from clickspark.plans.sqltext import utc_date as sql_utc_date

SEGMENT_COLUMNS = ["device", "referrer", "country", "browser"]


def _views_purchases(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(count_if(exact_type("page_view")).alias("views"),
                                 count_if(exact_type("purchase")).alias("purchases"))


def conversion_by(events: DataFrame, column: str = "device") -> DataFrame:
    """Conversion per value of ``column``, with the gap and ratio to the best value.

    The best conversion is a one-row aggregate broadcast to every segment row.
    """
    per = _views_purchases(events, column).withColumn(
        "conversion", conversion_pct(F.col("purchases"), F.col("views")))
    best = per.agg(F.max("conversion").alias("best"))
    return (per.crossJoin(F.broadcast(best))
            .select(column, "views", "purchases", "conversion",
                    (F.col("best") - F.col("conversion")).alias("gap_to_best"),
                    F.when(F.col("best") != 0, F.try_divide(F.col("conversion"), F.col("best")))
                    .alias("ratio_to_best")))


def conversion_by_device(events: DataFrame) -> DataFrame:
    return conversion_by(events, "device")


CONVERSION_BY_DEVICE_SQL = """
WITH per AS (
  SELECT device, count(*) FILTER (WHERE event_type = 'page_view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM clickstream_events GROUP BY device),
conv AS (SELECT *, CASE WHEN views > 0 THEN 100.0 * purchases / views END AS conversion FROM per)
SELECT device, views, purchases, conversion,
       max(conversion) OVER () - conversion AS gap_to_best,
       CASE WHEN max(conversion) OVER () <> 0 THEN conversion / max(conversion) OVER () END AS ratio_to_best
FROM conv
"""


def channel_ranking(events: DataFrame) -> DataFrame:
    """Referrers ranked by conversion; ``''`` (direct traffic) is a channel.

    rank is 1 plus the number of referrers with strictly higher conversion, so
    ties share a rank. Referrers can be many (query strings make new values),
    so the count of strictly better referrers comes from a parallel prefix
    count over distinct conversion values rather than one global window.
    Referrers without views share the rank after all others.
    """
    per = _views_purchases(events, "referrer").withColumn(
        "conversion", conversion_pct(F.col("purchases"), F.col("views")))
    rated = per.where(F.col("conversion").isNotNull())
    by_value = rated.groupBy("conversion").agg(F.count(F.lit(1)).alias("n"))
    better = descending_prefix_counts(by_value, "conversion", "n").select("conversion", "before")
    ranked = rated.join(better, "conversion").withColumn("rank", (F.col("before") + 1).cast("int"))
    unrated = per.where(F.col("conversion").isNull()).crossJoin(
        F.broadcast(rated.agg(F.count(F.lit(1)).alias("rated")))).withColumn(
        "rank", (F.col("rated") + 1).cast("int"))
    cols = ["referrer", "views", "purchases", "conversion", "rank"]
    return ranked.select(*cols).unionByName(unrated.select(*cols)).orderBy("rank", "referrer")


CHANNEL_RANKING_SQL = """
WITH per AS (
  SELECT referrer, count(*) FILTER (WHERE event_type = 'page_view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM clickstream_events GROUP BY referrer),
conv AS (SELECT *, CASE WHEN views > 0 THEN 100.0 * purchases / views END AS conversion FROM per)
SELECT referrer, views, purchases, conversion,
       CAST(CASE WHEN conversion IS NULL THEN (SELECT count(*) FROM conv WHERE conversion IS NOT NULL) + 1
                 ELSE (SELECT count(*) FROM conv c2 WHERE c2.conversion > conv.conversion) + 1 END AS INTEGER) AS rank
FROM conv ORDER BY rank, referrer
"""


def segment_conversion(events: DataFrame, columns=SEGMENT_COLUMNS) -> DataFrame:
    """Conversion for every value of every segment column, in one aggregate.

    Each row is fanned out to one ``(segment, value)`` pair per column and
    aggregated once; partial aggregation keeps the fan-out map-side.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("segment"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    fanned = events.select(pairs.alias("p"), "event_type").select("p.segment", "p.value", "event_type")
    return (_views_purchases(fanned, "segment", "value")
            .withColumn("conversion", conversion_pct(F.col("purchases"), F.col("views"))))


SEGMENT_CONVERSION_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS segment, {c} AS value, count(*) FILTER (WHERE event_type = 'page_view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'page_view') > 0
            THEN 100.0 * count(*) FILTER (WHERE event_type = 'purchase')
                 / count(*) FILTER (WHERE event_type = 'page_view') END AS conversion
FROM clickstream_events GROUP BY {c}""" for c in SEGMENT_COLUMNS)


def purchases_by_hour(events: DataFrame) -> DataFrame:
    """Purchases per UTC hour (all 24 hours), share of all, peak and trough hours."""
    spark = events.sparkSession
    hourly = (events.where(exact_type("purchase"))
              .groupBy(utc_hour("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    filled = hours.join(hourly, "hour", "left").select("hour", F.coalesce("n", F.lit(0)).alias("purchases"))
    # Exactly 24 rows reach these windows.
    everything = Window.partitionBy()
    total = F.sum("purchases").over(everything)
    return filled.select(
        "hour", "purchases",
        F.when(total > 0, F.col("purchases") / total).alias("share"),
        (F.col("purchases") == F.max("purchases").over(everything)).alias("is_peak"),
        (F.col("purchases") == F.min("purchases").over(everything)).alias("is_trough")).orderBy("hour")


PURCHASES_BY_HOUR_SQL = """
WITH h AS (SELECT range::INTEGER AS hour FROM range(24)),
p AS (SELECT CAST(extract(hour FROM timezone('UTC', event_time)) AS INTEGER) AS hour, count(*) AS n
      FROM clickstream_events WHERE event_type = 'purchase' GROUP BY 1),
f AS (SELECT h.hour, coalesce(p.n, 0) AS purchases FROM h LEFT JOIN p USING (hour))
SELECT hour, purchases,
       CASE WHEN sum(purchases) OVER () > 0 THEN purchases / sum(purchases) OVER () END AS share,
       purchases = max(purchases) OVER () AS is_peak, purchases = min(purchases) OVER () AS is_trough
FROM f ORDER BY hour
"""


def daily_anomalies(events: DataFrame, start: str = "2024-02-01", end: str = "2024-04-30",
                    traffic: float = 1.5, lift: float = 1.2) -> DataFrame:
    """Each day's traffic and conversion against the medians over the range,
    with the cause of an outlier: volume, conversion or both.

    The daily table has one row per day, so the medians are a one-row
    aggregate broadcast back to it.
    """
    spark = events.sparkSession
    day = utc_date("event_time")
    in_range = events.where(utc_day_range("event_time", start, end))
    daily = in_range.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        count_if(exact_type("page_view")).alias("views"),
        count_if(exact_type("purchase")).alias("purchases"))
    filled = (date_spine(spark, start, end).join(daily, "day", "left")
              .select("day", F.coalesce("events", F.lit(0)).alias("events"),
                      F.coalesce("views", F.lit(0)).alias("views"),
                      F.coalesce("purchases", F.lit(0)).alias("purchases"))
              .withColumn("conversion", conversion_pct(F.col("purchases"), F.col("views"))))
    medians = filled.agg(F.median("events").alias("m_events"), F.median("conversion").alias("m_conv"))
    rated = filled.crossJoin(F.broadcast(medians)).select(
        "day", "events", "conversion",
        F.try_divide(F.col("events").cast("double"), F.col("m_events")).alias("traffic_ratio"),
        F.try_divide(F.col("conversion"), F.col("m_conv")).alias("conversion_ratio"))
    hot = F.coalesce(F.col("traffic_ratio") >= F.lit(traffic), F.lit(False))
    better = F.coalesce(F.col("conversion_ratio") >= F.lit(lift), F.lit(False))
    cause = (F.when(hot & better, F.lit("both")).when(hot, F.lit("volume"))
             .when(better, F.lit("conversion")))
    return rated.withColumn("cause", cause).orderBy("day")


DAILY_ANOMALIES_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-02-01', DATE '2024-05-01', INTERVAL 1 DAY) t(d)),
agg AS (SELECT {sql_utc_date('event_time')} AS day, count(*) AS events,
               count(*) FILTER (WHERE event_type = 'page_view') AS views,
               count(*) FILTER (WHERE event_type = 'purchase') AS purchases
        FROM clickstream_events GROUP BY 1),
f AS (SELECT days.day, coalesce(events, 0) AS events,
             CASE WHEN coalesce(views, 0) > 0 THEN 100.0 * purchases / views END AS conversion
      FROM days LEFT JOIN agg USING (day)),
m AS (SELECT median(events) AS me, median(conversion) AS mc FROM f),
r AS (SELECT day, events, conversion,
             CASE WHEN me <> 0 THEN events / me END AS traffic_ratio,
             CASE WHEN mc <> 0 THEN conversion / mc END AS conversion_ratio FROM f, m)
SELECT *, CASE WHEN coalesce(traffic_ratio >= 1.5, false) AND coalesce(conversion_ratio >= 1.2, false) THEN 'both'
               WHEN coalesce(traffic_ratio >= 1.5, false) THEN 'volume'
               WHEN coalesce(conversion_ratio >= 1.2, false) THEN 'conversion' END AS cause
FROM r ORDER BY day
"""


def revenue_concentration(events: DataFrame) -> DataFrame:
    """Cumulative purchase-revenue share by user percentile, buyers or not.

    Users are ranked by revenue (descending, then user id) and rank ``r`` of
    ``U`` falls in percentile ``ceil(100 r / U)``. Users with equal revenue
    occupy a run of ranks and contribute the same amount per rank, so only
    distinct revenue values are ranked: each value's first rank is 1 plus the
    users with strictly higher revenue (a parallel prefix count), and its run
    is spread over the at most 100 percentiles it covers.
    """
    per_user = events.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(exact_type("purchase"), F.col("price"))), F.lit(0)).alias("revenue"))
    values = per_user.groupBy("revenue").agg(F.count(F.lit(1)).alias("n"))
    totals = values.agg(F.sum("n").alias("users_total"))
    placed = descending_prefix_counts(values, "revenue", "n").crossJoin(F.broadcast(totals))

    u = F.col("users_total")
    first = F.col("before") + 1
    last = F.col("before") + F.col("n")
    p_lo = F.ceil(F.lit(100) * first / u)
    p_hi = F.ceil(F.lit(100) * last / u)
    spread = placed.select("revenue", "before", "n", "users_total",
                           F.explode(F.sequence(p_lo, p_hi)).alias("percentile"))
    r_lo = F.floor((F.col("percentile") - 1) * u / F.lit(100)) + 1
    r_hi = F.floor(F.col("percentile") * u / F.lit(100))
    overlap = F.least(last, r_hi) - F.greatest(first, r_lo) + 1
    shares = (spread.withColumn("k", overlap).where(F.col("k") > 0)
              .groupBy(F.col("percentile").cast("int").alias("percentile"))
              .agg(F.sum("k").cast("long").alias("users"),
                   F.sum(F.col("k").cast("decimal(20,0)") * F.col("revenue")).cast("decimal(20,2)").alias("revenue")))
    # At most 100 percentile rows reach this window.
    running = Window.orderBy("percentile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grand = F.sum("revenue").over(Window.partitionBy())
    return shares.select(
        "percentile", "users", "revenue",
        F.when(grand != 0, F.sum("revenue").over(running).cast("double") / grand.cast("double"))
        .alias("cumulative_share")).orderBy("percentile")


REVENUE_CONCENTRATION_SQL = """
WITH u AS (SELECT user_id, coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS revenue
           FROM clickstream_events GROUP BY user_id),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, user_id) AS rk, count(*) OVER () AS n FROM u),
p AS (SELECT CAST(ceil(100.0 * rk / n) AS INTEGER) AS percentile, count(*) AS users,
             CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM r GROUP BY 1)
SELECT percentile, users, revenue,
       CASE WHEN sum(revenue) OVER () <> 0
            THEN CAST(sum(revenue) OVER (ORDER BY percentile) AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END
         AS cumulative_share
FROM p ORDER BY percentile
"""
