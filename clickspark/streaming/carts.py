"""Carts that sessions have left behind, kept current while events arrive in any order.

The table holds one row for each item put into a cart and, for each session, the time
of its latest purchase. A purchase empties the cart of everything up to its time, also
if it arrives after later items, or after an item has been reported as left behind. Old
items never come back, since the latest purchase only moves forward: a compaction
can drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.functions import exact_type
from clickspark.plans.reports import now_literal
from clickspark.schema import EVENT_COLUMNS, PRICE_TYPE
from clickspark.streaming.partials import PartialTable

#: ``event`` recognises an item; it is null in the row of a session's latest purchase.
CART_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("event_time", T.TimestampType()), T.StructField("event", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("price", PRICE_TYPE)])


def partial_carts(events: DataFrame) -> DataFrame:
    """Items of the carts and latest purchases in a batch; events that are equal in all columns are one item."""
    items = events.where(exact_type("add_to_cart")).select(
        "session_id", "event_time", F.sha2(F.to_json(F.struct(*EVENT_COLUMNS)), 256).alias("event"), "user_id", "price").distinct()
    bought = events.where(exact_type("purchase")).select("session_id", "event_time")
    return items.union(_latest(bought))


def _latest(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("session_id").agg(F.max("event_time").alias("event_time")).select(
        "session_id", "event_time", *[F.lit(None).cast(CART_SCHEMA[c].dataType).alias(c) for c in ("event", "user_id", "price")])


def merge_carts(partials: DataFrame) -> DataFrame:
    """Every session's latest purchase, and the items put into its cart after it."""
    bought = _latest(partials.where("event IS NULL"))
    items = partials.where("event IS NOT NULL").distinct()
    after = items.join(bought.select("session_id", F.col("event_time").alias("bought")), "session_id", "left")
    return after.where("bought IS NULL OR event_time > bought").drop("bought").union(bought)


def cart_table(spark: SparkSession, path: str) -> PartialTable:
    return PartialTable(spark, path, CART_SCHEMA, merge_carts)


def abandoned_carts(spark: SparkSession, path: str, now=None, idle_seconds: int = 3600) -> DataFrame:
    """Sessions whose newest item has been in the cart for ``idle_seconds`` or longer, with the cart's items and value."""
    items = cart_table(spark, path).read().where("event IS NOT NULL")
    newest = F.max(F.struct("event_time", "user_id"))
    carts = items.groupBy("session_id").agg(newest.alias("newest"), F.count("*").alias("items"),
                                            F.sum("price").cast("decimal(20,2)").alias("cart_value"))
    return (carts.select("session_id", "newest.user_id", F.col("newest.event_time").alias("cart_time"), "items", "cart_value")
            .where(F.col("cart_time") <= now_literal(now) - F.make_dt_interval(secs=F.lit(idle_seconds))))
