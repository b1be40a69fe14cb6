"""Declared schemas of the event data.

The event table's schema is fixed: JSON keys bind to these columns by name,
and every reader passes the schema explicitly instead of inferring it.
"""

from pyspark.sql import types as T

EVENT_COLUMNS = [
    "event_id", "event_time", "event_type", "user_id", "session_id",
    "url", "referrer", "device", "browser", "country", "price",
]

PRICE_TYPE = T.DecimalType(10, 2)
REVENUE_TYPE = T.DecimalType(18, 2)

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("price", PRICE_TYPE),
])

# Raw messages as read from the event topic (or a folder with the same shape).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
])

# Partial per-minute sums; a key may have several rows that readers add up.
ROLLUP_SCHEMA = T.StructType([
    T.StructField("minute", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("revenue", REVENUE_TYPE),
])

QUERY_LOG_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("bytes_read", T.LongType()),
    T.StructField("query_text", T.StringType()),
])

# The event types of a well-behaved stream, and the funnel's steps in order.
KNOWN_EVENT_TYPES = ["page_view", "click", "add_to_cart", "purchase"]
FUNNEL_STEPS = ["page_view", "add_to_cart", "purchase"]
PRICED_EVENT_TYPES = ["add_to_cart", "purchase"]
SESSION_ATTRIBUTES = ["user_id", "device", "referrer", "country", "browser"]
