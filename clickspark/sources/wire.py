"""The event topic's wire format: one JSON object per event, keyed by session.

Decoding parses each message once into Spark's VARIANT type, which keeps the
JSON type of every value. That lets the checks be exact and stay in the JVM:
strings must be JSON strings, ``user_id`` a JSON integer that fits a signed
64-bit value, ``price`` a number that fits ``decimal(10,2)`` without rounding,
and ``event_time`` text ``yyyy-MM-dd HH:mm:ss.SSS`` read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.schema import EVENT_COLUMNS, PRICE_TYPE

STRING_FIELDS = ["event_id", "event_type", "session_id", "url", "device", "browser", "country"]
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
_PRICE_PATTERN = r"^-?\d+(\.\d{1,2}0*)?$"
# Numbers that come as a double have an exponent or too many digits for a decimal. These are exact all the same.
_PRICE_FIELD = r'"price"\s*:\s*(-?[0-9.eE+-]+)'
_EXACT_DOUBLE = r"^-?(\d+(\.\d{1,2}0*)?|[\d.]{1,16}[eE][+-]?\d+)$"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


ALL_FIELDS = STRING_FIELDS + ["event_time", "user_id", "referrer", "price"]


def decode(messages: DataFrame) -> DataFrame:
    """All messages with typed event columns and ``reason`` (NULL if accepted).

    The value is parsed once, each field is extracted once, and the checks then
    read plain columns. (Written as one expression, every branch of the reason
    would re-parse the JSON, as Spark does not share work across branches.)
    The message key plays no part; the value alone decides.
    """
    keep = [c for c in messages.columns if c != "value"] + ["value"]
    # Parsed as the first element of an array that ends in the value's hash, so
    # that text after the object breaks the array or moves the hash.
    mark = F.hex(F.xxhash64("value"))
    framed = messages.select(*keep, mark.alias("_mark"), F.try_parse_json(
        F.concat(F.lit("["), "value", F.lit(',"'), mark, F.lit('"]'))).alias("_framed"))
    parsed = framed.select(*keep, F.when(F.try_variant_get("_framed", "$[1]", "string") == F.col("_mark"),
                                         F.try_variant_get("_framed", "$[0]", "variant")).alias("_v"))
    fields = parsed.select(
        *keep, F.when(F.col("_v").isNotNull(), F.schema_of_variant("_v")).alias("_root"),
        *[F.try_variant_get("_v", f"$.{n}", "variant").alias(f"_f_{n}") for n in ALL_FIELDS])
    typed = fields.select(
        *keep, "_root",
        *[F.when(F.col(f"_f_{n}").isNotNull(), F.schema_of_variant(f"_f_{n}")).alias(f"_t_{n}")
          for n in ALL_FIELDS],
        *[F.try_variant_get(f"_f_{n}", "$", "string").alias(n) for n in STRING_FIELDS + ["referrer"]],
        F.try_variant_get("_f_event_time", "$", "string").alias("_time_text"),
        F.try_variant_get("_f_user_id", "$", "bigint").alias("user_id"),
        F.try_variant_get("_f_price", "$", "decimal(10,2)").alias("_price"),
        F.try_variant_get("_f_price", "$", "decimal(38,18)").alias("_price_exact"),
        F.try_variant_get("_f_price", "$", "string").alias("_price_text"))
    with_time = typed.withColumn(
        "event_time", F.try_to_timestamp(F.concat(F.col("_time_text"), F.lit("Z")), F.lit(TIME_FORMAT + "X")))

    def t(n: str) -> Column:
        return F.col(f"_t_{n}")

    reason = F.when(F.col("value").isNull(), F.lit("null_value")) \
        .when(F.col("_root").isNull(), F.lit("not_json")) \
        .when(~F.col("_root").startswith("OBJECT"), F.lit("not_an_object"))
    for n in STRING_FIELDS:
        reason = reason.when(t(n).isNull(), F.lit(f"missing_{n}")) \
            .when(t(n) != F.lit("STRING"), F.lit(f"bad_{n}"))
    reason = reason.when(t("event_time").isNull(), F.lit("missing_event_time")) \
        .when((t("event_time") != F.lit("STRING")) | ~F.col("_time_text").rlike(_TIME_PATTERN)
              | F.col("event_time").isNull(), F.lit("bad_event_time"))
    reason = reason.when(t("user_id").isNull(), F.lit("missing_user_id")) \
        .when(~t("user_id").isin(_INTEGER_TYPES) | F.col("user_id").isNull() | (F.col("user_id") < 0),
              F.lit("bad_user_id"))
    reason = reason.when(t("referrer").isNotNull() & ~t("referrer").isin("VOID", "STRING"),
                         F.lit("bad_referrer"))
    price_present = t("price").isNotNull() & (t("price") != F.lit("VOID"))
    numeric = t("price").startswith("DECIMAL") | t("price").isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT")
    reason = reason.when(price_present & (~numeric | F.col("_price").isNull() | F.col("_price_exact").isNull()
                                          | (F.col("_price") != F.col("_price_exact"))
                                          | ~F.col("_price_text").rlike(_PRICE_PATTERN)), F.lit("bad_price"))
    written = F.regexp_extract_all("value", F.lit(_PRICE_FIELD), 1)
    reason = reason.when(t("price").isin("DOUBLE", "FLOAT") & ~F.forall(written, lambda p: p.rlike(_EXACT_DOUBLE)), F.lit("bad_price"))

    price = F.when(price_present, F.col("_price")).otherwise(F.lit(0).cast(PRICE_TYPE))
    out = [F.col(c) for c in keep]
    out += [(price if c == "price" else F.coalesce(F.col("referrer"), F.lit("")) if c == "referrer"
             else F.col(c)).alias(c) for c in EVENT_COLUMNS]
    out.append(reason.alias("reason"))
    # A filter on ``reason`` would otherwise be pushed below these projections
    # with every expression inlined, re-parsing each message dozens of times.
    # Filters on a generator's output stay above it.
    return with_time.select(F.inline(F.array(F.struct(*out))))


def decode_events(messages: DataFrame) -> DataFrame:
    """Accepted messages as event rows, with their partition and offset."""
    return (decode(messages).where(F.col("reason").isNull())
            .select(*EVENT_COLUMNS, "partition", "offset"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become events, raw text kept, with the failed check."""
    return (decode(messages).where(F.col("reason").isNotNull())
            .select("partition", "offset", "key", "value", "broker_time", "reason"))


def encode_events(events: DataFrame) -> DataFrame:
    """One ``(key, value)`` message per event: key is the session, value the JSON
    object of the 11 fields with ``event_time`` as UTC text and ``price`` a
    number with two decimals."""
    # date_format renders in the session zone; shifting by that zone first
    # makes the text UTC whatever the session zone is.
    zone = events.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    utc_wall = F.to_utc_timestamp(F.col("event_time"), zone) if zone not in ("UTC", "Z", "Etc/UTC") \
        else F.col("event_time")
    body = F.struct(
        "event_id",
        F.date_format(utc_wall, TIME_FORMAT).alias("event_time"),
        "event_type", "user_id", "session_id", "url", "referrer", "device", "browser", "country",
        "price")
    return events.select(F.col("session_id").alias("key"), F.to_json(body).alias("value"))
