"""A copy of the events that hides who the users are, for analysts outside the shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GUEST = 0
BLOCK = 64


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text as hex digits, worked out by Spark itself."""
    if len(secret) > BLOCK:
        raise ValueError(f"a secret has at most {BLOCK} bytes")
    padded = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in padded)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def pseudonymise_events(events: DataFrame, secret: bytes) -> DataFrame:
    """Events with ``event_key``, ``user_key`` and ``session_key`` in place of the ids.

    Equal ids have equal keys, so counts and sequences by user and session stay the
    same. Keys cannot be worked out without ``secret`` (16 to 64 bytes), even from a list of
    all ids, and those of one column do not match another's. Guests keep the key
    ``'0'``. Pages and referrers lose their query strings.
    """
    if len(secret) < 16:
        raise ValueError("a secret has at least 16 bytes")

    def key(column: str) -> Column:
        return keyed_hash(F.concat(F.lit(f"{column}:"), F.col(column).cast("string")), secret)
    return events.select(
        key("event_id").alias("event_key"), "event_time", "event_type", F.when(F.col("user_id") == GUEST, "0").otherwise(key("user_id")).alias("user_key"),
        key("session_id").alias("session_key"), F.substring_index("url", "?", 1).alias("url"), F.substring_index("referrer", "?", 1).alias("referrer"),
        "device", "browser", "country", "price")
