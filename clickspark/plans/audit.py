"""Checks of the event stream's guarantees and of redelivered events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.functions import count_if
from clickspark.plans.reports import now_literal
from clickspark.plans.sqltext import instant
from clickspark.schema import EVENT_COLUMNS, KNOWN_EVENT_TYPES, PRICED_EVENT_TYPES, SESSION_ATTRIBUTES

AUDIT_RULES = [
    "unknown_event_type", "price_outside_cart_or_purchase", "future_event_time",
    "session_attribute_change", "duplicate_event_id",
]


def _changed(prefix_min: str = "min_", prefix_max: str = "max_"):
    changed = F.lit(False)
    for c in SESSION_ATTRIBUTES:
        changed = changed | (F.col(f"{prefix_min}{c}") != F.col(f"{prefix_max}{c}"))
    return changed


def _attribute_bounds():
    aggs = []
    for c in SESSION_ATTRIBUTES:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return aggs


def changed_sessions(events: DataFrame) -> DataFrame:
    """Sessions whose rows hold more than one value of a per-session attribute.

    ``min != max`` per attribute is an ordinary aggregate, so a hot session is
    combined map-side instead of expanding a distinct count per attribute.
    """
    return events.groupBy("session_id").agg(*_attribute_bounds()).where(_changed()).select("session_id")


def audit_events(events: DataFrame, now=None) -> DataFrame:
    """Violation counts for each rule, 0 when none (always five rows).

    Two scans: the per-row rules ride along as partial counts in the
    per-session aggregate, and repeated ids need their own grouping.
    """
    t = F.col("event_type")
    per_session = events.groupBy("session_id").agg(
        count_if(~t.isin(KNOWN_EVENT_TYPES)).alias("unknown_event_type"),
        count_if((F.col("price") != 0) & ~t.isin(PRICED_EVENT_TYPES)).alias("price_outside_cart_or_purchase"),
        count_if(F.col("event_time") > now_literal(now)).alias("future_event_time"),
        *_attribute_bounds())
    sessions = per_session.agg(
        F.coalesce(F.sum("unknown_event_type"), F.lit(0)).alias("unknown_event_type"),
        F.coalesce(F.sum("price_outside_cart_or_purchase"), F.lit(0)).alias("price_outside_cart_or_purchase"),
        F.coalesce(F.sum("future_event_time"), F.lit(0)).alias("future_event_time"),
        count_if(_changed()).alias("session_attribute_change"))
    dup_ids = (events.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
               .agg(F.count(F.lit(1)).alias("duplicate_event_id")))
    wide = sessions.crossJoin(dup_ids)
    pairs = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
                                for r in AUDIT_RULES]))
    return wide.select(pairs.alias("p")).select("p.rule", "p.violations")


AUDIT_EVENTS_SQL = f"""
SELECT 'unknown_event_type' AS rule,
       count(*) FILTER (WHERE event_type NOT IN ('page_view', 'click', 'add_to_cart', 'purchase')) AS violations
FROM clickstream_events
UNION ALL
SELECT 'price_outside_cart_or_purchase',
       count(*) FILTER (WHERE price <> 0 AND event_type NOT IN ('add_to_cart', 'purchase')) FROM clickstream_events
UNION ALL
SELECT 'future_event_time', count(*) FILTER (WHERE event_time > {instant('2024-05-01 00:00:00')})
FROM clickstream_events
UNION ALL
SELECT 'session_attribute_change', count(*) FROM (
  SELECT session_id FROM clickstream_events GROUP BY session_id
  HAVING count(DISTINCT user_id) > 1 OR count(DISTINCT device) > 1 OR count(DISTINCT referrer) > 1
      OR count(DISTINCT country) > 1 OR count(DISTINCT browser) > 1)
UNION ALL
SELECT 'duplicate_event_id', count(*) FROM (
  SELECT event_id FROM clickstream_events GROUP BY event_id HAVING count(*) > 1)
"""


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Event ids on more than one row, with copies and distinct versions.

    Only ids are counted over all rows; whole rows are compared for the few ids
    that repeat.
    """
    repeated = (events.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .select(F.col("event_id").alias("repeated_id")))
    rows = events.join(repeated, F.col("event_id").eqNullSafe(F.col("repeated_id")), "left_semi")
    versions = rows.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("event_id")
            .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


DUPLICATE_EVENT_IDS_SQL = f"""
SELECT event_id, sum(n)::BIGINT AS copies, count(*) AS versions FROM (
  SELECT {', '.join(EVENT_COLUMNS)}, count(*) AS n FROM clickstream_events GROUP BY ALL)
GROUP BY event_id HAVING sum(n) > 1
"""
