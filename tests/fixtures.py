"""Small hand-built event tables for edge cases (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from clickspark.schema import EVENT_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def event(i, session, user, time, etype, price=0, url="/", device="desktop", referrer="", country="US",
          browser="Chrome"):
    return (f"{i:012d}", ts(time), etype, user, session, url, referrer, device, browser, country,
            Decimal(str(price)).quantize(Decimal("0.01")))


# Funnel and sequence boundaries: exact window edges, late steps, steps in the
# same second, an anchor that expires, and a match only across sessions.
EDGE_ROWS = [
    event(1, "s1", 1, "2024-01-31 23:00:00.000", "page_view"),
    event(2, "s1", 1, "2024-01-31 23:10:00.000", "add_to_cart", 20),
    event(3, "s1", 1, "2024-02-01 00:00:00.900", "purchase", 20),
    event(4, "s2", 2, "2024-01-31 23:00:00.000", "page_view"),
    event(5, "s2", 2, "2024-01-31 23:10:00.000", "add_to_cart", 30),
    event(6, "s2", 2, "2024-02-01 00:00:01.000", "purchase", 30),
    event(7, "s3", 3, "2024-01-31 23:05:00.000", "purchase", 50),
    event(8, "s4", 1, "2024-02-03 10:00:00.000", "page_view"),
    event(9, "s4", 1, "2024-02-03 11:30:00.000", "page_view"),
    event(10, "s4", 1, "2024-02-03 11:40:00.900", "add_to_cart", 10),
    event(11, "s4", 1, "2024-02-03 11:40:01.100", "purchase", 10),
    event(12, "s5", 4, "2024-02-03 11:43:00.100", "add_to_cart", 5),
    event(13, "s5", 4, "2024-02-03 11:43:00.900", "page_view"),
    event(14, "s6", 5, "2024-02-03 11:44:00.000", "page_view"),
    event(15, "s7", 3, "2024-02-03 11:45:00.000", "purchase", 40),
]


def edge_events(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(EDGE_ROWS if rows is None else rows, EVENT_SCHEMA)


def random_rows(seed: int, n: int, sessions: int = 6, span_seconds: int = 4 * 86_400,
                types=("page_view", "add_to_cart", "purchase", "click", "PAGE_VIEW")):
    """Tie-heavy random events: few sessions, coarse times, repeated rows."""
    rnd = random.Random(seed)
    base = ts("2024-03-30 22:00:00")
    rows = []
    for i in range(n):
        when = base + dt.timedelta(seconds=rnd.randrange(0, span_seconds, rnd.choice([1, 7, 60, 600])),
                                   milliseconds=rnd.choice([0, 0, 100, 900]))
        rows.append((f"{rnd.randrange(n // 2 + 1):06d}", when, rnd.choice(types), rnd.randrange(4),
                     f"s{rnd.randrange(sessions)}", rnd.choice(["/", "/a", "/b"]), "", "desktop", "x", "US",
                     Decimal(rnd.choice(["0.00", "9.99", "20.00"]))))
        if rnd.random() < 0.1:
            rows.append(rows[-1])
    return rows
