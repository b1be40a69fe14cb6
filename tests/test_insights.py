"""Planted business signals are recovered (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clickspark.plans import insights
from clickspark.schema import EVENT_SCHEMA


def rows_from_counts(counts, **fixed):
    """Expand ``(attrs, event_type, n)`` triples into event rows."""
    out, i = [], 0
    base = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    for attrs, etype, n in counts:
        for _ in range(n):
            i += 1
            values = dict(event_id=f"e{i}", event_time=base, event_type=etype, user_id=1, session_id="s",
                          url="/", referrer="", device="desktop", browser="b", country="US", price=Decimal("0.00"))
            values.update(fixed)
            values.update(attrs)
            out.append(tuple(values[c] for c in EVENT_SCHEMA.fieldNames()))
    return out


def test_weakest_device(spark):
    counts = []
    for device, buys in [("desktop", 76), ("tablet", 60), ("mobile", 34)]:
        counts += [({"device": device}, "page_view", 1000), ({"device": device}, "purchase", buys)]
    got = {r.device: r for r in insights.conversion_by_device(spark.createDataFrame(rows_from_counts(counts), EVENT_SCHEMA)).collect()}
    assert got["desktop"].conversion == pytest.approx(7.6) and got["mobile"].conversion == pytest.approx(3.4)
    assert got["mobile"].gap_to_best == pytest.approx(4.2)
    assert max(got.values(), key=lambda r: r.gap_to_best).device == "mobile"
    assert got["tablet"].ratio_to_best == pytest.approx(60 / 76)


def test_channel_order_keeps_direct_traffic(spark):
    counts = []
    for ref, buys in [("google", 75), ("news", 67), ("", 58), ("bing", 52), ("twitter", 30), ("new", 0)]:
        counts += [({"referrer": ref}, "page_view", 1000 if ref != "new" else 0),
                   ({"referrer": ref}, "purchase", buys if ref != "new" else 1)]
    got = insights.channel_ranking(spark.createDataFrame(rows_from_counts(counts), EVENT_SCHEMA)).collect()
    assert [r.referrer for r in got] == ["google", "news", "", "bing", "twitter", "new"]
    assert [r.rank for r in got] == [1, 2, 3, 4, 5, 6]
    assert got[-1].conversion is None


def test_channel_ties_share_a_rank(spark):
    counts = [({"referrer": r}, t, n) for r in ("a", "b") for t, n in (("page_view", 10), ("purchase", 1))]
    counts += [({"referrer": "c"}, "page_view", 10)]
    got = {r.referrer: r.rank for r in insights.channel_ranking(spark.createDataFrame(rows_from_counts(counts), EVENT_SCHEMA)).collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_peak_and_trough_hours(spark):
    rows = []
    for hour in range(24):
        n = 30 if hour == 18 else 0 if hour == 3 else 10
        when = dt.datetime(2024, 3, 1, hour, 30, tzinfo=dt.timezone.utc)
        rows += rows_from_counts([({"event_time": when, "event_id": f"h{hour}"}, "purchase", n)])
    got = insights.purchases_by_hour(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert len(got) == 24
    assert [r.hour for r in got if r.is_peak] == [18] and [r.hour for r in got if r.is_trough] == [3]
    assert sum(r.share for r in got) == pytest.approx(1.0)


def test_outlier_day_has_both_causes(spark):
    rows = []
    for day in range(7):
        views, buys = (225, 18) if day == 3 else (100, 5)
        when = dt.datetime(2024, 3, 1 + day, 12, tzinfo=dt.timezone.utc)
        rows += rows_from_counts([({"event_time": when}, "page_view", views), ({"event_time": when}, "purchase", buys)])
    got = {r.day.day: r for r in insights.daily_anomalies(spark.createDataFrame(rows, EVENT_SCHEMA),
                                                          "2024-03-01", "2024-03-07").collect()}
    assert got[4].traffic_ratio == pytest.approx(243 / 105, rel=1e-6)
    assert got[4].conversion_ratio == pytest.approx((1800 / 225) / 5, rel=1e-6)
    assert got[4].cause == "both"
    assert all(r.cause is None for d, r in got.items() if d != 4)


def test_top_percent_holds_half_the_revenue(spark):
    counts = [({"user_id": 1, "price": Decimal("99.00")}, "purchase", 1)]
    counts += [({"user_id": u, "price": Decimal("1.00")}, "purchase", 1) for u in range(2, 101)]
    got = insights.revenue_concentration(spark.createDataFrame(rows_from_counts(counts), EVENT_SCHEMA)).collect()
    assert got[0].percentile == 1 and got[0].users == 1 and got[0].cumulative_share == pytest.approx(0.5)
    assert got[-1].percentile == 100 and got[-1].cumulative_share == pytest.approx(1.0)
    assert sum(r.users for r in got) == 100
