"""The window funnel, sequence matching and step numbering against brute force."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickspark.functions import exact_type
from clickspark.operators import funnel_levels, number_within, sequence_matches
from tests.fixtures import edge_events, event, random_rows

STEPS = ["page_view", "add_to_cart", "purchase"]


def brute_levels(rows, window):
    by_session = defaultdict(list)
    sessions = set()
    for r in rows:
        sessions.add(r[4])
        if r[2] in STEPS:
            by_session[r[4]].append((STEPS.index(r[2]) + 1, int(r[1].timestamp() // 1)))
    out = {}
    for s in sessions:
        ev = by_session[s]
        views = [t for k, t in ev if k == 1]
        carts = [t for k, t in ev if k == 2]
        buys = [t for k, t in ev if k == 3]
        level = 1 if views else 0
        for t1, t2 in itertools.product(views, carts):
            if t1 <= t2 and t2 - t1 <= window:
                level = max(level, 2)
                if any(t3 >= t2 and t3 - t1 <= window for t3 in buys):
                    level = 3
        out[s] = level
    return out


def brute_matches(rows, key=None):
    seqs = defaultdict(list)
    for r in rows:
        if r[2] in ("page_view", "purchase"):
            seqs[r[4] if key else None].append((r[1], r[0], r[2]))
    out = {}
    for k, seq in seqs.items():
        seq.sort()
        out[k] = sum(1 for a, b in zip(seq, seq[1:]) if a[2] == "page_view" and b[2] == "purchase")
    return out


def test_funnel_edge_cases(spark):
    got = {r.session_id: r.level for r in funnel_levels(edge_events(spark), 3600).collect()}
    assert got == {"s1": 3, "s2": 2, "s3": 0, "s4": 3, "s5": 2, "s6": 1, "s7": 0}


@pytest.mark.parametrize("seed,window", [(1, 3600), (2, 600), (3, 86_400), (4, 0), (5, 59)])
def test_funnel_matches_brute_force(spark, seed, window):
    rows = random_rows(seed, 400)
    df = spark.createDataFrame(rows, edge_events(spark).schema)
    got = {r.session_id: r.level for r in funnel_levels(df, window).collect()}
    assert got == brute_levels(rows, window)


def test_funnel_first_device(spark):
    rows = [event(2, "s1", 1, "2024-02-01 10:00:00", "click", device="mobile"),
            event(1, "s1", 1, "2024-02-01 10:00:01", "page_view", device="desktop"),
            event(4, "s2", 1, "2024-02-01 10:00:00", "page_view", device="desktop"),
            event(3, "s2", 1, "2024-02-01 10:00:00", "purchase", device="tablet"),
            event(5, "s3", 1, "2024-02-01 23:00:00", "purchase", device="mobile"),
            event(6, "s3", 1, "2024-02-01 09:00:00", "page_view", device="desktop")]
    got = {r.session_id: r.device for r in funnel_levels(edge_events(spark, rows), 3600, first_of=["device"]).collect()}
    assert got == {"s1": "mobile", "s2": "tablet", "s3": "desktop"}


def test_sequence_edge_cases(spark):
    df = edge_events(spark)
    view, buy = exact_type("page_view"), exact_type("purchase")
    assert sequence_matches(df, view, buy).collect()[0][0] == 3
    keyed = {r.session_id: r.matches for r in sequence_matches(df, view, buy, key="session_id").collect()}
    assert sum(keyed.values()) == 3 and keyed["s7"] == 0 and len(keyed) == 7
    without_15 = df.where(F.col("event_id") != "000000000015")
    assert sequence_matches(without_15, view, buy).collect()[0][0] == 2


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_sequence_matches_brute_force(spark, seed):
    rows = random_rows(seed, 500, span_seconds=3 * 86_400)
    df = spark.createDataFrame(rows, edge_events(spark).schema)
    view, buy = exact_type("page_view"), exact_type("purchase")
    assert sequence_matches(df, view, buy).collect()[0][0] == brute_matches(rows).get(None, 0)
    keyed = {r.session_id: r.matches for r in sequence_matches(df, view, buy, key="session_id").collect()}
    expected = brute_matches(rows, key=True)
    assert keyed == {s: expected.get(s, 0) for s in {r[4] for r in rows}}


def test_sequence_on_empty_input(spark):
    df = edge_events(spark).where(F.lit(False))
    assert sequence_matches(df, exact_type("page_view"), exact_type("purchase")).collect()[0][0] == 0


@pytest.mark.parametrize("seed", [21, 22])
def test_steps_match_brute_force(spark, seed):
    rows = random_rows(seed, 300, sessions=3)
    df = spark.createDataFrame(rows, edge_events(spark).schema)
    got = {(r.session_id, r.step): (r.event_id, r.event_time, r.secs_since_prev)
           for r in number_within(df, "session_id", ["event_time", "event_id", "event_type", "url"]).collect()}
    expected = {}
    by_session = defaultdict(list)
    for r in rows:
        by_session[r[4]].append(r)
    for s, items in by_session.items():
        items.sort(key=lambda r: (r[1], r[0], r[2], r[5]))
        for i, r in enumerate(items, start=1):
            prev = items[i - 2][1] if i > 1 else None
            gap = int(r[1].timestamp() // 1) - int(prev.timestamp() // 1) if prev else None
            expected[(s, i)] = (r[0], r[1], gap)
    assert {k: (v[0], v[2]) for k, v in got.items()} == {k: (v[0], v[2]) for k, v in expected.items()}


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    rows = random_rows(31, 400)
    base = spark.createDataFrame(rows, edge_events(spark).schema)
    split = base.repartition(partitions)
    view, buy = exact_type("page_view"), exact_type("purchase")
    assert sorted(funnel_levels(split, 600).collect()) == sorted(funnel_levels(base, 600).collect())
    assert sorted(sequence_matches(split, view, buy, key="session_id").collect()) == \
        sorted(sequence_matches(base, view, buy, key="session_id").collect())
    assert sequence_matches(split, view, buy).collect() == sequence_matches(base, view, buy).collect()
    order = ["event_time", "event_id", "event_type", "url"]
    steps = number_within(split, "session_id", order).select("session_id", "step", "event_id", "secs_since_prev")
    again = number_within(base, "session_id", order).select("session_id", "step", "event_id", "secs_since_prev")
    assert sorted(steps.collect()) == sorted(again.collect())


def test_fill_gaps_with_and_without_fixed_bounds(spark):
    import datetime as dt

    from clickspark.operators import fill_gaps
    t = lambda s: dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)
    agg = spark.createDataFrame([(t("2024-01-31 23:58:00"), 2), (t("2024-02-01 00:01:00"), 5)],
                                "minute timestamp, events long")
    filled = fill_gaps(agg, "minute", 60, {"events": F.lit(0).cast("long")}).orderBy("minute").collect()
    assert [r.events for r in filled] == [2, 0, 0, 5]
    wide = fill_gaps(agg, "minute", 60, {"events": F.lit(0).cast("long")},
                     start=F.lit(t("2024-01-31 23:55:00")), end=F.lit(t("2024-02-01 00:03:00")))
    got = [r.events for r in wide.orderBy("minute").collect()]
    assert got == [0, 0, 0, 2, 0, 0, 5, 0, 0]
    empty = fill_gaps(agg.where(F.lit(False)), "minute", 60, {"events": F.lit(0).cast("long")})
    assert empty.count() == 0
