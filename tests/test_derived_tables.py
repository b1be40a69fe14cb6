"""Carts and visitor counts kept by the stream, against plain counts of the same events (all made up)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from clickspark import jobs
from clickspark.sources import wire
from clickspark.sources.tables import load_events, load_messages
from clickspark.streaming import carts, ingest, visitors
from tests.fixtures import edge_events, event, random_rows, ts


def slow_carts(rows, now, idle):
    bought, items = defaultdict(lambda: ts("1970-01-01 00:00:00")), defaultdict(set)
    for r in rows:
        if r[2] == "purchase":
            bought[r[4]] = max(bought[r[4]], r[1])
        elif r[2] == "add_to_cart":
            items[r[4]].add(tuple(r))
    out = []
    for session, held in items.items():
        left = [r for r in held if r[1] > bought[session]]
        if left and max(r[1] for r in left) <= now - idle:
            newest = max((r[1], r[3]) for r in left)
            out.append((session, newest[1], newest[0], len(left), sum(r[10] for r in left)))
    return sorted(out)


def _in_utc(rows):
    return sorted(tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows)


def _messages(spark, rows):
    return wire.encode_events(edge_events(spark, rows)).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "key", "value",
        F.lit(None).cast("timestamp").alias("broker_time"))


def test_carts_do_not_depend_on_order_replays_or_compaction(spark, tmp_path):
    rows = random_rows(4, 400, sessions=90)
    expected = slow_carts(rows, ts("2024-04-02 00:00:00"), dt.timedelta(hours=1))
    assert len(expected) > 5
    for seed in (1, 2):
        mixed, path = random.Random(seed).sample(rows, len(rows)), str(tmp_path / f"carts-{seed}")
        for number in range(3):
            sink = ingest.IngestBatch(spark, str(tmp_path / f"checkpoint-{seed}"), carts=path)
            sink(_messages(spark, mixed[number::3]), number)
            if number == 1:
                sink(_messages(spark, mixed[number::3]), number)
                carts.cart_table(spark, path).compact()
                sink(_messages(spark, mixed[number::3]), number)
        assert _in_utc(carts.abandoned_carts(spark, path, "2024-04-02 00:00:00").collect()) == expected


def test_a_late_purchase_takes_back_a_cart(spark, tmp_path):
    path = str(tmp_path / "carts")
    sink = ingest.IngestBatch(spark, str(tmp_path / "checkpoint"), carts=path)
    sink(_messages(spark, [event(1, "s", 7, "2024-03-01 10:00:00", "add_to_cart", 5), event(2, "s", 7, "2024-03-01 10:05:00", "add_to_cart", 6)]), 0)
    now = "2024-03-02 00:00:00"
    assert carts.abandoned_carts(spark, path, now).first()["cart_value"] == Decimal("11.00")
    sink(_messages(spark, [event(3, "s", 7, "2024-03-01 10:04:00", "purchase", 5)]), 1)
    assert carts.abandoned_carts(spark, path, now).first()["items"] == 1
    sink(_messages(spark, [event(4, "s", 7, "2024-03-01 10:05:00", "purchase", 6)]), 2)
    assert carts.abandoned_carts(spark, path, now).count() == 0


def test_abandoned_carts_of_the_topic(spark, sf_dir):
    rows = [tuple(r)[:11] for r in wire.decode_events(load_messages(spark, sf_dir)).collect()]
    rows = [(r[0], r[1].astimezone(dt.timezone.utc), *r[2:]) for r in rows]
    expected = slow_carts(rows, ts("2024-05-02 00:00:00"), dt.timedelta(hours=1))
    assert expected and _in_utc(jobs.abandoned_carts(spark, sf_dir).collect()) == expected


def test_visitors_by_period_are_exact_for_small_counts(spark, sf_dir):
    found = {(r["grain"], r["start"]): r[2:] for r in jobs.maintain_visitor_rollup(spark, sf_dir).collect()}
    events = load_events(spark, sf_dir).select("event_time", "user_id", "session_id").union(
        wire.decode_events(load_messages(spark, sf_dir)).select("event_time", "user_id", "session_id")).collect()
    groups = defaultdict(list)
    for time, user, session in events:
        day = time.astimezone(dt.timezone.utc).date()
        for key in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            groups[key].append((user, session))
    assert found == {k: (len(v), len({u for u, _ in v}), len({s for _, s in v})) for k, v in groups.items()}


def test_visitors_count_once_after_replay_and_for_any_hours(spark, tmp_path):
    path = str(tmp_path / "visitors")
    rows = random_rows(9, 200)
    for fresh in range(2):
        ingest.IngestBatch(spark, str(tmp_path / "checkpoint"), visitors=path)(_messages(spark, rows), 0)
    hours = visitors.visitor_table(spark, path).partial_rows().where("hour(hour) < 5")
    early = [r for r in rows if r[1].hour < 5]
    assert tuple(visitors.count_visitors(hours).first()) == (len(early), len({r[3] for r in early}), len({r[4] for r in early}))
