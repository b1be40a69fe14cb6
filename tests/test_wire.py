"""Decoding and encoding of topic messages."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from clickspark.schema import EVENT_COLUMNS, MESSAGE_SCHEMA
from clickspark.sources import tables, wire

# A well-formed message, made up for the tests.
GOOD = {"event_id": "00000000-0000-4000-8000-000000000001", "event_time": "2024-01-31 23:00:00.123",
        "event_type": "purchase", "user_id": 42, "session_id": "00000000-0000-4000-8000-0000000000a1",
        "url": "/checkout", "referrer": "", "device": "mobile", "browser": "Safari", "country": "DE",
        "price": 19.99}


def variant(**changes):
    body = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body, ensure_ascii=False)


CASES = [
    ("plain", json.dumps(GOOD), True),
    ("no referrer or price", variant(referrer=..., price=...), True),
    ("null referrer and price", variant(referrer=None, price=None), True),
    ("extra key", variant(extra="x"), True),
    ("escaped unicode", json.dumps(dict(GOOD, url="/café ☃")), True),
    ("integer price", variant(price=20), True),
    ("no event_time", variant(event_time=...), False),
    ("date without time", variant(event_time="2024-01-31"), False),
    ("time with zone text", variant(event_time="2024-01-31T23:00:00.123Z"), False),
    ("impossible date", variant(event_time="2024-02-30 23:00:00.123"), False),
    ("truncated", json.dumps(GOOD)[:60], False),
    ("not json", "ping", False),
    ("json array", "[1, 2]", False),
    ("null value", None, False),
    ("user_id beyond signed 64 bits", variant(user_id=18446744073709551615), False),
    ("negative user_id", variant(user_id=-1), False),
    ("user_id as text", variant(user_id="42"), False),
    ("fractional user_id", variant(user_id=4.5), False),
    ("price beyond decimal(10,2)", variant(price=123456789.99), False),
    ("price with three decimals", variant(price=19.999), False),
    ("price as text", variant(price="19.99"), False),
    ("null event_type", variant(event_type=None), False),
    ("numeric event_type", variant(event_type=5), False),
    ("missing session_id", variant(session_id=...), False),
]


def messages(spark, values):
    rows = [("clickstream", 0, i, "k", v, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_acceptance_rules(spark):
    df = messages(spark, [v for _, v, _ in CASES])
    decoded = {r.offset: r for r in wire.decode(df).collect()}
    for i, (label, _, accepted) in enumerate(CASES):
        assert (decoded[i].reason is None) == accepted, label


def test_defaults_and_values(spark):
    df = messages(spark, [variant(referrer=..., price=...), json.dumps(GOOD)])
    rows = {r.offset: r for r in wire.decode_events(df).collect()}
    assert rows[0].referrer == "" and rows[0].price == Decimal("0.00")
    assert rows[1].price == Decimal("19.99")
    assert rows[1].event_time.replace(tzinfo=None) == dt.datetime(2024, 1, 31, 23, 0, 0, 123000)
    assert rows[1].user_id == 42


def test_accepted_and_rejected_partition_the_messages(spark, odd_dir):
    m = tables.load_messages(spark, odd_dir)
    accepted = wire.decode_events(m).select("partition", "offset")
    rejected = wire.rejected_messages(m).select("partition", "offset")
    assert accepted.count() + rejected.count() == m.count()
    assert accepted.intersect(rejected).count() == 0


def _python_accepts(value):
    """Independent reading of the acceptance rules with Python's json module."""
    if value is None:
        return False
    try:
        body = json.loads(value, parse_float=Decimal)
    except ValueError:
        return False
    if not isinstance(body, dict):
        return False
    for k in ["event_id", "event_time", "event_type", "session_id", "url", "device", "browser", "country"]:
        if not isinstance(body.get(k), str):
            return False
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}", body["event_time"]):
        return False
    try:
        dt.datetime.strptime(body["event_time"], "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return False
    u = body.get("user_id")
    if not isinstance(u, int) or isinstance(u, bool) or not 0 <= u <= 2 ** 63 - 1:
        return False
    if body.get("referrer") is not None and not isinstance(body["referrer"], str):
        return False
    p = body.get("price")
    if p is not None:
        if isinstance(p, bool) or not isinstance(p, (int, Decimal)):
            return False
        try:
            q = Decimal(p).quantize(Decimal("0.01"))
        except InvalidOperation:
            return False
        if q != Decimal(p) or abs(q) >= Decimal("100000000"):
            return False
    return True


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_decode_agrees_with_python_reading(spark, data_root, folder):
    m = tables.load_messages(spark, f"{data_root}/{folder}")
    got = {(r.partition, r.offset): r.reason is None for r in wire.decode(m).select("partition", "offset", "reason").collect()}
    expected = {(r.partition, r.offset): _python_accepts(r.value) for r in m.select("partition", "offset", "value").collect()}
    assert got == expected


def test_encode_then_decode_round_trip(spark, odd_dir):
    events = tables.load_events(spark, odd_dir)
    messages_df = wire.encode_events(events).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), "key", "value",
        F.current_timestamp().alias("broker_time"))
    back = wire.decode(messages_df)
    assert back.where(F.col("reason").isNotNull()).count() == 0
    decoded = back.select(*EVENT_COLUMNS)
    assert decoded.exceptAll(events).count() == 0 and events.exceptAll(decoded).count() == 0


def test_encoded_json_shape(spark, sf_dir):
    value = wire.encode_events(tables.load_events(spark, sf_dir)).first().value
    body = json.loads(value)
    assert set(body) == set(EVENT_COLUMNS)
    assert re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}", body["event_time"])
    assert isinstance(body["user_id"], int)


def test_message_lateness_against_python(spark, odd_dir):
    import math
    from collections import defaultdict

    from clickspark.plans.delivery import message_lateness
    m = tables.load_messages(spark, odd_dir)
    late = defaultdict(list)
    for r in m.collect():
        if _python_accepts(r.value):
            body = json.loads(r.value)
            when = dt.datetime.strptime(body["event_time"], "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
            late[r.partition].append(math.floor(r.broker_time.timestamp()) - math.floor(when.timestamp()))
    got = {r.partition: r for r in message_lateness(m).collect()}
    assert set(got) == set(late)
    for p, values in late.items():
        values.sort()
        row = got[p]
        assert row.events == len(values) and row.max_seconds == values[-1]
        assert row.over_1_hour == sum(v > 3600 for v in values)
        assert row.over_1_day == sum(v > 86_400 for v in values)
        assert row.over_90_days == sum(v > 90 * 86_400 for v in values)
        for q, value in ((0.5, row.p50_seconds), (0.99, row.p99_seconds)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - math.ceil(q * len(values))) for k in ranks) <= math.ceil(0.001 * len(values))


def test_encoding_is_utc_in_any_session_zone(spark):
    from tests.fixtures import edge_events
    df = edge_events(spark).limit(1)
    before = wire.encode_events(df).first().value
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = wire.encode_events(df).first().value
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after and '"event_time":"2024-01-31 23:00:00.000"' in after


@pytest.mark.parametrize("bucket_size", [3, 1 << 20])
def test_offset_gaps_against_python(spark, bucket_size):
    import random

    from clickspark.plans.delivery import offset_gaps
    rnd = random.Random(bucket_size)
    offsets = {p: sorted(set(rnd.sample(range(200), 120))) for p in range(3)}
    rows = [("t", p, o, "k", "v", None) for p, os_ in offsets.items() for o in os_]
    rows += rows[:5]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = [(r.partition, r.gap_start, r.gap_end, r.missing) for r in offset_gaps(df, bucket_size).collect()]
    expected = [(p, a + 1, b - 1, b - a - 1) for p, os_ in offsets.items() for a, b in zip(os_, os_[1:]) if b - a > 1]
    assert got == sorted(expected)
