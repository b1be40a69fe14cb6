"""Pseudonymised copies and recovery after an outage."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from clickspark.plans import behavior, visitors
from clickspark.sources import event_table, pseudonyms, wire
from clickspark.sources.tables import load_events, load_messages
from clickspark.streaming import recovery, rollup
from tests.fixtures import edge_events, event


def test_keys_are_those_of_hmac(spark):
    secret = b"made up for this test"
    rows = edge_events(spark, [event(1, "sess-é", 5, "2024-03-01 10:00:00", "click", url="/a?token=1?b", referrer="?q=me"),
                               event(2, "sess-é", 0, "2024-03-01 10:00:00", "click")])
    copy = sorted(pseudonyms.pseudonymise_events(rows, secret).collect(), key=lambda r: len(r["user_key"]))
    assert copy[0]["user_key"] == "0" and copy[0]["session_key"] == copy[1]["session_key"]
    assert copy[1]["user_key"] == hmac.new(secret, b"user_id:5", hashlib.sha256).hexdigest()
    assert copy[1]["session_key"] == hmac.new(secret, "session_id:sess-é".encode(), hashlib.sha256).hexdigest()
    assert (copy[1]["url"], copy[1]["referrer"]) == ("/a", "")
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise_events(rows, b"short")


def test_reports_are_the_same_on_a_copy(spark, sf_dir):
    events = load_events(spark, sf_dir)
    copy = pseudonyms.pseudonymise_events(events, b"made up for this test").withColumnsRenamed(
        {"event_key": "event_id", "user_key": "user_id", "session_key": "session_id"})
    for report in (lambda e: behavior.funnel_report(e, 3600), behavior.retention_curve):
        assert sorted(report(copy).collect()) == sorted(report(events).collect())


def test_lost_events_are_recovered_once(spark, odd_dir, tmp_path):
    table, path = str(tmp_path / "events"), str(tmp_path / "rollup")
    messages = load_messages(spark, odd_dir)
    event_table.write_events(spark, load_events(spark, odd_dir), table)
    event_table.write_events(spark, wire.decode_events(messages.where("hour(broker_time) != 12")), table)
    rollup.backfill_rollup(spark, table, path)
    held = {r[0] for r in event_table.read_events(spark, table).select("event_id").collect()}
    accepted = wire.decode(messages).where("reason IS NULL").select("event_id", "broker_time", "partition", "offset").collect()
    first = {}
    for r in sorted(accepted, key=lambda r: r[1:], reverse=True):
        if r[0] not in held:
            first[r[0]] = (r[2], r[3])
    found = recovery.recover_events(spark, messages, table, path)
    assert first and {r["event_id"]: (r["partition"], r["offset"]) for r in found.collect()} == first
    events = event_table.read_events(spark, table)
    assert rollup.read_rollup(spark, path).agg(F.sum("events")).first()[0] == events.count()
    assert recovery.recover_events(spark, messages, table, path).count() == 0


def test_reports_can_leave_out_crawlers(spark):
    rows = [event(i, "crawler", 0, f"2024-03-01 10:59:{i + 20}", "page_view") for i in range(40)]
    rows += [event(100 + i, "person", 4, f"2024-03-01 10:{i + 10}:00", "page_view") for i in range(40)]
    events = edge_events(spark, rows)
    assert [r["session_id"] for r in visitors.without_automated_sessions(events).select("session_id").distinct().collect()] == ["person"]
