"""Repairs of the event table: duplicates, erasure, untyped exports and lookups (all rows made up)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickspark.plans.audit import duplicate_event_ids
from clickspark.plans.rollup import reconcile
from clickspark.sources import event_table, files
from clickspark.streaming import rollup, user_state
from tests.fixtures import edge_events, event, random_rows


def _utc(rows):
    return sorted(tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows)


@pytest.fixture()
def table(spark, tmp_path):
    """A table of three months in two loads, with copies of events within and across months."""
    rows = random_rows(5, 200)
    far = [(r[0], r[1] + dt.timedelta(days=days), *r[2:]) for r, days in zip(rows[::3], [-40, 3, 30] * 99, strict=False)]
    path = str(tmp_path / "events")
    for part in (rows, far):
        event_table.write_events(spark, edge_events(spark, part), path)
    return path, rows + far


def test_one_row_of_each_event_stays(spark, table, tmp_path):
    path, rows = table
    first = {}
    for r in rows:
        key = (*r[1:10], r[10])
        if r[0] not in first or key < first[r[0]]:
            first[r[0]] = key
    assert event_table.deduplicate_events(spark, path)
    kept = event_table.read_events(spark, path)
    assert _utc(kept.collect()) == sorted((i, *r) for i, r in first.items())
    assert duplicate_event_ids(kept).count() == 0
    assert event_table.deduplicate_events(spark, path) == []
    rollup.rebuild_rollup(spark, path, str(tmp_path / "rollup"))
    assert reconcile(kept, rollup.read_rollup(spark, str(tmp_path / "rollup"))).count() == 0


def test_months_without_copies_are_left_alone(spark, tmp_path):
    path = str(tmp_path / "events")
    rows = [event(1, "a", 1, "2024-01-05 10:00:00", "click"), event(2, "a", 1, "2024-02-05 10:00:00", "click"),
            event(2, "a", 1, "2024-03-05 10:00:00", "click"), event(3, "a", 1, "2024-04-05 10:00:00", "click")]
    event_table.write_events(spark, edge_events(spark, rows), path)
    assert event_table.deduplicate_events(spark, path) == [202402, 202403]
    assert [r["ym"] for r in event_table.read_events(spark, path, with_ym=True).orderBy("ym").collect()] == [202401, 202402, 202404]


@pytest.mark.parametrize("repair", ["deduplicate", "erase"])
def test_all_months_switch_at_once(spark, table, monkeypatch, repair):
    path, _ = table
    users, seen = spark.createDataFrame([(1,), (77,)], "id int"), []
    before = event_table.read_events(spark, path).count()

    def watched(*args, step=files.write_text):
        seen.append(event_table.read_events(spark, path).count())
        step(*args)
        seen.append(event_table.read_events(spark, path).count())
    monkeypatch.setattr(files, "write_text", watched)
    done = event_table.deduplicate_events(spark, path) if repair == "deduplicate" else event_table.erase_users(spark, path, users)
    after = event_table.read_events(spark, path).count()
    assert len(done) >= 3 and after < before and seen == [before, after]


def test_no_file_holds_an_erased_user(spark, table, tmp_path):
    path, rows = table
    event_table.compact_months(spark, path)  # leaves replaced files behind
    state = user_state.state_table(spark, str(tmp_path / "state")).create()
    state.write(user_state.partial_state(edge_events(spark, rows)), "initial")
    users = spark.createDataFrame([(1,), (2,), (77,), (None,)], "id int")
    for _ in range(2):
        event_table.erase_users(spark, path, users)
        user_state.erase_users(spark, state.path, users)
        held = {u for f in tmp_path.rglob("*.parquet") for u in pq.ParquetFile(f).read(["user_id"])["user_id"].to_pylist()}
        assert held == {0, 3}
        assert _utc(event_table.read_events(spark, path).collect()) == sorted(r for r in rows if r[3] in (0, 3))
        assert {r["user_id"] for r in user_state.read_user_state(spark, state.path).collect()} == {0, 3}


def test_an_export_is_checked_before_it_is_loaded(spark, tmp_path, monkeypatch):
    good = {"event_id": "e", "event_time": "2024-03-01 10:00:00.123", "event_type": "click", "user_id": "7", "session_id": "s", "url": " /A ",
            "referrer": None, "device": "d", "browser": "b", "country": "us", "price": 19.99}
    # Deliberately faulty copies of one row, by the column at fault.
    bad = [("price", 19.999), ("price", 1e9), ("price", float("nan")), ("user_id", "n/a"), ("user_id", "99999999999999999999"), ("user_id", None),
           ("event_time", "10:00:00"), ("event_time", "2024-03-01"), ("event_time", "2024-02-30 10:00:00"), ("event_id", None), ("country", None)]
    names = list(good)
    rows = [good, good | {"price": None}, *[good | {column: value} for column, value in bad]]
    random.Random(1).shuffle(names)
    kinds = ", ".join(f"{n} {'double' if n == 'price' else 'string'}" for n in names)
    export = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], kinds)
    path, rejects = str(tmp_path / "events"), str(tmp_path / "rejects")
    reported, write = [], event_table.write_events
    monkeypatch.setattr(event_table, "write_events", lambda *a: (reported.append(spark.read.parquet(rejects).count()), write(*a)))
    event_table.load_checked(spark, export, path, rejects)
    assert reported == [len(bad)]
    report = spark.read.parquet(rejects)
    assert sorted(r["fault"] for r in report.collect()) == sorted(c for c, _ in bad)
    assert report.where("given LIKE '%n/a%'").count() == 1
    loaded = event_table.read_events(spark, path, with_ym=True).orderBy("price").collect()
    assert [(r["price"], r["referrer"], r["url"], r["user_id"], r["ym"], r["event_time"].microsecond) for r in loaded] == [
        (Decimal("0.00"), "", " /A ", 7, 202403, 123000), (Decimal("19.99"), "", " /A ", 7, 202403, 123000)]
    with pytest.raises(Exception, match="price is missing or does not fit"):
        write(spark, export.where("price = 19.999"), path)


def test_a_lookup_reads_a_small_part_of_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(event_table.LOOKUPS, "parquet.block.row.count.limit", "500")
    rows = edge_events(spark).limit(1).drop("session_id", "event_id", "event_time")
    numbers = spark.range(40_000).select(F.col("id").cast("string").alias("event_id"), F.timestamp_seconds(1_709_300_000 + F.col("id") * 7).alias("event_time"),
                                         F.concat(F.lit("session-"), F.floor(F.col("id") / 20).cast("string")).alias("session_id"))
    event_table.write_events(spark, numbers.crossJoin(rows), str(tmp_path / "events"))
    found = event_table.find_sessions(spark, str(tmp_path / "events"), ["session-77", "session-77", "session-1500", "none"])
    assert {r["session_id"] for r in found.collect()} == {"session-77", "session-1500"}
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(found.collect()) == 40 and scan.metrics().apply("numOutputRows").value() < 4_000
