"""Table upkeep beside ingestion: every row is counted once, and readers see whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickspark import jobs
from clickspark.plans import reports
from clickspark.sources import event_table, files, wire
from clickspark.streaming import ingest, rollup
from clickspark.streaming.partials import PartialTable, as_ranges, from_ranges
from clickspark.streaming.source import read_event_stream
from tests.fixtures import edge_events, event, random_rows


@pytest.fixture()
def shop(spark, tmp_path):
    """An event table and rollup, with ways to load, ingest and compare them."""
    class Shop:
        table, path = str(tmp_path / "events"), str(tmp_path / "rollup")
        sink = None

        def load(self, seed):
            event_table.write_events(spark, edge_events(spark, random_rows(seed, 60)), self.table)

        def ingest(self, seed, batch, fresh=False):
            if self.sink is None or fresh:
                self.sink = ingest.IngestBatch(spark, str(tmp_path / "checkpoint"), table=self.table, rollup=self.path)
            sent = wire.encode_events(edge_events(spark, random_rows(seed, 40))).select(
                F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "key", "value",
                F.lit(None).cast("timestamp").alias("broker_time"))
            self.sink(sent, batch)

        def backfill(self):
            rollup.backfill_rollup(spark, self.table, self.path)

        def events(self):
            return event_table.read_events(spark, self.table).count()

        def counted(self):
            return rollup.read_rollup(spark, self.path).agg(F.sum("events")).first()[0]
    return Shop()


def test_rebuild_then_backfill(spark, shop):
    shop.load(1)
    rollup.rebuild_rollup(spark, shop.table, shop.path)
    shop.backfill()
    assert shop.counted() == shop.events()


def test_backfill_after_month_compaction_and_replay(spark, shop):
    shop.load(1)
    shop.ingest(2, 0)
    shop.backfill()
    event_table.compact_months(spark, shop.table)
    before = shop.events()
    shop.backfill()
    assert shop.counted() == before
    shop.ingest(2, 0, fresh=True)
    assert shop.events() == before and shop.counted() == before


def test_backfill_that_stopped_half_way(spark, shop, monkeypatch):
    shop.load(1)
    with monkeypatch.context() as stopped:
        stopped.setattr(files, "write_text", lambda *a: (_ for _ in ()).throw(OSError("gone")))
        with pytest.raises(OSError):
            rollup.rollup_table(spark, shop.path).create()
            shop.backfill()
    shop.backfill()
    with monkeypatch.context() as stopped:
        write = files.write_text
        stopped.setattr(files, "write_text", lambda s, path, text: write(s, path, text) if "_backfill" not in path else 1 / 0)
        shop.load(2)
        with pytest.raises(ZeroDivisionError):
            shop.backfill()
    shop.load(3)
    shop.backfill()
    assert shop.counted() == shop.events()


def test_a_batch_that_lands_before_a_rebuild_begins_to_read(spark, shop, monkeypatch):
    shop.load(1)
    shop.backfill()
    fenced = PartialTable.fenced

    def late(table, holder):
        if not landed:
            landed.append(shop.ingest(2, 0))
        return fenced(table, holder)
    landed = []
    monkeypatch.setattr(PartialTable, "fenced", late)
    rollup.rebuild_rollup(spark, shop.table, shop.path)
    assert landed and shop.counted() == shop.events()


def test_a_batch_on_its_way_during_a_rebuild(spark, shop, monkeypatch):
    shop.load(1)
    shop.backfill()
    append = event_table.append_batch

    def interrupted(*args):
        append(*args)
        rollup.rebuild_rollup(spark, shop.table, shop.path)
        shop.backfill()
    monkeypatch.setattr(event_table, "append_batch", interrupted)
    shop.ingest(2, 0)
    assert shop.counted() == shop.events()
    monkeypatch.setattr(event_table, "append_batch", append)
    shop.ingest(2, 0, fresh=True)
    shop.ingest(3, 1)
    shop.backfill()
    assert shop.counted() == shop.events()


def test_long_streams_are_remembered_in_brief():
    tags = {f"s12ab-{n:010d}" for n in range(1000) if n != 500} | {"bulk-1", "-2"}
    brief = as_ranges(tags)
    assert len(brief) == 4 and from_ranges(brief) == tags


def test_second_load_after_rollup_compaction(spark, shop):
    shop.load(1)
    shop.backfill()
    rollup.compact_rollup(spark, shop.path)
    shop.load(3)
    shop.backfill()
    shop.backfill()
    assert shop.counted() == shop.events()


def test_backfill_after_expiry_adds_nothing(spark, shop):
    shop.load(1)
    shop.backfill()
    shop.ingest(2, 0)
    counted = shop.counted()
    event_table.expire_events(spark, shop.table, "2024-06-30 00:00:00", 90)
    shop.backfill()
    assert shop.counted() == counted


def test_readers_see_one_version_during_compaction(spark, shop, monkeypatch):
    shop.load(1)
    shop.backfill()
    shop.ingest(2, 0)
    table, expected, seen = rollup.rollup_table(spark, shop.path), shop.counted(), []
    for name in ("write_text", "remove_managed"):
        def watched(*args, step=getattr(files, name)):
            seen.append(shop.counted())
            return step(*args)
        monkeypatch.setattr(files, name, watched)
    started = table.partial_rows()
    table.compact()
    assert set(seen) == {expected} and shop.counted() == expected
    assert started.agg(F.sum("events")).first()[0] == expected
    monkeypatch.setattr(files, "write_text", lambda *a: (_ for _ in ()).throw(OSError("full")))
    with pytest.raises(OSError):
        table.compact()
    assert shop.counted() == expected


def test_a_batch_that_lands_during_compaction_counts_once(spark, shop, monkeypatch):
    shop.load(1)
    shop.backfill()
    table = rollup.rollup_table(spark, shop.path)
    replace = table.replace

    def late(*args):
        shop.ingest(2, 0)
        return replace(*args)
    monkeypatch.setattr(table, "replace", late)
    table.compact()
    assert shop.counted() == shop.events()


def test_a_topic_may_be_a_file_or_a_folder(spark, sf_dir, tmp_path):
    messages = spark.read.parquet(f"{sf_dir}/event_messages.parquet")
    messages.repartition(5).write.parquet(str(tmp_path / "event_messages.parquet"))
    whole, parts = (jobs.maintain_minute_rollup(spark, d) for d in (sf_dir, str(tmp_path)))
    assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_event_stream(spark, path=str(tmp_path / "absent"))
    with pytest.raises(ValueError):
        read_event_stream(spark, path=sf_dir, starting="latest")


def test_a_value_is_exactly_one_object(spark):
    good = wire.encode_events(edge_events(spark)).first()["value"]
    # Deliberately corrupted copies of one message.
    bad = [good + x for x in (" xyz", good, ",", ',"x"', "]", "}")] + [good.replace('"price":0.00', '"price":19.99999999999999999999')]
    bad += [good.replace('"price":0.00', f'"price":{p}') for p in ("19." + 45 * "9", "1e-3", "1.99999999999999999999e1")]
    fine = [good, f" {good}\n", *[good.replace('"price":0.00', f'"price":{p}') for p in ("19.9900", "19.99" + 45 * "0", "1.999e1", "2E3")]]
    rows = spark.createDataFrame([(0, i, "k", v, None) for i, v in enumerate(fine + bad)],
                                 "partition int, offset long, key string, value string, broker_time timestamp")
    assert sorted(r.offset for r in wire.decode_events(rows).collect()) == list(range(len(fine)))


def test_means_are_rounded_once(spark):
    rows = [event(0, "s", 1, "2024-04-30 10:00:00", "purchase", 0.01)]
    events = edge_events(spark, rows).union(edge_events(spark, [event(1, "s", 1, "2024-04-30 10:00:00", "purchase", 0)]))
    # 10,000 prices of a cent and 10,001 of nothing: just under half a cent.
    many = events.withColumn("n", F.when(F.col("price") > 0, 10_000).otherwise(10_001)).select(
        *events.columns, F.explode(F.sequence(F.lit(1), "n"))).drop("col")
    assert str(reports.kpi_summary(many).first()["avg_order_value"]) == "0.00"
    assert str(reports.daily_kpis(many).first()["avg_order_value"]) == "0.00"
    assert str(reports.kpi_summary(events).first()["avg_order_value"]) == "0.01"
    refund = edge_events(spark, [event(2, "s", 1, "2024-04-30 10:00:00", "purchase", "-5.00")])
    assert str(reports.kpi_summary(refund).first()["avg_order_value"]) == "-5.00"
    assert str(reports.daily_kpis(refund.union(edge_events(spark, [event(3, "s", 1, "2024-04-30 10:00:00", "purchase", "-5.01")])))
               .first()["avg_order_value"]) == "-5.01"


def test_readers_see_one_version_of_a_month(spark, shop, monkeypatch):
    shop.load(1)
    shop.load(2)
    expected, seen = shop.events(), []
    started = event_table.read_events(spark, shop.table)
    for name in ("write_text", "remove_managed"):
        def watched(*args, step=getattr(files, name)):
            seen.append(shop.events())
            done = step(*args)
            seen.append(shop.events())
            return done
        monkeypatch.setattr(files, name, watched)
    months = event_table.compact_months(spark, shop.table)
    assert months and started.count() == expected
    event_table.compact_months(spark, shop.table, min_loads=1)  # also removes what the first run replaced
    assert set(seen) == {expected} and shop.events() == expected
    monkeypatch.setattr(files, "write_text", lambda *a: (_ for _ in ()).throw(OSError("full")))
    with pytest.raises(OSError):
        event_table.compact_months(spark, shop.table, min_loads=1)
    assert shop.events() == expected


def test_a_batch_that_lands_during_month_compaction_stays(spark, shop, monkeypatch):
    shop.load(1)
    shop.load(2)
    before, write = shop.events(), files.write_text
    landed = []

    def late(*args):
        if not landed:
            landed.append(1)
            shop.load(3)
        write(*args)
    monkeypatch.setattr(files, "write_text", late)
    event_table.compact_months(spark, shop.table)
    assert shop.events() == before + len(random_rows(3, 60))


def test_loads_convert_column_types(spark, tmp_path):
    events, path = edge_events(spark), str(tmp_path / "events")
    loose = events.withColumns({"price": F.col("price").cast("double"), "user_id": F.col("user_id").cast("string"),
                                "event_time": F.col("event_time").cast("string")})
    event_table.write_events(spark, loose, path)
    assert sorted(event_table.read_events(spark, path).collect()) == sorted(events.collect())
    event_table.write_events(spark, events.drop("price", "referrer"), path, load="short")
    added = event_table.read_table_rows(spark, path).where("load = 'short'")
    assert added.where("price = 0 and referrer = ''").count() == events.count()
    with pytest.raises(Exception, match="user_id is missing or does not fit.*someone"):
        event_table.write_events(spark, events.withColumn("user_id", F.lit("someone")), path)
    assert event_table.read_events(spark, path).count() == 2 * events.count()
    with pytest.raises(ValueError, match="session_id"):
        event_table.write_events(spark, events.drop("session_id"), path)
