"""Ingestion, rollup upkeep and user state through restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clickspark.plans.behavior import user_latest_state
from clickspark.plans.rollup import reconcile
from clickspark.sources import event_table, wire
from clickspark.streaming import ingest
from clickspark.streaming import rollup as live_rollup
from clickspark.streaming import user_state
from clickspark.streaming.source import read_event_stream
from tests.fixtures import EDGE_ROWS, edge_events


def _messages(spark, rows, first_offset, extra_values=()):
    msgs = wire.encode_events(edge_events(spark, rows)).collect()
    values = [m.value for m in msgs] + list(extra_values)
    keys = [m.key for m in msgs] + [None] * len(extra_values)
    data = [("clickstream", 0, first_offset + i, k, v, None) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, key string, "
                                       "value string, broker_time timestamp")


def _write_batches(spark, folder):
    # Rows 8-12, then 1-7 (days late), then 13-15 with row 9 sent again and
    # one message that is not JSON.
    by_id = {int(r[0]): r for r in EDGE_ROWS}
    batches = [[by_id[i] for i in range(8, 13)], [by_id[i] for i in range(1, 8)],
               [by_id[i] for i in (13, 14, 15, 9)]]
    offset = 0
    for n, rows in enumerate(batches):
        extra = ["not json"] if n == 2 else []
        out = f"{folder}/write-{n}"
        _messages(spark, rows, offset, extra).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(f"{out}/{part}", f"{folder}/batch-{n}.parquet")
        offset += len(rows) + len(extra)
    return batches


def _arrive(staged, source, n):
    os.makedirs(source, exist_ok=True)
    os.rename(f"{staged}/batch-{n}.parquet", f"{source}/batch-{n}.parquet")


def _stream(spark, source, checkpoint, **targets):
    messages = read_event_stream(spark, "files", path=source, max_files_per_trigger=1)
    query = ingest.start_ingest(spark, messages, checkpoint, once=True, name="ingest-test", **targets)
    query.awaitTermination()
    return query


def test_backfill_counts_history_once(spark):
    work = tempfile.mkdtemp(prefix="backfill-")
    staged = f"{work}/staged"
    batches = _write_batches(spark, staged)
    table, rollup_path = f"{work}/events", f"{work}/rollup"
    # The first file's rows are history loaded before the rollup existed.
    event_table.write_events(spark, edge_events(spark, batches[0]), table)
    source = f"{work}/source"
    for n in (1, 2):
        _arrive(staged, source, n)
    _stream(spark, source, f"{work}/checkpoint", table=table, rollup=rollup_path)

    def drift():
        return reconcile(event_table.read_events(spark, table),
                         live_rollup.rollup_table(spark, rollup_path).partial_rows()).count()

    assert drift() > 0
    live_rollup.backfill_rollup(spark, table, rollup_path)
    assert drift() == 0
    live_rollup.backfill_rollup(spark, table, rollup_path)
    assert drift() == 0
    assert os.path.exists(f"{rollup_path}/_backfill.json")
    live_rollup.compact_rollup(spark, rollup_path)
    live_rollup.backfill_rollup(spark, table, rollup_path)
    assert drift() == 0


def test_user_state_upserts(spark):
    work = tempfile.mkdtemp(prefix="state-")
    staged = f"{work}/staged"
    batches = _write_batches(spark, staged)
    state_path = f"{work}/state"
    state = user_state.state_table(spark, state_path).create()
    state.write(user_state.partial_state(edge_events(spark, batches[0])), "initial")
    source = f"{work}/source"
    for n in (1, 2):
        _arrive(staged, source, n)
    _stream(spark, source, f"{work}/checkpoint", user_state=state_path)
    everything = edge_events(spark, batches[0] + batches[1] + batches[2])
    expected = sorted(user_latest_state(everything).collect())
    assert sorted(user_state.read_user_state(spark, state_path).collect()) == expected
    state.compact()
    assert sorted(user_state.read_user_state(spark, state_path).collect()) == expected


def test_kafka_options():
    from clickspark.streaming.source import kafka_options
    opts = kafka_options("broker:9093", starting="latest", username="u", password="p",
                         max_offsets_per_trigger=1000, min_partitions=48)
    assert opts["subscribe"] == "clickstream" and opts["startingOffsets"] == "latest"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "SCRAM-SHA-256"
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["minPartitions"] == "48"
    assert "kafka.security.protocol" not in kafka_options("broker:9092")


def test_fenced_rollup_refuses_batches(spark):
    import pytest
    work = tempfile.mkdtemp(prefix="fence-")
    staged = f"{work}/staged"
    _write_batches(spark, staged)
    rollup_path = f"{work}/rollup"
    sink = ingest.IngestBatch(spark, f"{work}/checkpoint", rollup=rollup_path)
    batch = spark.read.parquet(f"{staged}/batch-0.parquet")
    table = live_rollup.rollup_table(spark, rollup_path)
    with table.fenced("test"):
        with pytest.raises(RuntimeError):
            sink(batch, 0)
        with pytest.raises(RuntimeError):
            with table.fenced("second"):
                pass
    sink(batch, 0)
    assert live_rollup.read_rollup(spark, rollup_path).agg(F.sum("events")).first()[0] == 5
    assert not table.is_fenced()


def test_publish_as_a_stream(spark):
    from clickspark.schema import EVENT_SCHEMA
    from clickspark.sources.publish import publish_stream
    work = tempfile.mkdtemp(prefix="publish-")
    edge_events(spark).write.parquet(f"{work}/events")
    stream = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{work}/events")
    query = publish_stream(stream, f"{work}/checkpoint", "files", path=f"{work}/out")
    query.processAllAvailable()
    query.stop()
    written = spark.read.schema("key string, value string").parquet(f"{work}/out")
    expected = wire.encode_events(edge_events(spark))
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_commit_files_do_not_pile_up(spark):
    work = tempfile.mkdtemp(prefix="commits-")
    path = f"{work}/rollup"
    table = live_rollup.load_rollup_rows(spark, path, live_rollup.rollup_table(spark, path).create().partial_rows(),
                                         "empty")
    from clickspark.plans.rollup import minute_rollup_of
    for i in range(3):
        table.write(minute_rollup_of(edge_events(spark)), f"batch-{i}")
        table.compact()
    assert len([f for f in os.listdir(f"{path}/_superseded") if not f.startswith(".")]) == 1
    assert {"batch-0", "batch-1", "batch-2"} <= table.superseded()
    assert table.read().agg(F.sum("events")).first()[0] == 45
