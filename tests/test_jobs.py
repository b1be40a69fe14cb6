"""Jobs checked against a second way of computing the same answer."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from clickspark import jobs
from clickspark.functions import readable_quantity
from clickspark.plans.rollup import minute_rollup_of
from clickspark.schema import EVENT_COLUMNS
from clickspark.sources import tables, wire


def _readable(n: int) -> str:
    if n < 1000:
        return str(n)
    for divisor, word in ((10 ** 12, "trillion"), (10 ** 9, "billion"), (10 ** 6, "million"), (10 ** 3, "thousand")):
        if n >= divisor:
            value = (Decimal(n) / Decimal(divisor)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            return f"{value} {word}"


@pytest.mark.parametrize("n", [0, 7, 999, 1000, 1005, 14_568, 999_995, 2_345_678, 1_000_000_000_000, 5_555_555_555_555])
def test_readable_quantity(spark, n):
    got = spark.range(1).select(readable_quantity(F.lit(n)).alias("s")).first().s
    assert got == _readable(n)


def test_freshness_row(spark, sf_dir):
    row = jobs.freshness(spark, sf_dir).first()
    events = tables.load_events(spark, sf_dir)
    assert row.total_rows == _readable(events.count())
    assert row.latest_event == events.agg(F.max("event_time")).first()[0]


def test_published_messages_decode_to_the_events(spark, odd_dir):
    published = jobs.publish_event_messages(spark, odd_dir)
    events = tables.load_events(spark, odd_dir)
    framed = published.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                              F.monotonically_increasing_id().alias("offset"), "key", "value",
                              F.current_timestamp().alias("broker_time"))
    back = wire.decode(framed)
    assert back.where(F.col("reason").isNotNull()).count() == 0
    decoded = back.select(*EVENT_COLUMNS)
    assert decoded.exceptAll(events).count() == 0 and events.exceptAll(decoded).count() == 0
    files = published.select(F.input_file_name().alias("f"), "key").distinct()
    assert files.groupBy("key").count().where(F.col("count") > 1).count() == 0


def test_maintained_rollup_equals_batch_aggregate(spark, odd_dir):
    streamed = jobs.maintain_minute_rollup(spark, odd_dir)
    batch = minute_rollup_of(wire.decode_events(tables.load_messages(spark, odd_dir)))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_ingest_health_reads_a_running_stream(spark, sf_dir):
    row = jobs.ingest_health(spark, sf_dir).first()
    events = tables.load_events(spark, sf_dir)
    assert row.total_rows == events.count() + wire.decode_events(tables.load_messages(spark, sf_dir)).count()
    assert row.state in ("running", "processing") and row.source and "FileStreamSource" in row.source
    assert not [q for q in spark.streams.active]


def test_backfilled_rollup_counts_history_and_messages_once(spark, odd_dir):
    got = jobs.backfill_minute_rollup(spark, odd_dir)
    everything = tables.load_events(spark, odd_dir).unionByName(
        wire.decode_events(tables.load_messages(spark, odd_dir)).select(*EVENT_COLUMNS))
    expected = minute_rollup_of(everything)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_upserted_user_state_equals_state_of_everything(spark, odd_dir):
    from clickspark.plans.behavior import user_latest_state
    got = jobs.upsert_user_last_seen(spark, odd_dir)
    everything = tables.load_events(spark, odd_dir).unionByName(
        wire.decode_events(tables.load_messages(spark, odd_dir)).select(*EVENT_COLUMNS))
    expected = user_latest_state(everything)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_ingested_table_holds_history_and_accepted_messages(spark, odd_dir):
    got = jobs.ingest_event_stream(spark, odd_dir).select(*EVENT_COLUMNS)
    everything = tables.load_events(spark, odd_dir).unionByName(
        wire.decode_events(tables.load_messages(spark, odd_dir)).select(*EVENT_COLUMNS))
    assert got.exceptAll(everything).count() == 0 and everything.exceptAll(got).count() == 0


def test_command_line(spark, data_root, capsys):
    from clickspark.__main__ import available, main
    assert {"funnel_report", "ingest_event_stream", "cohort_conversion"} <= set(available())
    assert main(["--list"]) == 0
    assert "funnel_report" in capsys.readouterr().out
    assert main(["event_mix", f"{data_root}/sf0.001", "--rows", "3"]) == 0
    assert "event_type" in capsys.readouterr().out


def test_readable_quantity_on_random_counts(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.randrange(10 ** rnd.randrange(1, 16)) for _ in range(300)]
    values += [10 ** k - d for k in (3, 6, 9, 12) for d in (0, 1, 5, 6)]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = {r.n: r.s for r in df.select("n", readable_quantity(F.col("n")).alias("s")).collect()}
    assert all(got[v] == _readable(v) for v in values)
