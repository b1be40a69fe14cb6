"""Filling gaps in the event table from the topic after an outage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions import year_month
from clickspark.schema import EVENT_COLUMNS
from clickspark.session import work_root
from clickspark.sources import event_table
from clickspark.sources.wire import decode
from clickspark.streaming.rollup import backfill_rollup


def recover_events(spark: SparkSession, messages: DataFrame, table: str, rollup: str | None = None) -> DataFrame:
    """Append the accepted events of ``messages`` whose ids the table lacks, and count them in the rollup.

    Of several messages with one id, the earliest at the broker is taken, then the one
    with the smallest partition and offset. Returns the appended rows with their month and
    the message's partition and offset. A second run appends nothing, and one that
    stopped after the append only has the rollup left to do. Stop ingestion into the table meanwhile.
    """
    work_root(spark)
    accepted = decode(messages).where("reason IS NULL").select(*EVENT_COLUMNS, "broker_time", "partition", "offset")
    known = event_table.read_table_rows(spark, table).select("event_id")
    lost = accepted.join(known, "event_id", "left_anti")
    order = ["broker_time", "partition", "offset", *[c for c in EVENT_COLUMNS if c != "event_id"]]
    first = lost.groupBy("event_id").agg(F.min(F.struct(*order)).alias("first")).select("event_id", "first.*")
    # Kept apart from the table, which holds these ids from here on.
    found = first.select(*EVENT_COLUMNS, year_month("event_time").alias("ym"), "partition", "offset").checkpoint(eager=True)
    if not found.isEmpty():
        event_table.write_events(spark, found.select(*EVENT_COLUMNS), table, load=f"recovered-{uuid.uuid4().hex[:12]}")
    if rollup:
        backfill_rollup(spark, table, rollup)
    return found
