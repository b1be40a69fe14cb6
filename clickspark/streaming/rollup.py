"""The per-minute rollup kept current by the stream, plus backfill, rebuild and
compaction.

Every micro-batch writes its partial sums under the batch's tag, which is the
same tag its raw rows get in the event table. That shared tag is what makes
the backfill exact: the history to add is the event table's rows whose load
the rollup does not cover, chosen by arrival, never by event time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.plans.rollup import minute_rollup_of, read_minute_rollup
from clickspark.schema import ROLLUP_SCHEMA
from clickspark.sources import event_table, files
from clickspark.streaming.partials import PartialTable


def rollup_table(spark: SparkSession, path: str) -> PartialTable:
    return PartialTable(spark, path, ROLLUP_SCHEMA, read_minute_rollup)


def load_rollup_rows(spark: SparkSession, path: str, rows: DataFrame, load: str = "initial") -> PartialTable:
    """Create the rollup at ``path`` holding existing partial rows."""
    table = rollup_table(spark, path).create()
    table.write(rows, load)
    return table


def _rows_of(spark: SparkSession, events_table: str, arrived: set[str]) -> DataFrame:
    rows = event_table.with_arrival(event_table.read_table_rows(spark, events_table))
    return rows.where(F.col("arrival").isin(sorted(arrived)))


def backfill_rollup(spark: SparkSession, events_table: str, rollup_path: str) -> dict:
    """Add the event table's history that the rollup has not counted, once.

    Each run adds the arrivals that neither the stream, a rebuild nor an earlier
    backfill has counted. Their names and their rows become part of the rollup with
    the same file, so running it again changes nothing. A run that fails before it
    leaves rows that nobody reads, in a place named after the arrivals, which the
    next run overwrites or removes.
    Batches on their way are left to the stream.
    """
    rollup = rollup_table(spark, rollup_path).create()
    # In this order, a batch that has reached the table is either still announced or already counted.
    arrived, pending = event_table.arrivals(spark, events_table), rollup.pending()
    missing = arrived - pending - rollup.covered()
    if missing:
        place = hashlib.sha256("\n".join(sorted(missing)).encode()).hexdigest()[:16]
        rollup.replace(minute_rollup_of(_rows_of(spark, events_table, missing)), f"backfill-{place}", [], missing)
    info = {"ran_at": dt.datetime.now(dt.timezone.utc).isoformat(), "loads_added": sorted(missing)}
    files.write_text(spark, f"{rollup_path}/_backfill.json", json.dumps(info))
    return info


def rebuild_rollup(spark: SparkSession, events: DataFrame | str, rollup_path: str) -> str:
    """Replace the whole rollup with a fresh aggregate of ``events``, the path of an event table or any events.

    The rollup is fenced for the duration: an ingestion batch that reaches it
    meanwhile fails instead of writing rows that the rebuild would retire, and
    replays after the stream restarts. A table is read inside the fence, and batches
    on their way are left to that replay, so every event counts once. Events
    given as a DataFrame are taken as they are: use this only without a running stream.
    """
    rollup = rollup_table(spark, rollup_path).create()
    with rollup.fenced("rebuild"):
        counted, pending = set(), set()
        if isinstance(events, str):
            arrived, pending = event_table.arrivals(spark, events), rollup.pending()
            counted = arrived - pending
            events = _rows_of(spark, events, counted)
        replaced = [load for load in rollup.live() if load not in pending]
        return rollup.replace(minute_rollup_of(events), f"rebuild-{uuid.uuid4().hex[:12]}", replaced, counted)


def compact_rollup(spark: SparkSession, rollup_path: str) -> str:
    """Collapse partial rows to one row per ``(minute, event_type)``."""
    return rollup_table(spark, rollup_path).compact()


def read_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    """The rollup with partial rows summed."""
    return rollup_table(spark, rollup_path).read()
