"""Continuous ingestion of the event topic.

Each micro-batch is decoded once (and persisted for the batch) and then:

* accepted events are appended to the month-partitioned event table,
* rejected messages, raw text kept, go to a quarantine folder,
* optionally, tables derived from the events are kept current: per-minute sums,
  each user's latest state, open carts, and sketches of visitors.

Every output is written under the same tag, ``<query id>-<batch id>``. The
query id is Spark's own, stored in the checkpoint, so it survives restarts; a
replayed batch therefore overwrites exactly the folders it wrote before and
never adds rows twice. No watermark is used: late events simply land in old
minutes. A batch that finds a derived table fenced (a rebuild is running)
fails and is replayed after a restart.
"""

from __future__ import annotations

import contextlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickspark.functions import year_month
from clickspark.plans.rollup import minute_rollup_of
from clickspark.schema import EVENT_COLUMNS
from clickspark.session import ensure_utc
from clickspark.sources import event_table, files
from clickspark.sources.wire import decode
from clickspark.streaming.carts import cart_table, partial_carts
from clickspark.streaming.rollup import rollup_table
from clickspark.streaming.user_state import partial_state, state_table
from clickspark.streaming.visitors import partial_visitors, visitor_table

#: Tables derived from the events: how each is opened, and what a batch adds to it.
DERIVED = {"rollup": (rollup_table, minute_rollup_of), "user_state": (state_table, partial_state),
           "carts": (cart_table, partial_carts), "visitors": (visitor_table, partial_visitors)}


class IngestBatch:
    """The ``foreachBatch`` function of an ingestion query."""

    def __init__(self, spark: SparkSession, checkpoint: str, table: str | None = None,
                 quarantine: str | None = None, **derived: str | None):
        self.spark = spark
        self.checkpoint = checkpoint
        self.table = table
        self.quarantine = quarantine
        self.derived = [(DERIVED[name][0](spark, path).create(), DERIVED[name][1]) for name, path in derived.items() if path]
        if table:
            event_table.create_table(spark, table)
        self._query_id: str | None = None
        self._started = False

    def tag(self, batch_id: int) -> str:
        if self._query_id is None:
            meta = files.read_text(self.spark, f"{self.checkpoint}/metadata")
            self._query_id = json.loads(meta)["id"][:8] if meta else "stream"
        return f"s{self._query_id}-{batch_id:010d}"

    def _unmerged(self, accepted: DataFrame, tag: str) -> DataFrame:
        """Leave out months that already hold the batch in a merged load. Only the first batch after a start can be a replay."""
        if self._started:
            return accepted
        held = event_table.merged_months(self.spark, self.table, tag)
        self._started = True
        return accepted.where(~year_month("event_time").isin(held)) if held else accepted

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = self.tag(batch_id)
        # Few topic partitions or files would leave cores idle; many are already of a sensible size.
        cores = self.spark.sparkContext.defaultParallelism
        spread = batch.repartition(cores) if batch.rdd.getNumPartitions() < cores else batch
        with contextlib.ExitStack() as notices:
            for target, _ in self.derived:
                notices.enter_context(target.arriving(tag))
            decoded = decode(spread).persist()
            notices.callback(decoded.unpersist)
            accepted = decoded.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
            if self.table:
                event_table.append_batch(self._unmerged(accepted, tag), self.table, tag)
            if self.quarantine:
                (decoded.where(F.col("reason").isNotNull())
                 .select("topic", "partition", "offset", "key", "value", "broker_time", "reason",
                         F.lit(tag).alias("load"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("load").parquet(self.quarantine))
            for target, partial_rows in self.derived:
                target.write_unfenced(partial_rows(accepted), tag)


def start_ingest(spark: SparkSession, messages: DataFrame, checkpoint: str, *,
                 table: str | None = None, quarantine: str | None = None,
                 rollup: str | None = None, user_state: str | None = None,
                 carts: str | None = None, visitors: str | None = None,
                 once: bool = False, name: str | None = None,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting the streaming ``messages`` DataFrame.

    ``once=True`` processes everything available and stops (a catch-up run);
    otherwise the query runs until stopped, every ``processing_time``.
    A restart with the same ``checkpoint`` resumes where it stopped.
    """
    ensure_utc(spark)
    sink = IngestBatch(spark, checkpoint, table=table, quarantine=quarantine,
                       rollup=rollup, user_state=user_state, carts=carts, visitors=visitors)
    writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if once:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Rejected messages written by ingestion."""
    return (spark.read.option("basePath", quarantine).parquet(quarantine)
            .select("partition", "offset", "key", "value", "broker_time", "reason"))
