"""Writing events to the event topic, or to a folder with the same message shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickspark.sources.wire import encode_events

# Producer settings for the topic: wait for all replicas, compress, batch briefly.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "lz4",
    "kafka.linger.ms": "50",
}


def publish_events(events: DataFrame, sink: str = "files", *, path: str | None = None,
                   partitions: int | None = None, bootstrap_servers: str | None = None,
                   topic: str = "clickstream") -> None:
    """Write one keyed JSON message per event; returns when the sink has them all.

    On Kafka the producer's key hashing sends all messages of a session to one
    topic partition. In a folder, rows are hash-partitioned by key before the
    write, so all messages of a key land in the same file.
    """
    messages = encode_events(events)
    if sink == "kafka":
        (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).options(**KAFKA_PRODUCER_OPTIONS).save())
        return
    if sink != "files":
        raise ValueError("sink must be 'kafka' or 'files'")
    keyed = messages.repartition(partitions, "key") if partitions else messages.repartition("key")
    keyed.write.mode("errorifexists").parquet(path)


def publish_stream(events: DataFrame, checkpoint: str, sink: str = "files", *,
                   path: str | None = None, bootstrap_servers: str | None = None,
                   topic: str = "clickstream") -> StreamingQuery:
    """The streaming form of ``publish_events``."""
    messages = encode_events(events)
    if sink == "kafka":
        writer = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", topic).options(**KAFKA_PRODUCER_OPTIONS))
    else:
        # Each micro-batch is dealt out by key, so a key's messages in it share a file.
        writer = messages.repartition("key").writeStream.format("parquet").option("path", path)
    return writer.option("checkpointLocation", checkpoint).start()
