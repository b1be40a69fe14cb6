"""The event topic as a streaming DataFrame of raw messages.

In production the source is Kafka. A folder of Parquet (or JSON) files with
the same message columns is the offline stand-in; it is also how a topic dump
is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.schema import MESSAGE_SCHEMA
from clickspark.sources import files


def kafka_options(bootstrap_servers: str, topic: str = "clickstream", starting: str = "earliest",
                  username: str | None = None, password: str | None = None,
                  max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Reader options for the topic: TLS with SCRAM-SHA-256 when credentials are given.

    ``min_partitions`` splits each topic partition's offset range into more
    Spark tasks, so decoding is not limited to one task per topic partition.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    if username is not None:
        opts.update({
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "SCRAM-SHA-256",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.scram.ScramLoginModule required "
                f'username="{username}" password="{password}";'),
        })
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_event_stream(spark: SparkSession, source: str = "files", *, path: str | None = None,
                      file_format: str = "parquet",
                      max_files_per_trigger: int | None = None, **kafka) -> DataFrame:
    """Messages as ``topic, partition, offset, key, value, broker_time``.

    ``source="kafka"`` subscribes to the topic (``kafka_options`` arguments);
    ``source="files"`` reads ``path``, one message file or a folder of them, from
    the start. A path that does not exist, or a Kafka option, is an error.
    """
    if source == "kafka":
        raw = spark.readStream.format("kafka").options(**kafka_options(**kafka)).load()
        return raw.select("topic", "partition", "offset",
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("broker_time"))
    if source != "files":
        raise ValueError("source must be 'kafka' or 'files'")
    if kafka:
        raise ValueError(f"{', '.join(sorted(kafka))}: only a Kafka source has these options; files are read from the start")
    if not path or not files.exists(spark, path):
        raise FileNotFoundError(f"no messages at {path}")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern that matches only itself, since Spark takes a plain path for a folder.
    path = path.rstrip("/")
    return reader.load(f"{path[:-1]}[{path[-1]}]")
