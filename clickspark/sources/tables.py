"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.schema import EVENT_SCHEMA, MESSAGE_SCHEMA, QUERY_LOG_SCHEMA, ROLLUP_SCHEMA
from clickspark.session import ensure_utc

_SCHEMAS = {
    "clickstream_events": EVENT_SCHEMA,
    "event_messages": MESSAGE_SCHEMA,
    "minute_rollup": ROLLUP_SCHEMA,
    "query_log": QUERY_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clickstream_events")


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_messages")


def load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "minute_rollup")


def load_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_log")
