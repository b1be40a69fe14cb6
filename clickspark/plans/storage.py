"""Storage audits of the event table: per-column footprint, month layout,
and raw JSON size against columnar size.

Spark lists the files and deals them out to tasks, which read only the Parquet
footers, so the audit scales with the number of files, not with rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.sources import event_table
from clickspark.sources.wire import encode_events

SMALL_FILE_BYTES = 32 * 1024 * 1024

FOOTER_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("column", T.StringType()),
    T.StructField("compressed_bytes", T.LongType()),
    T.StructField("uncompressed_bytes", T.LongType()),
])


def file_footers(spark: SparkSession, table: str) -> DataFrame:
    """One row per (data file, column) with sizes and the file's row count."""
    # Defined here so it is pickled by value: workers need pyarrow, not this package.
    def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import re

        import pyarrow.fs as pafs
        import pyarrow.parquet as pq
        for batch in batches:
            out = []
            for path in batch["file_path"]:
                fs, inner = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
                size = fs.get_file_info(inner).size
                with fs.open_input_file(inner) as handle:
                    meta = pq.ParquetFile(handle).metadata
                sizes: dict[str, list[int]] = {}
                for g in range(meta.num_row_groups):
                    group = meta.row_group(g)
                    for c in range(group.num_columns):
                        chunk = group.column(c)
                        acc = sizes.setdefault(chunk.path_in_schema, [0, 0])
                        acc[0] += chunk.total_compressed_size
                        acc[1] += chunk.total_uncompressed_size
                for column, (comp, uncomp) in sizes.items():
                    out.append((path, size, meta.num_rows, column, comp, uncomp))
                if not sizes:
                    out.append((path, size, meta.num_rows, None, 0, 0))
            yield pd.DataFrame(out, columns=FOOTER_SCHEMA.fieldNames())

    # Listed without their content, so a task only gets names and sizes.
    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("basePath", table).load(table)
             .where(event_table.visible(spark, table)).select(F.col("_metadata.file_path").alias("file_path")))
    return found.mapInPandas(_read_footers, FOOTER_SCHEMA)


def column_footprint(spark: SparkSession, table: str) -> DataFrame:
    """Compressed and uncompressed bytes per column and their ratio, largest first.

    Partition columns live in folder names and take no bytes in the files.
    """
    footers = file_footers(spark, table).where(F.col("column").isNotNull())
    return (footers.groupBy("column")
            .agg(F.sum("compressed_bytes").alias("compressed_bytes"),
                 F.sum("uncompressed_bytes").alias("uncompressed_bytes"))
            .withColumn("ratio", F.try_divide(F.col("uncompressed_bytes").cast("double"),
                                              F.col("compressed_bytes").cast("double")))
            .orderBy(F.col("compressed_bytes").desc(), F.col("column")))


def layout_audit(spark: SparkSession, table: str, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Files, rows and bytes per month partition, and files under the small-file size."""
    per_file = (file_footers(spark, table)
                .groupBy("file_path").agg(F.first("file_size").alias("bytes"), F.first("num_rows").alias("rows"))
                .withColumn("ym", F.regexp_extract("file_path", r"/ym=(\d+)/", 1).cast("int")))
    return (per_file.groupBy("ym")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").cast("long").alias("rows"),
                 F.sum("bytes").cast("long").alias("bytes"),
                 F.sum(F.when(F.col("bytes") < small_file_bytes, 1).otherwise(0)).cast("long").alias("small_files"))
            .orderBy("ym"))


def storage_comparison(spark: SparkSession, table: str, messages: DataFrame | None = None,
                       replicas: int = 3) -> DataFrame:
    """JSON bytes per event (as encoded for the topic, times the log's replicas)
    against the table's stored bytes per row."""
    rows = event_table.read_table_rows(spark, table)
    json_size = encode_events(rows).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("value")).alias("json_bytes"))
    stored = layout_audit(spark, table).agg(F.sum("bytes").alias("stored_bytes"))
    out = json_size.crossJoin(stored)
    if messages is not None:
        topic = messages.where(F.col("value").isNotNull()).agg(
            F.avg(F.octet_length("value")).alias("message_bytes_per_row"))
        out = out.crossJoin(topic)
    else:
        out = out.withColumn("message_bytes_per_row", F.lit(None).cast("double"))
    per_row = F.try_divide(F.col("json_bytes").cast("double"), F.col("rows").cast("double"))
    stored_per_row = F.try_divide(F.col("stored_bytes").cast("double"), F.col("rows").cast("double"))
    return out.select(
        "rows",
        per_row.alias("json_bytes_per_row"),
        F.lit(replicas).alias("replicas"),
        (per_row * F.lit(replicas)).alias("log_bytes_per_row"),
        stored_per_row.alias("stored_bytes_per_row"),
        F.try_divide(per_row * F.lit(replicas), stored_per_row).alias("log_to_stored_ratio"),
        "message_bytes_per_row")
