"""What ran against the store: a summary of the query log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.plans.reports import now_literal
from clickspark.plans.sqltext import instant


def workload_summary(log: DataFrame, now=None, lookback_minutes: int = 120) -> DataFrame:
    """Queries per kind since ``now - lookback`` (no upper bound), failed ones
    included: count, mean duration and data scanned (nulls ignored)."""
    since = now_literal(now) - F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES")
    return (log.where(F.col("started_at") >= since)
            .groupBy("kind")
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.avg("duration_ms").cast("double").alias("avg_ms"),
                 F.coalesce(F.sum("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
                 F.coalesce(F.sum("bytes_read"), F.lit(0)).cast("long").alias("bytes_read"))
            .orderBy(F.col("queries").desc(), F.col("kind")))


WORKLOAD_SUMMARY_SQL = f"""
SELECT kind, count(*) AS queries, avg(duration_ms)::DOUBLE AS avg_ms,
       coalesce(sum(rows_read), 0)::BIGINT AS rows_read, coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read
FROM query_log WHERE started_at >= {instant('2024-05-02 00:00:00')} - INTERVAL 2 HOUR
GROUP BY kind ORDER BY queries DESC, kind
"""
