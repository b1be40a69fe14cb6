"""Clickstream analytics on Spark.

The package turns a web shop's click events into answers: it ingests JSON
events from a topic into a month-partitioned Parquet table, keeps a per-minute
rollup current while data arrives, and runs the product questions on top
(conversion funnels, event sequences, retention, sessions, sketches, gap-free
series, subtotals, anomalies, revenue concentration, storage audits).

Layout:

* ``functions``  - column expressions (UTC time buckets, conditional
  aggregates, sketches, formatting).
* ``operators``  - DataFrame-to-DataFrame building blocks that Spark lacks
  (window funnel, sequence matching, gap filling, ordered prefix sums).
* ``sources``    - table readers, the event table writer and upkeep, and the
  JSON wire format.
* ``plans``      - the named queries, each a function of input DataFrames.
* ``streaming``  - Structured Streaming ingestion, rollup upkeep and state.
* ``jobs``       - ready-to-run entry points taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
