"""Ready-to-run jobs: each takes ``(spark, data_dir)``, reads the tables in
``data_dir`` (``clickstream_events``, ``event_messages``, ``minute_rollup``,
``query_log`` as Parquet) and returns the answer as a DataFrame.

Jobs that maintain tables (bulk load, retention, ingestion, rollup upkeep)
build them in a new folder under the session's shared work root
(``spark.checkpoint.dir``) and return the table as read back.
Parameters default to the values the questions are asked with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.plans import audit, behavior, delivery, insights, propensity, reports, rollup, storage, timeseries, visitors, workload
from clickspark.session import new_work_dir
from clickspark.sources import event_table, wire
from clickspark.sources.publish import publish_events
from clickspark.sources.tables import load_events, load_messages, load_query_log, load_rollup, table_path
from clickspark.streaming import carts, ingest, user_state, visitors as visitor_rollup
from clickspark.streaming import rollup as live_rollup
from clickspark.streaming.health import pipeline_health
from clickspark.streaming.source import read_event_stream

NOW = "2024-05-01 00:00:00"
LOG_NOW = "2024-05-02 00:00:00"
RANGE_START, RANGE_END = "2024-02-01", "2024-04-30"


# Funnels, sequences, retention and sessions.

def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per deepest funnel step (view, cart, purchase in order within an hour), with percent of all sessions."""
    return behavior.funnel_report(load_events(spark, data_dir), 3600)


def funnel_report_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel report with a one-day window."""
    return behavior.funnel_report(load_events(spark, data_dir), 86_400)


def session_funnel_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's funnel level (0 to 3) within an hour."""
    return behavior.session_funnel_levels(load_events(spark, data_dir), 3600)


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel levels per device a session started on, with percent of that device's sessions."""
    return behavior.funnel_by_device(load_events(spark, data_dir), 3600)


def funnel_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel levels per referrer a session started from, with percent of that referrer's sessions."""
    return behavior.funnel_by_referrer(load_events(spark, data_dir), 3600)


def view_then_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views directly followed by a purchase, over the whole table in time order."""
    return behavior.view_then_purchase(load_events(spark, data_dir))


def view_then_purchase_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same count within each session; every session listed."""
    return behavior.view_then_purchase_by_session(load_events(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active exactly N UTC days after their own first active day."""
    return behavior.retention_curve(load_events(spark, data_dir))


def user_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first active day and sorted distinct active days."""
    return behavior.user_active_days(load_events(spark, data_dir))


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps and gaps of the session with the most events."""
    return behavior.session_timeline(load_events(spark, data_dir))


def session_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event numbered within its session, with seconds since the previous one."""
    return behavior.session_steps(load_events(spark, data_dir))


def busiest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sessions with the most events, with first and last event times."""
    return reports.busiest_sessions(load_events(spark, data_dir), 10)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: user, start, end, length, events, views, purchases, revenue."""
    return behavior.session_summary(load_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly first-visit cohorts and how many of each are active in later weeks."""
    return behavior.cohort_retention(load_events(spark, data_dir))


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase conversion per weekly first-visit cohort and week since the first visit."""
    return behavior.cohort_conversion(load_events(spark, data_dir))


def user_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's latest page, device and time, and event count."""
    return behavior.user_latest_state(load_events(spark, data_dir))


def last_seen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recently seen users with their latest state."""
    return behavior.last_seen_users(load_events(spark, data_dir), 10)


# Everyday reports.

def landing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and newest event time."""
    return reports.landing_check(load_events(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty newest events."""
    return reports.recent_events(load_events(spark, data_dir), 20)


def event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event type, largest first."""
    return reports.event_mix(load_events(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue and purchases per country, highest revenue first."""
    return reports.revenue_by_country(load_events(spark, data_dir))


def events_per_minute_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per minute since an hour before now; empty minutes omitted."""
    return reports.events_per_minute(load_events(spark, data_dir), NOW, 60)


def stage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that viewed, carted and purchased, in any order."""
    return reports.stage_reach(load_events(spark, data_dir))


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable row count, newest event and seconds behind now."""
    return reports.freshness(load_events(spark, data_dir), NOW)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, approximate users and sessions, purchases, revenue and average order value in one pass."""
    return reports.kpi_summary(load_events(spark, data_dir))


def distinct_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and sessions beside theta and HyperLogLog estimates."""
    return reports.distinct_comparison(load_events(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top pages, referrers and countries in one pass."""
    return reports.top_values(load_events(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and approximate p50, p90, p99 of positive prices per event type."""
    return reports.price_distribution(load_events(spark, data_dir))


def price_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p90, p99 of positive prices per event type."""
    return reports.price_quantiles_exact(load_events(spark, data_dir))


def country_device_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per country and device with per-country subtotals and a grand total."""
    return reports.country_device_subtotals(load_events(spark, data_dir))


def top_pages_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most visited pages in each country."""
    return reports.top_pages_by_country(load_events(spark, data_dir), 3)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: events, users, sessions, purchases, revenue, average order value."""
    return reports.daily_kpis(load_events(spark, data_dir))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate and exact distinct users per UTC day."""
    return reports.daily_active_users(load_events(spark, data_dir))


def minute_series_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and purchases per minute since an hour before now, empty minutes as zeros."""
    return timeseries.minute_series(load_events(spark, data_dir), NOW, 60)


def daily_event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and purchases for every day of a fixed range, empty days as zeros."""
    return timeseries.daily_series(load_events(spark, data_dir), RANGE_START, RANGE_END)


def workload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries per kind in the last two hours of the query log: count, mean duration, data read."""
    return workload.workload_summary(load_query_log(spark, data_dir), LOG_NOW, 120)


# Business questions and audits.

def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per device with the gap and ratio to the best device."""
    return insights.conversion_by_device(load_events(spark, data_dir))


def channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrers ranked by conversion; direct traffic is its own channel."""
    return insights.channel_ranking(load_events(spark, data_dir))


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion for every value of device, referrer, country and browser."""
    return insights.segment_conversion(load_events(spark, data_dir))


def purchases_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per UTC hour with share, peak and trough."""
    return insights.purchases_by_hour(load_events(spark, data_dir))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose traffic or conversion stands out against the range's medians, and why."""
    return insights.daily_anomalies(load_events(spark, data_dir), RANGE_START, RANGE_END, 1.5, 1.2)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue share by user percentile, buyers or not."""
    return insights.revenue_concentration(load_events(spark, data_dir))


def attribute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue by the referrer that last brought the buyer in."""
    return visitors.attribute_revenue(load_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users for every date of the range."""
    return visitors.rolling_active_users(load_events(spark, data_dir), RANGE_START, RANGE_END)


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages by the page that visitors saw before, with entries and exits."""
    return visitors.page_flow(load_events(spark, data_dir))


def find_automated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that act faster than people do."""
    return visitors.automated_sessions(load_events(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the sessions before April how likely a purchase is at a session's start, and score the later ones."""
    return propensity.purchase_propensity(load_events(spark, data_dir), "2024-04-01 00:00:00", f"{new_work_dir(spark, 'propensity')}/model")


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the event stream's guarantees."""
    return audit.audit_events(load_events(spark, data_dir), NOW)


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids on more than one row, with copies and distinct versions."""
    return audit.duplicate_event_ids(load_events(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages delivered more than once."""
    return delivery.redelivered_messages(load_messages(spark, data_dir))


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, how late accepted events reach the broker."""
    return delivery.message_lateness(load_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of missing offsets per topic partition."""
    return delivery.offset_gaps(load_messages(spark, data_dir))


# The rollup.

def read_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup with partial rows summed per minute and event type."""
    return rollup.read_minute_rollup(load_rollup(spark, data_dir))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts and revenue per event type from the minute rollup."""
    return rollup.hourly_rollup(load_rollup(spark, data_dir))


def rollup_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty newest per-minute rows from the rollup."""
    return rollup.rollup_dashboard(load_rollup(spark, data_dir), 20)


def raw_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same newest per-minute rows computed from raw events."""
    return reports.raw_dashboard(load_events(spark, data_dir), 20)


def reconcile_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes and event types where the rollup and the raw events disagree."""
    return rollup.reconcile(load_events(spark, data_dir), load_rollup(spark, data_dir))


def reconcile_retained_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same reconciliation after retention, on fully retained minutes only."""
    return rollup.reconcile_retained(load_events(spark, data_dir), load_rollup(spark, data_dir), NOW, 90)


def compact_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rollup's partial rows into a managed rollup, compact it, and
    return its stored rows: one per key."""
    path = f"{new_work_dir(spark, 'rollup')}/rollup"
    table = live_rollup.load_rollup_rows(spark, path, load_rollup(spark, data_dir))
    live_rollup.compact_rollup(spark, path)
    return table.partial_rows()


def rebuild_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rollup's rows into a managed rollup, rebuild it from the raw events, return it summed."""
    path = f"{new_work_dir(spark, 'rollup')}/rollup"
    live_rollup.load_rollup_rows(spark, path, load_rollup(spark, data_dir))
    live_rollup.rebuild_rollup(spark, _loaded_table(spark, data_dir, "rebuild"), path)
    return live_rollup.read_rollup(spark, path)


def maintain_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollup stream over the message topic (as files) until caught up."""
    work = new_work_dir(spark, "rollup-stream")
    messages = read_event_stream(spark, "files", path=table_path(data_dir, "event_messages"))
    query = ingest.start_ingest(spark, messages, f"{work}/checkpoint", rollup=f"{work}/rollup", once=True)
    query.awaitTermination()
    return live_rollup.read_rollup(spark, f"{work}/rollup")


def backfill_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """History bulk-loaded first, live messages ingested with the rollup kept
    by the stream, then the history backfilled into the rollup once."""
    work = new_work_dir(spark, "backfill")
    table, rollup_path = f"{work}/events", f"{work}/rollup"
    event_table.write_events(spark, load_events(spark, data_dir), table)
    messages = read_event_stream(spark, "files", path=table_path(data_dir, "event_messages"))
    query = ingest.start_ingest(spark, messages, f"{work}/checkpoint", table=table, rollup=rollup_path,
                                once=True)
    query.awaitTermination()
    live_rollup.backfill_rollup(spark, table, rollup_path)
    return live_rollup.read_rollup(spark, rollup_path)


# The event table and the wire.

def _loaded_table(spark: SparkSession, data_dir: str, name: str) -> str:
    table = f"{new_work_dir(spark, name)}/events"
    event_table.write_events(spark, load_events(spark, data_dir), table)
    return table


def bulk_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the events into a new month-partitioned table and return it."""
    table = _loaded_table(spark, data_dir, "bulk-load")
    return event_table.read_events(spark, table, with_ym=True)


def read_events_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one month of events from the table, pruning the other months."""
    table = _loaded_table(spark, data_dir, "range")
    return event_table.read_events(spark, table, "2024-03-01 00:00:00", "2024-04-01 00:00:00")


def expire_old_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 90-day retention to the table and return what remains."""
    table = _loaded_table(spark, data_dir, "expire")
    event_table.expire_events(spark, table, NOW, 90)
    return event_table.read_events(spark, table, with_ym=True)


def drop_event_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop one month from the table and return what remains."""
    table = _loaded_table(spark, data_dir, "drop-month")
    event_table.drop_month(spark, table, 202402)
    return event_table.read_events(spark, table, with_ym=True)


def compact_event_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the history, ingest the topic, then merge each month's loads;
    returns the month layout after compaction."""
    work = new_work_dir(spark, "compact-months")
    table = f"{work}/events"
    event_table.write_events(spark, load_events(spark, data_dir), table)
    messages = read_event_stream(spark, "files", path=table_path(data_dir, "event_messages"))
    ingest.start_ingest(spark, messages, f"{work}/checkpoint", table=table, once=True).awaitTermination()
    event_table.compact_months(spark, table)
    return storage.layout_audit(spark, table)


def deduplicate_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one row of each event in the table and rebuild the rollup from it; returns the table."""
    work = new_work_dir(spark, "deduplicate")
    table, rollup_path = f"{work}/events", f"{work}/rollup"
    event_table.write_events(spark, load_events(spark, data_dir), table)
    event_table.deduplicate_events(spark, table)
    live_rollup.rebuild_rollup(spark, table, rollup_path)
    return event_table.read_events(spark, table, with_ym=True)


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages decoded into typed event rows; rejects left out."""
    return wire.decode_events(load_messages(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected messages to a quarantine folder and return them."""
    path = f"{new_work_dir(spark, 'quarantine')}/rejects"
    wire.rejected_messages(load_messages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def encode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event as a keyed JSON message."""
    return wire.encode_events(load_events(spark, data_dir))


def publish_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every event to a folder sink and return the messages written."""
    path = f"{new_work_dir(spark, 'publish')}/messages"
    publish_events(load_events(spark, data_dir), "files", path=path)
    return spark.read.schema("key string, value string").parquet(path)


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the history, then ingest the topic (as files) until caught up."""
    work = new_work_dir(spark, "ingest")
    table = f"{work}/events"
    event_table.write_events(spark, load_events(spark, data_dir), table)
    messages = read_event_stream(spark, "files", path=table_path(data_dir, "event_messages"))
    query = ingest.start_ingest(spark, messages, f"{work}/checkpoint", table=table,
                                quarantine=f"{work}/quarantine", once=True)
    query.awaitTermination()
    return event_table.read_events(spark, table, with_ym=True)


def ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the event table while an ingest stream runs against it.

    The history is bulk-loaded and an ingest query reads the topic into the same
    table. Once it has read every message, the report takes its status and last
    progress, and the query is stopped.
    """
    work = new_work_dir(spark, "health")
    table = f"{work}/events"
    event_table.write_events(spark, load_events(spark, data_dir), table)
    messages = read_event_stream(spark, "files", path=table_path(data_dir, "event_messages"))
    query = ingest.start_ingest(spark, messages, f"{work}/checkpoint", table=table)
    try:
        query.processAllAvailable()
        report = pipeline_health(event_table.read_events(spark, table), LOG_NOW, query)
    finally:
        query.stop()
    return report


def upsert_user_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the state from the history, then merge every ingested batch into it."""
    work = new_work_dir(spark, "user-state")
    state_path = f"{work}/state"
    state = user_state.state_table(spark, state_path).create()
    state.write(user_state.partial_state(load_events(spark, data_dir)), "initial")
    messages = read_event_stream(spark, "files", path=table_path(data_dir, "event_messages"))
    query = ingest.start_ingest(spark, messages, f"{work}/checkpoint", user_state=state_path, once=True)
    query.awaitTermination()
    return user_state.read_user_state(spark, state_path)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic as a stream into the table of carts, and list those left for an hour."""
    work = new_work_dir(spark, "carts")
    messages = read_event_stream(spark, "files", path=table_path(data_dir, "event_messages"))
    ingest.start_ingest(spark, messages, f"{work}/checkpoint", carts=f"{work}/carts", once=True).awaitTermination()
    return carts.abandoned_carts(spark, f"{work}/carts", LOG_NOW, 3600)


def maintain_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the visitor rollup from the history, keep it current from the topic, compact it, and read all periods."""
    work = new_work_dir(spark, "visitors")
    rollup_path = f"{work}/visitors"
    table = visitor_rollup.visitor_table(spark, rollup_path).create()
    table.write(visitor_rollup.partial_visitors(load_events(spark, data_dir)), "history")
    messages = read_event_stream(spark, "files", path=table_path(data_dir, "event_messages"))
    ingest.start_ingest(spark, messages, f"{work}/checkpoint", visitors=rollup_path, once=True).awaitTermination()
    table.compact()
    return visitor_rollup.visitors_by_period(spark, rollup_path)


# Storage.

def column_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and uncompressed bytes per column of the event table."""
    return storage.column_footprint(spark, _loaded_table(spark, data_dir, "footprint"))


def layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows, bytes and small files per month of the event table."""
    return storage.layout_audit(spark, _loaded_table(spark, data_dir, "layout"))


def storage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON bytes per event, replicated in the log, against stored bytes per row."""
    table = _loaded_table(spark, data_dir, "storage")
    return storage.storage_comparison(spark, table, load_messages(spark, data_dir), 3)
