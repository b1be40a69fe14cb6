"""Storage audits, and the shape of the physical plans that matter at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickspark import jobs
from clickspark.functions import year_month
from clickspark.plans import behavior, reports
from clickspark.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layout_rows_match_source(spark, sf_dir):
    got = {r.ym: r for r in jobs.layout_audit(spark, sf_dir).collect()}
    expected = {r.ym: r["count"] for r in tables.load_events(spark, sf_dir)
                .groupBy(year_month("event_time").alias("ym")).count().collect()}
    assert {ym: r.rows for ym, r in got.items()} == expected
    assert all(r.files >= 1 and r.bytes > 0 and r.small_files <= r.files for r in got.values())


def test_column_footprint_covers_every_column(spark, sf_dir):
    got = jobs.column_footprint(spark, sf_dir).collect()
    assert len(got) == 11 and all(r.compressed_bytes > 0 and r.ratio > 0 for r in got)


def test_storage_comparison(spark, sf_dir):
    row = jobs.storage_comparison(spark, sf_dir).first()
    assert row.rows == tables.load_events(spark, sf_dir).count()
    assert row.log_bytes_per_row == 3 * row.json_bytes_per_row
    assert row.stored_bytes_per_row < row.json_bytes_per_row


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(reports.revenue_by_country(tables.load_events(spark, sf_dir)))
    assert "ReadSchema: struct<event_type:string,country:string,price:decimal(10,2)>" in plan
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan


def test_funnel_windows_are_partitioned(spark, sf_dir):
    plan = _plan(behavior.funnel_report(tables.load_events(spark, sf_dir)))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    over_rows = [line for line in windows if "sum(sessions" not in line]
    # The only unpartitioned window is the percent of total over one row per level.
    assert over_rows and all("[k#" in line for line in over_rows)
    assert len(windows) - len(over_rows) == 1


def test_top_pages_limit_per_group_before_shuffle(spark, sf_dir):
    plan = _plan(reports.top_pages_by_country(tables.load_events(spark, sf_dir)))
    assert "WindowGroupLimit" in plan


def test_no_rows_reach_the_driver_for_the_busiest_session(spark, sf_dir):
    df = behavior.session_timeline(tables.load_events(spark, sf_dir))
    plan = _plan(df)
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
    assert df.where(F.col("step") == 1).count() == 1


def test_compacted_months_keep_every_row(spark, sf_dir):
    from clickspark.sources import wire
    got = jobs.compact_event_months(spark, sf_dir).collect()
    accepted = wire.decode_events(tables.load_messages(spark, sf_dir)).count()
    assert sum(r.rows for r in got) == tables.load_events(spark, sf_dir).count() + accepted
    assert all(r.files >= 1 for r in got)
