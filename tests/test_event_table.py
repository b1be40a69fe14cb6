"""Bulk load, pruned range reads, retention and drops on the event table."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from clickspark.functions import whole_seconds, year_month
from clickspark.schema import EVENT_COLUMNS
from clickspark.sources import event_table, tables
from tests.fixtures import edge_events, random_rows


@pytest.fixture()
def table(spark, sf_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="events-"), "events")
    event_table.write_events(spark, tables.load_events(spark, sf_dir), path)
    return path


def test_bulk_load_keeps_every_row(spark, sf_dir, table):
    source = tables.load_events(spark, sf_dir)
    loaded = event_table.read_events(spark, table, with_ym=True)
    assert loaded.select(*EVENT_COLUMNS).exceptAll(source).count() == 0
    assert source.exceptAll(loaded.select(*EVENT_COLUMNS)).count() == 0
    assert loaded.where(F.col("ym") != year_month("event_time")).count() == 0
    months = sorted(d for d in os.listdir(table) if d.startswith("ym="))
    assert months == sorted({f"ym={r.ym}" for r in loaded.select("ym").distinct().collect()})


def test_files_are_sorted_and_keep_statistics(spark, table):
    import pyarrow.parquet as pq
    month = sorted(d for d in os.listdir(table) if d.startswith("ym="))[-1]
    load = os.listdir(os.path.join(table, month))[0]
    folder = os.path.join(table, month, load)
    part = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))[0]
    meta = pq.ParquetFile(os.path.join(folder, part)).metadata
    stats = meta.row_group(0).column(EVENT_COLUMNS.index("event_time")).statistics
    assert stats is not None and stats.has_min_max
    types = pq.read_table(os.path.join(folder, part), columns=["event_type"]).column(0).to_pylist()
    assert types == sorted(types)


def test_range_read_prunes_months(spark, sf_dir, table):
    since, until = "2024-03-01 00:00:00", "2024-04-01 00:00:00"
    got = event_table.read_events(spark, table, since, until)
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # show all filters
    plan = got._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pruned = re.search(r"PartitionFilters: \[.*?\], PushedFilters", plan).group()
    assert re.search(r"ym#\d+ >= 202403", pruned) and re.search(r"ym#\d+ <= 202403", pruned)
    source = tables.load_events(spark, sf_dir)
    lo = F.to_timestamp(F.lit("2024-03-01T00:00:00Z"))
    hi = F.to_timestamp(F.lit("2024-04-01T00:00:00Z"))
    expected = source.where((F.col("event_time") >= lo) & (F.col("event_time") < hi))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_expire_is_exact_and_idempotent(spark, sf_dir, table):
    now = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    months = sorted(r.ym for r in event_table.read_events(spark, table, with_ym=True).select("ym").distinct().collect())
    first = event_table.expire_events(spark, table, now, 90)
    assert first["dropped"] == [m for m in months if m < 202402]
    assert first["rewritten"] in ([], [202402])
    after_once = event_table.read_events(spark, table, with_ym=True)
    cutoff = int(now.timestamp()) - 90 * 86_400
    expected = tables.load_events(spark, sf_dir).where(whole_seconds("event_time") > cutoff)
    assert after_once.select(*EVENT_COLUMNS).exceptAll(expected).count() == 0
    assert expected.exceptAll(after_once.select(*EVENT_COLUMNS)).count() == 0
    snapshot = sorted(after_once.collect())
    second = event_table.expire_events(spark, table, now, 90)
    assert second == {"dropped": [], "rewritten": []}
    assert sorted(event_table.read_events(spark, table, with_ym=True).collect()) == snapshot


def test_drop_month_and_table(spark, sf_dir, table):
    before = event_table.read_events(spark, table, with_ym=True)
    expected = before.where(F.col("ym") != 202402).collect()
    assert event_table.drop_month(spark, table, 202402)
    assert sorted(event_table.read_events(spark, table, with_ym=True).collect()) == sorted(expected)
    assert not event_table.drop_month(spark, table, 199901)
    assert event_table.drop_table(spark, table)
    assert not os.path.exists(table)


def test_refuses_to_delete_unmanaged_folders(spark):
    folder = tempfile.mkdtemp(prefix="not-a-table-")
    with pytest.raises(ValueError):
        event_table.drop_table(spark, folder)
    assert os.path.exists(folder)


def test_expire_rewrites_the_boundary_month(spark):
    from tests.fixtures import edge_events, event
    rows = [
        event(1, "a", 1, "2024-01-31 23:59:59.999", "click"),
        event(2, "a", 1, "2024-02-01 00:00:00.500", "click"),
        event(3, "a", 1, "2024-02-01 00:00:01.000", "click"),
        event(4, "a", 1, "2024-03-05 10:00:00.000", "click"),
        event(5, "a", 1, "2024-06-01 00:00:00.000", "click"),
    ]
    path = os.path.join(tempfile.mkdtemp(prefix="events-"), "events")
    event_table.write_events(spark, edge_events(spark, rows), path)
    done = event_table.expire_events(spark, path, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc), 90)
    assert done == {"dropped": [202401], "rewritten": [202402]}
    left = sorted(r.event_id for r in event_table.read_events(spark, path).collect())
    assert left == ["000000000003", "000000000004", "000000000005"]


def test_compact_months_merges_small_loads(spark, sf_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="events-"), "events")
    event_table.create_table(spark, path)
    source = tables.load_events(spark, sf_dir).withColumn("part", F.abs(F.hash("event_id")) % 4)
    for i in range(4):
        event_table.append_batch(source.where(F.col("part") == i).drop("part"), path, f"batch-{i}")
    before = sorted(event_table.read_events(spark, path, with_ym=True).collect())
    done = event_table.compact_months(spark, path)
    assert done and sorted(event_table.read_events(spark, path, with_ym=True).collect()) == before
    assert all(len(event_table.month_loads(spark, path, ym)[0]) == 1 for ym in event_table.months(spark, path))
    assert event_table.compact_months(spark, path) == []
    event_table.compact_months(spark, path, min_loads=1)
    # Only the load that was just replaced is still on disk, for queries that began before.
    assert all(len(os.listdir(os.path.join(path, d))) == 2 for d in os.listdir(path) if d.startswith("ym="))


def test_small_input_gives_few_files(spark, tmp_path):
    made = edge_events(spark, random_rows(1, 500)).repartition(20)
    event_table.write_events(spark, made, str(tmp_path / "t"))
    assert len(list((tmp_path / "t").rglob("part-*.parquet"))) <= 2
