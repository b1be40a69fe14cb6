"""Approximate answers stay within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clickspark import jobs
from clickspark.functions import approx_distinct, hll_distinct
from clickspark.sources import tables


def test_distinct_sketches_on_many_keys(spark):
    df = spark.range(0, 300_000).select((F.col("id") * 7919 % 1_000_003).alias("k"))
    exact = df.select("k").distinct().count()
    row = df.agg(approx_distinct("k").alias("theta"), hll_distinct("k").alias("hll")).first()
    assert abs(row.theta - exact) <= 0.01 * exact
    assert abs(row.hll - exact) <= 0.05 * exact
    small = spark.range(0, 50_000).agg(approx_distinct("id")).first()[0]
    assert small == 50_000


def test_distinct_comparison(spark, sf_dir):
    row = jobs.distinct_comparison(spark, sf_dir).first()
    assert row.users_approx == row.users_exact and row.sessions_approx == row.sessions_exact
    assert abs(row.sessions_hll - row.sessions_exact) <= 0.05 * row.sessions_exact


def test_daily_active_users_are_exact_when_small(spark, sf_dir):
    rows = jobs.daily_active_users_approx(spark, sf_dir).collect()
    assert rows and all(r.users_approx == r.users_exact for r in rows)


def test_top_values_within_tolerance(spark, odd_dir):
    events = tables.load_events(spark, odd_dir)
    total = events.count()
    row = jobs.top_values(spark, odd_dir).first()
    for column, got, k in (("url", row.top_pages, 5), ("referrer", row.top_referrers, 5),
                           ("country", row.top_countries, 3)):
        counts = {r[0]: r[1] for r in events.groupBy(column).count().collect()}
        kth = sorted(counts.values(), reverse=True)[k - 1]
        assert len(got) == k and len(set(got)) == k
        assert all(counts[v] >= kth - 0.005 * total for v in got)
        assert all(counts[a] >= counts[b] - 0.005 * total for a, b in zip(got, got[1:]))


def test_price_quantiles_within_rank_tolerance(spark, odd_dir):
    events = tables.load_events(spark, odd_dir).where(F.col("price") > 0)
    got = {r.event_type: r for r in jobs.price_distribution(spark, odd_dir).collect()}
    exact = {r.event_type: r for r in jobs.price_quantiles_exact(spark, odd_dir).collect()}
    for etype, row in got.items():
        prices = sorted(float(r.price) for r in events.where(F.col("event_type") == etype).collect())
        n = len(prices)
        assert row.n == n == exact[etype].n
        tolerance = math.ceil(0.001 * n)
        for p, value in zip((0.5, 0.9, 0.99), row.p50_p90_p99):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(prices) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= tolerance
        for p, value in zip((0.5, 0.9, 0.99), (exact[etype].p50, exact[etype].p90, exact[etype].p99)):
            assert value == prices[math.ceil(p * n) - 1]
