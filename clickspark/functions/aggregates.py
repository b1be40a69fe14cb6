"""Conditional and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_type(name: str, column: str = "event_type") -> Column:
    """Event type equals ``name`` exactly, case and spaces included."""
    return F.col(column) == F.lit(name)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` holds; 0 on empty input."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def sum_if(value, cond: Column) -> Column:
    return F.sum(F.when(cond, value))


def avg_if(value, cond: Column) -> Column:
    """Mean over matching rows only; NULL when none match."""
    return F.avg(F.when(cond, value))


def count_distinct_if(value, cond: Column) -> Column:
    return F.count_distinct(F.when(cond, value))


def conversion_pct(purchases: Column, views: Column) -> Column:
    """``100 * purchases / views`` as a double; NULL when ``views`` is 0."""
    return F.try_divide(purchases.cast("double") * F.lit(100.0), views.cast("double"))


def round_half_up(value: Column, scale: int, precision: int | None = None) -> Column:
    """Round decimals half up (Spark's decimal rounding) and fix the output type."""
    rounded = F.round(value, scale)
    if precision is not None:
        return rounded.cast(f"decimal({precision},{scale})")
    return rounded


def mean_price(price: Column) -> Column:
    """Mean of non-null prices, rounded half up to cents once, in whole numbers; halves go away from zero."""
    cents, n = (F.sum(price) * 100).cast("long"), F.count(price)
    size = F.call_function("div", 2 * F.abs(cents) + n, 2 * n)
    return F.when(n > 0, F.when(cents < 0, -size).otherwise(size) / F.lit(100).cast("decimal(3,0)")).cast("decimal(14,2)")


def approx_distinct(value, lg_entries: int = 18) -> Column:
    """Distinct count from a theta sketch with ``2**lg_entries`` nominal entries.

    The sketch is exact up to the nominal entry count and has a relative
    standard error of about ``1 / sqrt(2**lg_entries)`` above it (0.2% at 18,
    so 1% is five standard errors). Sketch states merge across partitions, so
    the count is a single pass with map-side partial aggregation, and a task's
    partial sketch holds no more entries than the values that task saw.
    """
    col = value if isinstance(value, Column) else F.col(value)
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_entries)).cast("long")


def hll_distinct(value, lg_k: int = 12) -> Column:
    """HyperLogLog distinct count with ``2**lg_k`` registers."""
    col = value if isinstance(value, Column) else F.col(value)
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("long")


def approx_top_values(value: str, k: int, max_tracked: int = 10_000) -> Column:
    """The ``k`` most frequent values, most frequent first, from a mergeable summary."""
    return F.transform(
        F.call_function("approx_top_k", F.col(value), F.lit(k), F.lit(max_tracked)),
        lambda x: x["item"])
