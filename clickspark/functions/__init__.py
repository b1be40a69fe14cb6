"""Column expressions shared by the queries."""

from clickspark.functions.aggregates import (
    approx_distinct, approx_top_values, avg_if, conversion_pct, count_distinct_if, count_if,
    exact_type, hll_distinct, mean_price, round_half_up, sum_if,
)
from clickspark.functions.format import readable_quantity
from clickspark.functions.time import (
    seconds_between, trunc_minute, trunc_second, ts_col, utc_date, utc_day_range, utc_hour, whole_seconds,
    year_month,
)

__all__ = [
    "approx_distinct", "approx_top_values", "avg_if", "conversion_pct", "count_distinct_if",
    "count_if", "exact_type", "hll_distinct", "mean_price", "round_half_up", "sum_if", "readable_quantity",
    "seconds_between", "trunc_minute", "trunc_second", "ts_col", "utc_date", "utc_day_range", "utc_hour",
    "whole_seconds", "year_month",
]
