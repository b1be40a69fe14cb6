"""Shared fragments for the DuckDB SQL that states some queries' answers, kept beside them.

Times in the tables are instants; the fragments bucket them in UTC whatever
the SQL session's zone is.
"""

# Wall-clock UTC timestamp of an instant, and back.
UTC_WALL = "timezone('UTC', {0})"
AS_INSTANT = "timezone('UTC', {0})"


def utc_minute(col: str) -> str:
    return AS_INSTANT.format(f"date_trunc('minute', {UTC_WALL.format(col)})")


def utc_date(col: str) -> str:
    return f"CAST({UTC_WALL.format(col)} AS DATE)"


def instant(text: str) -> str:
    """A UTC instant literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return f"CAST('{text}+00' AS TIMESTAMPTZ)"


def avg_price_half_up(condition: str) -> str:
    """Mean price of matching rows, rounded half up to cents without floating point."""
    cents = f"CAST(sum(price * 100) FILTER (WHERE {condition}) AS BIGINT)"
    n = f"count(*) FILTER (WHERE {condition})"
    return (f"CAST(CASE WHEN {n} > 0 THEN sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) / 100.0 END AS DECIMAL(14,2))")
