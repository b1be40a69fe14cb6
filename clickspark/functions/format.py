"""Human-readable formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale names for readable counts, smallest first, with their divisors.
_QUANTITY_UNITS = [
    (10 ** 3, "thousand"),
    (10 ** 6, "million"),
    (10 ** 9, "billion"),
    (10 ** 12, "trillion"),
]


def readable_quantity(n: Column) -> Column:
    """``n`` as text: the integer below 1000, else two decimals and a scale word.

    The decimals are rounded half up, e.g. 2,345,678 gives ``2.35 million``.
    """
    n = n.cast("long")
    expr = n.cast("string")
    for divisor, word in _QUANTITY_UNITS:
        scaled = F.round(n.cast("decimal(38,0)") / F.lit(divisor).cast("decimal(38,0)"), 2)
        text = F.concat(F.format_number(scaled, 2), F.lit(" " + word))
        expr = F.when(n >= F.lit(divisor), F.regexp_replace(text, ",", "")).otherwise(expr)
    return expr
