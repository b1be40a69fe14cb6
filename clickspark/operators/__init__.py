"""DataFrame operators that Spark has no single built-in for."""

from clickspark.operators.funnel import funnel_levels
from clickspark.operators.gaps import fill_gaps, date_spine
from clickspark.operators.ordered import descending_prefix_counts
from clickspark.operators.sequence import sequence_matches
from clickspark.operators.steps import number_within

__all__ = [
    "funnel_levels", "fill_gaps", "date_spine", "descending_prefix_counts",
    "sequence_matches", "number_within",
]
