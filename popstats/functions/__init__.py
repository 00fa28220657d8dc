"""Column expressions: ratios, exact half-up rounding, areas, diversity, formatting."""

from popstats.functions.formatting import percent_text, thousands
from popstats.functions.measures import (
    as_int_code,
    decade,
    diversity_index,
    exact_quotient,
    growth_rounded,
    pct_change,
    percent,
    ratio,
    region_name,
    round_half_up,
    square_miles,
    square_miles_exact,
    square_miles_rounded,
    sum_all,
)

__all__ = [
    "as_int_code",
    "decade",
    "diversity_index",
    "exact_quotient",
    "growth_rounded",
    "pct_change",
    "percent",
    "percent_text",
    "ratio",
    "region_name",
    "round_half_up",
    "square_miles",
    "square_miles_exact",
    "square_miles_rounded",
    "sum_all",
    "thousands",
]
