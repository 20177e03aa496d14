"""Column expressions: parsing, labelling, week arithmetic and exact measures."""

from nodflow.functions.parsing import (
    county_label,
    parse_date_either,
    parse_date_long,
    parse_date_short,
    safe_double,
    safe_int,
    week_start,
)
from nodflow.functions.measures import exact_mean, exact_total, round_measure

__all__ = [
    "county_label",
    "exact_mean",
    "exact_total",
    "parse_date_either",
    "parse_date_long",
    "parse_date_short",
    "round_measure",
    "safe_double",
    "safe_int",
    "week_start",
]
