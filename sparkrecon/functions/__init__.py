"""Column expressions shared by the operators: exact percentages, grading tiers,
month parsing and highlight colours."""

from sparkrecon.functions.exact import (
    dec,
    grade,
    percent_change,
    percent_exceeds,
    rounded_ratio_pct,
)
from sparkrecon.functions.periods import month_date
from sparkrecon.functions.highlight import PALETTE, fill_colour

__all__ = [
    "dec",
    "grade",
    "percent_change",
    "percent_exceeds",
    "rounded_ratio_pct",
    "month_date",
    "PALETTE",
    "fill_colour",
]
