"""Exception highlighting: the colour of the first keyword found in a cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Highlight colours of the report, as (keyword, RGB fill) in match order; a cell
# takes the colour of the first keyword that occurs in its upper-cased text.
PALETTE: tuple[tuple[str, str], ...] = (
    ("CRITICAL", "FF0000"),
    ("MISSING PRICE", "FF6600"),
    ("HIGH", "FF9900"),
    ("MEDIUM", "FFFF00"),
    ("CRITICAL BREAK", "FF0000"),
    ("BREAK", "FF9900"),
    ("MATERIAL", "FF6600"),
    ("UNFAVORABLE", "FFE0E0"),
)


def fill_colour(value: Column, palette=PALETTE) -> Column:
    """Colour of the first palette keyword contained in upper(value); else NULL."""
    text = F.upper(value)
    expr = None
    for keyword, colour in palette:
        cond = text.contains(keyword)
        expr = F.when(cond, colour) if expr is None else expr.when(cond, colour)
    return expr.otherwise(F.lit(None).cast("string"))
