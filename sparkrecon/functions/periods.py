"""Budget months arrive as text such as ``Jan-24``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FORMAT = "MMM-yy"


def month_date(month: Column) -> Column:
    """First day of the month named by ``MMM-yy`` text (two-digit years are 20yy).

    NULL when the text does not read as a three-letter English month and a
    two-digit year.
    """
    return F.try_to_date(month, MONTH_FORMAT)
