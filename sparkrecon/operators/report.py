"""The end-of-day exception dashboard and cell highlighting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.highlight import PALETTE, fill_colour

CHECKS = ("Pricing – Total Issues", "Pricing – Critical", "GL Breaks", "Budget Material Variances")
REJECTED = "Input – Rejected Rows"
CLEAN = "✓ CLEAN"
REVIEW = "⚠ NEEDS REVIEW"


def dashboard(pricing_detail: DataFrame, ledger_report: DataFrame, budget_report: DataFrame) -> DataFrame:
    """Four open-issue counts, each marked clean or needing review.

    Counts are ``count_if`` aggregates, so empty inputs give 0 and a clean
    status. The three one-row aggregates are stacked by union, in the fixed
    check order.
    """
    sev = F.col("severity")
    pricing = pricing_detail.agg(F.count_if(sev != "OK").alias("a"),
                                 F.count_if(sev == "CRITICAL").alias("b"))
    pricing_rows = pricing.select(F.inline(F.array(
        F.struct(F.lit(0).alias("_ord"), F.col("a").alias("Count")),
        F.struct(F.lit(1).alias("_ord"), F.col("b").alias("Count")))))
    ledger = ledger_report.agg(F.count_if(F.col("status").isin("BREAK", "CRITICAL BREAK")).alias("Count")) \
        .select(F.lit(2).alias("_ord"), "Count")
    budget = budget_report.agg(F.count_if(F.col("materiality") == "MATERIAL").alias("Count")) \
        .select(F.lit(3).alias("_ord"), "Count")
    label = F.element_at(F.array(*[F.lit(c) for c in CHECKS]), F.col("_ord") + 1)
    return (pricing_rows.unionByName(ledger).unionByName(budget)
            .orderBy("_ord")
            .select(label.alias("Check"), F.col("Count").cast("bigint").alias("Count"),
                    F.when(F.col("Count") == 0, CLEAN).otherwise(REVIEW).alias("Status")))


def rejected_check(rejected: DataFrame) -> DataFrame:
    """The dashboard row that counts input rows set aside as unreadable."""
    return rejected.agg(F.count(F.lit(1)).alias("Count")).select(
        F.lit(REJECTED).alias("Check"), "Count", F.when(F.col("Count") == 0, CLEAN).otherwise(REVIEW).alias("Status"))


def tag_exceptions(df: DataFrame, columns=None, palette=PALETTE) -> DataFrame:
    """Add ``<column>_fill``: the colour of the first palette keyword in the value.

    The value is upper-cased and searched for each keyword as a substring, in
    palette order; NULL when none occurs or the value is NULL or empty.
    ``columns`` defaults to every string column.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.select("*", *[fill_colour(F.col(c), palette).alias(f"{c}_fill") for c in columns])


def order_dashboard(dashboard: DataFrame) -> DataFrame:
    """The dashboard's checks in their fixed order."""
    place = F.array_position(F.array(*[F.lit(c) for c in (*CHECKS, REJECTED)]), F.col("Check"))
    return dashboard.orderBy(place)
