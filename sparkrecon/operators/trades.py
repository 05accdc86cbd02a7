"""Checks of single trades against the market and their own arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecon.functions.exact import dec, grade, percent_change

PRICE_TIERS = ((10, "CRITICAL"), (5, "HIGH"), (1, "MEDIUM"))


def price_check(txns: DataFrame, vendor: DataFrame, tiers=PRICE_TIERS, tolerance="0.01") -> DataFrame:
    """Buys and sales priced away from the vendor's close, or whose amount isn't quantity times price.

    A trade that is mistyped and then posted as typed still reconciles, so only its own figures give it away.
    The percent is signed and graded by size; without a price or a positive close it is NULL and graded OK.
    ``amount_diff`` ignores the signs of amount and quantity. Copies of a trade count once.

    Copies are only removed from the trades found, so the transactions are not shuffled for it.
    """
    closes = vendor.select(F.col("price_date").alias("txn_date"), "security_id", F.col("close_price").alias("vendor_price")).distinct()
    base = F.when(F.col("vendor_price") > 0, F.col("vendor_price"))
    total = F.abs(F.col("quantity").cast("decimal(19,0)") * F.col("price"))
    return (txns.where(F.upper(F.trim("txn_type")).isin("BUY", "SELL"))
            .join(closes, ["txn_date", "security_id"], "left")
            .withColumn("pct_diff", F.round(percent_change(F.col("price"), base), 4).cast("decimal(20,4)"))
            .withColumn("severity", grade(F.abs("pct_diff"), tiers, "OK"))
            .withColumn("amount_diff", (F.abs("amount") - total).cast("decimal(38,4)"))
            .where((F.col("severity") != "OK") | (F.abs("amount_diff") >= dec(tolerance)))
            .select("txn_id", "txn_date", "account_id", "security_id", "price", "vendor_price", "pct_diff", "severity", "amount_diff")
            .distinct())
