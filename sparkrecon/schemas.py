"""Declared schemas of the inputs, in their delivered column order."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
MONEY = T.DecimalType(14, 2)

SECURITIES_MASTER = T.StructType([
    T.StructField("security_id", T.StringType()),
    T.StructField("security_name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("exchange", T.StringType()),
])

VENDOR_PRICES = T.StructType([
    T.StructField("price_date", T.DateType()),
    T.StructField("security_id", T.StringType()),
    T.StructField("close_price", PRICE),
    T.StructField("source", T.StringType()),
])

INTERNAL_PRICES = T.StructType([
    T.StructField("price_date", T.DateType()),
    T.StructField("security_id", T.StringType()),
    T.StructField("close_price", PRICE),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

TXNS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("security_id", T.StringType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", PRICE),
    T.StructField("amount", MONEY),
    T.StructField("account_id", T.StringType()),
])

GL_ENTRIES = T.StructType([
    T.StructField("gl_id", T.LongType()),
    T.StructField("entry_date", T.DateType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("security_id", T.StringType()),
    T.StructField("debit", MONEY),
    T.StructField("credit", MONEY),
    T.StructField("description", T.StringType()),
])

BUDGET_VS_ACTUALS = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("budget_amount", MONEY),
    T.StructField("actual_amount", MONEY),
    T.StructField("category", T.StringType()),
])

VENDOR_FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CUSTODY_POSITIONS = T.StructType([
    T.StructField("position_id", T.LongType()),
    T.StructField("statement_date", T.DateType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("security_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
])

# The six inputs of the end-of-day job, in load order.
INPUTS: dict[str, T.StructType] = {
    "securities_master": SECURITIES_MASTER,
    "vendor_prices": VENDOR_PRICES,
    "internal_prices": INTERNAL_PRICES,
    "txns": TXNS,
    "gl_entries": GL_ENTRIES,
    "budget_vs_actuals": BUDGET_VS_ACTUALS,
}

ALL_TABLES: dict[str, T.StructType] = {
    **INPUTS,
    "vendor_feed_lines": VENDOR_FEED_LINES,
    "custody_positions": CUSTODY_POSITIONS,
}
