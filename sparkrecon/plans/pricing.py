"""Pricing QA jobs over ``vendor_prices``, ``internal_prices`` and ``securities_master``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrecon.operators import master, price_history, trades
from sparkrecon.operators import pricing as ops
from sparkrecon.sources.store import VersionedTable, shared_dir
from sparkrecon.sources.tables import read_input


def _read(spark, tables_dir, *names):
    return [read_input(spark, tables_dir, n) for n in names]


def _vim(spark, tables_dir):
    return _read(spark, tables_dir, "vendor_prices", "internal_prices", "securities_master")


def _current(spark, tables_dir):
    v, i, m = _vim(spark, tables_dir)
    return v, ops.current_internal_prices(i), m


def price_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.price_coverage(*_read(spark, tables_dir, "vendor_prices", "internal_prices"))


def missing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.missing_prices(*_vim(spark, tables_dir))


def missing_prices_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.missing_prices(*_current(spark, tables_dir))


def price_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.price_variance(*_vim(spark, tables_dir))


def price_variance_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.price_variance(*_current(spark, tables_dir))


def daily_pricing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_pricing_summary(*_read(spark, tables_dir, "vendor_prices", "internal_prices"))


def daily_pricing_summary_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    v, i = _read(spark, tables_dir, "vendor_prices", "internal_prices")
    return ops.daily_pricing_summary(v, ops.current_internal_prices(i))


def price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.price_moves(*_read(spark, tables_dir, "vendor_prices", "securities_master"))


def internal_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.internal_price_moves(*_read(spark, tables_dir, "internal_prices", "securities_master"))


def pricing_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pricing_detail(*_vim(spark, tables_dir), signed=True)


def pricing_detail_unsigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pricing_detail(*_vim(spark, tables_dir), signed=False)


def pricing_detail_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pricing_detail(*_current(spark, tables_dir), signed=True)


def pricing_exceptions_by_asset_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pricing_exceptions_by_asset_class(ops.pricing_detail(*_vim(spark, tables_dir)))


def unknown_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unknown_securities(*_read(spark, tables_dir, "securities_master", "vendor_prices",
                                         "internal_prices", "txns"))


def approx_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_daily_coverage(*_read(spark, tables_dir, "vendor_prices", "internal_prices"))


def approx_pct_diff_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_pct_diff_quantiles(*_read(spark, tables_dir, "vendor_prices", "internal_prices"))


def audit_sample_pricing(spark: SparkSession, tables_dir: str, seed: int = 20251231) -> DataFrame:
    return ops.audit_sample(ops.pricing_detail(*_vim(spark, tables_dir)), 0.01, seed)


def current_internal_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reduce the internal load log and store it as the current-price table.

    Each run commits a new version of the table, replacing the previous one
    for every reader at once; the stored table is returned.
    """
    table = VersionedTable(spark, out_dir or shared_dir(spark, "sparkrecon", "current_internal_prices"))
    table.commit(ops.current_internal_prices(read_input(spark, tables_dir, "internal_prices")))
    return table.read()


def late_internal_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_internal_loads(read_input(spark, tables_dir, "internal_prices"))


def stale_internal_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stale_internal_prices(*_read(spark, tables_dir, "vendor_prices", "internal_prices"))


def vendor_price_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day vendor price errors, and whether they reached the books."""
    return price_history.vendor_price_spikes(*_read(spark, tables_dir, "vendor_prices", "internal_prices"))


def pricing_signoff_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices graded differently after the evening sign-off."""
    return price_history.signoff_changes(*_read(spark, tables_dir, "vendor_prices", "internal_prices"))


def official_price_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the official price of every security and day for other jobs, replacing the last history."""
    table = VersionedTable(spark, store_dir or shared_dir(spark, "sparkrecon", "official_prices"))
    table.commit(price_history.official_prices(*_read(spark, tables_dir, "vendor_prices", "internal_prices")))
    return table.read()


def price_outliers_by_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor closes that moved unlike the rest of their asset class."""
    return price_history.outliers_by_peers(*_read(spark, tables_dir, "vendor_prices", "securities_master"))


def price_load_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of the internal price load and the prices that each left missing."""
    return price_history.load_sessions(*_read(spark, tables_dir, "internal_prices", "vendor_prices"))


def trade_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades priced away from the vendor's close or wrong in their own arithmetic."""
    return trades.price_check(*_read(spark, tables_dir, "txns", "vendor_prices"))


def unified_securities_master(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store one master row per security for other jobs, replacing the last master."""
    table = VersionedTable(spark, store_dir or shared_dir(spark, "sparkrecon", "unified_master"))
    table.commit(master.unified_master(read_input(spark, tables_dir, "securities_master")))
    return table.read()
