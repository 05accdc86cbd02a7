"""Vendor feed jobs over ``vendor_feed_lines``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from sparkrecon.operators import quality
from sparkrecon.sources import vendor_feed as feed
from sparkrecon.sources.store import VersionedTable, shared_dir
from sparkrecon.sources.tables import read_input


def _lines(spark, tables_dir):
    return read_input(spark, tables_dir, "vendor_feed_lines")


def vendor_feed_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load each file's latest delivery into typed prices; bad lines to quarantine.

    Both results are committed as new versions of their tables. Files of this
    load replace their earlier loads; those of other files stay. The stored
    prices are returned. Without ``out_dir`` each tables_dir has its own tables.
    """
    out_dir = out_dir or shared_dir(spark, "sparkrecon", "vendor_feed",
                                    hashlib.sha256(tables_dir.encode()).hexdigest()[:16])
    parsed = feed.parse_lines(feed.latest_deliveries(_lines(spark, tables_dir))).cache()
    try:
        files = parsed.select("file_name").distinct()
        prices = VersionedTable(spark, f"{out_dir}/prices")
        for table, rows in ((prices, feed.good_rows(parsed)),
                            (VersionedTable(spark, f"{out_dir}/quarantine"), feed.bad_rows(parsed))):
            earlier = table.read()
            if earlier is not None:
                rows = rows.unionByName(earlier.join(files, "file_name", "left_anti"))
            table.commit(rows)
    finally:
        parsed.unpersist()
    return prices.read()


def vendor_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.quarantine(_lines(spark, tables_dir))


def vendor_feed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.corrections(_lines(spark, tables_dir))


def stored_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices that only the vendor's files or only the stored vendor prices have."""
    files = feed.good_rows(feed.parse_lines(feed.latest_deliveries(_lines(spark, tables_dir))))
    return quality.price_differences(files, read_input(spark, tables_dir, "vendor_prices"))
