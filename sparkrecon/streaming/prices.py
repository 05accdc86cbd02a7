"""Streaming price jobs: the current internal price table and the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkrecon.operators.pricing import current_internal_prices, daily_pricing_summary
from sparkrecon.schemas import INTERNAL_PRICES, VENDOR_PRICES
from sparkrecon.sources.store import VersionedTable, month_of
from sparkrecon.streaming import common


def upsert_current_prices(loads: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Merge streamed internal price loads into the current-price table, kept by month of the price date.

    Of a batch's loads and the stored row of their keys the latest stays, so a later load replaces an
    earlier one, an earlier one never replaces a later one, and the result does not depend on how the
    stream was cut into batches.
    """
    target = VersionedTable(loads.sparkSession, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        common.merge_batch(target, checkpoint, batch_id, batch, month_of("price_date"), current_internal_prices)

    return common.run(loads.writeStream.foreachBatch(merge), checkpoint, available_now)


def current_prices(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-price table: one row per key, its latest load."""
    return VersionedTable(spark, table_path).read_or_empty(INTERNAL_PRICES)


def _tagged(vendor: DataFrame, internal: DataFrame) -> DataFrame:
    v = vendor.select(F.lit("V").alias("side"), "price_date", "security_id", "close_price", "source",
                      F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    i = internal.select(F.lit("I").alias("side"), "price_date", "security_id", "close_price",
                        F.lit(None).cast("string").alias("source"), "loaded_at")
    return v.unionByName(i)


def maintain_pricing_summary(vendor: DataFrame, internal: DataFrame, store_dir: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep the daily pricing summary current as vendor rows and internal loads stream in.

    Each micro-batch adds its rows to two stored tables kept by month, then computes the summary of the
    months it touched anew. A late internal load therefore revises its date's counts.
    """
    spark, month = vendor.sparkSession, month_of("price_date")
    prices = {"V": (VersionedTable(spark, f"{store_dir}/vendor_prices"), VENDOR_PRICES),
              "I": (VersionedTable(spark, f"{store_dir}/internal_prices"), INTERNAL_PRICES)}
    summary = VersionedTable(spark, f"{store_dir}/summary")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for side, (table, schema) in prices.items():
                rows = batch.filter(F.col("side") == side).select(*schema.fieldNames())
                common.merge_batch(table, checkpoint, batch_id, rows, month, lambda all_rows: all_rows)
            if not common.is_committed(summary, checkpoint, batch_id):
                months = [r[0] for r in batch.select(month).distinct().collect()]
                stored = (table.read_or_empty(schema, months) for table, schema in prices.values())
                summary.replace_parts(daily_pricing_summary(*stored), month, common.batch_info(summary, checkpoint, batch_id))
        finally:
            batch.unpersist()

    return common.run(_tagged(vendor, internal).writeStream.foreachBatch(merge), checkpoint, available_now)


def pricing_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """The maintained summary: one row for each price date."""
    empty = daily_pricing_summary(spark.createDataFrame([], VENDOR_PRICES), spark.createDataFrame([], INTERNAL_PRICES))
    return VersionedTable(spark, f"{store_dir}/summary").read_or_empty(empty.schema)
