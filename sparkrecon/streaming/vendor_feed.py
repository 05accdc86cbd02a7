"""Loading vendor CSV files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkrecon.schemas import PRICE
from sparkrecon.sources import vendor_feed as feed
from sparkrecon.sources.store import VersionedTable
from sparkrecon.streaming import common

BUCKETS = 64  # parts of the stored table

PARSED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("security_id", T.StringType()),
    T.StructField("close_price", PRICE),
    T.StructField("source", T.StringType()),
])


def load_feed_stream(lines: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Parse each landed delivery and keep the classified lines of each file's latest one.

    Every line is kept with its kind (header, empty, good, bad), so the loaded prices and the quarantine are
    views of one table: a re-delivered file replaces its earlier rows, an older delivery arriving late never
    does, and a delivery holding only bad lines still replaces the file's earlier prices. Files are dealt
    over ``BUCKETS`` parts by name, and a batch rewrites only the parts of its files.
    """
    target = VersionedTable(lines.sparkSession, table_path)
    bucket = F.pmod(F.hash("file_name"), F.lit(BUCKETS)).cast("string")

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_lines(batch).select(*PARSED.fieldNames())
        common.merge_batch(target, checkpoint, batch_id, parsed, bucket, feed.latest_deliveries)

    return common.run(lines.writeStream.foreachBatch(merge), checkpoint, available_now)


def _latest(spark: SparkSession, table_path: str) -> DataFrame:
    return VersionedTable(spark, table_path).read_or_empty(PARSED)


def loaded_prices(spark: SparkSession, table_path: str) -> DataFrame:
    """Good lines of each file's latest delivery, typed."""
    return feed.good_rows(_latest(spark, table_path))


def quarantined_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Bad lines of each file's latest delivery, as delivered."""
    return feed.bad_rows(_latest(spark, table_path))
