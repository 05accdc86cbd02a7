"""Realised gains: every sale against the oldest units held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrecon.functions.exact import dec
from sparkrecon.operators.positions import HOLDING, VALUE, statement_lines


def realised_gains(positions: DataFrame, txns: DataFrame) -> DataFrame:
    """Gain of every sale of at least one unit, first units in being the first out.

    Units enter by a positive opening position, purchases and transfers in, and leave by a negative opening, sales and
    transfers out; the nth to leave is the nth that entered, even if it entered later. Only units bought at a
    known price have a cost: ``costed_units`` of the sale's ``units``. gain = costed_units x sale price - cost, NULL when
    the sale has no price. Rows lacking account or security are left out, copies count once.

    Each record covers a range of the units that entered, or left, its account and security. Both kinds of ranges
    are cut at each other's beginnings by carrying the last one of each kind along, so no record meets all others.
    """
    opening = positions.agg(F.min("statement_date")).first()[0]
    start = statement_lines(positions.where(F.col("statement_date") == F.lit(opening))).groupBy(*HOLDING).agg(
        F.sum("units").alias("units"))
    none = F.lit(None)
    start = start.select(*HOLDING, F.lit(0).alias("later"), none.cast("date").alias("txn_date"), none.cast("long").alias("txn_id"),
                         F.lit("OPENING").alias("kind"), "units", none.cast("decimal(12,4)").alias("price"))
    kind, size = F.upper(F.trim("txn_type")), F.abs("quantity")
    signed = (F.when(kind == "BUY", size).when(kind == "SELL", -size)
              .when((kind == "TRANSFER") & (F.col("amount") > 0), size).when((kind == "TRANSFER") & (F.col("amount") < 0), -size))
    trades = txns.distinct()
    if opening is not None:
        trades = trades.where(F.col("txn_date") > F.lit(opening))
    moves = trades.select(
        *HOLDING, F.lit(1).alias("later"), "txn_date", "txn_id", kind.alias("kind"), signed.alias("units"), "price")
    moves = start.unionByName(moves).where("units <> 0 AND account_id IS NOT NULL AND security_id IS NOT NULL")

    enters = F.col("units") > 0
    order = Window.partitionBy(*HOLDING, enters).orderBy("later", "txn_date", "txn_id")
    until = F.sum(F.abs("units")).over(order)
    ranges = moves.select("*", enters.alias("enters"), until.alias("until")).withColumn("at", F.col("until") - F.abs("units"))

    along = Window.partitionBy(*HOLDING).orderBy("at", "enters")
    record = F.struct("txn_id", "txn_date", "kind", "price", "until", "units")
    carried = [F.last(F.when(side, record), ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0))
               for side in (F.col("enters"), ~F.col("enters"))]
    pieces = ranges.select(*HOLDING, "at", F.lead("at").over(along).alias("next"), carried[0].alias("bought"), carried[1].alias("sold"))
    upto = F.least("next", "bought.until", "sold.until")  # skips NULLs
    pieces = pieces.where("sold.kind = 'SELL'").withColumn("n", F.greatest(upto - F.col("at"), F.lit(0)))
    costed = (F.col("bought.kind") == "BUY") & F.col("bought.price").isNotNull()
    n = F.when(costed, F.col("n")).otherwise(0)
    sales = pieces.groupBy(*HOLDING, F.col("sold.txn_id").alias("txn_id")).agg(
        F.first("sold").alias("s"), F.sum(n).alias("costed_units"),
        F.sum(F.coalesce(n.cast("decimal(18,0)") * F.col("bought.price"), dec(0))).cast(VALUE).alias("cost"))
    gain = (F.col("costed_units").cast("decimal(18,0)") * F.col("s.price")).cast(VALUE) - F.col("cost")
    return sales.select("txn_id", "s.txn_date", *HOLDING, F.abs("s.units").alias("units"), "costed_units", "cost", gain.cast(VALUE).alias("gain"))
