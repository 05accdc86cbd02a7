"""Incremental ledger reconciliation into a stored reconciliation table.

Two tables, both kept by month:

* ``side_totals``: per date and account the summed amount (transactions), debit and credit (postings);
* ``recon``: the reconciliation rows that follow from them.

New rows add to the totals of the months they touch, whose reconciliation is then renewed. Work grows with the new
rows and the months they touch, not with history; late bookings simply touch old months.

A run takes the transactions with txn_id above, and the postings with gl_id above, the highest ids already
processed, which are committed together with the totals. A run stopped between the two tables is completed by
the next one, and a run without new rows commits nothing, so repeating a run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.operators.ledger import AMOUNT, classify
from sparkrecon.sources.store import VersionedTable, month_of, shared_dir

SIDE_TOTALS = T.StructType([
    T.StructField("recon_date", T.DateType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("side", T.StringType()),
    *[T.StructField(c, T.DecimalType(38, 2)) for c in ("amount", "debit", "credit")],
])

RECON = T.StructType([
    T.StructField("recon_date", T.DateType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("txn_net_flow", AMOUNT),
    T.StructField("gl_net_flow", AMOUNT),
    T.StructField("break_amount", AMOUNT),
    T.StructField("recon_status", T.StringType()),
])


def side_rows(txns: DataFrame, gl: DataFrame) -> DataFrame:
    """Both tables' rows in the columns of the side totals; works on streams too.

    Only rows without a date or account name their side: they match nothing, so the sides stay apart.
    """
    none = F.lit(None)

    def side(date: str, name: str) -> Column:
        return F.when(F.col(date).isNull() | F.col("account_id").isNull(), name).alias("side")

    t = txns.select(F.col("txn_date").alias("recon_date"), "account_id", side("txn_date", "T"),
                    "amount", none.alias("debit"), none.alias("credit"))
    g = gl.select(F.col("entry_date").alias("recon_date"), "account_id", side("entry_date", "G"),
                  none.alias("amount"), "debit", "credit")
    rows = [df.select(*[F.col(f.name).cast(f.dataType) for f in SIDE_TOTALS]) for df in (t, g)]
    return rows[0].unionByName(rows[1])


def _totals(rows: DataFrame) -> DataFrame:
    """Sums per date and account (and side, where named); a sum of only NULLs stays NULL, so sums can be added again."""
    sums = [F.sum(c).cast("decimal(38,2)").alias(c) for c in ("amount", "debit", "credit")]
    return rows.groupBy("recon_date", "account_id", "side").agg(*sums)


class StoredLedgerRecon:
    """The stored reconciliation and its side totals under ``store_dir``."""

    def __init__(self, spark: SparkSession, store_dir: str, tolerance="0.01", critical=10000):
        self.sides = VersionedTable(spark, f"{store_dir}/side_totals")
        self.recon = VersionedTable(spark, f"{store_dir}/recon")
        self.tolerance, self.critical = tolerance, critical

    def add(self, rows: DataFrame, info: dict) -> None:
        """Add rows (:func:`side_rows`) to the stored totals and commit ``info`` with them."""
        self.sides.merge(rows, month_of("recon_date"), _totals, info)

    def complete(self) -> None:
        """Renew the reconciliation of the months that the last addition touched, unless that is done."""
        sides, recon = self.sides.current(), self.recon.current()
        if sides is None or (recon and recon["info"]["sides"] == sides["version"]):
            return
        totals = self.sides.read(SIDE_TOTALS, sides["info"]["touched"])
        matched = totals.select("recon_date", "account_id", F.col("amount").cast(AMOUNT).alias("t"),
                                (F.col("debit") - F.col("credit")).cast(AMOUNT).alias("g"))
        rows = classify(matched, self.tolerance, self.critical)
        self.recon.replace_parts(rows, month_of("recon_date"), {"sides": sides["version"]}, gathered=True)

    def run(self, txns: DataFrame, gl: DataFrame) -> dict:
        """Process the rows above the highest ids processed so far; returns the ids now processed."""
        self.complete()
        last = self.sides.current()
        marks = {"txn_id": None, "gl_id": None} | (last["info"]["ids"] if last else {})
        new = {}
        for table, key in ((txns, "txn_id"), (gl, "gl_id")):
            rows = table if marks[key] is None else table.filter(F.col(key) > F.lit(marks[key]))
            high = rows.agg(F.max(key)).first()[0]
            # Rows that arrive from here on belong to the next run.
            new[key] = rows.filter(F.col(key) <= F.lit(high))
            marks[key] = marks[key] if high is None else high
        if not last or marks != last["info"]["ids"]:
            self.add(side_rows(new["txn_id"], new["gl_id"]), {"ids": marks})
            self.complete()
        return marks

    def table(self) -> DataFrame:
        """The stored reconciliation."""
        return self.recon.read_or_empty(RECON)


def incremental_ledger_recon(spark: SparkSession, txns: DataFrame, gl: DataFrame,
                             store_dir: str | None = None) -> DataFrame:
    """Run one increment over the current tables and return the stored reconciliation."""
    stored = StoredLedgerRecon(spark, store_dir or shared_dir(spark, "sparkrecon", "incremental_ledger"))
    stored.run(txns, gl)
    return stored.table()
