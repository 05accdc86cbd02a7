"""One row per security out of a master whose records repeat and disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODES = ("asset_class", "currency", "exchange")


def _text(column: str) -> Column:
    """The text without surrounding blanks, NULL if nothing is left."""
    return F.nullif(F.trim(column), F.lit(""))


def _spellings(master: DataFrame, column: str) -> DataFrame:
    """How most rows write each value of a column; on a tie the first spelling in byte order."""
    used = master.groupBy(_text(column).alias("text")).count().where("text IS NOT NULL")
    return used.groupBy(F.lower("text").alias(f"_{column}")).agg(
        F.min_by("text", F.struct(-F.col("count"), F.col("text"))).alias(column))


def unified_master(master: DataFrame) -> DataFrame:
    """One row per security, with the value that all its records agree on, and the columns where they don't.

    Texts that differ only in case or surrounding blanks are one value, written as most of the table writes it.
    A column is NULL when the records name none or several values; several are listed in ``conflicts``.
    Any one of the names is kept. Rows without an id are left out, so joining by it never multiplies rows.
    """
    ends = []
    for c in CODES:
        value = F.lower(_text(c))
        ends += [F.min(value).alias(f"_{c}"), F.max(value).alias(f"_{c}_other")]
    name = F.min(F.when(_text("security_name").isNotNull(), F.col("security_name"))).alias("security_name")
    rows = master.where("security_id IS NOT NULL").groupBy("security_id").agg(name, *ends)
    several = {c: F.col(f"_{c}") != F.col(f"_{c}_other") for c in CODES}
    rows = rows.withColumn("conflicts", F.array_compact(F.array(*(F.when(several[c], F.lit(c)) for c in CODES))))
    rows = rows.withColumns({f"_{c}": F.when(~several[c], F.col(f"_{c}")) for c in CODES})
    for c in CODES:
        rows = rows.join(_spellings(master, c), f"_{c}", "left")
    return rows.select("security_id", "security_name", *CODES, "conflicts")
