"""Data checks on the inputs: repeated keys, conflicting copies, cleaning, row counts.

The inputs carry no enforced keys, so a repeated key is found and reported
here rather than rejected at load; operators never deduplicate silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Keys on more than one row, with ``rows`` = their row count."""
    keys = list(keys)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def conflicting_copies(df: DataFrame, keys, values) -> DataFrame:
    """Repeated keys with ``rows`` and ``versions``, the distinct value combinations.

    NULL equals NULL when counting versions. Two grouping steps (key and
    values, then key) keep it exact and combine map-side.
    """
    keys, values = list(keys), list(values)
    per_version = df.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy(*keys)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") > 1))


def duplicate_budget_lines(budget: DataFrame) -> DataFrame:
    """Budget lines submitted more than once for a month, department and category."""
    return (conflicting_copies(budget, ["month", "department", "category"],
                               ["budget_amount", "actual_amount"])
            .withColumnRenamed("rows", "lines"))


def duplicate_security_ids(master: DataFrame) -> DataFrame:
    """Security ids with more than one master row, and whether the rows disagree."""
    return conflicting_copies(master, ["security_id"],
                              ["security_name", "asset_class", "currency", "exchange"])


def duplicate_internal_price_keys(internal: DataFrame) -> DataFrame:
    """Internal price keys loaded more than once, with the number of distinct loads."""
    return (conflicting_copies(internal, ["price_date", "security_id"], ["loaded_at"])
            .withColumnRenamed("versions", "loads"))


def duplicate_gl_postings(gl: DataFrame) -> DataFrame:
    """Ledger items posted more than once under different posting numbers.

    Rows equal in entry_date, account_id, security_id, debit and credit
    (NULL equal to NULL) with more than one distinct gl_id; re-sent copies
    share a gl_id and count once. Posting ids are first reduced to one row per
    (item, gl_id), and ids are gathered only for items with more than one.
    """
    item = ["entry_date", "account_id", "security_id", "debit", "credit"]
    repeated = (gl.groupBy(*item).agg(F.min("gl_id").alias("_lo"), F.max("gl_id").alias("_hi"))
                .filter("_lo < _hi").select(*[F.col(c).alias(f"_{c}") for c in item]))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in item])
    ids = gl.select(*item, "gl_id").join(repeated, same, "left_semi").distinct()
    return ids.groupBy(*item).agg(F.count(F.lit(1)).alias("postings"),
                                  F.sort_array(F.collect_list("gl_id")).alias("gl_ids"))


def enforce_key(df: DataFrame, keys, order_by: list[Column]) -> DataFrame:
    """Keep the first row of each key by ``order_by`` (required: rows have no order)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (tbl, rows) row per table, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("tbl"), "rows", F.lit(i).alias("_ord"))
             for i, (name, df) in enumerate(tables.items())]
    return reduce(DataFrame.unionByName, parts).orderBy("_ord").select("tbl", "rows")


def clean_inputs(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Drop re-sent rows and reduce reloads to the latest load.

    One transaction per txn_id, one posting per gl_id, one internal price per
    key (the greatest loaded_at); exact repeated rows of the other inputs are
    dropped (NULL equal to NULL). Nothing is trimmed or re-cased. The postings'
    long descriptions, which no report uses, are left out.
    """
    from sparkrecon.operators.ledger import deduplicate_records
    from sparkrecon.operators.pricing import current_internal_prices

    out = dict(tables)
    out["txns"], out["gl_entries"] = deduplicate_records(tables["txns"], tables["gl_entries"])
    out["internal_prices"] = current_internal_prices(tables["internal_prices"])
    for name in ("vendor_prices", "securities_master", "budget_vs_actuals"):
        out[name] = tables[name].distinct()
    return out


def cleaning_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows removed from each input by cleaning: tbl, rows_before, rows_after, removed."""
    b = row_counts(before).withColumnRenamed("rows", "rows_before")
    a = row_counts(after).withColumnRenamed("rows", "rows_after")
    order = F.array_position(F.array(*[F.lit(n) for n in before]), F.col("tbl"))
    return (b.join(a, "tbl").orderBy(order)
            .select("tbl", "rows_before", "rows_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("removed")))


def price_differences(files: DataFrame, table: DataFrame) -> DataFrame:
    """Prices that only the delivered files or only the stored table has, on the dates that the files cover.

    Both sides are sets of price_date, security_id and close_price, NULL equal to NULL, so a changed price gives a row for
    each side. One aggregation compares them, and repeats are dropped before the shuffle.
    """
    key = ["price_date", "security_id", "close_price"]
    rows = files.select(*key, F.lit(True).alias("filed")).unionByName(
        table.join(files.select("price_date").distinct(), "price_date", "left_semi").select(*key, F.lit(False).alias("filed")))
    sides = rows.groupBy(*key).agg(F.bool_or("filed").alias("filed"), F.bool_and("filed").alias("only"))
    return sides.where("NOT filed OR only").select(*key, F.when(F.col("filed"), "FILES").otherwise("TABLE").alias("found_in"))
