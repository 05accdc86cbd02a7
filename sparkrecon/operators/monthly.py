"""Month-end results: all three controls side by side, and account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.exact import rounded_ratio_pct
from sparkrecon.functions.periods import month_date
from sparkrecon.operators.budget import budget_report
from sparkrecon.operators.calendar import gathered, hold
from sparkrecon.operators.ledger import AMOUNT, break_summary
from sparkrecon.operators.pricing import daily_pricing_summary

COUNTS = ("prices_checked", "missing_prices", "price_discrepancies", "critical_issues", "ledger_breaks", "material_variances")
SUMS = ("total_break_amount", "budget_variance")


def monthly_controls(vendor: DataFrame, internal: DataFrame, txns: DataFrame, gl: DataFrame, budget: DataFrame) -> DataFrame:
    """Per calendar month the pricing errors, ledger breaks and budget variance, 0 where a control has nothing.

    Each control is summed up first; the three short results are then stacked and added up by month.
    Budget lines whose month does not read as one are left out.
    """
    pricing = daily_pricing_summary(vendor, internal).withColumn("month", F.trunc("price_date", "month"))
    ledger = break_summary(txns, gl).withColumn("month", F.trunc("recon_date", "month"))
    spend = budget_report(budget).withColumn("month", month_date(F.col("month")))
    parts = [
        pricing.select("month", F.col("total_securities").alias("prices_checked"), "missing_prices", "price_discrepancies", "critical_issues"),
        ledger.select("month", F.col("breaks").alias("ledger_breaks"), "total_break_amount"),
        spend.select("month", F.col("variance").alias("budget_variance"), F.expr("int(materiality = 'MATERIAL')").alias("material_variances")),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS]
    totals += [F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT).alias(c) for c in SUMS]
    wrong = F.col("missing_prices") + F.col("price_discrepancies")
    rate = rounded_ratio_pct(wrong, F.col("prices_checked"), 2).cast(T.DecimalType(10, 2))
    return rows.where("month IS NOT NULL").groupBy("month").agg(*totals).select(
        "month", *COUNTS[:4], rate.alias("error_rate_pct"), "ledger_breaks", *SUMS, "material_variances")


def account_statements(txns: DataFrame, gl: DataFrame) -> DataFrame:
    """Every account's ledger by month: opening balance, debits, credits, closing balance and what to look into.

    A statement runs from the account's first month in either table to the last month of both, quiet months
    included. ``difference`` is what the transactions add up to by the month's end, less the closing balance;
    ``flagged_days`` counts the days on which the two sides differ. Copies of a row count once, NULL amounts are 0.

    Both sides are summed per account and day before they meet, so a running balance orders one row per month.
    """
    none = F.lit(0).cast("decimal(14,2)")

    def amount(column: str):
        return F.coalesce(column, none).alias(column)

    booked, posted = gathered(
        ["account_id", "day"],
        *(df.where("account_id IS NOT NULL AND day IS NOT NULL") for df in (
            txns.select("txn_id", F.col("txn_date").alias("day"), "account_id", amount("amount")),
            gl.select("gl_id", F.col("entry_date").alias("day"), "account_id", amount("debit"), amount("credit")))))
    booked = booked.distinct().select("day", "account_id", "amount", none.alias("debit"), none.alias("credit"))
    posted = posted.distinct().select("day", "account_id", none.alias("amount"), "debit", "credit")
    sums = [F.sum(c).cast(AMOUNT).alias(c) for c in ("amount", "debit", "credit")]
    daily = booked.unionByName(posted).groupBy("account_id", "day").agg(*sums)
    month = (F.year("day") * 12 + F.month("day") - 1).alias("step")
    flagged = F.count_if(F.col("amount") != F.col("debit") - F.col("credit")).alias("flagged_days")
    monthly = daily.groupBy("account_id", month).agg(*sums, flagged)

    ends = [df.agg(F.max(c)).first()[0] for df, c in ((txns, "txn_date"), (gl, "entry_date"))]
    last = max((d.year * 12 + d.month - 1 for d in ends if d), default=0)
    so_far = Window.partitionBy("account_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    running = (monthly.withColumn("closing_balance", F.sum(F.col("debit") - F.col("credit")).over(so_far).cast(AMOUNT))
               .withColumn("transaction_balance", F.sum("amount").over(so_far).cast(AMOUNT)))
    moved = F.col("step") == F.col("changed")
    debits, credits = (F.when(moved, F.col(c)).otherwise(none).cast(AMOUNT) for c in ("debit", "credit"))
    return hold(running, ["account_id"], last).select(
        F.make_date(F.floor(F.col("step") / 12).cast("int"), F.col("step") % 12 + 1, F.lit(1)).alias("month"), "account_id",
        (F.col("closing_balance") - debits + credits).cast(AMOUNT).alias("opening_balance"),
        debits.alias("debits"), credits.alias("credits"), "closing_balance", "transaction_balance",
        (F.col("transaction_balance") - F.col("closing_balance")).cast(AMOUNT).alias("difference"),
        F.when(moved, F.col("flagged_days")).otherwise(0).alias("flagged_days"))
