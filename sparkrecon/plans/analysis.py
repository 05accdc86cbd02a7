"""All pricing, ledger and budget analyses as one job, each stored with its own order."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.functions.exact import percent_change
from sparkrecon.plans import budget, ledger, pricing
from sparkrecon.sources.store import VersionedTable, shared_dir


def _largest(column: str) -> Column:
    return F.abs(column).desc()


#: Each result's job and what it is sorted by; ties go by the remaining columns, left to right.
RESULTS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], Callable[[], list[str | Column]]]] = {
    "price_coverage": (pricing.price_coverage, lambda: ["price_date", "security_id"]),
    "missing_prices": (pricing.missing_prices, lambda: ["price_date", "security_id"]),
    "price_variance": (pricing.price_variance, lambda: [F.desc("pct_diff"), "price_date"]),
    "daily_pricing_summary": (pricing.daily_pricing_summary, lambda: ["price_date"]),
    "price_moves": (pricing.price_moves, lambda: [F.abs(percent_change(F.col("current_price"), F.col("prev_close"))).desc()]),
    "transaction_totals": (ledger.transaction_totals, lambda: ["txn_date", "account_id"]),
    "gl_totals": (ledger.gl_totals, lambda: ["entry_date", "account_id"]),
    "reconcile_ledger": (ledger.reconcile_ledger, lambda: ["recon_date", "account_id"]),
    "break_summary": (ledger.break_summary, lambda: ["recon_date"]),
    "break_aging": (ledger.break_aging, lambda: [F.desc("days_outstanding"), _largest("break_amount")]),
    "budget_variance": (budget.budget_variance, lambda: [_largest("variance_amount")]),
    "department_variance": (budget.department_variance, lambda: ["month", F.desc("total_variance")]),
    "category_variance": (budget.category_variance, lambda: [_largest("total_variance")]),
    "cumulative_spend": (budget.cumulative_spend, lambda: ["department", "month"]),
    "variance_trend": (budget.variance_trend, lambda: ["month"]),
}


def _ordered(name: str, rows: DataFrame) -> DataFrame:
    return rows.orderBy(*RESULTS[name][1](), *rows.columns)


def sorted_result(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One analysis by name, in its order, without storing it."""
    return _ordered(name, RESULTS[name][0](spark, tables_dir))


def read_result(spark: SparkSession, store_dir: str, name: str) -> DataFrame | None:
    """A stored result in its order, however many files hold it."""
    rows = VersionedTable(spark, f"{store_dir}/{name}").read()
    return None if rows is None else _ordered(name, rows)


def analysis_scripts_run(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run every analysis, store each result sorted, replacing the last run's, and return their row counts."""
    store_dir, run_id = store_dir or shared_dir(spark, "sparkrecon", "analysis"), uuid.uuid4().hex
    counts = []
    for name, (job, _) in RESULTS.items():
        table = VersionedTable(spark, f"{store_dir}/{name}")
        table.commit(_ordered(name, job(spark, tables_dir)), info={"run_id": run_id})
        counts.append(table.read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("result"), "rows"))
    return reduce(DataFrame.unionByName, counts)
