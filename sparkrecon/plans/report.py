"""Dashboard and highlighting jobs over the report sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrecon.operators import budget, ledger, monthly, pricing, report
from sparkrecon.sources.tables import read_input, read_inputs


def dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_inputs(spark, tables_dir)
    return report.dashboard(
        pricing.pricing_detail(t["vendor_prices"], t["internal_prices"], t["securities_master"]),
        ledger.ledger_report(t["txns"], t["gl_entries"]),
        budget.budget_report(t["budget_vs_actuals"]))


def tag_exceptions_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    detail = pricing.pricing_detail(*[read_input(spark, tables_dir, n) for n in
                                      ("vendor_prices", "internal_prices", "securities_master")])
    return report.tag_exceptions(detail, ["security_id", "security_name", "asset_class", "severity"])


def tag_exceptions_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    section = ledger.ledger_report(read_input(spark, tables_dir, "txns"),
                                   read_input(spark, tables_dir, "gl_entries"))
    return report.tag_exceptions(section, ["account_id", "status"])


def tag_exceptions_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    section = budget.budget_report(read_input(spark, tables_dir, "budget_vs_actuals"))
    return report.tag_exceptions(section, ["month", "department", "category", "type", "materiality"])


def monthly_control_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pricing errors, ledger breaks and budget variance side by side, one row per month."""
    t = read_inputs(spark, tables_dir)
    return monthly.monthly_controls(*[t[n] for n in ("vendor_prices", "internal_prices", "txns", "gl_entries", "budget_vs_actuals")])
