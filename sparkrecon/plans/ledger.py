"""Ledger reconciliation jobs over ``txns`` and ``gl_entries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrecon.operators import ledger as ops
from sparkrecon.operators import ledger_repairs, monthly
from sparkrecon.sources.tables import read_input

# Reporting date of the aging check: the last business day of the data.
AGING_AS_OF = "2025-12-31"


def _sides(spark: SparkSession, tables_dir: str):
    return read_input(spark, tables_dir, "txns"), read_input(spark, tables_dir, "gl_entries")


def transaction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.transaction_totals(read_input(spark, tables_dir, "txns"))


def gl_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.gl_totals(read_input(spark, tables_dir, "gl_entries"))


def reconcile_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reconcile_ledger(*_sides(spark, tables_dir))


def break_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.break_summary(*_sides(spark, tables_dir))


def break_aging(spark: SparkSession, tables_dir: str, as_of: str = AGING_AS_OF) -> DataFrame:
    return ops.break_aging(*_sides(spark, tables_dir), as_of=as_of)


def ledger_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ledger_report(*_sides(spark, tables_dir))


def ledger_recon_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reconcile_ledger_deduplicated(*_sides(spark, tables_dir))


def cumulative_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cumulative_breaks(*_sides(spark, tables_dir))


def top_break_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_break_accounts(*_sides(spark, tables_dir))


def break_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.break_streaks(*_sides(spark, tables_dir))


def late_posting_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_posting_offsets(*_sides(spark, tables_dir))


def item_level_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-level matching; each pass is written to a fresh folder under the shared checkpoint folder."""
    return ops.item_level_matching(*_sides(spark, tables_dir))


def manual_journal_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.manual_journal_review(read_input(spark, tables_dir, "gl_entries"))


def manual_journal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.manual_journal_summary(read_input(spark, tables_dir, "gl_entries"))


def fx_exposure_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fx_exposure_by_currency(read_input(spark, tables_dir, "txns"),
                                       read_input(spark, tables_dir, "securities_master"))


def ledger_break_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What explains each ledger break, and what is left to investigate."""
    return ops.break_causes(*_sides(spark, tables_dir))


def split_posting_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades booked in two parts and the postings that add up to them."""
    return ledger_repairs.split_posting_matches(*_sides(spark, tables_dir))


def account_code_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings under a mistyped account code and the account they were meant for."""
    return ledger_repairs.account_code_repairs(*_sides(spark, tables_dir))


def break_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when each account's ledger has broken more often."""
    return ledger_repairs.break_change_points(*_sides(spark, tables_dir))


def monthly_account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's monthly statement, with its gap to the transactions."""
    return monthly.account_statements(*_sides(spark, tables_dir))
