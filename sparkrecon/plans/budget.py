"""Budget variance jobs over ``budget_vs_actuals``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrecon.operators import budget as ops
from sparkrecon.sources.tables import read_input


def _budget(spark, tables_dir):
    return read_input(spark, tables_dir, "budget_vs_actuals")


def budget_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.budget_variance(_budget(spark, tables_dir))


def budget_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.budget_report(_budget(spark, tables_dir))


def department_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.department_variance(_budget(spark, tables_dir))


def category_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.category_variance(_budget(spark, tables_dir))


def cumulative_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cumulative_spend(_budget(spark, tables_dir), period_order="text")


def cumulative_spend_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cumulative_spend(_budget(spark, tables_dir), period_order="calendar", reset_yearly=True)


def variance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.variance_trend(_budget(spark, tables_dir), period_order="text")


def variance_trend_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.variance_trend(_budget(spark, tables_dir), period_order="calendar")


def unbooked_spend_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated spend of the lines whose actuals aren't booked yet."""
    return ops.unbooked_spend_estimate(_budget(spark, tables_dir))


def variance_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget variance at every level of month, department and category."""
    return ops.variance_cube(_budget(spark, tables_dir))
