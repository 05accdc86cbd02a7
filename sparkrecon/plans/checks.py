"""Key and copy checks on the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrecon.operators import quality as ops
from sparkrecon.sources.tables import read_input


def duplicate_budget_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_budget_lines(read_input(spark, tables_dir, "budget_vs_actuals"))


def duplicate_gl_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_gl_postings(read_input(spark, tables_dir, "gl_entries"))


def duplicate_vendor_price_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_keys(read_input(spark, tables_dir, "vendor_prices"), ["price_date", "security_id"])


def duplicate_internal_price_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_internal_price_keys(read_input(spark, tables_dir, "internal_prices"))


def duplicate_txn_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_keys(read_input(spark, tables_dir, "txns"), ["txn_id"])


def duplicate_gl_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_keys(read_input(spark, tables_dir, "gl_entries"), ["gl_id"])


def duplicate_security_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_security_ids(read_input(spark, tables_dir, "securities_master"))
