"""The end-of-day report as five named datasets.

Each section is a :class:`~sparkrecon.sources.store.VersionedTable` under the
report folder, so a run replaces every section atomically for readers and a
stopped run leaves nothing a reader can see.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from sparkrecon.operators.budget import order_budget_report
from sparkrecon.operators.ledger import order_ledger_report
from sparkrecon.operators.pricing import order_pricing_detail
from sparkrecon.operators.report import order_dashboard
from sparkrecon.sources.store import VersionedTable

SECTIONS = ("Pricing Summary", "Pricing Detail", "GL Reconciliation", "Budget Variance", "Dashboard")

ORDERS = {
    "Pricing Summary": lambda df: df.orderBy("price_date"),
    "Pricing Detail": order_pricing_detail,
    "GL Reconciliation": order_ledger_report,
    "Budget Variance": order_budget_report,
    "Dashboard": order_dashboard,
}


def section_path(report_dir: str, section: str) -> str:
    slug = re.sub(r"[^a-z0-9]+", "_", section.lower()).strip("_")
    return f"{report_dir.rstrip('/')}/{slug}"


def section_table(spark: SparkSession, report_dir: str, section: str) -> VersionedTable:
    return VersionedTable(spark, section_path(report_dir, section))


def write_section(spark: SparkSession, report_dir: str, section: str, df: DataFrame, run_id: str) -> DataFrame:
    """Commit one section and return it read back from storage."""
    table = section_table(spark, report_dir, section)
    table.commit(df, info={"section": section, "run_id": run_id})
    return table.read()


def read_section(spark: SparkSession, report_dir: str, section: str) -> DataFrame | None:
    """The stored section in the report's order, which files read together do not keep by themselves."""
    stored = section_table(spark, report_dir, section).read()
    return stored if stored is None else ORDERS[section](stored)


def export_report(spark: SparkSession, report_dir: str, out_dir: str, fmt: str = "csv") -> dict[str, str]:
    """Write the current version of every section to ``out_dir`` as ``fmt`` (csv or parquet).

    CSV output is headed. Each section keeps its partitioning (and so its
    order across part files); nothing is funnelled through one task. Returns
    the folder written per section.
    """
    written = {}
    for section in SECTIONS:
        df = read_section(spark, report_dir, section)
        if df is None:
            continue
        path = section_path(out_dir, section)
        writer = df.write.mode("errorifexists")
        if fmt == "csv":
            writer.option("header", True).csv(path)
        elif fmt == "parquet":
            writer.parquet(path)
        else:
            raise ValueError("fmt must be 'csv' or 'parquet'")
        written[section] = path
    return written
