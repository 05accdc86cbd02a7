"""The end-of-day job and the setup job.

The end-of-day job reads the six inputs with their declared schemas, builds
the four report sections, writes them, then builds the dashboard from the
written sections and writes it too. Reading the dashboard's inputs back from
storage means no section is computed twice and no long lineage is held in
memory; a lost executor only re-runs tasks of the section being written.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.operators import budget, ledger, pricing, quality, report
from sparkrecon.schemas import INPUTS
from sparkrecon.sources import report_sink
from sparkrecon.sources.csv import CORRUPT, FILE, load_csv_table
from sparkrecon.sources.store import VersionedTable, shared_dir
from sparkrecon.sources.tables import read_inputs


def report_sections(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four data sections, each in the report's sort order (ties by key)."""
    v, i, m = tables["vendor_prices"], tables["internal_prices"], tables["securities_master"]
    t, g, b = tables["txns"], tables["gl_entries"], tables["budget_vs_actuals"]
    return {
        "Pricing Summary": pricing.daily_pricing_summary(v, i, discrepancies_name="discrepancies")
        .orderBy("price_date"),
        "Pricing Detail": pricing.order_pricing_detail(pricing.pricing_detail(v, i, m, signed=True)),
        "GL Reconciliation": ledger.order_ledger_report(ledger.ledger_report(t, g)),
        "Budget Variance": budget.order_budget_report(budget.budget_report(b)),
    }


def run_report(spark: SparkSession, tables: dict[str, DataFrame], report_dir: str,
               run_id: str | None = None, sections=report_sink.SECTIONS) -> DataFrame:
    """Write the report sections and return the dashboard as stored."""
    run_id = run_id or uuid.uuid4().hex
    stored = {}
    for name, df in report_sections(tables).items():
        if name in sections:
            stored[name] = report_sink.write_section(spark, report_dir, name, df, run_id)
        else:
            stored[name] = df
    dash = report.dashboard(stored["Pricing Detail"], stored["GL Reconciliation"],
                            stored["Budget Variance"])
    if "Dashboard" not in sections:
        return dash
    return report.order_dashboard(report_sink.write_section(spark, report_dir, "Dashboard", dash, run_id))


def report_dir_for(spark: SparkSession, name: str = "eod_report") -> str:
    return shared_dir(spark, "sparkrecon", name)


def eod_recon_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """The end-of-day job; returns the dashboard rows."""
    return run_report(spark, read_inputs(spark, tables_dir), report_dir or report_dir_for(spark))


def store_inputs(spark: SparkSession, tables: dict[str, DataFrame], store_dir: str,
                 run_id: str) -> dict[str, DataFrame]:
    """Commit each input as a table under ``store_dir`` and return the stored tables.

    Later steps read the stored copies, so a derived input (such as a cleaned
    one) is computed once however many sections use it, and its lineage ends
    at the written files.
    """
    stored = {}
    for name, df in tables.items():
        table = VersionedTable(spark, f"{store_dir.rstrip('/')}/{name}")
        table.commit(df, info={"table": name, "run_id": run_id})
        stored[name] = table.read()
    return stored


def eod_recon_report_deduplicated(spark: SparkSession, tables_dir: str,
                                  report_dir: str | None = None) -> DataFrame:
    """The end-of-day job on cleaned inputs.

    Cleaning drops re-sent transactions and postings, keeps the latest load
    of each internal price key and drops exact repeated rows of the other
    inputs. The input tables are not changed: the cleaned inputs are stored
    beside the report (``clean/<table>``), the report is built from them, and
    how many rows cleaning removed from each input is stored as the
    "Cleaning Report" dataset.
    """
    report_dir = report_dir or report_dir_for(spark, "eod_report_deduplicated")
    run_id = uuid.uuid4().hex
    raw = read_inputs(spark, tables_dir)
    clean = store_inputs(spark, quality.clean_inputs(raw), f"{report_dir}/clean", run_id)
    VersionedTable(spark, report_sink.section_path(report_dir, "Cleaning Report")).commit(
        quality.cleaning_report(raw, clean), info={"run_id": run_id})
    return run_report(spark, clean, report_dir, run_id=run_id)


def run_report_from_csv(spark: SparkSession, csv_dir: str, report_dir: str) -> DataFrame:
    """The end-of-day job started from headed CSV files, ``<csv_dir>/<table>``; returns the dashboard.

    Each file is parsed once, in its declared schema, and stored. Rows that do not fit are set aside whole
    as the "Rejected Rows" dataset (table, file, line) and counted on the dashboard; the report is built
    from all others.
    """
    run_id = uuid.uuid4().hex
    loaded = store_inputs(spark, {n: load_csv_table(spark, n, f"{csv_dir}/{n}") for n in INPUTS}, f"{report_dir}/input", run_id)
    accepted = {n: df.where(F.col(CORRUPT).isNull()).select(*INPUTS[n].fieldNames()) for n, df in loaded.items()}
    bad = [df.where(F.col(CORRUPT).isNotNull()).select(F.lit(n).alias("table"), F.col(FILE).alias("file"), F.col(CORRUPT).alias("line"))
           for n, df in loaded.items()]
    rejected = report_sink.write_section(spark, report_dir, "Rejected Rows", reduce(DataFrame.unionByName, bad), run_id)
    checks = run_report(spark, accepted, report_dir, run_id, [s for s in report_sink.SECTIONS if s != "Dashboard"])
    checks = checks.unionByName(report.rejected_check(rejected))
    return report.order_dashboard(report_sink.write_section(spark, report_dir, "Dashboard", checks, run_id))


def section_row_counts(spark: SparkSession, report_dir: str) -> DataFrame:
    """Rows stored in each report section: section, rows."""
    parts = []
    for idx, name in enumerate(report_sink.SECTIONS):
        df = report_sink.read_section(spark, report_dir, name)
        if df is None:
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("section"), "rows", F.lit(idx).alias("_ord")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_ord").drop("_ord")


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """Store each input as a table, replacing any earlier load; return row counts.

    Each stored table is a new committed version, so a rerun leaves the same
    state as one run. The counts are taken from the stored tables.
    """
    return quality.row_counts(store_inputs(spark, tables, store_dir, uuid.uuid4().hex))


def setup_load_tables(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The setup job: load the six inputs with declared schemas and report row counts."""
    return load_tables(spark, read_inputs(spark, tables_dir),
                       store_dir or shared_dir(spark, "sparkrecon", "tables"))
