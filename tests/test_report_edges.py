"""Dashboard, highlighting, key checks and the report job."""

import datetime as dt
from decimal import Decimal as D

from sparkrecon.functions.highlight import PALETTE
from sparkrecon.operators import quality, report
from sparkrecon.plans import eod
from sparkrecon.schemas import INPUTS, SECURITIES_MASTER
from sparkrecon.sources import report_sink
from support import data_root, rows_of


def test_dashboard_on_empty_inputs_is_clean(spark):
    empty = {n: spark.createDataFrame([], s) for n, s in INPUTS.items()}
    sections = eod.report_sections(empty)
    rows = report.dashboard(sections["Pricing Detail"], sections["GL Reconciliation"],
                            sections["Budget Variance"]).collect()
    assert [(r["Check"], r["Count"], r["Status"]) for r in rows] == [
        ("Pricing – Total Issues", 0, "✓ CLEAN"), ("Pricing – Critical", 0, "✓ CLEAN"),
        ("GL Breaks", 0, "✓ CLEAN"), ("Budget Material Variances", 0, "✓ CLEAN")]


def test_tag_first_keyword_wins(spark):
    values = ["CRITICAL BREAK", "break", "Northwind Materials Inc", "Highland", "Unfavorable", "Favorable",
              "NO GL ENTRY", "NOTABLE", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["v_fill"] for r in report.tag_exceptions(df).collect()]
    assert got == ["FF0000", "FF9900", "FF6600", "FF9900", "FFE0E0", None, None, None, None, None]
    assert [k for k, _ in PALETTE][:2] == ["CRITICAL", "MISSING PRICE"]


def test_conflicting_copies(spark):
    master = spark.createDataFrame([
        ("A", "Alpha", None, "USD", None), ("A", "Alpha", None, "USD", None),
        ("B", "Beta", "Bond", "USD", "OFFX"), ("B", "Beta Corp", "Bond", "USD", "OFFX"),
        ("C", "Gamma", "Bond", "USD", "OFFX")], SECURITIES_MASTER)
    got = {r["security_id"]: (r["rows"], r["versions"]) for r in quality.duplicate_security_ids(master).collect()}
    assert got == {"A": (2, 1), "B": (2, 2)}


def test_enforce_key_keeps_first(spark):
    df = spark.createDataFrame([("A", 2), ("A", 1), ("B", 5)], "k string, v int")
    from pyspark.sql import functions as F
    got = sorted(tuple(r) for r in quality.enforce_key(df, ["k"], [F.col("v")]).collect())
    assert got == [("A", 1), ("B", 5)]


def test_report_job_writes_five_sections_and_reruns_the_same(spark, scratch):
    tables = str(data_root() / "sf0.001")
    first = [tuple(r) for r in eod.eod_recon_report(spark, tables, report_dir=scratch).collect()]
    counts = {r["section"]: r["rows"] for r in eod.section_row_counts(spark, scratch).collect()}
    assert set(counts) == set(report_sink.SECTIONS) and counts["Dashboard"] == 4
    detail = report_sink.read_section(spark, scratch, "Pricing Detail").collect()
    again = [tuple(r) for r in eod.eod_recon_report(spark, tables, report_dir=scratch).collect()]
    assert again == first
    assert sorted(map(tuple, report_sink.read_section(spark, scratch, "Pricing Detail").collect())) == \
        sorted(map(tuple, detail))
    assert [c for c, _, _ in first] == list(report.CHECKS)
    assert first[0][1] >= first[1][1]


def test_sections_keep_report_order(spark, scratch):
    eod.eod_recon_report(spark, str(data_root() / "sf0.01"), report_dir=scratch)
    detail = report_sink.read_section(spark, scratch, "Pricing Detail").collect()
    rank = {s: k for k, s in enumerate(["MISSING PRICE", "CRITICAL", "HIGH", "MEDIUM", "OK"])}
    keys = [(rank[r["severity"]], r["price_date"]) for r in detail]
    assert keys == sorted(keys)
    gl = report_sink.read_section(spark, scratch, "GL Reconciliation").collect()
    brk = [abs(r["break_amount"]) for r in gl]
    assert brk == sorted(brk, reverse=True)


def test_setup_load_counts_rows_and_a_rerun_replaces_them(spark, scratch):
    d = dt.date(2031, 7, 1)
    price = (d, "ZZ.QX", D("1.0000"), "VENDOR")
    rows = {"vendor_prices": [price, price, (d, "YY.QX", None, "VENDOR")], "budget_vs_actuals": [("Jul-31", "Desk", D("1.00"), None, "Travel")]}
    for name, schema in INPUTS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{scratch}/in/{name}.parquet")
    want = [(n, len(rows.get(n, []))) for n in INPUTS]
    for _ in range(2):
        assert [tuple(r) for r in eod.setup_load_tables(spark, f"{scratch}/in", store_dir=f"{scratch}/out").collect()] == want


def test_duplicate_keys_counts_rows_of_repeated_keys_only(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "a"), (3, None)]
    df = spark.createDataFrame(rows, "id int, v string")
    assert rows_of(quality.duplicate_keys(df, ["id"])) == rows_of(spark.createDataFrame([(1, 3), (None, 2)], "id int, n long"))
    assert rows_of(quality.duplicate_keys(df, ["id", "v"])) == rows_of(spark.createDataFrame([(1, "a", 2), (None, "a", 2)], "id int, v string, n long"))


def test_cleaning_report_counts_removed_rows(spark):
    d = dt.date(2025, 1, 2)
    tables = {n: spark.createDataFrame([], s) for n, s in INPUTS.items()}
    tables["txns"] = spark.createDataFrame([(1, d, None, "BUY", None, None, D("1"), "PF1")] * 3, INPUTS["txns"])
    clean = quality.clean_inputs(tables)
    got = {r["tbl"]: r["removed"] for r in quality.cleaning_report(tables, clean).collect()}
    assert got["txns"] == 2 and sum(got.values()) == 2
