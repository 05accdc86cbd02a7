"""Month-end report, stored analyses and the report started from CSV files. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from sparkrecon.operators import monthly
from sparkrecon.plans import analysis
from sparkrecon.plans.eod import run_report_from_csv
from sparkrecon.schemas import BUDGET_VS_ACTUALS, GL_ENTRIES, INPUTS, INTERNAL_PRICES, TXNS, VENDOR_PRICES
from sparkrecon.sources import report_sink
from sparkrecon.sources.csv import CORRUPT, load_csv_table

JAN, FEB, AT = dt.date(2024, 1, 15), dt.date(2024, 2, 1), dt.datetime(2024, 1, 15, 18)


def _txn(number, day, amount, account="A"):
    return (number, day, "S", "BUY", 1, D("1"), D(amount), account)


def test_months_stand_side_by_side(spark):
    vendor = spark.createDataFrame([(JAN, s, D("100"), "V") for s in "abc"], VENDOR_PRICES)
    internal = spark.createDataFrame([(JAN, "a", D("100"), AT), (JAN, "b", D("120"), AT)], INTERNAL_PRICES)
    txns = spark.createDataFrame([_txn(1, JAN, "5.00"), _txn(2, FEB, "7.50")], TXNS)
    gl = spark.createDataFrame([(1, JAN, "A", "S", D("5.00"), D("0.00"), "x")], GL_ENTRIES)
    budget = [("Mar-24", "Desk", D("100"), D("130"), "T"), ("Mar-24", "Desk", D("100"), None, "U"), ("2024", "Desk", D("1"), D("9"), "T")]
    rows = monthly.monthly_controls(vendor, internal, txns, gl, spark.createDataFrame(budget, BUDGET_VS_ACTUALS)).collect()
    assert sorted(map(tuple, rows)) == [
        (dt.date(2024, 1, 1), 3, 1, 1, 1, D("66.67"), 0, D("0.00"), D("0.00"), 0),
        (dt.date(2024, 2, 1), 0, 0, 0, 0, None, 1, D("7.50"), D("0.00"), 0),
        (dt.date(2024, 3, 1), 0, 0, 0, 0, None, 0, D("0.00"), D("30.00"), 1),
    ]


def test_stored_analyses_keep_their_order(spark, scratch):
    for name, schema in INPUTS.items():
        rows = [("Jan-24", "Desk", D(100), D(100 + (-1) ** i * i), f"c{i}") for i in range(30)] if name == "budget_vs_actuals" else []
        spark.createDataFrame(rows, schema).repartition(5).write.parquet(f"{scratch}/{name}.parquet")
    for _ in range(2):  # the second run replaces the first
        counts = dict(map(tuple, analysis.analysis_scripts_run(spark, scratch, f"{scratch}/out").collect()))
    assert len(counts) == 15 and counts["budget_variance"] == 30 and counts["gl_totals"] == 0
    stored = analysis.read_result(spark, f"{scratch}/out", "budget_variance").collect()
    assert [abs(r["variance_amount"]) for r in stored] == list(range(29, -1, -1))


def _write(spark, folder, name, *lines):
    text = "\n".join([",".join(INPUTS[name].fieldNames()), *lines])
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/{name}")


def test_csv_values_stay_as_written_and_misfits_are_set_aside(spark, scratch):
    _write(spark, scratch, "gl_entries", '1,2024-01-15,A,,5.00,0.00," said ""NA"",\ntwice "', "2,2024-01-15,NA,S,pending,0.00,x",
           '3,2024-01-15,"",S,,1.00,', "4,2024-01-15,A,S,1.00,0.00")
    rows = {r["gl_id"]: r for r in load_csv_table(spark, "gl_entries", f"{scratch}/gl_entries").collect() if r[CORRUPT] is None}
    assert {k: (r["account_id"], r["debit"], r["description"]) for k, r in rows.items()} == {
        1: ("A", D("5.00"), ' said "NA",\ntwice '), 3: (None, None, None)}


def test_report_from_csv_counts_rejected_rows(spark, scratch):
    _write(spark, scratch, "vendor_prices", "2024-01-15,a,100,V", "01/15/2024,b,100,V")
    _write(spark, scratch, "txns", "1,2024-01-15,S,BUY,1,1,5.00,A", "2,2024-01-15,S,BUY,1,1,5.00")
    for name in INPUTS.keys() - {"vendor_prices", "txns"}:
        _write(spark, scratch, name)
    got = [tuple(r)[:2] for r in run_report_from_csv(spark, scratch, f"{scratch}/report").collect()]
    assert got == [("Pricing – Total Issues", 1), ("Pricing – Critical", 0), ("GL Breaks", 0), ("Budget Material Variances", 0),
                   ("Input – Rejected Rows", 2)]
    rejected = report_sink.section_table(spark, f"{scratch}/report", "Rejected Rows").read().collect()
    assert {(r["table"], r["line"]) for r in rejected} == {("vendor_prices", "01/15/2024,b,100,V"), ("txns", "2,2024-01-15,S,BUY,1,1,5.00")}
