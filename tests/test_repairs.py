"""Results that once went wrong near rounding ties, odd lines, several part files and other partitionings."""

import datetime as dt
from decimal import Decimal as D

from support import rows_of
from sparkrecon.operators import budget, pricing
from sparkrecon.plans import feed
from sparkrecon.schemas import BUDGET_VS_ACTUALS, VENDOR_FEED_LINES
from sparkrecon.sources import report_sink, vendor_feed
from sparkrecon.sources.csv import read_csv_inferred

AT = dt.datetime(2025, 12, 1, 18)


def _lines(spark, rows):
    return spark.createDataFrame(rows, VENDOR_FEED_LINES)


def test_percent_is_rounded_once(spark):
    rows = [("Jan-24", "Desk", D("20000000.01"), D("20009999.99"), "Travel")]
    total = budget.department_variance(spark.createDataFrame(rows, BUDGET_VS_ACTUALS)).first()
    assert total["variance_pct"] == D("0.0")


def test_odd_quotes_in_feed_lines(spark):
    """The lines are made up for the test."""
    text = ['2025-12-01,ABC,5.5,VEN"DOR', '"2025-12-01","A,B",5.5,"VENDOR"', '"' * 40_001 + ",,,", "2025-12-01,A\nB,5,V"]
    rows = [("f.csv", i + 2, line, AT) for i, line in enumerate(text)]
    got = {r["line_no"]: (r["kind"], r["security_id"], r["source"]) for r in vendor_feed.parse_lines(_lines(spark, rows)).collect()}
    assert got[2] == ("good", "ABC", 'VEN"DOR')
    assert got[3] == ("good", "A,B", "VENDOR")
    assert got[4][0] == got[5][0] == "bad"


def test_a_load_replaces_only_its_own_files(spark, scratch):
    for name, price in (("a.csv", "1"), ("b.csv", "2"), ("a.csv", "3")):
        tables = f"{scratch}/{name}-{price}"
        _lines(spark, [(name, 2, f"2025-12-01,ABC,{price},V", AT)]).write.parquet(f"{tables}/vendor_feed_lines.parquet")
        stored = feed.vendor_feed_load(spark, tables, out_dir=f"{scratch}/out")
    assert {(r["file_name"], r["close_price"]) for r in stored.collect()} == {("a.csv", D("3.0000")), ("b.csv", D("2.0000"))}


def test_section_keeps_its_order_over_several_files(spark, scratch):
    days = [(dt.date(2025, 1, 1) + dt.timedelta(days=i),) for i in range(40)]
    report_sink.write_section(spark, scratch, "Pricing Summary", spark.createDataFrame(days, "price_date date").repartition(7), "r")
    assert [tuple(r) for r in report_sink.read_section(spark, scratch, "Pricing Summary").collect()] == days


def test_sample_does_not_depend_on_partitioning(spark):
    detail = spark.range(20_000).selectExpr("id div 2 AS id")
    one, two = (rows_of(pricing.audit_sample(detail.repartition(n))) for n in (3, 7))
    assert one == two and 130 < len(one) < 270


def test_csv_line_with_a_field_too_many_is_kept_visible(spark, scratch):
    (spark.createDataFrame([("a,b\n1,2\n3,4,5",)], "value string").coalesce(1).write.text(f"{scratch}/csv"))
    got = {(r["a"], r["_corrupt_record"]) for r in read_csv_inferred(spark, f"{scratch}/csv").collect()}
    assert got == {(1, None), (3, "3,4,5")}


