"""CSV loading with declared or inferred types, and report export."""

from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import types as T

from sparkrecon.plans import eod
from sparkrecon.sources import report_sink
from sparkrecon.sources.csv import read_csv_inferred, read_csv_table
from support import data_root


def _write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


def test_declared_schema_keeps_bad_rows_visible(spark, scratch):
    # Rows made up for the test; the third has a price that is not a number.
    path = _write(Path(scratch) / "vp" / "a.csv",
                  "price_date,security_id,close_price,source\n"
                  "2031-07-01,ZZAAA.QX,12.3456,VENDOR\n"
                  "2031-07-01,NA.QX,,VENDOR\n"
                  "2031-07-01,BAD.QX,abc,VENDOR\n")
    df = read_csv_table(spark, "vendor_prices", path)
    assert df.schema["close_price"].dataType == T.DecimalType(12, 4)
    rows = {r["security_id"]: r for r in df.collect()}
    assert rows["ZZAAA.QX"]["close_price"] == D("12.3456")
    assert rows["NA.QX"]["close_price"] is None and rows["NA.QX"]["_corrupt_record"] is None
    assert rows["BAD.QX"]["_corrupt_record"].startswith("2031-07-01,BAD.QX")
    assert df.count() == 3


def test_inferred_types(spark, scratch):
    path = _write(Path(scratch) / "ip" / "a.csv",
                  "price_date,security_id,close_price,loaded_at,blank\n"
                  "2031-07-01,ZZAAA.QX,12.3456,2031-07-01 18:00:00,\n"
                  "2031-07-02,YYAAA.QX,NA,2031-07-02 18:00:00,\n")
    df = read_csv_inferred(spark, path)
    types = {f.name: f.dataType for f in df.schema.fields}
    assert types["price_date"] == T.DateType()
    assert types["close_price"] == T.StringType()
    assert types["blank"] == T.StringType()
    assert isinstance(types["loaded_at"], (T.TimestampType, T.TimestampNTZType))
    assert df.filter("price_date = date'2031-07-02'").first()["close_price"] == "NA"


def test_report_export_round_trip(spark, scratch):
    tables = str(data_root() / "sf0.001")
    eod.eod_recon_report(spark, tables, report_dir=f"{scratch}/report")
    written = report_sink.export_report(spark, f"{scratch}/report", f"{scratch}/csv")
    assert set(written) == set(report_sink.SECTIONS)
    for section, path in written.items():
        stored = report_sink.read_section(spark, f"{scratch}/report", section)
        back = spark.read.option("header", True).csv(path)
        assert back.columns == stored.columns
        assert back.count() == stored.count()
    dash = spark.read.option("header", True).csv(written["Dashboard"]).collect()
    assert sorted(r["Check"] for r in dash) == sorted(["Pricing – Total Issues", "Pricing – Critical",
                                                       "GL Breaks", "Budget Material Variances"])
