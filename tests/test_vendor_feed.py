"""The feed parser against a plain-Python reading of the same rules."""

import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest

from sparkrecon.schemas import VENDOR_FEED_LINES
from sparkrecon.sources import vendor_feed as feed
from support import data_root

DECIMAL_TEXT = re.compile(r"-?\d+(\.\d{1,4})?")


def split_fields(text):
    return next(csv.reader([text], quotechar='"', doublequote=False, escapechar=None))


def parse(line):
    text = line.rstrip("\r")
    if text == "":
        return "empty", None
    fields = split_fields(text)
    if len(fields) != 4:
        return "bad", None
    d, sid, price, source = fields
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", d):
        return "bad", None
    try:
        day = dt.date.fromisoformat(d)
    except ValueError:
        return "bad", None
    if sid == "":
        return "bad", None
    if price == "":
        value = None
    else:
        if not DECIMAL_TEXT.fullmatch(price):
            return "bad", None
        try:
            value = Decimal(price)
        except InvalidOperation:
            return "bad", None
        if abs(value) >= Decimal(10) ** 8:
            return "bad", None
    return "good", (day, sid, value, source)


def expected(lines: pd.DataFrame):
    latest = lines.groupby("file_name")["received_at"].transform("max")
    good, bad = [], []
    for r in lines[lines["received_at"] == latest].itertuples():
        if r.line_no == 1:
            continue
        kind, val = parse(r.line)
        if kind == "good":
            good.append((r.file_name, r.line_no, *val))
        elif kind == "bad":
            bad.append((r.file_name, r.line_no, r.line))
    return good, bad


# Delivered lines made up for the test, one oddity each.
ODD_LINES = [
    "﻿price_date,security_id,close_price,source",
    "2025-12-01,AAA.QX,12.5,VENDOR",
    "2025-12-01,AAA.QX,12.5,VENDOR\r",
    "2025-12-01,AAA.QX,12.5,VENDOR\r\r",
    "",
    "\r",
    " ",
    "2025-12-01, PAD.QX ,1.0000,VENDOR",
    '2025-12-01,"QQ.QX","1,234.50",VENDOR',
    '2025-12-01,"QQ.QX","1234.50",VENDOR',
    "2025-12-01,NA.QX,N/A,VENDOR",
    "12/01/2025,US.QX,5.5,VENDOR",
    "2025-12-01,SHORT.QX,5.5",
    "2025-12-01,LONG.QX,5.5,VENDOR,EXTRA",
    "2025-12-01,EMPTY.QX,,VENDOR-EVAL",
    "2025-12-01,,5.5,VENDOR",
    "2025-13-01,BADDATE.QX,5.5,VENDOR",
    "2025-12-01,BIG.QX,123456789.5,VENDOR",
    "2025-12-01,FIT.QX,99999999.9999,VENDOR",
    "2025-12-01,NEG.QX,-0.5,VENDOR",
    "2025-12-01,PLUS.QX,+0.5,VENDOR",
    "2025-12-01,FIVE.QX,1.23456,VENDOR",
    "2025-12-01,DOT.QX,1.,VENDOR",
    "2025-12-01,SRC.QX,2.5,",
]


def test_made_up_lines(spark):
    at = dt.datetime(2025, 12, 1, 19)
    lines = pd.DataFrame({"file_name": "px_test.csv", "line_no": range(1, len(ODD_LINES) + 1),
                          "line": ODD_LINES, "received_at": at})
    df = spark.createDataFrame([("px_test.csv", k + 1, line, at) for k, line in enumerate(ODD_LINES)],
                               VENDOR_FEED_LINES)
    good, bad = expected(lines)
    assert sorted(map(tuple, feed.load_feed(df).collect()), key=str) == sorted(good, key=str)
    assert sorted(map(tuple, feed.quarantine(df).collect())) == sorted(bad)
    assert len(good) + len(bad) == len(ODD_LINES) - 1 - 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_delivered_lines(spark, folder):
    path = data_root() / folder / "vendor_feed_lines.parquet"
    lines = pd.read_parquet(path)
    good, bad = expected(lines)
    df = spark.read.parquet(str(path))
    assert sorted(map(tuple, feed.load_feed(df).collect()), key=str) == sorted(good, key=str)
    assert sorted(map(tuple, feed.quarantine(df).collect())) == sorted(bad)


def test_corrections_against_python(spark):
    path = data_root() / "sf0.1" / "vendor_feed_lines.parquet"
    lines = pd.read_parquet(path)
    want = []
    for name, g in lines.groupby("file_name"):
        times = sorted(g["received_at"].unique())
        if len(times) < 2:
            continue
        priced = []
        for t in (times[0], times[-1]):
            keys = {}
            for r in g[g["received_at"] == t].itertuples():
                if r.line_no == 1:
                    continue
                kind, val = parse(r.line)
                if kind == "good":
                    keys.setdefault((val[0], val[1]), []).append(val[2])
            priced.append({k: v[0] for k, v in keys.items() if len(v) == 1 and v[0] is not None})
        for k, p in priced[0].items():
            if k in priced[1] and priced[1][k] != p:
                want.append((name, k[0], k[1], p, priced[1][k]))
    got = sorted(map(tuple, feed.corrections(spark.read.parquet(str(path))).collect()))
    assert got == sorted(want)
