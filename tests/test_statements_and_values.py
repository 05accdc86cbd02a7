"""Account statements, daily values, trade checks and the unified master on rows made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from sparkrecon.operators import master, monthly, trades
from sparkrecon.schemas import GL_ENTRIES, SECURITIES_MASTER, TXNS, VENDOR_PRICES


def day(month, number):
    return dt.date(2031, month, number)


def test_statements_run_to_the_last_month(spark):
    txns = [(1, day(1, 5), None, "FEE", None, None, D("10.00"), "A"), (1, day(1, 5), None, "FEE", None, None, D("10.00"), "A"),  # sent twice
            (2, day(4, 1), None, "FEE", None, None, D("1.00"), None),  # no account, but the last month
            (3, day(3, 2), None, "FEE", None, None, None, "B")]
    gl = [(1, day(1, 5), "A", None, D("12.00"), None, None), (2, day(1, 6), "A", None, None, D("2.00"), None),
          (3, day(3, 1), "A", None, D("5.00"), D("1.00"), None)]
    got = sorted(monthly.account_statements(spark.createDataFrame(txns, TXNS), spark.createDataFrame(gl, GL_ENTRIES)).collect(),
                 key=lambda r: (r.account_id, r.month))
    assert [tuple(r) for r in got] == [
        (day(1, 1), "A", D(0), D(12), D(2), D(10), D(10), D(0), 2),  # the month agrees, two of its days don't
        (day(2, 1), "A", D(10), D(0), D(0), D(10), D(10), D(0), 0),
        (day(3, 1), "A", D(10), D(5), D(1), D(14), D(10), D(-4), 1),
        (day(4, 1), "A", D(14), D(0), D(0), D(14), D(10), D(-4), 0),
        (day(3, 1), "B", D(0), D(0), D(0), D(0), D(0), D(0), 0),
        (day(4, 1), "B", D(0), D(0), D(0), D(0), D(0), D(0), 0)]


def _shuffles(df):
    """The shuffles of the plan of a frame that has not run, each as its line of text."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_statements_of_empty_tables(spark):
    assert monthly.account_statements(spark.createDataFrame([], TXNS), spark.createDataFrame([], GL_ENTRIES)).collect() == []


def test_trade_prices(spark):
    vendor = [(day(1, 1), "S", D("100"), "V"), (day(1, 1), "S", D("100"), "V"), (day(1, 1), "Z", D("0"), "V")]
    rows = [(1, "S", "BUY", 2, "101", "202"), (2, "S", " sell ", 2, "89", "-178"), (2, "S", " sell ", 2, "89", "-178"),
            (3, "S", "Buy", -2, "101.0001", "202.00"), (4, "Z", "BUY", 1, "50", "50.01"), (5, None, "SELL", 1, "50", "49.991"),
            (6, "S", "TRANSFER", 1, "1", "1"), (7, "S", "BUY", None, "106", "1")]
    txns = [(i, day(1, 1), s, kind, q, D(p), D(a).quantize(D("0.01")), "A") for i, s, kind, q, p, a in rows]
    got = trades.price_check(spark.createDataFrame(txns, TXNS), spark.createDataFrame(vendor, VENDOR_PRICES)).collect()
    assert sorted((r.txn_id, r.pct_diff, r.severity, r.amount_diff) for r in got) == [
        (2, D("-11"), "CRITICAL", D(0)), (3, D("1.0001"), "MEDIUM", D("-0.0002")), (4, None, "OK", D("0.01")),
        (5, None, "OK", D("-0.01")), (7, D("6"), "HIGH", None)]


def test_unified_master(spark):
    rows = [("S", "One", "Bond", "EUR", " XA "), ("S", None, " bond", "USD", None), ("S", "Two", "BOND", "eur", ""),
            ("s", " ", None, " ", None), ("T", None, "Bond", "USD", "xa"), ("T", None, "Stock", "CHF", "XB"), (None, "Nobody", None, None, None)]
    got = {r.security_id: tuple(r)[1:] for r in master.unified_master(spark.createDataFrame(rows, SECURITIES_MASTER)).collect()}
    assert got.pop("S") == ("One", "Bond", None, "XA", ["currency"])
    assert got == {"s": (None, None, None, None, []), "T": (None, None, None, None, ["asset_class", "currency", "exchange"])}
