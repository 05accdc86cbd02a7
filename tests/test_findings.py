"""Causes of breaks, gains, price outliers, estimates and load checks on rows made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from sparkrecon.operators import budget, gains, ledger_repairs, quality
from sparkrecon.schemas import BUDGET_VS_ACTUALS, CUSTODY_POSITIONS, GL_ENTRIES, TXNS

DAYS = [dt.date(2031, 7, d) for d in range(1, 29)]


def _txns(spark, *rows):
    """Rows of (txn_id, day, account, security, amount)."""
    return spark.createDataFrame([(i, DAYS[d], s, "BUY", None, None, None if a is None else D(a), acc) for i, d, acc, s, a in rows], TXNS)


def _gl(spark, *rows):
    """Rows of (gl_id, day, account, security, net)."""
    return spark.createDataFrame([(i, DAYS[d], acc, s, max(D(n), D(0)), max(-D(n), D(0)), None) for i, d, acc, s, n in rows], GL_ENTRIES)


def test_split_postings(spark):
    txns = _txns(spark, (1, 0, "A", "S", "10.00"), (1, 0, "A", "S", "10.00"),  # split in two, sent twice
                 (2, 1, "A", None, "-9.00"),  # two ways to add up
                 (3, 2, "A", "S", "5.00"),  # one part is missing
                 (4, 3, "A", "S", "7.00"), (5, 3, "A", "S", "4.00"),  # the 4.00 is posted and so can't be a part
                 (6, 4, None, "S", "3.00"), (7, 5, "A", "S", "6.00"), (8, 6, "A", "S", "8.00"), (9, 6, "A", "S", "8.00"))
    gl = _gl(spark, (12, 0, "A", "S", "4.00"), (11, 0, "A", "S", "6.00"), (13, 1, "A", "S", "10.00"),
             (21, 1, "A", None, "-4.50"), (22, 1, "A", None, "-4.50"), (23, 1, "A", None, "-4.50"),
             (31, 2, "A", "S", "2.00"), (32, 1, "A", "S", "3.00"), (41, 3, "A", "S", "4.00"), (42, 3, "A", "S", "3.00"),
             (61, 4, None, "S", "1.00"), (62, 4, None, "S", "2.00"), (71, 5, "A", "S", "7.00"), (72, 5, "A", "S", "-1.00"),
             (81, 6, "A", "S", "5.00"), (82, 6, "A", "S", "3.00"))
    got = sorted(tuple(r)[:3] + (r.certain,) for r in ledger_repairs.split_posting_matches(txns, gl).collect())
    assert got == [(1, 11, 12, True), (2, 21, 22, False), (2, 21, 23, False), (2, 22, 23, False), (8, 81, 82, False), (9, 81, 82, False)]


def test_mistyped_account_codes(spark):
    txns = _txns(spark, (1, 0, "PF100", "S", "10.00"), (2, 0, "PF200", "S", "10.00"), (3, 1, "PF100", "S", "5.00"), (4, 2, "PF100", "S", "5.00"))
    gl = _gl(spark, (1, 0, "pf10 ", "S", "10.00"),  # one character left out, other case, a blank
             (2, 1, "PF010", "S", "5.00"),  # two characters differ
             (3, 2, "PF1000", "S", "4.99"),  # the breaks don't cancel
             (4, 0, None, "S", "10.00"))
    got = ledger_repairs.account_code_repairs(txns, gl).collect()
    assert [tuple(r) for r in got] == [(DAYS[0], "pf10 ", "PF100", D("10.00"))]


def test_change_points(spark):
    txns = [(d, d, "A", None, "1.00") for d in range(8)] + [(20 + d, d, "B", None, "1.00") for d in range(3)] + [(40 + d, d, "C", None, "1.00") for d in range(4)]
    broken = {("A", 1), ("A", 5), ("A", 6), ("A", 7), ("B", 0), ("C", 1), ("C", 3)}
    gl = [(i, d, a, None, "2.00" if (a, d) in broken else "1.00") for i, d, a, _, _ in txns]
    got = sorted(map(tuple, ledger_repairs.break_change_points(_txns(spark, *txns), _gl(spark, *gl)).collect()))
    # B only breaks at first. C falls half a break short after rows 1 and 3: the first counts.
    assert got == [("A", DAYS[5], 5, 1, 3, 3), ("C", DAYS[1], 1, 0, 3, 2)]


def test_gains_use_the_oldest_units(spark):
    start = dt.date(2031, 6, 30)
    positions = [(1, start, "A", "S", 5), (1, start, "A", "S", 5), (2, start, "A", "S", 1), (3, DAYS[9], "A", "S", 99), (4, start, "B", "S", -2)]
    trades = [(1, 0, "A", "BUY", 10, "2.0000", "x"), (2, 1, "A", " sell ", -8, "3.0000", "x"), (3, 1, "A", "BUY", 4, None, "x"),
              (4, 2, "A", "SELL", 10, "5.0000", "x"), (5, 3, "A", "SELL", 3, None, "x"), (6, 4, "A", "TRANSFER", 2, None, "+"), (7, 5, "A", "BUY", 1, "7.0000", "x"),
              (8, 0, "B", "SELL", 3, "9.0000", "x"), (9, 1, "B", "BUY", 4, "1.0000", "x"), (10, 2, "B", "SELL", 0, "9.0000", "x"), (11, 2, None, "SELL", 1, "9.0000", "x")]
    amount = {"x": None, "+": D("1.00")}
    rows = [(i, DAYS[d], "S", kind, q, None if p is None else D(p), amount[a], acc) for i, d, acc, kind, q, p, a in trades]
    got = gains.realised_gains(spark.createDataFrame(positions, CUSTODY_POSITIONS), spark.createDataFrame(rows, TXNS)).collect()
    assert sorted((r.txn_id, r.units, r.costed_units, r.cost, r.gain) for r in got) == [
        (2, 8, 2, D("4.0000"), D("2.0000")),  # 6 opening units, then 2 bought at 2
        (4, 10, 8, D("16.0000"), D("24.0000")),  # 8 bought at 2, then 2 without a price
        (5, 3, 0, D("0.0000"), None),  # 2 without a price, then 1 transferred in later
        (8, 3, 2, D("2.0000"), D("16.0000")),  # B owed 2 units; of the 4 bought later 2 are left for the 3 sold
    ]


def test_spend_is_estimated_from_booked_lines_of_the_category(spark):
    rows = [("Jan-31", "X", D(10), D(5), "T"), ("Jan-31", "X", D(10), D(5), "T"), ("Jan-31", "Y", D(20), D(12), "T"), ("Feb-31", "X", D(100), None, "T"),
            ("Feb-31", "Y", D(0), None, "T"), ("Jan-31", "X", D(7), None, "T"), ("Feb-31", "X", D(100), None, "U"), ("Jan-31", "X", D(0), D(3), "U")]
    got = budget.unbooked_spend_estimate(spark.createDataFrame(rows, BUDGET_VS_ACTUALS)).collect()
    # (10 x 5 + 20 x 12) / (10 x 10 + 20 x 20) = 0.58
    assert {(r.month, r.department, r.category): r.estimated_actual and round(r.estimated_actual, 9) for r in got} == {
        ("Feb-31", "X", "T"): 58.0, ("Feb-31", "Y", "T"): None, ("Feb-31", "X", "U"): None}


def test_differences_between_files_and_table(spark):
    kind = "price_date date, security_id string, close_price decimal(12,4)"
    files = [(DAYS[0], "a", D(1)), (DAYS[0], "a", D(1)), (DAYS[0], "b", None), (DAYS[0], "c", D(3)), (DAYS[0], "d ", D(4))]
    table = [(DAYS[0], "a", D(1)), (DAYS[0], "b", None), (DAYS[0], "b", None), (DAYS[0], "c", None), (DAYS[0], "d", D(4)), (DAYS[1], "a", D(9))]
    got = quality.price_differences(spark.createDataFrame(files, kind), spark.createDataFrame(table, kind)).collect()
    assert {(r.security_id, r.close_price, r.found_in) for r in got} == {
        ("c", D(3), "FILES"), ("c", None, "TABLE"), ("d ", D(4), "FILES"), ("d", D(4), "TABLE")}
