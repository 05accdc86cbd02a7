"""Ledger reconciliation on hand-built rows at the boundaries of each rule."""

import datetime as dt
from decimal import Decimal as D

import pytest

from sparkrecon.operators import ledger
from sparkrecon.schemas import GL_ENTRIES, TXNS

ABSENT = object()
DAY = dt.date(2025, 3, 20)

# (amount, debit, credit, reconcile status, reconcile break, report break, summary class, aged)
CASES = [
    ("100", "100", "0", "RECONCILED", "0", "0", "reconciled", False),
    ("-100", "0", "100", "RECONCILED", "0", "0", "reconciled", False),
    ("1000.01", "1000", "0", "BREAK — INVESTIGATE", "0.01", "0.01", "break", False),
    ("10100", "100", "0", "BREAK — INVESTIGATE", "10000", "10000", "break", True),
    ("10100.01", "100", "0", "CRITICAL BREAK", "10000.01", "10000.01", "break", True),
    ("500", ABSENT, ABSENT, "NO GL ENTRIES FOUND", None, "500", "break", False),
    (ABSENT, "500", "0", "NO TRANSACTIONS FOUND", None, "-500", "break", False),
    ("0", ABSENT, ABSENT, "NO GL ENTRIES FOUND", None, "0", "reconciled", False),
    ("100", "100", None, "NO GL ENTRIES FOUND", None, "100", "break", False),
]


def _m(x):
    return None if x is None else D(x)


@pytest.fixture(scope="module")
def sides(spark):
    txns, gl = [], []
    for k, (amount, debit, credit, *_rest) in enumerate(CASES):
        acct = f"PF{k:08d}"
        if amount is not ABSENT:
            txns.append((k, DAY, None, "BUY", None, None, _m(amount), acct))
        if debit is not ABSENT:
            gl.append((100 + k, DAY, acct, None, _m(debit), _m(credit), "made up for the test"))
    return spark.createDataFrame(txns, TXNS), spark.createDataFrame(gl, GL_ENTRIES)


def _by_account(df, *cols):
    return {int(r["account_id"][2:]): tuple(r[c] for c in cols) for r in df.collect()}


def test_reconcile_status_and_break(sides):
    got = _by_account(ledger.reconcile_ledger(*sides), "recon_status", "break_amount")
    assert got == {k: (c[3], _m(c[4])) for k, c in enumerate(CASES)}


def test_report_break_is_full_value_when_one_sided(sides):
    got = _by_account(ledger.ledger_report(*sides), "break_amount")
    assert got == {k: (_m(c[5]),) for k, c in enumerate(CASES)}


def test_summary_counts(sides):
    row = ledger.break_summary(*sides).first()
    want_breaks = sum(c[6] == "break" for c in CASES)
    assert (row["total_accounts"], row["breaks"], row["reconciled"]) == (len(CASES), want_breaks,
                                                                        len(CASES) - want_breaks)
    want_total = sum(abs(_m(c[5])) for c in CASES if c[6] == "break")
    assert row["total_break_amount"] == want_total


def test_aging_keeps_two_sided_breaks_above_a_cent(sides):
    got = _by_account(ledger.break_aging(*sides, as_of="2025-03-20"), "days_outstanding")
    assert set(got) == {k for k, c in enumerate(CASES) if c[7]}


@pytest.mark.parametrize("as_of,status", [("2025-03-19", "RECENT"), ("2025-03-22", "RECENT"),
                                          ("2025-03-23", "AGING — PRIORITY"), ("2025-03-25", "AGING — PRIORITY"),
                                          ("2025-03-26", "AGED — ESCALATE")])
def test_aging_tiers(sides, as_of, status):
    rows = ledger.break_aging(*sides, as_of=as_of).collect()
    assert {r["aging_status"] for r in rows} == {status}


def test_null_accounts_never_match(spark):
    txns = spark.createDataFrame([(1, DAY, None, "BUY", None, None, D("5"), None)], TXNS)
    gl = spark.createDataFrame([(2, DAY, None, None, D("5"), D("0"), None)], GL_ENTRIES)
    rows = ledger.reconcile_ledger(txns, gl).collect()
    assert sorted(r["recon_status"] for r in rows) == ["NO GL ENTRIES FOUND", "NO TRANSACTIONS FOUND"]


def test_transaction_totals_types_match_exactly(spark):
    rows = [(k, DAY, None, t, None, None, _m(a), "PF1") for k, (t, a) in enumerate(
        [("BUY", "10"), ("Buy", "1"), ("SELL ", "-2"), ("SELL", "-3"), ("DIVIDEND", "4"),
         ("COUPON", "5"), ("FEE", "-6"), (None, "7"), ("BUY", None)])]
    r = ledger.transaction_totals(spark.createDataFrame(rows, TXNS)).first()
    assert (r["trade_count"], r["total_buys"], r["total_sells"], r["income"], r["net_flow"]) == \
        (9, D("10"), D("-3"), D("9"), D("16"))


def test_late_posting_is_paired_with_its_offset(spark):
    d1, d2 = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
    txns = spark.createDataFrame([(1, d1, "S", "BUY", 1, D("1"), D("250.00"), "PF1"),
                                  (2, d2, "S", "BUY", 1, D("1"), D("75.00"), "PF1")], TXNS)
    gl = spark.createDataFrame([(10, d2, "PF1", "S", D("250.00"), D("0"), "made up for the test"),
                                (11, d2, "PF1", "S", D("75.00"), D("0"), "made up for the test")], GL_ENTRIES)
    pairs = ledger.late_posting_offsets(txns, gl).collect()
    assert [(p["break_date"], p["break_amount"], p["offset_date"], p["days_late"]) for p in pairs] == \
        [(d1, D("250.00"), d2, 1)]
    cum = {r["recon_date"]: r["cumulative_break"] for r in ledger.cumulative_breaks(txns, gl).collect()}
    assert cum == {d1: D("250.00"), d2: D("0.00")}


def test_postings_match_the_nearest_open_transaction(spark):
    """Blank sides, a weekend between trade and posting, overlapping late postings and an early posting."""
    fri, mon, tue = dt.date(2025, 3, 7), dt.date(2025, 3, 10), dt.date(2025, 3, 11)
    txns = spark.createDataFrame([
        (1, fri, "S", "BUY", 1, D("1"), D("10.00"), "PF1"),
        (2, fri, "S", "BUY", 1, D("1"), D("20.00"), "PF1"),
        (3, mon, "S", "BUY", 1, D("1"), D("20.00"), "PF1"),
        (4, mon, None, "FEE", None, None, D("-5.00"), "PF1"),
        (5, tue, "S", "BUY", 1, D("1"), D("30.00"), "PF1"),
        (6, fri, "S", "BUY", 1, D("1"), D("40.00"), None),
    ], TXNS)
    gl = spark.createDataFrame([
        (11, mon, "PF1", "S", D("10.00"), None, None),
        (12, tue, "PF1", "S", D("20.00"), D("0.00"), None),
        (13, tue, "PF1", "S", D("20.00"), D("0.00"), None),
        (14, mon, "PF1", None, None, D("5.00"), None),
        (15, mon, "PF1", "S", D("30.00"), None, None),
        (16, fri, None, "S", D("40.00"), None, None),
        (17, fri, "PF1", "S", None, None, None),
    ], GL_ENTRIES)
    got = {(r["txn_id"], r["gl_id"], r["lag_days"], r["match_status"])
           for r in ledger.item_level_matching(txns, gl).collect()}
    assert got == {
        (1, 11, 3, "MATCHED LATE"), (3, 12, 1, "MATCHED LATE"), (2, 13, 4, "MATCHED LATE"), (4, 14, 0, "MATCHED"),
        (5, None, None, "UNMATCHED TRANSACTION"), (None, 15, None, "UNMATCHED POSTING"),
        (6, None, None, "UNMATCHED TRANSACTION"), (None, 16, None, "UNMATCHED POSTING"),
        (None, 17, None, "UNMATCHED POSTING"),
    }
    late = {(r["break_date"], r["offset_date"], r["break_amount"]) for r in ledger.late_posting_offsets(txns, gl).collect()}
    assert late == {(fri, mon, D("10.00")), (mon, tue, D("20.00")), (fri, tue, D("20.00"))}


def test_an_early_orphan_reversal_shifts_no_other_pair(spark):
    d, adj, rev = dt.date(2025, 3, 3), "Manual journal — a", "Reversal of manual journal — a"
    rows = [(1, d, "A", None, D("0"), D("10"), rev), (2, d, "A", None, D("10"), D("0"), adj),
            (3, d, "A", None, D("0"), D("10"), rev), (4, d, "A", None, D("10"), D("0"), adj),
            (5, d, "A", None, D("0"), D("10"), rev)]
    review = ledger.manual_journal_review(spark.createDataFrame(rows, GL_ENTRIES)).collect()
    assert {r["gl_id"]: r["paired_gl_id"] for r in review} == {1: None, 2: 3, 3: 2, 4: 5, 5: 4}


def test_manual_journals_pair_reversals_one_to_one(spark):
    adj, rev = "Manual journal — rounding", "Reversal of manual journal — rounding"
    d = dt.date(2025, 3, 3)
    rows = [
        (1, d, "A", None, D("10"), D("0"), adj),
        (2, d, "A", None, D("0"), D("10"), rev),
        (3, d, "A", None, D("10"), D("0"), adj),
        (4, d, "A", None, D("10"), D("0"), adj),
        (5, d + dt.timedelta(days=2), "A", None, D("0"), D("10"), rev),
        (10, d, "B", None, D("0"), D("3"), rev),
        (11, d, "B", None, D("3"), D("0"), adj),
        (20, d, "C", None, None, D("5"), None),
        (21, d, "C", None, D("5"), D("0"), rev),
        (22, d, "C", None, D("0"), D("7"), None),
        (23, d, "C", None, D("0"), D("9"), "Fee charged C"),
        (24, d, "C", "SEC", D("9"), D("0"), adj),
        (25, d, "C", None, D("9"), D("0"), "manual journal — lower case"),
        (30, d, None, None, D("4"), D("0"), adj),
        (31, d, None, None, D("0"), D("4"), rev),
        (40, d, "D", None, D("0"), D("2"), adj),
        (40, d, "D", None, D("0"), D("2"), adj),
        (50, d, "E", None, None, None, adj),
        (51, d, "E", None, None, None, rev),
    ]
    gl = spark.createDataFrame(rows, GL_ENTRIES)
    got = {r["gl_id"]: (r["kind"], r["status"], r["paired_gl_id"])
           for r in ledger.manual_journal_review(gl).collect()}
    assert got == {
        1: ("ADJUSTMENT", "REVERSED", 2), 2: ("REVERSAL", "REVERSES", 1),
        3: ("ADJUSTMENT", "OPEN", None), 4: ("ADJUSTMENT", "REVERSED", 5), 5: ("REVERSAL", "REVERSES", 4),
        10: ("REVERSAL", "ORPHAN REVERSAL", None), 11: ("ADJUSTMENT", "OPEN", None),
        20: ("ADJUSTMENT", "REVERSED", 21), 21: ("REVERSAL", "REVERSES", 20),
        30: ("ADJUSTMENT", "OPEN", None), 31: ("REVERSAL", "ORPHAN REVERSAL", None),
        40: ("ADJUSTMENT", "OPEN", None),
        50: ("ADJUSTMENT", "OPEN", None), 51: ("REVERSAL", "ORPHAN REVERSAL", None),
    }
    review = {r["gl_id"]: r for r in ledger.manual_journal_review(gl).collect()}
    assert (review[1]["reason"], review[20]["reason"], review[20]["amount"]) == ("rounding", None, D("-5.00"))
    assert review[4]["paired_entry_date"] == d + dt.timedelta(days=2)
    summary = {r["account_id"]: tuple(r)[1:] for r in ledger.manual_journal_summary(gl).collect()}
    assert summary["A"] == (3, 2, 1, D("10.00"), 0)
    assert summary["B"] == (1, 0, 1, D("3.00"), 1)
    assert summary["E"] == (1, 0, 1, None, 1)


def test_fx_exposure_assigns_currency_from_the_master(spark):
    from sparkrecon.schemas import SECURITIES_MASTER

    d = dt.date(2025, 3, 3)
    master = spark.createDataFrame([
        ("USD1", "One", "Common Stock", "USD", "QNAX"),
        ("USD1", "One, renamed", "Common Stock", "USD", "QNAX"),
        ("GBP1", "Two", "Bond", "GBP", "OFFX"),
        ("GBP2", "Three", "Bond", "GBP", "OFFX"),
        ("BOTH", "Four", "Common Stock", "USD", "QNAX"),
        ("BOTH", "Four", "Common Stock", "EUR", "QNAX"),
        ("NOCCY", "Five", "Common Stock", None, "QNAX"),
        (None, "No id", "Common Stock", "JPY", "QNAX"),
    ], SECURITIES_MASTER)
    rows = [
        (1, d, "USD1", "BUY", 10, D("10"), D("100.00"), "PF1"),
        (2, d, "USD1", "SELL", 5, D("10"), D("-50.00"), "PF2"),
        (3, d, "USD1", "Buy", 1, D("10"), D("10.00"), "PF1"),
        (4, d, "GBP1", "COUPON", None, D("1"), D("7.50"), "PF1"),
        (5, d, "GBP2", "BUY", 1, D("99"), D("99.00"), "PF1"),
        (6, d, "BOTH", "BUY", 1, D("5"), D("5.00"), "PF1"),
        (7, d, "NOCCY", "BUY", 1, D("6"), D("6.00"), "PF1"),
        (8, d, "GONE", "BUY", 1, D("8"), D("8.00"), "PF1"),
        (9, d, None, "FEE", None, None, D("-1.25"), "PF1"),
        (10, d, "USD1", "BUY", 1, D("1"), None, "PF1"),
    ]
    txns = spark.createDataFrame(rows, TXNS)
    got = {(r["currency"], r["basis"]): (r["trade_count"], r["total_buys"], r["total_sells"], r["income"],
                                         r["net_flow"])
           for r in ledger.fx_exposure_by_currency(txns, master).collect()}
    assert got == {
        ("USD", "MASTER"): (4, D("100.00"), D("-50.00"), D("0.00"), D("60.00")),
        ("GBP", "MASTER"): (2, D("99.00"), D("0.00"), D("7.50"), D("106.50")),
        (None, "CONFLICTING CURRENCIES"): (1, D("5.00"), D("0.00"), D("0.00"), D("5.00")),
        (None, "NO CURRENCY"): (1, D("6.00"), D("0.00"), D("0.00"), D("6.00")),
        (None, "NOT IN MASTER"): (1, D("8.00"), D("0.00"), D("0.00"), D("8.00")),
        (None, "NO SECURITY"): (1, D("0.00"), D("0.00"), D("0.00"), D("-1.25")),
    }


def test_daily_totals_of_transactions_and_postings(spark):
    """Mis-cased types count only in the net flow; NULLs are skipped, and a side of only NULLs leaves the flow open."""
    a, b = dt.date(2031, 7, 1), dt.date(2031, 7, 2)
    txns = [(1, a, "Z", "BUY", 1, None, D("10.00"), "P"), (2, a, "Z", "SELL", 1, None, D("-4.00"), "P"),
            (3, a, "Z", "COUPON", 1, None, D("1.50"), "P"), (4, a, "Z", "Buy", 1, None, D("2.00"), "P"),
            (5, a, None, "FEE", None, None, None, "P"), (6, b, None, "FEE", None, None, None, None)]
    got = {(r.txn_date, r.account_id): tuple(r)[2:] for r in ledger.transaction_totals(spark.createDataFrame(txns, TXNS)).collect()}
    assert got == {(a, "P"): (5, D("10.00"), D("-4.00"), D("1.50"), D("9.50")), (b, None): (1, D("0.00"), D("0.00"), D("0.00"), None)}
    gl = [(1, a, "P", None, D("10.00"), D("0.00"), None), (2, a, "P", None, None, D("3.25"), "memo"), (2, a, "P", None, None, D("3.25"), "memo"),
          (3, b, "P", None, D("7.00"), None, None), (4, b, "p", None, D("1.00"), D("1.00"), None)]
    got = {(r.entry_date, r.account_id): tuple(r)[2:] for r in ledger.gl_totals(spark.createDataFrame(gl, GL_ENTRIES)).collect()}
    assert got == {(a, "P"): (3, D("10.00"), D("6.50"), D("3.50")), (b, "P"): (1, D("7.00"), None, None), (b, "p"): (1, D("1.00"), D("1.00"), D("0.00"))}
