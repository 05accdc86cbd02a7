"""Pricing QA on hand-built rows at the boundaries of each rule."""

import datetime as dt
from decimal import Decimal as D

import pytest

from sparkrecon.operators import pricing
from sparkrecon.schemas import INTERNAL_PRICES, SECURITIES_MASTER, VENDOR_PRICES

ABSENT = object()
LOADED = dt.datetime(2025, 3, 3, 18, 0)

# (vendor, internal, in master, coverage, variance, summary flags, detail signed)
CASES = [
    ("100", "100", True, "MATCHED", None, (0, 0, 0), "OK"),
    ("100", "101", True, "MATCHED", None, (0, 0, 0), "OK"),
    ("1000", "1010.0004", True, "MATCHED", None, (0, 1, 0), "OK"),
    ("100", "105", True, "MATCHED", "MEDIUM — INVESTIGATE", (0, 1, 0), "MEDIUM"),
    ("100", "110", True, "MATCHED", "HIGH — REVIEW TODAY", (0, 1, 0), "HIGH"),
    ("100", "200", True, "MATCHED", "CRITICAL — ESCALATE IMMEDIATELY", (0, 1, 1), "CRITICAL"),
    ("100", "50", True, "MATCHED", "CRITICAL — ESCALATE IMMEDIATELY", (0, 1, 1), "OK"),
    ("100", "120", False, "MATCHED", None, (0, 1, 1), "CRITICAL"),
    ("0", "100", True, "MATCHED", None, (0, 0, 0), "OK"),
    ("-100", "100", True, "MATCHED", None, (0, 0, 0), "OK"),
    ("100", ABSENT, True, "MISSING IN INTERNAL", None, (1, 0, 0), "MISSING PRICE"),
    ("100", None, True, "MISSING IN INTERNAL", None, (1, 0, 0), "MISSING PRICE"),
    (None, "100", True, "MISSING IN VENDOR", None, (0, 0, 0), "OK"),
    (ABSENT, "100", True, "MISSING IN VENDOR", None, None, None),
    (ABSENT, None, True, "MISSING IN VENDOR", None, None, None),
]


def _price(x):
    return None if x is None else D(x)


@pytest.fixture(scope="module")
def frames(spark):
    vendor, internal, master = [], [], []
    for k, (v, i, known, *_rest) in enumerate(CASES):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=k)
        sid = f"S{k:02d}"
        if v is not ABSENT:
            vendor.append((day, sid, _price(v), "VENDOR"))
        if i is not ABSENT:
            internal.append((day, sid, _price(i), LOADED))
        if known:
            master.append((sid, f"Name {k}", "Common Stock", "USD", "QNAX"))
    return (spark.createDataFrame(vendor, VENDOR_PRICES), spark.createDataFrame(internal, INTERNAL_PRICES),
            spark.createDataFrame(master, SECURITIES_MASTER))


def _by_sid(df, col):
    return {r["security_id"]: r[col] for r in df.collect()}


def test_coverage_status(frames):
    got = _by_sid(pricing.price_coverage(frames[0], frames[1]), "status")
    assert got == {f"S{k:02d}": c[3] for k, c in enumerate(CASES)}


def test_variance_severity(frames):
    got = _by_sid(pricing.price_variance(*frames), "severity")
    assert got == {f"S{k:02d}": c[4] for k, c in enumerate(CASES) if c[4]}


def test_summary_flags(frames):
    rows = pricing.daily_pricing_summary(frames[0], frames[1]).collect()
    got = {(r["price_date"] - dt.date(2025, 1, 1)).days:
           (r["missing_prices"], r["price_discrepancies"], r["critical_issues"]) for r in rows}
    assert got == {k: c[5] for k, c in enumerate(CASES) if c[5] is not None}


def test_detail_signed_and_unsigned(frames):
    signed = _by_sid(pricing.pricing_detail(*frames, signed=True), "severity")
    assert signed == {f"S{k:02d}": c[6] for k, c in enumerate(CASES) if c[6]}
    unsigned = _by_sid(pricing.pricing_detail(*frames, signed=False), "severity")
    # -50% and a negative vendor price (-200%) are caught only by their size.
    assert unsigned["S06"] == "CRITICAL" and unsigned["S09"] == "CRITICAL"
    rest = {"S06", "S09"}
    assert {k: v for k, v in unsigned.items() if k not in rest} == {k: v for k, v in signed.items() if k not in rest}


def test_missing_prices_are_the_two_missing_rows(frames):
    got = pricing.missing_prices(*frames).collect()
    assert sorted(r["security_id"] for r in got) == ["S10", "S11"]
    assert {r["issue"] for r in got} == {"MISSING - NOT LOADED IN INTERNAL SYSTEM"}


def test_error_rate_rounds_half_away_from_zero(spark):
    # 1 missing of 8 rows is 12.5%; 1 of 3 is 33.333...%; 2 of 3 is 66.67%.
    rows = []
    for day, n, missing in ((1, 8, 1), (2, 3, 1), (3, 3, 2)):
        for k in range(n):
            rows.append((dt.date(2025, 2, day), f"X{k}", D("10"), "VENDOR"))
    vendor = spark.createDataFrame(rows, VENDOR_PRICES)
    internal = spark.createDataFrame(
        [(r[0], r[1], D("10"), LOADED) for r in rows
         if int(r[1][1:]) >= {1: 1, 2: 1, 3: 2}[r[0].day]], INTERNAL_PRICES)
    got = {r["price_date"].day: r["error_rate_pct"] for r in pricing.daily_pricing_summary(vendor, internal).collect()}
    assert got == {1: D("12.50"), 2: D("33.33"), 3: D("66.67")}


def test_price_moves_series(spark):
    closes = ["100", "105", "115.5", "100", None, "200"]
    vendor = spark.createDataFrame(
        [(dt.date(2025, 3, 3 + k), "M1", _price(c), "VENDOR") for k, c in enumerate(closes)], VENDOR_PRICES)
    master = spark.createDataFrame([("M1", "Mover", "Common Stock", "USD", "QNAX")], SECURITIES_MASTER)
    got = sorted((r["day_over_day_chg_pct"], r["flag"]) for r in pricing.price_moves(vendor, master).collect())
    assert got == [(D("-13.42"), "CRITICAL MOVE — VERIFY SOURCE"), (D("10.00"), "LARGE MOVE — REVIEW")]


def test_current_internal_prices_latest_load_wins_even_when_null(spark):
    day = dt.date(2025, 3, 3)
    loads = spark.createDataFrame([
        (day, "A", D("10"), dt.datetime(2025, 3, 3, 18)),
        (day, "A", None, dt.datetime(2025, 3, 4, 9)),
        (day, "B", D("5"), dt.datetime(2025, 3, 3, 18)),
        (day, "B", D("6"), dt.datetime(2025, 3, 5, 9)),
        (day, "B", D("6"), dt.datetime(2025, 3, 5, 9)),
        (day, "b", D("7"), dt.datetime(2025, 3, 3, 18)),
    ], INTERNAL_PRICES)
    cur = pricing.current_internal_prices(loads)
    got = {r["security_id"]: r["close_price"] for r in cur.collect()}
    assert got == {"A": None, "B": D("6"), "b": D("7")}
    again = {r["security_id"]: r["close_price"] for r in pricing.current_internal_prices(cur).collect()}
    assert again == got


def test_repeated_keys_multiply(spark):
    day = dt.date(2025, 3, 3)
    vendor = spark.createDataFrame([(day, "A", D("10"), "VENDOR")] * 2, VENDOR_PRICES)
    internal = spark.createDataFrame([(day, "A", D("10"), LOADED), (day, "A", D("12"), LOADED)], INTERNAL_PRICES)
    assert pricing.price_coverage(vendor, internal).count() == 4
    summary = pricing.daily_pricing_summary(vendor, internal).first()
    assert (summary["total_securities"], summary["price_discrepancies"], summary["critical_issues"]) == (4, 2, 2)


def test_late_loads_compare_the_first_load_with_the_cutoff(spark):
    day = dt.date(2025, 3, 3)
    loads = spark.createDataFrame([
        (day, "ON_TIME", D("1"), dt.datetime(2025, 3, 3, 20, 0)),
        (day, "JUST_LATE", D("1"), dt.datetime(2025, 3, 3, 20, 0, 59)),
        (day, "MORNING", D("1"), dt.datetime(2025, 3, 4, 8, 30)),
        (day, "RELOADED", D("1"), dt.datetime(2025, 3, 3, 18, 0)),
        (day, "RELOADED", D("2"), dt.datetime(2025, 3, 5, 9, 0)),
        (day, "NO_TIME", D("1"), None),
        (day, "REPEATED", D("1"), dt.datetime(2025, 3, 3, 21, 0)),
        (day, "REPEATED", D("1"), dt.datetime(2025, 3, 3, 21, 0)),
    ], INTERNAL_PRICES)
    got = {r["security_id"]: (r["first_loaded_at"], r["minutes_late"])
           for r in pricing.late_internal_loads(loads).collect()}
    assert got == {"JUST_LATE": (dt.datetime(2025, 3, 3, 20, 0, 59), 0),
                   "MORNING": (dt.datetime(2025, 3, 4, 8, 30), 750),
                   "REPEATED": (dt.datetime(2025, 3, 3, 21, 0), 60)}
    later = {r["security_id"] for r in pricing.late_internal_loads(loads, cutoff="21:30:00").collect()}
    assert later == {"MORNING"}


def test_stale_prices_count_runs_of_unchanged_internal_closes(spark):
    internal_closes = ["10", "10", "10", "11", "11", "11", None, None]
    vendor_closes = ["10", "11", "12", "12", "13", "13", "14", "15"]
    days = [dt.date(2025, 3, 3) + dt.timedelta(days=k) for k in range(len(vendor_closes))]
    vendor = spark.createDataFrame([(d, "S", _price(v), "VENDOR") for d, v in zip(days, vendor_closes)]
                                   + [(days[1], "S", D("11"), "VENDOR")], VENDOR_PRICES)
    internal = spark.createDataFrame(
        [(d, "S", _price(i), LOADED) for d, i in zip(days, internal_closes)]
        + [(days[2], "S", D("9"), LOADED - dt.timedelta(hours=1))], INTERNAL_PRICES)
    got = [(r["price_date"], r["prev_vendor_price"], r["stale_days"])
           for r in pricing.stale_internal_prices(vendor, internal).orderBy("price_date").collect()]
    assert got == [(days[1], D("10"), 1), (days[2], D("11"), 2), (days[4], D("12"), 1)]
