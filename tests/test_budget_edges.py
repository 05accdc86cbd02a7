"""Budget variance on hand-built lines at the boundaries of each rule."""

from decimal import Decimal as D

import pytest

from sparkrecon.operators import budget
from sparkrecon.schemas import BUDGET_VS_ACTUALS

# (budget, actual, percent, direction, materiality, over 110%)
CASES = [
    ("100", "100", "0.0", "Favorable", "Within tolerance", False),
    ("400", "405", "1.3", "Unfavorable", "Within tolerance", False),
    ("100", "105", "5.0", "Unfavorable", "Within tolerance", False),
    ("100", "110", "10.0", "Unfavorable", "NOTABLE", False),
    ("100", "115", "15.0", "Unfavorable", "NOTABLE", True),
    ("100", "115.04", "15.0", "Unfavorable", "MATERIAL — EXPLAIN", True),
    ("100", "80", "-20.0", "Favorable", "MATERIAL — EXPLAIN", False),
    ("0", "50", None, "Unfavorable", "Within tolerance", True),
    ("100", None, None, "Unfavorable", "Within tolerance", False),
]


def _m(x):
    return None if x is None else D(x)


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("Jan-25", "D1", _m(b), _m(a), f"C{k}") for k, (b, a, *_r) in enumerate(CASES)],
                                 BUDGET_VS_ACTUALS)


def test_line_variance(lines):
    got = {r["category"]: (r["variance_pct"], r["variance_type"], r["materiality"])
           for r in budget.budget_variance(lines).collect()}
    assert got == {f"C{k}": (_m(c[2]), c[3], c[4]) for k, c in enumerate(CASES)}


def test_report_labels(lines):
    got = {r["category"]: r["materiality"] for r in budget.budget_report(lines).collect()}
    labels = {"MATERIAL — EXPLAIN": "MATERIAL", "NOTABLE": "NOTABLE", "Within tolerance": "OK"}
    assert got == {f"C{k}": labels[c[4]] for k, c in enumerate(CASES)}


def test_over_110_percent(lines):
    got = {r["category"]: r["instances_over_10pct"] for r in budget.category_variance(lines).collect()}
    assert got == {f"C{k}": int(c[5]) for k, c in enumerate(CASES)}


MONTHS = [("Jan-25", "110"), ("Feb-25", "90"), ("Mar-25", "90"), ("Apr-25", "130")]


@pytest.fixture(scope="module")
def months(spark):
    return spark.createDataFrame([(m, "D1", D("100"), D(a), "Travel") for m, a in MONTHS], BUDGET_VS_ACTUALS)


@pytest.mark.parametrize("order,ytd,trend", [
    ("text", {"Jan-25": "30", "Feb-25": "20", "Mar-25": "20", "Apr-25": "30"},
     {"Jan-25": "Worsening", "Feb-25": "Improving", "Mar-25": "Improving", "Apr-25": "Stable"}),
    ("calendar", {"Jan-25": "10", "Feb-25": "0", "Mar-25": "-10", "Apr-25": "20"},
     {"Jan-25": "Stable", "Feb-25": "Improving", "Mar-25": "Stable", "Apr-25": "Worsening"}),
])
def test_period_orders(months, order, ytd, trend):
    got = {r["month"]: r["ytd_variance"] for r in budget.cumulative_spend(months, period_order=order).collect()}
    assert got == {k: D(v) for k, v in ytd.items()}
    got = {r["month"]: r["trend"] for r in budget.variance_trend(months, period_order=order).collect()}
    assert got == trend


def test_yearly_reset_and_unreadable_months(spark):
    rows = [("Nov-24", "100"), ("Dec-24", "100"), ("Jan-25", "100"), ("Feb-25", "100"), ("Month 13", "100")]
    df = spark.createDataFrame([(m, "D1", D("1"), D(a), "Travel") for m, a in rows], BUDGET_VS_ACTUALS)
    got = {r["month"]: r["ytd_actual"]
           for r in budget.cumulative_spend(df, period_order="calendar", reset_yearly=True).collect()}
    assert got == {"Nov-24": D("100"), "Dec-24": D("200"), "Jan-25": D("100"), "Feb-25": D("200")}
