"""Budget variance: actual spend against budget.

variance = actual - budget, so a positive variance is an overspend. Amounts
are shown to 2 places and percentages to 1; thresholds test the unrounded
exact percentage. ``month`` is text (``Jan-24``). ``period_order="text"``
orders months as text (Apr, Aug, Dec, Feb, ...),
so running totals and "prior month" follow that order; ``"calendar"`` reads
the text as a calendar month and leaves out months that do not read so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.exact import dec, grade, percent_change
from sparkrecon.functions.periods import month_date

AMOUNT = T.DecimalType(24, 2)
PCT1 = T.DecimalType(20, 1)
TOTAL = T.DecimalType(18, 2)

MATERIALITY_TIERS = ((15, "MATERIAL — EXPLAIN"), (5, "NOTABLE"))
REPORT_TIERS = ((15, "MATERIAL"), (5, "NOTABLE"))


def _money(col: Column) -> Column:
    return F.round(col, 2).cast(AMOUNT)


def _pct1(num: Column, den: Column) -> Column:
    # Narrow totals leave the quotient enough places that rounding it once is exact.
    num, den = num.cast(TOTAL), den.cast(TOTAL)
    return F.round(F.try_divide(num * dec(100), den), 1).cast(PCT1)


def _lines(budget: DataFrame, tiers, labels: tuple[str, str, str], default: str) -> DataFrame:
    b, a = F.col("budget_amount"), F.col("actual_amount")
    p = percent_change(a, b)
    direction = F.when(a <= b, "Favorable").otherwise("Unfavorable")
    var_name, type_name, _ = labels
    return budget.select(
        "month", "department", "category",
        b.alias("budget"), a.alias("actual"),
        (a - b).alias(var_name),
        F.round(p, 1).cast(PCT1).alias("variance_pct"),
        direction.alias(type_name),
        grade(F.abs(p), tiers, default).alias("materiality"))


def budget_variance(budget: DataFrame, tiers=MATERIALITY_TIERS) -> DataFrame:
    """Each line's variance, its direction and its materiality.

    A NULL amount is 'Unfavorable' (the test ``actual <= budget`` fails) and
    'Within tolerance'; a zero budget gives a NULL percent.
    """
    return _lines(budget, tiers, ("variance_amount", "variance_type", "materiality"), "Within tolerance")


def budget_report(budget: DataFrame, tiers=REPORT_TIERS) -> DataFrame:
    """The report's budget section: :func:`budget_variance` with report labels."""
    return _lines(budget, tiers, ("variance", "type", "materiality"), "OK")


def order_budget_report(report: DataFrame) -> DataFrame:
    """The report's order: largest absolute variance first, then the line's text."""
    return report.orderBy(F.abs(F.col("variance")).desc_nulls_last(), "month", "department",
                          "category", "budget", "actual")


def department_variance(budget: DataFrame) -> DataFrame:
    """Per month and department: totals, variance percent, lines over and under.

    total_variance sums (actual - budget) over lines with both amounts, so it
    can differ from total_actual - total_budget. Equal counts as under.
    """
    b, a = F.col("budget_amount"), F.col("actual_amount")
    return (budget.groupBy("month", "department")
            .agg(F.sum(b).alias("total_budget"), F.sum(a).alias("total_actual"),
                 F.sum(a - b).alias("total_variance"),
                 F.count_if(a > b).alias("categories_over_budget"),
                 F.count_if(a <= b).alias("categories_under_budget"))
            .select("month", "department",
                    _money(F.col("total_budget")).alias("total_budget"),
                    _money(F.col("total_actual")).alias("total_actual"),
                    _money(F.col("total_variance")).alias("total_variance"),
                    _pct1(F.col("total_variance"), F.col("total_budget")).alias("variance_pct"),
                    "categories_over_budget", "categories_under_budget"))


def category_variance(budget: DataFrame, overrun="1.10") -> DataFrame:
    """Per category: totals, variance percent, departments and lines over ``overrun``.

    departments_affected counts every distinct department of the category,
    over budget or not. A line is over when actual > budget * overrun
    exactly; a zero budget with a positive actual counts.
    """
    b, a = F.col("budget_amount"), F.col("actual_amount")
    return (budget.groupBy("category")
            .agg(F.sum(b).alias("total_budget"), F.sum(a).alias("total_actual"),
                 F.sum(a - b).alias("total_variance"),
                 F.count_distinct("department").alias("departments_affected"),
                 F.count_if(a > b * dec(overrun)).alias("instances_over_10pct"))
            .select("category",
                    _money(F.col("total_budget")).alias("total_budget"),
                    _money(F.col("total_actual")).alias("total_actual"),
                    _money(F.col("total_variance")).alias("total_variance"),
                    _pct1(F.col("total_variance"), F.col("total_budget")).alias("variance_pct"),
                    "departments_affected", "instances_over_10pct"))


def variance_cube(budget: DataFrame, by: tuple[str, ...] = ("month", "department", "category")) -> DataFrame:
    """Budget variance at every level: each combination of ``by``, from single lines' keys to the grand total.

    ``totalled_over`` lists the columns that a row adds up over, which are NULL in it; a NULL in any other column
    is a key of its own. total_variance sums lines with both amounts, like :func:`department_variance`.
    Without lines there are no rows.
    """
    b, a = F.col("budget_amount"), F.col("actual_amount")
    over = F.array_compact(F.array(*(F.when(F.col(f"_{c}") == 1, F.lit(c)) for c in by)))
    return (budget.cube(*by)
            .agg(*(F.grouping(c).alias(f"_{c}") for c in by), F.count(F.lit(1)).alias("lines"),
                 F.sum(b).alias("total_budget"), F.sum(a).alias("total_actual"), F.sum(a - b).alias("total_variance"))
            .select(over.alias("totalled_over"), *by, "lines",
                    _money(F.col("total_budget")).alias("total_budget"),
                    _money(F.col("total_actual")).alias("total_actual"),
                    _money(F.col("total_variance")).alias("total_variance"),
                    _pct1(F.col("total_variance"), F.col("total_budget")).alias("variance_pct")))


def _period(period_order: str) -> Column:
    if period_order == "text":
        return F.col("month")
    if period_order == "calendar":
        return F.col("_period")
    raise ValueError("period_order must be 'text' or 'calendar'")


def _with_period(df: DataFrame, period_order: str) -> DataFrame:
    if period_order == "calendar":
        return df.withColumn("_period", month_date(F.col("month"))).filter(F.col("_period").isNotNull())
    return df


def cumulative_spend(budget: DataFrame, period_order: str = "text", reset_yearly: bool = False) -> DataFrame:
    """Monthly totals per department with running (year-to-date) sums.

    Running sums skip NULLs. With ``reset_yearly`` the sums restart each
    calendar year (this needs calendar months). The window holds one row per
    month and department, so it is bounded by the calendar.
    """
    if reset_yearly and period_order != "calendar":
        raise ValueError("reset_yearly needs period_order='calendar'")
    monthly = (budget.groupBy("month", "department")
               .agg(F.sum("budget_amount").alias("monthly_budget"),
                    F.sum("actual_amount").alias("monthly_actual")))
    monthly = _with_period(monthly, period_order)
    parts = [F.col("department")]
    if reset_yearly:
        parts.append(F.year("_period"))
    w = (Window.partitionBy(*parts).orderBy(_period(period_order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ytd_b = F.sum("monthly_budget").over(w)
    ytd_a = F.sum("monthly_actual").over(w)
    return (monthly.withColumn("ytd_budget", ytd_b).withColumn("ytd_actual", ytd_a)
            .select("month", "department",
                    _money(F.col("monthly_budget")).alias("monthly_budget"),
                    _money(F.col("monthly_actual")).alias("monthly_actual"),
                    _money(F.col("ytd_budget")).alias("ytd_budget"),
                    _money(F.col("ytd_actual")).alias("ytd_actual"),
                    _money(F.col("ytd_actual") - F.col("ytd_budget")).alias("ytd_variance")))


def variance_trend(budget: DataFrame, period_order: str = "text") -> DataFrame:
    """Total variance per month and its change from the month before.

    'Improving' when the variance fell, 'Worsening' when it rose, 'Stable'
    otherwise, including the first month. The ordering window has no
    partition; it runs over one row per month, so its single task is bounded
    by the number of months.
    """
    b, a = F.col("budget_amount"), F.col("actual_amount")
    monthly = (budget.groupBy("month")
               .agg(F.sum(b).alias("total_budget"), F.sum(a).alias("total_actual"),
                    F.sum(a - b).alias("variance")))
    monthly = _with_period(monthly, period_order)
    w = Window.orderBy(_period(period_order))
    change = F.col("variance") - F.lag("variance").over(w)
    trend = (F.when(F.col("_chg") < dec(0), "Improving")
             .when(F.col("_chg") > dec(0), "Worsening")
             .otherwise("Stable"))
    return (monthly.withColumn("_chg", change)
            .select("month",
                    _money(F.col("total_budget")).alias("total_budget"),
                    _money(F.col("total_actual")).alias("total_actual"),
                    _money(F.col("variance")).alias("variance"),
                    _pct1(F.col("variance"), F.col("total_budget")).alias("variance_pct"),
                    _money(F.col("_chg")).alias("variance_change_vs_prior_month"),
                    trend.alias("trend")))


def unbooked_spend_estimate(budget: DataFrame) -> DataFrame:
    """Estimated spend of budget lines whose actuals aren't booked yet.

    Per category the booked lines tell which share of its budget is spent: the factor that leaves the least squares of
    actual - factor x budget. It needs two sums, which merge across tasks. A line counts as unbooked when no row of its
    month, department and category has an actual; the estimate is NULL without a budget or a factor. Equal rows count once.
    """
    lines = budget.distinct()
    booked = lines.where("actual_amount IS NOT NULL")
    b = F.col("budget_amount")
    sums = booked.where("budget_amount <> 0").groupBy("category").agg(
        (F.sum(F.col("actual_amount") * b).cast("double") / F.sum(b * b).cast("double")).alias("factor"))
    key = ["month", "department", "category"]
    unbooked = lines.where("actual_amount IS NULL").join(booked, key, "left_anti")
    return unbooked.join(sums, "category", "left").select(
        *key, "budget_amount", F.when(b != 0, F.col("factor") * b.cast("double")).alias("estimated_actual"))
