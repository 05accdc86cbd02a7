"""The variance cube and sorted analyses, on lines made up for the tests."""

from decimal import Decimal as D

from sparkrecon.operators import budget
from sparkrecon.plans import analysis
from sparkrecon.schemas import BUDGET_VS_ACTUALS


def _lines(spark):
    rows = [("Jan-31", "Desk", "100.00", "110.00", "Travel"), ("Jan-31", "Desk", "50.00", None, "Travel"),
            ("Feb-31", None, "0.00", "5.00", "Data")]
    return spark.createDataFrame([(m, d, D(b), None if a is None else D(a), c) for m, d, b, a, c in rows], BUDGET_VS_ACTUALS)


def test_cube_has_every_level_once(spark):
    rows = budget.variance_cube(_lines(spark)).collect()
    got = {(tuple(r.totalled_over), r.month, r.department, r.category): tuple(r)[4:] for r in rows}
    assert len(got) == len(rows) == 2 * 7 + 1
    total = ("month", "department", "category")
    assert got[(total, None, None, None)] == (3, D("150.00"), D("115.00"), D("15.00"), D("10.0"))
    # A missing department is not the total over departments.
    assert got[(("month", "category"), None, None, None)] == (1, D("0.00"), D("5.00"), D("5.00"), None)
    assert got[((), "Jan-31", "Desk", "Travel")] == (2, D("150.00"), D("110.00"), D("10.00"), D("6.7"))


def test_cube_of_no_lines(spark):
    assert budget.variance_cube(_lines(spark).where("month IS NULL")).collect() == []


def test_sorted_analysis(spark, scratch):
    _lines(spark).write.parquet(f"{scratch}/budget_vs_actuals.parquet")
    rows = analysis.sorted_result(spark, scratch, "budget_variance").collect()
    assert [r.variance_amount for r in rows] == [D("10.00"), D("5.00"), None]
