"""Causes of ledger breaks that single records reveal: split postings, mistyped accounts, and when it began.

Rows that share a txn_id or gl_id are copies and count once. Codes compare byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecon.functions.exact import dec
from sparkrecon.operators.ledger import AMOUNT, BREAK_STATUSES, deduplicate_records, ledger_report


def _net() -> Column:
    return (F.coalesce("debit", dec(0)) - F.coalesce("credit", dec(0))).cast(AMOUNT)


def split_posting_matches(txns: DataFrame, gl: DataFrame) -> DataFrame:
    """Trades booked in two parts, with the two postings that add up to them.

    A trade and a posting belong together when date, account and security are equal (a NULL security equals
    NULL, a NULL account nothing). Those that have an exact partner are settled. Each remaining trade looks for
    two remaining postings of its own whose nets have its sign and add up to its amount. ``certain`` is true when neither
    the trade nor its postings fit otherwise.

    Settled items, nearly all, leave by equi-joins before postings are combined. For the rest the smaller part of
    a trade tells what the larger must be, so pairs of postings are never listed.
    """
    t, g = deduplicate_records(txns, gl)
    own = ["day", "account_id", "held"]  # held makes a NULL security comparable
    held = F.concat(F.lit("="), "security_id")
    t = t.where("account_id IS NOT NULL AND amount <> 0").select(
        "txn_id", F.col("txn_date").alias("day"), "account_id", F.coalesce(held, F.lit("")).alias("held"), "security_id", "amount")
    g = g.where("account_id IS NOT NULL").select(
        "gl_id", F.col("entry_date").alias("day"), "account_id", F.coalesce(held, F.lit("")).alias("held"), _net().alias("net")).where("net <> 0")
    exact = [*own, "amount"]
    open_trades = t.join(g.withColumnRenamed("net", "amount"), exact, "left_anti")
    open_postings = g.join(t.withColumnRenamed("amount", "net"), [*own, "net"], "left_anti")

    smaller = open_trades.join(open_postings, own).where(
        "signum(net) = signum(amount) AND abs(net) * 2 <= abs(amount)")
    larger = open_postings.select(*own, F.col("net").alias("rest"), F.col("gl_id").alias("other_id"))
    smaller = smaller.withColumn("rest", (F.col("amount") - F.col("net")).cast(AMOUNT))
    pairs = smaller.join(larger, [*own, "rest"]).where("rest <> net OR gl_id < other_id").select(
        "txn_id", F.least("gl_id", "other_id").alias("first_gl_id"), F.greatest("gl_id", "other_id").alias("second_gl_id"),
        F.col("day").alias("txn_date"), "account_id", "security_id", "amount")

    uses = pairs.select("txn_id", F.explode(F.array("first_gl_id", "second_gl_id")).alias("gl_id"))
    shared = uses.groupBy("gl_id").agg(F.count("*").alias("n")).where("n > 1").select("gl_id")
    doubtful = uses.join(shared, "gl_id", "left_semi").select("txn_id", F.lit(False).alias("alone")).distinct()
    fits = pairs.groupBy("txn_id").agg(F.count("*").alias("fits"))
    certain = F.coalesce("alone", F.col("fits") == 1)
    return pairs.join(fits, "txn_id").join(doubtful, "txn_id", "left").withColumn("certain", certain).drop("fits", "alone")


def account_code_repairs(txns: DataFrame, gl: DataFrame) -> DataFrame:
    """Postings under an account code that no trade has, and the account they were meant for.

    On the day, the unknown code's break and that of the intended account cancel, and the codes are equal but for
    case, surrounding blanks and one character. Breaks are joined by day and amount, so codes are compared only
    where the amounts already agree.
    """
    t, g = deduplicate_records(txns, gl)
    none = F.lit(None).cast(AMOUNT)
    rows = t.select(F.col("txn_date").alias("recon_date"), "account_id", F.col("amount").cast(AMOUNT).alias("t"), none.alias("g"))
    rows = rows.unionByName(g.select(F.col("entry_date").alias("recon_date"), "account_id", none.alias("t"), _net().alias("g")))
    breaks = rows.where("account_id IS NOT NULL").groupBy("recon_date", "account_id").agg(
        (F.coalesce(F.sum("t"), dec(0)) - F.coalesce(F.sum("g"), dec(0))).cast(AMOUNT).alias("gap")).where("gap <> 0")
    codes = t.select("account_id").distinct()
    posted = breaks.join(codes, "account_id", "left_anti").select(
        "recon_date", F.col("account_id").alias("posted_account"), (-F.col("gap")).cast(AMOUNT).alias("gap"))
    intended = breaks.join(codes, "account_id", "left_semi").select(
        "recon_date", F.col("account_id").alias("intended_account"), "gap")
    alike = F.levenshtein(*(F.lower(F.trim(c)) for c in ("posted_account", "intended_account"))) <= 1
    return posted.join(intended, ["recon_date", "gap"]).where(alike).select(
        "recon_date", "posted_account", "intended_account", F.col("gap").alias("amount"))


def break_change_points(txns: DataFrame, gl: DataFrame) -> DataFrame:
    """The date since which an account's ledger has broken more often than before.

    Over an account's n report rows by date, of which B are broken, an even spread has k B / n broken ones among
    the first k. The change comes after the k at which the true number falls short of that most (the first such k).
    Accounts that never fall short have no row. Windows hold one row per date and account.
    """
    rows = ledger_report(txns, gl).where("account_id IS NOT NULL").select(
        "account_id", "recon_date", F.col("status").isin(*BREAK_STATUSES).cast("long").alias("broken"))
    whole = Window.partitionBy("account_id")
    order = whole.orderBy("recon_date")
    rows = rows.select(
        "account_id", F.row_number().over(order).cast("long").alias("k"), F.sum("broken").over(order).alias("before"),
        F.lead("recon_date").over(order).alias("change_date"),
        F.count("*").over(whole).alias("n"), F.sum("broken").over(whole).alias("b"))
    best = F.max(F.struct((F.col("k") * F.col("b") - F.col("before") * F.col("n")).alias("short"), (-F.col("k")).alias("less"),
                          "change_date", "before", "n", "b")).alias("r")
    return rows.groupBy("account_id").agg(best).where("r.short > 0").selectExpr(
        "account_id", "r.change_date", "-r.less AS rows_before", "r.before AS broken_before",
        "r.n + r.less AS rows_after", "r.b - r.before AS broken_after")
