"""Ledger reconciliation: transaction flows against general-ledger postings.

Matching is on daily totals per account, never item by item: per
(date, account_id) the transaction side is ``t = sum(amount)`` and the ledger
side is ``g = sum(debit) - sum(credit)``. Both sides are aggregated before
they are joined (the aggregates are what must match, and aggregating first
means the join sees one row per date and account, however skewed the
accounts), then one full outer join pairs them. A NULL account never matches,
so each side's NULL-account group stays a row of its own.

All sums skip NULLs and are NULL when every value is NULL; ``g`` is NULL when
either of its sums is. Amounts stay DECIMAL, so a one-cent break is exactly
0.01.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.exact import dec

AMOUNT = T.DecimalType(24, 2)
INCOME_TYPES = ("DIVIDEND", "COUPON")
BREAK_STATUSES = ("BREAK", "CRITICAL BREAK")


def _money(col: Column) -> Column:
    return F.round(col, 2).cast(AMOUNT)


def transaction_totals(txns: DataFrame) -> DataFrame:
    """Per trade date and account: count, buys, sells, income and net flow.

    Types match exactly ('Buy' and 'BUY ' are not buys); rows of other or
    NULL types count only in trade_count and net_flow.
    """
    amount = F.col("amount")
    typ = F.col("txn_type")
    return (txns.groupBy("txn_date", "account_id")
            .agg(F.count(F.lit(1)).alias("trade_count"),
                 F.sum(F.when(typ == "BUY", amount).otherwise(dec(0))).alias("total_buys"),
                 F.sum(F.when(typ == "SELL", amount).otherwise(dec(0))).alias("total_sells"),
                 F.sum(F.when(typ.isin(*INCOME_TYPES), amount).otherwise(dec(0))).alias("income"),
                 F.sum(amount).alias("net_flow"))
            .select("txn_date", "account_id", "trade_count",
                    _money(F.col("total_buys")).alias("total_buys"),
                    _money(F.col("total_sells")).alias("total_sells"),
                    _money(F.col("income")).alias("income"),
                    _money(F.col("net_flow")).alias("net_flow")))


def gl_totals(gl: DataFrame) -> DataFrame:
    """Per posting date and account: count, debits, credits and net flow."""
    return (gl.groupBy("entry_date", "account_id")
            .agg(F.count(F.lit(1)).alias("gl_entry_count"),
                 F.sum("debit").alias("total_debits"),
                 F.sum("credit").alias("total_credits"))
            .select("entry_date", "account_id", "gl_entry_count",
                    _money(F.col("total_debits")).alias("total_debits"),
                    _money(F.col("total_credits")).alias("total_credits"),
                    _money(F.col("total_debits") - F.col("total_credits")).alias("net_gl_flow")))


def transaction_side(txns: DataFrame) -> DataFrame:
    """(recon_date, account_id, t): the transaction side of the match."""
    return (txns.groupBy(F.col("txn_date").alias("recon_date"), "account_id")
            .agg(_money(F.sum("amount")).alias("t")))


def ledger_side(gl: DataFrame) -> DataFrame:
    """(recon_date, account_id, g): the ledger side of the match."""
    return (gl.groupBy(F.col("entry_date").alias("recon_date"), "account_id")
            .agg(_money(F.sum("debit") - F.sum("credit")).alias("g")))


def match_sides(t_side: DataFrame, g_side: DataFrame) -> DataFrame:
    """Full outer join of the two sides on date and account.

    Output: recon_date, account_id (from whichever side exists), t, g. A NULL
    account equals nothing, so NULL-account groups stay one row per side.
    """
    return t_side.join(g_side, ["recon_date", "account_id"], "full_outer")


def matched(txns: DataFrame, gl: DataFrame) -> DataFrame:
    return match_sides(transaction_side(txns), ledger_side(gl))


def classify(sides: DataFrame, tolerance="0.01", critical=10000, keep=()) -> DataFrame:
    """The reconciliation view of matched sides (see :func:`reconcile_ledger`).

    ``keep`` names extra columns of ``sides`` to carry through.
    """
    t, g = F.col("t"), F.col("g")
    gap = F.abs(t - g)
    status = (F.when(t.isNull(), "NO TRANSACTIONS FOUND")
              .when(g.isNull(), "NO GL ENTRIES FOUND")
              .when(gap < dec(tolerance), "RECONCILED")
              .when(gap > dec(critical), "CRITICAL BREAK")
              .otherwise("BREAK — INVESTIGATE"))
    return sides.select(
        "recon_date", "account_id",
        t.alias("txn_net_flow"), g.alias("gl_net_flow"),
        _money(t - g).alias("break_amount"),
        status.alias("recon_status"), *keep)


def reconcile_ledger(txns: DataFrame, gl: DataFrame, tolerance="0.01", critical=10000) -> DataFrame:
    """Reconcile daily transaction totals against ledger totals per account.

    break_amount = t - g, NULL when a side is missing. Status, first match
    wins: no transactions; no ledger entries; |t - g| < tolerance reconciled;
    > critical a critical break; otherwise a break to investigate. Exactly
    0.01 is a break and exactly 10000 is not critical.
    """
    return classify(matched(txns, gl), tolerance, critical)


def break_summary(txns: DataFrame, gl: DataFrame, tolerance="0.01") -> DataFrame:
    """Per date: accounts compared, reconciled, breaks and total absolute break.

    A missing side counts as 0, so a one-sided row is a break unless it nets
    to 0. Law: reconciled + breaks = total_accounts.
    """
    b = F.abs(F.coalesce(F.col("t"), dec(0)) - F.coalesce(F.col("g"), dec(0)))
    ok = b < dec(tolerance)
    return (matched(txns, gl)
            .groupBy("recon_date")
            .agg(F.count(F.lit(1)).alias("total_accounts"),
                 F.count_if(ok).alias("reconciled"),
                 F.count_if(~ok).alias("breaks"),
                 F.sum(F.when(~ok, b).otherwise(dec(0))).alias("total_break_amount"))
            .select("recon_date", "total_accounts", "reconciled", "breaks",
                    _money(F.col("total_break_amount")).alias("total_break_amount")))


def break_aging(txns: DataFrame, gl: DataFrame, as_of, tolerance="0.01", tiers=(5, 2)) -> DataFrame:
    """Age two-sided breaks against the reporting date ``as_of``.

    Only dates and accounts present on both sides with |t - g| > tolerance
    (exactly 0.01 is not aged). days_outstanding counts calendar days to
    ``as_of``, negative for later dates. Older than tiers[0] days is aged,
    older than tiers[1] is aging, otherwise recent.
    """
    aged_after, aging_after = tiers
    t, g = F.col("t"), F.col("g")
    days = F.datediff(F.lit(as_of).cast("date"), F.col("recon_date"))
    status = (F.when(days > aged_after, "AGED — ESCALATE")
              .when(days > aging_after, "AGING — PRIORITY")
              .otherwise("RECENT"))
    return (transaction_side(txns).join(ledger_side(gl), ["recon_date", "account_id"], "inner")
            .filter(t.isNotNull() & g.isNotNull() & (F.abs(t - g) > dec(tolerance)))
            .select("recon_date", "account_id",
                    t.alias("txn_net_flow"), g.alias("gl_net_flow"),
                    _money(t - g).alias("break_amount"),
                    days.cast("int").alias("days_outstanding"),
                    status.alias("aging_status")))


def report_view(sides: DataFrame, tolerance="0.01", critical=10000) -> DataFrame:
    """The report's view of matched sides (see :func:`ledger_report`)."""
    t, g = F.col("t"), F.col("g")
    brk = F.coalesce(t, dec(0)) - F.coalesce(g, dec(0))
    status = (F.when(t.isNull(), "NO TRANSACTIONS")
              .when(g.isNull(), "NO GL ENTRY")
              .when(F.abs(brk) < dec(tolerance), "RECONCILED")
              .when(F.abs(brk) > dec(critical), "CRITICAL BREAK")
              .otherwise("BREAK"))
    return sides.select("recon_date", "account_id",
                        t.alias("txn_flow"), g.alias("gl_flow"),
                        _money(brk).alias("break_amount"),
                        status.alias("status"))


def ledger_report(txns: DataFrame, gl: DataFrame, tolerance="0.01", critical=10000) -> DataFrame:
    """The end-of-day report's ledger section.

    Side-by-side daily flows with break_amount = coalesce(t, 0) - coalesce(g, 0),
    so a one-sided row carries its full value. Status, first match wins:
    'NO TRANSACTIONS', 'NO GL ENTRY', 'RECONCILED', 'CRITICAL BREAK', 'BREAK'.
    """
    return report_view(matched(txns, gl), tolerance, critical)


def order_ledger_report(report: DataFrame) -> DataFrame:
    """The report's order: largest absolute break first, then date and account."""
    return report.orderBy(F.abs(F.col("break_amount")).desc(), "recon_date", "account_id",
                          "txn_flow", "gl_flow")


def deduplicate_records(txns: DataFrame, gl: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop re-sent records: one transaction per txn_id, one posting per gl_id.

    Rows sharing an id are identical, so comparing whole rows gives the same
    result and aggregates by hashing. Postings that differ in gl_id stay even
    when otherwise equal. The postings' long descriptions are left out.
    """
    return txns.distinct(), gl.drop("description").distinct()


def reconcile_ledger_deduplicated(txns: DataFrame, gl: DataFrame, **kw) -> DataFrame:
    """:func:`reconcile_ledger` after dropping re-sent records on both sides."""
    t, g = deduplicate_records(txns, gl)
    return reconcile_ledger(t, g, **kw)


def _account_rows(txns: DataFrame, gl: DataFrame) -> DataFrame:
    return ledger_report(txns, gl).filter(F.col("account_id").isNotNull())


def cumulative_breaks(txns: DataFrame, gl: DataFrame) -> DataFrame:
    """Each account's running total of its daily break amounts.

    A posting made a day late breaks on the trade date and breaks back on the
    posting date, after which the running total returns where it was. The
    window holds one row per date and account (rows are aggregates), so it
    stays bounded by the calendar however active the account.
    """
    w = (Window.partitionBy("account_id").orderBy("recon_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_account_rows(txns, gl)
            .select("recon_date", "account_id", "break_amount",
                    F.sum("break_amount").over(w).cast(AMOUNT).alias("cumulative_break")))


def top_break_accounts(txns: DataFrame, gl: DataFrame, n: int = 20) -> DataFrame:
    """The n accounts with the largest total absolute break, ranked 1..n.

    Ties order by account_id. The top-n is taken by a distributed
    take-ordered before numbering, so no window over all accounts is needed.
    """
    per_account = (_account_rows(txns, gl)
                   .groupBy("account_id")
                   .agg(F.sum(F.abs("break_amount")).cast(AMOUNT).alias("total_abs_break"),
                        F.count_if(F.col("status").isin(*BREAK_STATUSES)).alias("break_days")))
    top = per_account.orderBy(F.col("total_abs_break").desc(), F.col("account_id")).limit(n)
    w = Window.orderBy(F.col("total_abs_break").desc(), F.col("account_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "account_id", "total_abs_break", "break_days")


def break_streaks(txns: DataFrame, gl: DataFrame) -> DataFrame:
    """Each account's runs of adjacent reconciliation dates in break.

    Dates without a row for the account are skipped, so adjacency is in the
    account's own row order. A run ends at the first non-break row.
    """
    is_break = F.col("status").isin(*BREAK_STATUSES)
    w = Window.partitionBy("account_id").orderBy("recon_date")
    rows = (_account_rows(txns, gl)
            .withColumn("_brk", is_break)
            .withColumn("_run", F.sum(F.when(is_break, 0).otherwise(1)).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (rows.filter("_brk")
            .groupBy("account_id", "_run")
            .agg(F.min("recon_date").alias("start_date"),
                 F.max("recon_date").alias("end_date"),
                 F.count(F.lit(1)).alias("days"),
                 F.sum("break_amount").cast(AMOUNT).alias("total_break"))
            .select("account_id", "start_date", "end_date", "days", "total_break"))


def pair_items(items: DataFrame, keys: list[str], order: list[Column], carry: list[str]) -> DataFrame:
    """Pair each closing item with the nearest open item of its key, one to one.

    items: ``side`` is 1 for an item that opens and -1 for one that closes; ``order`` must put the
    openers of a moment first. Adds ``paired``, a struct of the partner's ``carry`` columns, NULL for
    an item without one. Works like matching brackets: an opener's depth is the running balance, a
    closer's the balance before it, and within a depth a closer belongs to the opener just before it.
    A closer that comes too early finds none and shifts nobody else's pair, and no distance in time is
    too long. NULL keys equal each other.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    balance = F.sum("side").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    deep = items.withColumn("_depth", balance + F.when(F.col("side") < 0, 1).otherwise(0))
    v = Window.partitionBy(*keys, "_depth").orderBy(*order)
    other = F.struct("side", *carry)
    deep = deep.withColumn("_before", F.lag(other).over(v)).withColumn("_after", F.lead(other).over(v))
    partner = (F.when((F.col("side") < 0) & (F.col("_before.side") > 0), F.col("_before"))
               .when((F.col("side") > 0) & (F.col("_after.side") < 0), F.col("_after")))
    return deep.withColumn("paired", partner).drop("_depth", "_before", "_after")


def late_posting_offsets(txns: DataFrame, gl: DataFrame) -> DataFrame:
    """Pair the break of every late posting with its reversal on the posting date.

    A trade posted late leaves its account off by x on the trade date and by -x on the posting date,
    also when other breaks of those days hide it in the daily totals. So the pairs are the late
    matches of :func:`item_level_matching`, however late.

    Output: account_id, break_date, break_amount, offset_date, offset_amount,
    days_late, txn_id, gl_id.
    """
    late = item_level_matching(txns, gl).filter(F.col("match_status") == "MATCHED LATE")
    return late.select("account_id", F.col("txn_date").alias("break_date"), F.col("amount").alias("break_amount"),
                       F.col("entry_date").alias("offset_date"),
                       (-F.col("amount")).cast(AMOUNT).alias("offset_amount"),
                       F.col("lag_days").alias("days_late"), "txn_id", "gl_id")


def _posted(debit: Column, credit: Column) -> Column:
    """debit - credit with a blank side read as zero; NULL when both are blank."""
    return F.when(debit.isNotNull() | credit.isNotNull(),
                  F.coalesce(debit, dec(0)) - F.coalesce(credit, dec(0))).cast(AMOUNT)


def item_level_matching(txns: DataFrame, gl: DataFrame) -> DataFrame:
    """Match single postings to the transactions they record.

    After dropping re-sent records, a posting records a transaction when they
    share account and security (NULL security matching NULL, for fees and
    adjustments), the posting's debit - credit (a blank side is zero) equals
    the transaction amount, and it is posted on the trade date or later.
    Among equal items a posting takes the nearest open transaction, see
    :func:`pair_items`; both tables are shuffled once.

    Output: txn_id, gl_id, account_id, security_id, txn_date, entry_date,
    amount, lag_days, match_status ('MATCHED', 'MATCHED LATE',
    'UNMATCHED TRANSACTION', 'UNMATCHED POSTING'). Split postings (one trade
    posted in parts) are left unmatched, as are items without an account or amount.
    """
    t, g = deduplicate_records(txns, gl)
    items = t.select(F.lit(1).alias("side"), F.col("txn_id").alias("id"), F.col("txn_date").alias("day"),
                     "account_id", "security_id", F.col("amount").cast(AMOUNT).alias("amount"))
    items = items.unionByName(g.select(
        F.lit(-1).alias("side"), F.col("gl_id").alias("id"), F.col("entry_date").alias("day"),
        "account_id", "security_id", _posted(F.col("debit"), F.col("credit")).alias("amount")))
    known = F.col("account_id").isNotNull() & F.col("amount").isNotNull()
    # Items without an account or amount pair with nothing; their own id keeps them apart.
    items = items.withColumn("_alone", F.when(~known, F.struct("side", "id")))
    paired = pair_items(items, ["account_id", "security_id", "amount", "_alone"],
                        [F.col("day"), F.col("side").desc(), F.col("id")], ["id", "day"])
    is_txn, found = F.col("side") > 0, F.col("paired").isNotNull()
    lag = F.datediff("day", "paired.day")
    return paired.filter(~(is_txn & found)).select(
        F.when(is_txn, F.col("id")).otherwise(F.col("paired.id")).alias("txn_id"),
        F.when(~is_txn, F.col("id")).alias("gl_id"), "account_id", "security_id",
        F.when(is_txn, F.col("day")).otherwise(F.col("paired.day")).alias("txn_date"),
        F.when(~is_txn, F.col("day")).alias("entry_date"), "amount", lag.cast("int").alias("lag_days"),
        F.when(is_txn, "UNMATCHED TRANSACTION").when(~found, "UNMATCHED POSTING")
        .when(lag == 0, "MATCHED").otherwise("MATCHED LATE").alias("match_status"))


ADJUSTMENT_PREFIX = "Manual journal"
REVERSAL_PREFIX = "Reversal of manual journal"


def _pair_reversals(adjustments: DataFrame, reversals: DataFrame) -> DataFrame:
    """One-to-one pairs of reversals with the nearest open adjustment of opposite amount, in posting order."""
    row = ["gl_id", "entry_date", "account_id"]
    items = adjustments.select(F.lit(1).alias("side"), *row, F.col("amount").alias("_amt")).unionByName(
        reversals.select(F.lit(-1).alias("side"), *row, (-F.col("amount")).cast(AMOUNT).alias("_amt")))
    items = items.filter(F.col("account_id").isNotNull() & F.col("_amt").isNotNull())
    paired = pair_items(items, ["account_id", "_amt"], [F.col("gl_id")], ["gl_id", "entry_date"])
    return (paired.filter((F.col("side") < 0) & F.col("paired").isNotNull())
            .select(F.col("paired.gl_id").alias("adj_gl_id"), F.col("paired.entry_date").alias("adj_date"),
                    F.col("gl_id").alias("rev_gl_id"), F.col("entry_date").alias("rev_date")))


def manual_journal_review(gl: DataFrame) -> DataFrame:
    """Manual ledger adjustments, their reversals, and adjustments never reversed.

    Manual postings carry no security. An adjustment's description starts
    with 'Manual journal', a reversal's with 'Reversal of manual journal'
    (exact case); the reason is the text after the first ' — '. A posting's
    amount is debit - credit with a NULL side read as zero (NULL when both
    are NULL, which never pairs). Exact repeated rows count once.

    Reversals pair first with labelled adjustments, then the rest with
    security-less postings whose description is NULL (an adjustment that lost
    its text); see ``_pair_reversals`` for the rule. Unlabelled postings are
    listed only when a reversal pairs with them, since fees without text look
    the same. A NULL account never pairs.

    The ledger is scanned once: the manual postings, a small share of it, are
    checkpointed (to the shared checkpoint folder) and every pairing step
    reads that copy, which also cuts the lineage.

    Output: gl_id, entry_date, account_id, amount, kind ('ADJUSTMENT',
    'REVERSAL'), reason, status ('REVERSED', 'OPEN' for adjustments;
    'REVERSES', 'ORPHAN REVERSAL' for reversals), paired_gl_id,
    paired_entry_date.
    """
    desc = F.col("description")
    amount = _posted(F.col("debit"), F.col("credit"))
    kind = (F.when(desc.startswith(REVERSAL_PREFIX), "REVERSAL")
            .when(desc.startswith(ADJUSTMENT_PREFIX), "ADJUSTMENT")
            .when(desc.isNull(), "UNLABELLED"))
    reason = F.nullif(F.regexp_extract(desc, "(?s)— (.*)$", 1), F.lit(""))
    manual = (gl.filter(F.col("security_id").isNull())
              .select("gl_id", "entry_date", "account_id", "debit", "credit", "description").distinct()
              .select("gl_id", "entry_date", "account_id", amount.alias("amount"), kind.alias("kind"),
                      reason.alias("reason"))
              .filter(F.col("kind").isNotNull())
              .checkpoint())
    adjustments = manual.filter(F.col("kind") == "ADJUSTMENT")
    reversals = manual.filter(F.col("kind") == "REVERSAL")
    unlabelled = manual.filter(F.col("kind") == "UNLABELLED")

    labelled = _pair_reversals(adjustments, reversals)
    rest = reversals.join(labelled.select(F.col("rev_gl_id").alias("gl_id")), "gl_id", "left_anti")
    recovered = _pair_reversals(unlabelled, rest)
    pairs = labelled.unionByName(recovered)

    cols = ["gl_id", "entry_date", "account_id", "amount", "kind", "reason", "status", "paired_gl_id",
            "paired_entry_date"]
    by_adj = pairs.select(F.col("adj_gl_id").alias("gl_id"), F.col("rev_gl_id").alias("paired_gl_id"),
                          F.col("rev_date").alias("paired_entry_date"))
    by_rev = pairs.select(F.col("rev_gl_id").alias("gl_id"), F.col("adj_gl_id").alias("paired_gl_id"),
                          F.col("adj_date").alias("paired_entry_date"))
    adj_out = (adjustments.join(by_adj, "gl_id", "left")
               .unionByName(unlabelled.join(by_adj, "gl_id", "inner"))
               .withColumn("kind", F.lit("ADJUSTMENT"))
               .withColumn("status", F.when(F.col("paired_gl_id").isNull(), "OPEN").otherwise("REVERSED")))
    rev_out = (reversals.join(by_rev, "gl_id", "left")
               .withColumn("status", F.when(F.col("paired_gl_id").isNull(), "ORPHAN REVERSAL")
                           .otherwise("REVERSES")))
    return adj_out.select(*cols).unionByName(rev_out.select(*cols))


def manual_journal_summary(gl: DataFrame) -> DataFrame:
    """Per account: manual adjustments, how many were reversed, what is still open.

    Built on ``manual_journal_review``. open_amount sums the amounts of the
    open adjustments (NULL when none has an amount); NULL accounts form one
    row. Output: account_id, adjustments, reversed, open_adjustments,
    open_amount, orphan_reversals.
    """
    review = manual_journal_review(gl)
    is_adj = F.col("kind") == "ADJUSTMENT"
    is_open = F.col("status") == "OPEN"
    return (review.groupBy("account_id")
            .agg(F.count(F.when(is_adj, 1)).alias("adjustments"),
                 F.count(F.when(F.col("status") == "REVERSED", 1)).alias("reversed"),
                 F.count(F.when(is_open, 1)).alias("open_adjustments"),
                 F.sum(F.when(is_open, F.col("amount"))).cast(AMOUNT).alias("open_amount"),
                 F.count(F.when(F.col("status") == "ORPHAN REVERSAL", 1)).alias("orphan_reversals")))


def fx_exposure_by_currency(txns: DataFrame, master: DataFrame) -> DataFrame:
    """Per trade date and currency: the transaction flows, as in ``transaction_totals``.

    A transaction takes the currency of its security in the master. When that
    is not possible, currency is NULL and ``basis`` says why: 'NO SECURITY'
    (fees and other rows without a security), 'NOT IN MASTER', 'NO CURRENCY'
    (every master copy of the security leaves it NULL) or 'CONFLICTING
    CURRENCIES' (master copies disagree); otherwise basis is 'MASTER'. No
    conversion is done: each currency's amounts are in that currency.

    Transactions are first summed per date and security (the partial
    aggregation absorbs hot securities map-side), so the master, reduced to
    one row per security, joins one row per date and security.

    Output: txn_date, currency, basis, trade_count, total_buys, total_sells,
    income, net_flow.
    """
    amount = F.col("amount")
    typ = F.col("txn_type")
    per_security = (txns.groupBy("txn_date", "security_id")
                    .agg(F.count(F.lit(1)).alias("trade_count"),
                         F.sum(F.when(typ == "BUY", amount).otherwise(dec(0))).alias("total_buys"),
                         F.sum(F.when(typ == "SELL", amount).otherwise(dec(0))).alias("total_sells"),
                         F.sum(F.when(typ.isin(*INCOME_TYPES), amount).otherwise(dec(0))).alias("income"),
                         F.sum(amount).alias("net_flow")))
    currencies = (master.groupBy("security_id")
                  .agg(F.min("currency").alias("_lo"), F.max("currency").alias("_hi"))
                  .withColumn("_known", F.lit(True)))
    basis = (F.when(F.col("security_id").isNull(), "NO SECURITY")
             .when(F.col("_known").isNull(), "NOT IN MASTER")
             .when(F.col("_lo").isNull(), "NO CURRENCY")
             .when(F.col("_lo") != F.col("_hi"), "CONFLICTING CURRENCIES")
             .otherwise("MASTER"))
    return (per_security.join(currencies, "security_id", "left")
            .withColumn("basis", basis)
            .withColumn("currency", F.when(F.col("basis") == "MASTER", F.col("_lo")))
            .groupBy("txn_date", "currency", "basis")
            .agg(F.sum("trade_count").alias("trade_count"),
                 *[_money(F.sum(c)).alias(c) for c in ("total_buys", "total_sells", "income", "net_flow")]))


def break_causes(txns: DataFrame, gl: DataFrame) -> DataFrame:
    """Split each break into what re-sent records, manual journals and double postings explain.

    Re-sent records are all copies but one of an id. A double posting equals another of lower gl_id in
    date, account, security and net amount; manual journals are counted by themselves. The five parts
    add up to the break. Everything is summed by date and account before it meets the breaks, so an
    active account costs one row a day.
    """
    key = ["recon_date", "account_id"]
    copies = F.count(F.lit(1)) - 1
    resent = (txns.groupBy("txn_id", F.col("txn_date").alias("recon_date"), "account_id", "amount").agg(copies.alias("n"))
              .where("n > 0").select(*key, (F.col("n") * F.col("amount")).alias("resent_txns")))

    net = F.coalesce("debit", dec("0.00")) - F.coalesce("credit", dec("0.00"))
    by_hand = F.col("description").startswith("Manual journal") | F.col("description").startswith("Reversal of manual journal")
    line = [F.col("entry_date").alias("recon_date"), F.col("account_id"), F.col("security_id"), net.alias("net"),
            F.coalesce(by_hand, F.lit(False)).alias("manual")]
    alike = (gl.select("gl_id", *line).groupBy("gl_id", *key, "security_id", "net", "manual").agg(copies.alias("again"))
             .groupBy(*key, "security_id", "net", "manual").agg(F.sum("again").alias("again"), F.count(F.lit(1)).alias("n")))
    postings = alike.select(
        *key, (-F.col("again") * F.col("net")).alias("resent_postings"),
        F.when(F.col("manual"), -F.col("n") * F.col("net")).alias("manual_journals"),
        F.when(~F.col("manual"), (1 - F.col("n")) * F.col("net")).alias("double_postings"))

    causes = ("resent_txns", "resent_postings", "manual_journals", "double_postings")
    found = (resent.unionByName(postings, allowMissingColumns=True).groupBy(*key)
             .agg(*[F.sum(c).alias(c) for c in causes]))
    breaks = _account_rows(txns, gl).where(F.col("status").isin(*BREAK_STATUSES)).select(*key, "break_amount")
    rows = breaks.join(found, key, "left").select(
        *key, "break_amount", *[F.coalesce(c, dec("0.00")).cast(AMOUNT).alias(c) for c in causes])
    left = F.col("break_amount")
    for c in causes:
        left = left - F.col(c)
    return rows.withColumn("unexplained", left.cast(AMOUNT))
