"""Pricing QA: internal closes against the vendor feed, the source of truth.

Prices join on (price_date, security_id), compared byte for byte, so a padded
or lower-case id is a different key. Repeated keys multiply, as a relational
join does; :func:`current_internal_prices` is the explicit step that reduces
the internal load log to one row per key.

Percentages are exact decimals (:mod:`sparkrecon.functions.exact`). Some
gradings use the percent after rounding to 4 places and some before; each
operator documents which, since 1.00004% is a discrepancy in one and not in
the other.

The security master joins last and without hints: Spark broadcasts it only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``,
and otherwise shuffles it like any other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.exact import dec, grade, percent_change, percent_exceeds, rounded_ratio_pct
from sparkrecon.schemas import PRICE

KEY = ["price_date", "security_id"]
PCT4 = T.DecimalType(20, 4)
PCT2 = T.DecimalType(20, 2)

VARIANCE_TIERS = ((10, "CRITICAL — ESCALATE IMMEDIATELY"), (5, "HIGH — REVIEW TODAY"),
                  (1, "MEDIUM — INVESTIGATE"))
DETAIL_TIERS = ((10, "CRITICAL"), (5, "HIGH"), (1, "MEDIUM"))
DETAIL_SEVERITIES = ("MISSING PRICE", "CRITICAL", "HIGH", "MEDIUM", "OK")
MISSING_ISSUE = "MISSING - NOT LOADED IN INTERNAL SYSTEM"


def _vendor(vendor: DataFrame) -> DataFrame:
    return vendor.select(*KEY, F.col("close_price").alias("vendor_price"))


def _internal(internal: DataFrame) -> DataFrame:
    return internal.select(*KEY, F.col("close_price").alias("internal_price"))


def _names(master: DataFrame) -> DataFrame:
    return master.select("security_id", "security_name", "asset_class")


def current_internal_prices(internal: DataFrame) -> DataFrame:
    """One row per (price_date, security_id): the most recent load wins.

    The latest load wins even when its price is NULL. Rows tied on key and
    loaded_at are identical, so any of them may stay. ``max_by`` aggregates
    partially on the map side, so a key reloaded many times, or a hot
    security, never gathers its rows in one task.
    """
    return internal.groupBy(*KEY).agg(F.max_by("close_price", "loaded_at").alias("close_price"),
                                      F.max("loaded_at").alias("loaded_at"))


def price_coverage(vendor: DataFrame, internal: DataFrame, vendor_name: str = "VENDOR") -> DataFrame:
    """Every key in either feed, with both prices and a coverage status.

    Each vendor row pairs with every internal row of its key or stands alone,
    and internal rows of keys the vendor lacks stand alone. Status, first match wins: no vendor row, 'MISSING IN
    <vendor>'; internal price NULL, 'MISSING IN INTERNAL'; vendor price NULL,
    'MISSING IN <vendor>'; else 'MATCHED' (present, not necessarily equal).
    An internal-only row with a NULL price is thus missing in the vendor feed.

    One full outer join, so each side is read and shuffled once. Keys repeat
    only through copies and reloads, so none is hot. A NULL key matches
    nothing and stands alone.
    """
    missing_vendor = f"MISSING IN {vendor_name}"
    v = _vendor(vendor).withColumn("_vendor_row", F.lit(True))
    status = (F.when(F.col("_vendor_row").isNull(), missing_vendor)
              .when(F.col("internal_price").isNull(), "MISSING IN INTERNAL")
              .when(F.col("vendor_price").isNull(), missing_vendor)
              .otherwise("MATCHED"))
    return (v.join(_internal(internal), KEY, "full_outer")
            .select(*KEY, "vendor_price", "internal_price", status.alias("status")))


def missing_prices(vendor: DataFrame, internal: DataFrame, master: DataFrame) -> DataFrame:
    """Vendor prices the internal system did not load, or loaded without a value.

    A vendor row pairs with each NULL-priced internal row of its key, or
    stands alone when its key has no internal row; a key with only priced
    internal rows yields nothing. Name and asset class come from the master
    when the security is known.
    """
    return (_vendor(vendor).join(_internal(internal), KEY, "left")
            .filter(F.col("internal_price").isNull())
            .join(_names(master), "security_id", "left")
            .select(*KEY, "security_name", "asset_class", "vendor_price",
                    F.lit(MISSING_ISSUE).alias("issue")))


def price_variance(vendor: DataFrame, internal: DataFrame, master: DataFrame, tiers=VARIANCE_TIERS) -> DataFrame:
    """Internal prices more than 1% off the vendor's, for securities in the master.

    pct_diff = |internal - vendor| / vendor * 100 rounded to 4 places, and
    rows are kept and graded on the rounded value, so 1.00004% is dropped.
    Only the difference is absolute: a negative vendor price never qualifies.
    Rows without a master entry drop out.
    """
    v, i = F.col("vendor_price"), F.col("internal_price")
    pct = F.round(F.try_divide(F.abs(i - v) * dec(100), v), 4).cast(PCT4)
    floor = tiers[-1][0]
    return (_vendor(vendor).join(_internal(internal), KEY, "inner")
            .join(_names(master), "security_id", "inner")
            .withColumn("pct_diff", pct)
            .filter(F.col("pct_diff") > dec(floor))
            .select(*KEY, "security_name", "asset_class", "vendor_price", "internal_price",
                    (i - v).alias("price_diff"), "pct_diff",
                    grade(F.col("pct_diff"), tiers, None).alias("severity")))


def daily_pricing_summary(vendor: DataFrame, internal: DataFrame, tolerance=1, critical=10,
                          discrepancies_name: str = "price_discrepancies") -> DataFrame:
    """Per price date: vendor rows checked, missing, discrepancies, criticals, error rate.

    Vendor rows pair with every internal row of their key (or stand alone);
    internal-only keys never count. Discrepancies test the unrounded
    |internal - vendor| / vendor * 100 exactly, by cross-multiplication, so
    1.00004% counts here. A NULL, zero or negative vendor price is never a
    discrepancy. Criticals are discrepancies too.
    error_rate_pct = (missing + discrepancies) * 100 / total, to 2 places.

    Only counts are needed, so each side is first reduced to a count per
    (key, price) (combined map-side), the reduced sides are joined, and each
    joined row weighs n_vendor * n_internal pairs. A key repeated many times
    therefore costs one row, never the product of its repeats.
    """
    v, i = F.col("vendor_price"), F.col("internal_price")
    nv = _vendor(vendor).groupBy(*KEY, "vendor_price").agg(F.count(F.lit(1)).alias("_nv"))
    ni = _internal(internal).groupBy(*KEY, "internal_price").agg(F.count(F.lit(1)).alias("_ni"))
    pairs = F.col("_nv") * F.coalesce(F.col("_ni"), F.lit(1))
    zero = F.lit(0).cast("bigint")
    diff = F.abs(i - v)
    return (nv.join(ni, KEY, "left")
            .groupBy("price_date")
            .agg(F.sum(pairs).alias("total_securities"),
                 F.sum(F.when(i.isNull(), pairs).otherwise(zero)).alias("missing_prices"),
                 F.sum(F.when(percent_exceeds(diff, v, tolerance), pairs).otherwise(zero)).alias("_disc"),
                 F.sum(F.when(percent_exceeds(diff, v, critical), pairs).otherwise(zero)).alias("critical_issues"))
            .select("price_date", "total_securities", "missing_prices",
                    F.col("_disc").alias(discrepancies_name), "critical_issues",
                    rounded_ratio_pct(F.col("missing_prices") + F.col("_disc"),
                                      F.col("total_securities"), 2)
                    .cast(T.DecimalType(10, 2)).alias("error_rate_pct")))


def _moves(prices: DataFrame, master: DataFrame, tiers=((10, "CRITICAL MOVE — VERIFY SOURCE"),),
           threshold=5, default="LARGE MOVE — REVIEW") -> DataFrame:
    """Flag moves from the previous row of the same security.

    Rows sharing security and date are copies, and a copy's predecessor is
    the copy before it: a move of 0, never flagged. So only the first row of
    each (security, date) can move, and its predecessor is the last close of
    the security's previous date. Reducing to one row per (security, date)
    first (combined map-side, so copies of a hot key never gather in one
    task) leaves the lag window at most one row per business day per
    security, however the rows are repeated.
    """
    per_day = (prices.groupBy("security_id", "price_date")
               .agg(F.max("close_price").alias("close_price")))
    w = Window.partitionBy("security_id").orderBy("price_date")
    close = F.col("close_price")
    move = percent_change(close, F.col("prev_close"))
    return (per_day.withColumn("prev_close", F.lag(close).over(w))
            .withColumn("_move", move)
            .filter(F.abs(F.col("_move")) > dec(threshold))
            .join(master.select("security_id", "security_name"), "security_id", "inner")
            .select("price_date", "security_id", "security_name", "prev_close",
                    close.alias("current_price"),
                    F.round(F.col("_move"), 2).cast(PCT2).alias("day_over_day_chg_pct"),
                    grade(F.abs(F.col("_move")), tiers, default).alias("flag")))


def price_moves(vendor: DataFrame, master: DataFrame, threshold=5, critical=10) -> DataFrame:
    """Vendor closes that moved more than ``threshold`` % from the previous close.

    The previous close is the security's prior row in date order, whatever
    the gap; the lag is taken over all rows before any filter. Moves are
    tested unrounded and shown to 2 places; securities absent from the master
    drop out.
    """
    return _moves(vendor, master, ((critical, "CRITICAL MOVE — VERIFY SOURCE"),), threshold)


def internal_price_moves(internal: DataFrame, master: DataFrame, threshold=5, critical=10) -> DataFrame:
    """:func:`price_moves` over the current internal prices."""
    return _moves(current_internal_prices(internal), master,
                  ((critical, "CRITICAL MOVE — VERIFY SOURCE"),), threshold)


def pricing_detail(vendor: DataFrame, internal: DataFrame, master: DataFrame,
                   signed: bool = True, tiers=DETAIL_TIERS) -> DataFrame:
    """Every vendor price graded against the internal price.

    pct_diff = (internal - vendor) / vendor * 100, signed, to 4 places.
    Severity, first match wins: internal price NULL 'MISSING PRICE'; then the
    tiers on the rounded percent; else 'OK'. With ``signed=True`` (the
    report's behaviour) the signed percent is graded, so under-pricing
    (-50%) is 'OK'; ``signed=False`` grades its size and catches it, which is
    the recommended setting.
    """
    v, i = F.col("vendor_price"), F.col("internal_price")
    pct = F.round(percent_change(i, v), 4).cast(PCT4)
    graded = F.col("pct_diff") if signed else F.abs(F.col("pct_diff"))
    severity = F.when(i.isNull(), "MISSING PRICE").otherwise(grade(graded, tiers, "OK"))
    return (_vendor(vendor).join(_internal(internal), KEY, "left")
            .join(_names(master), "security_id", "left")
            .withColumn("pct_diff", pct)
            .select(*KEY, "security_name", "asset_class", "vendor_price", "internal_price",
                    "pct_diff", severity.alias("severity")))


def order_pricing_detail(detail: DataFrame) -> DataFrame:
    """The report's order: missing, critical, high, medium, OK; then date and key."""
    rank = F.array_position(F.array(*[F.lit(s) for s in DETAIL_SEVERITIES]), F.col("severity"))
    return detail.orderBy(rank, "price_date", "security_id", "internal_price",
                          "security_name", "asset_class")


def pricing_exceptions_by_asset_class(detail: DataFrame) -> DataFrame:
    """Severity counts of a pricing detail per price date and asset class.

    asset_class compares byte for byte and NULL (which includes securities
    absent from the master) forms its own group.
    """
    sev = F.col("severity")
    return (detail.groupBy("price_date", "asset_class")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(sev == "MISSING PRICE").alias("missing"),
                 F.count_if(sev == "CRITICAL").alias("critical"),
                 F.count_if(sev == "HIGH").alias("high"),
                 F.count_if(sev == "MEDIUM").alias("medium"),
                 F.count_if(sev == "OK").alias("ok")))


def unknown_securities(master: DataFrame, vendor: DataFrame, internal: DataFrame, txns: DataFrame) -> DataFrame:
    """Securities priced or traded but missing from the master, with row counts.

    One union and one aggregation count the three sources together (partial
    aggregation first, so a hot security is combined map-side); an anti join
    on the master's ids keeps the unknown ones. Ids compare byte for byte.
    """
    tagged = (vendor.select("security_id", F.lit(0).alias("_src"))
              .unionByName(internal.select("security_id", F.lit(1).alias("_src")))
              .unionByName(txns.select("security_id", F.lit(2).alias("_src")))
              .filter(F.col("security_id").isNotNull()))
    src = F.col("_src")
    counts = (tagged.groupBy("security_id")
              .agg(F.count_if(src == 0).alias("vendor_rows"),
                   F.count_if(src == 1).alias("internal_rows"),
                   F.count_if(src == 2).alias("txn_rows")))
    known = master.select("security_id").filter(F.col("security_id").isNotNull())
    return counts.join(known, "security_id", "left_anti")


def approx_daily_coverage(vendor: DataFrame, internal: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct securities priced per day by each feed (HyperLogLog++).

    ``rsd`` is the relative standard deviation of each estimate; the
    aggregation state is a few kilobytes per date whatever the volume.
    """
    tagged = (vendor.select("price_date", "security_id", F.lit(True).alias("_v"))
              .unionByName(internal.select("price_date", "security_id", F.lit(False).alias("_v"))))
    sid = F.col("security_id")
    return (tagged.groupBy("price_date")
            .agg(F.approx_count_distinct(F.when(F.col("_v"), sid), rsd).alias("vendor_securities"),
                 F.approx_count_distinct(F.when(~F.col("_v"), sid), rsd).alias("internal_securities")))


def approx_pct_diff_quantiles(vendor: DataFrame, internal: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date, approximate median, 90th and 99th percentile of |percent difference|.

    Pairs with both prices present and a positive vendor price; the percent is
    taken in double precision. Rank error is at most n / ``accuracy``.
    """
    v, i = F.col("vendor_price"), F.col("internal_price")
    a = (F.abs(i - v) * dec(100) / v).cast("double")
    q = F.percentile_approx(F.col("_a"), [0.5, 0.9, 0.99], accuracy)
    return (_vendor(vendor).join(_internal(internal), KEY, "inner")
            .filter(i.isNotNull() & v.isNotNull() & (v > dec(0)))
            .withColumn("_a", a)
            .groupBy("price_date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("price_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def audit_sample(detail: DataFrame, fraction: float = 0.01, seed: int = 20251231) -> DataFrame:
    """An independent Bernoulli sample of rows for manual review.

    Each row is kept with probability ``fraction``, decided by a hash of its
    values, the seed and, for repeated rows, the number of the copy. So a seed
    repeats its pick however the input is partitioned.
    """
    values = [F.col(c) for c in detail.columns]
    copy = F.row_number().over(Window.partitionBy(*values).orderBy(F.lit(1)))
    draw = F.pmod(F.xxhash64(*values, "_copy", F.lit(seed)), F.lit(1_000_000))
    return detail.withColumn("_copy", copy).filter(draw < round(fraction * 1_000_000)).drop("_copy")


def late_internal_loads(internal: DataFrame, cutoff: str = "20:00:00") -> DataFrame:
    """Price keys whose first internal load arrived after the price date's cut-off.

    The first load of a (price_date, security_id) is its earliest loaded_at
    (later loads are reloads and do not make a key late). A key is late when
    that first load is after ``price_date`` at ``cutoff`` (evening, local
    time without zone); minutes_late counts whole minutes past the cut-off.
    Output: price_date, security_id, first_loaded_at, minutes_late.
    """
    deadline = F.to_timestamp_ntz(F.concat(F.col("price_date").cast("string"), F.lit(" " + cutoff)))
    first = internal.groupBy(*KEY).agg(F.min("loaded_at").alias("first_loaded_at"))
    late_by = F.timestamp_diff("MINUTE", F.col("_deadline"), F.col("first_loaded_at"))
    return (first.withColumn("_deadline", deadline)
            .filter(F.col("first_loaded_at") > F.col("_deadline"))
            .select(*KEY, "first_loaded_at", late_by.cast("bigint").alias("minutes_late")))


def stale_internal_prices(vendor: DataFrame, internal: DataFrame) -> DataFrame:
    """Current internal closes left unchanged while the vendor's close moved.

    Both feeds are first reduced to one row per security and date (the
    latest internal load; the vendor close, whose copies are identical).
    Within each security, in date order over the dates both feeds priced, a
    row is stale when its internal close equals the previous row's internal
    close and its vendor close differs from the previous vendor close (NULL
    prices are never stale). stale_days numbers consecutive stale rows, so a
    feed that stopped updating shows a growing count. The windows hold one
    row per business day per security.
    Output: price_date, security_id, internal_price, vendor_price,
    prev_vendor_price, stale_days.
    """
    v = vendor.groupBy(*KEY).agg(F.max("close_price").alias("vendor_price"))
    i = current_internal_prices(internal).select(*KEY, F.col("close_price").alias("internal_price"))
    w = Window.partitionBy("security_id").orderBy("price_date")
    prev_i = F.lag("internal_price").over(w)
    prev_v = F.lag("vendor_price").over(w)
    stale = F.coalesce((F.col("internal_price") == F.col("_prev_i"))
                       & (F.col("vendor_price") != F.col("prev_vendor_price")), F.lit(False))
    run = F.sum(F.when(F.col("_stale"), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (v.join(i, KEY, "inner")
              .withColumn("_prev_i", prev_i).withColumn("prev_vendor_price", prev_v)
              .withColumn("_stale", stale).withColumn("_run", run))
    days = F.row_number().over(Window.partitionBy("security_id", "_run").orderBy("price_date"))
    return (ranked.filter("_stale")
            .select(*KEY, "internal_price", "vendor_price", "prev_vendor_price",
                    days.cast("bigint").alias("stale_days")))
