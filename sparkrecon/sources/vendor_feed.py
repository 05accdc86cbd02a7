"""The vendor's daily CSV files, delivered as one row per physical line.

A delivery is the set of lines sharing ``file_name`` and ``received_at``. A
file may be delivered again later (with corrections); only its latest
delivery counts. Parsing follows these rules:

* line 1 is the header, with or without a leading byte-order mark;
* trailing carriage returns are ignored, and lines that are then empty are
  skipped;
* fields are split at commas outside double quotes, and enclosing quotes are
  removed;
* a line is good when it has exactly four fields: a ``yyyy-MM-dd`` date, a
  non-empty security id (kept as written, blanks included), a price that is
  empty (NULL) or a plain decimal (optional minus, digits, optional point
  with up to four decimals, no grouping commas) that fits DECIMAL(12,4), and
  any source.

Every other line is bad and goes to quarantine with its text exactly as
delivered. Parsing is all built-in string and regex expressions, so it runs
in whole-stage code generation, one line at a time, in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecon.schemas import PRICE

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
PLAIN_DECIMAL = r"^-?\d+(\.\d{1,4})?$"

DELIVERY = ["file_name", "received_at"]


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def _fields(text: Column) -> Column:
    """Split at commas outside double quotes; an unclosed quote reaches to the end.

    Quotes cut the text into pieces that lie outside and inside them in turn. Commas of the outer
    pieces become line feeds, which a single line cannot hold.
    """
    pieces = F.transform(F.split(text, '"', -1),
                         lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\n")).otherwise(p))
    return F.split(F.array_join(pieces, '"'), "\n", -1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse feed lines.

    Adds ``kind`` ('header', 'empty', 'good' or 'bad') and the parsed
    ``price_date``, ``security_id``, ``close_price`` and ``source`` (NULL
    unless the line is good). Input columns are kept.
    """
    text = F.regexp_replace(F.col("line"), r"\r+$", "")
    fields = F.transform(_fields(text), _unquote)
    f_date, f_id, f_price, f_source = (F.get(F.col("_f"), k) for k in range(4))
    date = F.try_to_date(f_date, "yyyy-MM-dd")
    price = F.when(f_price == "", F.lit(None).cast(PRICE)).otherwise(f_price.try_cast(PRICE))
    good = ((F.size("_f") == 4) & ~F.contains(F.col("_t"), F.lit("\n"))
            & f_date.rlike(DATE_TEXT) & date.isNotNull()
            & (F.length(f_id) > 0)
            & ((f_price == "") | (f_price.rlike(PLAIN_DECIMAL) & f_price.try_cast(PRICE).isNotNull())))
    kind = (F.when(F.col("line_no") == 1, "header")
            .when(F.col("_t") == "", "empty")
            .when(F.coalesce(good, F.lit(False)), "good")
            .otherwise("bad"))
    parsed = lines.withColumn("_t", text).withColumn("_f", fields).withColumn("kind", kind)
    is_good = F.col("kind") == "good"
    return (parsed
            .withColumn("price_date", F.when(is_good, date))
            .withColumn("security_id", F.when(is_good, f_id))
            .withColumn("close_price", F.when(is_good, price))
            .withColumn("source", F.when(is_good, f_source))
            .drop("_t", "_f"))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest delivery.

    The latest received_at per file is one row per file, so the join back is
    a small dimension join rather than a window over whole files.
    """
    latest = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return lines.join(latest, DELIVERY, "left_semi")


def good_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("kind") == "good")
            .select("file_name", F.col("line_no").cast("int").alias("line_no"), "price_date",
                    "security_id", "close_price", "source"))


def bad_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("kind") == "bad")
            .select("file_name", F.col("line_no").cast("int").alias("line_no"), "line"))


def load_feed(lines: DataFrame) -> DataFrame:
    """Typed vendor prices from each file's latest delivery (good lines only)."""
    return good_rows(parse_lines(latest_deliveries(lines)))


def quarantine(lines: DataFrame) -> DataFrame:
    """The bad lines of each file's latest delivery, as delivered."""
    return bad_rows(parse_lines(latest_deliveries(lines)))


def corrections(lines: DataFrame) -> DataFrame:
    """Prices a re-delivered file changed: first delivery's price against the latest's.

    Files with at least two deliveries; keys on more than one good line of a
    delivery are ignored; only keys priced (non-NULL) in both deliveries
    with different prices are reported.
    """
    span = (lines.groupBy("file_name")
            .agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last"),
                 F.count_distinct("received_at").alias("_n"))
            .filter(F.col("_n") >= 2))
    ends = (lines.join(span, "file_name", "inner")
            .filter((F.col("received_at") == F.col("_first")) | (F.col("received_at") == F.col("_last")))
            .withColumn("_is_first", F.col("received_at") == F.col("_first"))
            .drop("_first", "_last", "_n"))
    key = ["file_name", "_is_first", "price_date", "security_id"]
    priced = (parse_lines(ends).filter(F.col("kind") == "good")
              .groupBy(*key).agg(F.count(F.lit(1)).alias("_lines"), F.max("close_price").alias("p"))
              .filter((F.col("_lines") == 1) & F.col("p").isNotNull()))
    first = priced.filter("_is_first").select("file_name", "price_date", "security_id",
                                              F.col("p").alias("first_price"))
    last = priced.filter(~F.col("_is_first")).select("file_name", "price_date", "security_id",
                                                     F.col("p").alias("latest_price"))
    return (first.join(last, ["file_name", "price_date", "security_id"], "inner")
            .filter(F.col("first_price") != F.col("latest_price")))
