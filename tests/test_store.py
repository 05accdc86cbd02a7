import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sparkrecon.plans.incremental import StoredLedgerRecon
from sparkrecon.schemas import GL_ENTRIES, TXNS
from sparkrecon.sources.store import VersionedTable, month_of
from sparkrecon.streaming.ledger import maintain_ledger_recon


def test_commit_read_and_replace(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    assert t.read() is None
    t.commit(spark.range(5), info={"run": 1})
    assert t.read().count() == 5
    t.commit(spark.range(3), info={"run": 2})
    assert t.read().count() == 3
    assert [m["info"]["run"] for m in t.log()] == [1, 2]


def test_uncommitted_data_is_invisible(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    t.commit(spark.range(4))
    # A writer that stopped after its data and before its marker.
    spark.range(100).write.parquet(f"{scratch}/t/data/000000000002-stopped")
    assert t.read().count() == 4
    t.commit(spark.range(7))
    assert t.read().count() == 7
    assert t.current()["version"] == 2


def test_torn_marker_is_skipped(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    t.commit(spark.range(2))
    with open(f"{scratch}/t/_log/000000000002.json", "w") as fh:
        fh.write('{"version": 2, "da')  # a marker cut short, made up for the test
    assert t.read().count() == 2
    t.commit(spark.range(6))
    assert t.read().count() == 6
    assert t.current()["version"] == 3


def _sums(rows):
    return rows.groupBy("day").agg(F.sum("v").alias("v"))


def _by_day(spark, rows):
    return spark.createDataFrame(rows, "day date, v long")


def test_merge_rewrites_only_touched_months_and_file_count_stays_flat(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    january, february = dt.date(2031, 1, 5), dt.date(2031, 2, 5)
    t.merge(_by_day(spark, [(january, 1), (february, 1), (None, 5)]), month_of("day"), _sums)
    untouched, files = t.current()["data"]["2031-02"], []
    for _ in range(20):
        assert t.merge(_by_day(spark, [(january, 1)]), month_of("day"), _sums) == ["2031-01"]
        files.append(len(t.read().inputFiles()))
    assert set(files) == {3}
    assert t.current()["data"]["2031-02"] == untouched
    assert {r.day: r.v for r in t.read().collect()} == {january: 21, february: 1, None: 5}
    assert [r.v for r in t.read(parts=["2031-01"]).collect()] == [21]


def test_merge_stopped_before_its_marker_is_invisible(spark, scratch, monkeypatch):
    t = VersionedTable(spark, f"{scratch}/t")
    day = dt.date(2031, 1, 5)
    t.merge(_by_day(spark, [(day, 1)]), month_of("day"), _sums)
    with monkeypatch.context() as stopped, pytest.raises(OSError):
        stopped.setattr(t, "_mark", _fail)
        t.merge(_by_day(spark, [(day, 1)]), month_of("day"), _sums)
    assert [r.v for r in t.read().collect()] == [1]
    t.merge(_by_day(spark, [(day, 1)]), month_of("day"), _sums)
    assert [r.v for r in t.read().collect()] == [2]


def _fail(*args, **kwargs):
    raise OSError("stopped by the test")


@pytest.mark.parametrize("stop_in", ["sides", "recon"])
def test_ledger_stream_stopped_between_commit_and_checkpoint_counts_no_row_twice(spark, scratch, monkeypatch, stop_in):
    """The stop comes after the totals (or also the reconciliation) were committed, before the stream's checkpoint."""
    day = dt.date(2031, 1, 6)
    txns = [(1, day, None, "BUY", None, None, D("10.00"), "PF1"), (2, day, None, "BUY", None, None, D("5.00"), "PF2")]
    postings = [(1, day, "PF1", None, D("10.00"), D("0.00"), None)]
    spark.createDataFrame(txns, TXNS).write.parquet(f"{scratch}/txns")
    spark.createDataFrame(postings, GL_ENTRIES).write.parquet(f"{scratch}/gl")

    def stream():
        t, g = (spark.readStream.schema(s).parquet(f"{scratch}/{n}") for s, n in ((TXNS, "txns"), (GL_ENTRIES, "gl")))
        maintain_ledger_recon(t, g, f"{scratch}/store", f"{scratch}/checkpoint")

    complete = StoredLedgerRecon.complete

    def stop(self):
        if stop_in == "recon":
            complete(self)
        _fail()

    with monkeypatch.context() as stopped, pytest.raises(StreamingQueryException):
        stopped.setattr(StoredLedgerRecon, "complete", stop)
        stream()
    assert StoredLedgerRecon(spark, f"{scratch}/store").sides.current() is not None
    stream()
    got = {r.account_id: (r.txn_net_flow, r.gl_net_flow, r.recon_status) for r in StoredLedgerRecon(spark, f"{scratch}/store").table().collect()}
    assert got == {"PF1": (D("10.00"), D("10.00"), "RECONCILED"), "PF2": (D("5.00"), None, "NO GL ENTRIES FOUND")}


def test_both_sides_of_a_date_and_account_are_stored_as_one_row(spark, scratch):
    """So they need not be joined; without an account they match nothing and stay apart."""
    day = dt.date(2031, 1, 6)
    txns = [(i, day, None, "BUY", None, None, D("10.00"), account) for i, account in enumerate(["PF1", "PF1", None])]
    postings = [(i, day, account, None, D("7.00"), D("0.00"), None) for i, account in enumerate(["PF1", None])]
    stored = StoredLedgerRecon(spark, f"{scratch}/store")
    stored.run(spark.createDataFrame(txns, TXNS), spark.createDataFrame(postings, GL_ENTRIES))
    assert stored.sides.read().count() == 3
    got = {(r.account_id, r.txn_net_flow, r.gl_net_flow, r.break_amount) for r in stored.table().collect()}
    assert got == {("PF1", D("20.00"), D("7.00"), D("13.00")), (None, D("10.00"), None, None), (None, None, D("7.00"), None)}
