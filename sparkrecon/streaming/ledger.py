"""Continuous ledger reconciliation over streamed transactions and postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sparkrecon.plans.incremental import StoredLedgerRecon, side_rows
from sparkrecon.streaming import common


def maintain_ledger_recon(txns: DataFrame, gl: DataFrame, store_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Merge both streams into the stored reconciliation under ``store_dir``, batch by batch.

    Each micro-batch adds its totals to the stored ones and renews the reconciliation of the months it
    touches, as an incremental run does. So late rows update old dates, and the stream itself keeps no state.
    """
    stored = StoredLedgerRecon(txns.sparkSession, store_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not common.is_committed(stored.sides, checkpoint, batch_id):
            stored.add(batch, common.batch_info(stored.sides, checkpoint, batch_id))
        stored.complete()

    return common.run(side_rows(txns, gl).writeStream.foreachBatch(merge), checkpoint, available_now)
