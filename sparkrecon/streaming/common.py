"""Exactly-once micro-batch writes into versioned tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from sparkrecon.sources.store import VersionedTable


def is_committed(table: VersionedTable, stream: str, batch_id: int) -> bool:
    """Whether ``table`` already holds this batch of ``stream`` (named by its checkpoint)."""
    marker = table.current()
    return marker is not None and marker["info"].get("batches", {}).get(stream, -1) >= batch_id


def batch_info(table: VersionedTable, stream: str, batch_id: int) -> dict:
    """Marker info for a commit of ``batch_id``, remembering other streams' progress."""
    marker = table.current()
    batches = dict(marker["info"].get("batches", {})) if marker else {}
    return {"batches": {**batches, stream: batch_id}}


def merge_batch(table: VersionedTable, stream: str, batch_id: int, rows: DataFrame, part: Column,
                combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge one micro-batch (:meth:`VersionedTable.merge`) unless that batch is already committed.

    The batch number is committed together with the rows. A stream stopped between this commit and its own
    checkpoint repeats the batch after a restart, and the repeat changes nothing.
    """
    if not is_committed(table, stream, batch_id):
        table.merge(rows, part, combine, batch_info(table, stream, batch_id))


def run(query_builder, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a ``foreachBatch`` stream with its checkpoint and wait when bounded."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
