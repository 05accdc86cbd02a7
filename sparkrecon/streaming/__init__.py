"""Structured Streaming jobs.

Each job reads its input as a stream and writes every micro-batch through
``foreachBatch`` into :class:`~sparkrecon.sources.store.VersionedTable`
tables. The stream's checkpoint (in the shared checkpoint folder) records
which input files each batch covered; the table's commit marker records the
last batch written. A batch replayed after a failure finds its id already
committed and is skipped, so a restarted stream neither loses nor repeats an
update. A batch rewrites only the parts of a table, such as months, that its
rows touch.
"""
