"""Exact duplicates found by sorting whole texts.

Sampled splitters cut the order of normalised texts into ranges. Each task sorts its range, so equal texts
stand side by side, and compares neighbours in full. The splitters include doc_id, so many copies of one text
spread over several tasks; the runs at the ranges' edges are then put together by their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGINNING = 16  # characters of a text that splitters look at before its hash
_MARKED = "doc_id long, text_sha256 string, keep_id long, group_size long, kept boolean, edge long, edge_text string"


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _marked(parts: list[pa.Table], edge: int | None) -> list[pa.RecordBatch]:
    """Rows of complete runs; parts hold doc_id, head, and at heads the text and its digest."""
    rows = pa.concat_tables(parts)
    head = rows["head"].to_numpy()
    run, at = np.cumsum(head) - 1, np.flatnonzero(head)
    first = pa.array(at[run])
    number, text = (pa.nulls(len(run), pa.int64()), pa.nulls(len(run), pa.string())) if edge is None else (pa.array(edge + run), rows["text"])
    ids = rows["doc_id"]
    columns = [ids, rows["digest"].take(first), ids.take(first), pa.array(np.bincount(run)[run]), rows["head"], number, text]
    return pa.table(columns, names=[f.split()[0] for f in _MARKED.split(", ")]).combine_chunks().to_batches()


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours of sorted rows (doc_id, name, text, digest).

    Rows are held until their text's hash changes; of equal texts only the first is held. Runs with the
    hash of a range's first or last row may go on in another task: these get a number and keep their text.
    """
    edge = TaskContext.get().partitionId() << 40
    open_rows: list[pa.Table] = []
    name = text = None
    at_start = True
    for batch in batches:
        if not batch.num_rows:
            continue
        names, texts = batch.column(1).to_numpy(), batch.column(2)
        head = np.ones(len(names), bool)
        head[1:] = ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        head[0] = name != names[0] or text != texts[0].as_py()
        only_heads = pa.array(head)
        rows = pa.table(
            {
                "doc_id": batch.column(0),
                "head": only_heads,
                "text": pc.if_else(only_heads, texts, pa.scalar(None, texts.type)),
                "digest": pc.if_else(only_heads, batch.column(3), pa.scalar(None, pa.string())),
            }
        )
        change = np.flatnonzero(np.append(name is not None and name != names[0], names[1:] != names[:-1]))
        if len(change):
            if at_start:  # the range's first hash ends here
                yield from _marked([*open_rows, rows.slice(0, change[0])], edge)
                edge += 1 << 32
                open_rows, at_start = [], False
                rows, change = rows.slice(change[0]), change - change[0]
            if change[-1]:
                yield from _marked([*open_rows, rows.slice(0, change[-1])], None)
                open_rows, rows = [], rows.slice(change[-1])
            elif open_rows:
                yield from _marked(open_rows, None)
                open_rows = []
        open_rows.append(rows)
        name, text = names[-1], texts[-1].as_py()
    if open_rows:
        yield from _marked(open_rows, edge)


def exact_duplicates(docs: DataFrame, normalised: Column | None = None) -> DataFrame:
    """For every row of docs (doc_id long, text string; others are ignored) the group of its equal texts.

    Returns doc_id, text_sha256 (of the normalised text), keep_id (the group's least doc_id), group_size and
    kept, which is true for one row of each group, that of keep_id. Texts are equal when ``normalised``
    is, by default the text with white space runs as one space.

    A null text counts as empty, and empty texts are equal. Rows without a doc_id count, and one of them is
    kept only where no row of the group has a doc_id. Rows that repeat a doc_id are rows of their own.
    An empty table gives an empty result. Texts of any length are compared whole.
    """
    text = one_space(F.col("text").cast("string")) if normalised is None else normalised
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("name"), "text", F.substring("text", 1, BEGINNING).alias("begins"))
    last = F.col("doc_id").asc_nulls_last()
    marked = (
        rows.repartitionByRange("begins", "name", last)
        .sortWithinPartitions("begins", "name", "text", last)
        .select("doc_id", "name", "text", F.sha2("text", 256).alias("digest"))
        .mapInArrow(_mark, _MARKED)
        .checkpoint()
    )
    # Two or so runs for each range, so this table stays small whatever the number of documents.
    whole = marked.where("edge_text IS NOT NULL").groupBy("edge_text").agg(
        F.min("keep_id").alias("whole_id"),
        F.sum("group_size").alias("whole_size"),
        F.min(F.struct(F.isnull("keep_id"), "keep_id", "edge")).getField("edge").alias("first_edge"),
        F.collect_list("edge").alias("edges"),
    )
    whole = whole.select(F.explode("edges").alias("edge"), "whole_id", "whole_size", "first_edge")
    return marked.join(F.broadcast(whole), "edge", "left").select(
        "doc_id",
        F.coalesce("whole_id", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce(F.col("edge") == F.col("first_edge"), F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs whose text no row of smaller doc_id has, with all their columns.

    Rows without a doc_id stay, as they can't be told apart by it; of rows that repeat a doc_id all stay if
    one does.
    """
    kept = exact_duplicates(docs).where("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").unionByName(docs.where("doc_id IS NULL"))
