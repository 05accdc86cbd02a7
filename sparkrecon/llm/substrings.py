"""Exact removal of word passages that already stood earlier in the corpus, found by recompression.

Each document's words are renamed in rounds: a run of one word becomes one symbol, then neighbouring
symbols join into pairs. A symbol's name, and whether two symbols join, follow from their contents
alone, so equal passages get the same symbols in every task, except near their ends. Every window of
``window`` words therefore shares a high-level symbol with each of its repeats. Symbols are shuffled
by name together with the names of the windows around them, which verifies the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm import words

PAIR_ROUNDS = 4
HOT = 1 << 16  # different windows of one symbol from which on they are dealt out again by their own names
_FAR = 1 << 40
#: span: the first window's place times 2**32, plus the count of windows where no names tell it.
_RANGES = "doc_id long, at int, n int, name long"
_SYMBOLS = "key long, doc_id long, span long, names binary"


def _neighbours(values: np.ndarray, row: np.ndarray, back: bool) -> np.ndarray:
    """The previous (or next) symbol's value, or a far one at the document's edge."""
    out = np.full(len(values), -_FAR if back else _FAR, np.int64)
    same = row[1:] == row[:-1]
    if back:
        out[1:][same] = values[:-1][same]
    else:
        out[:-1][same] = values[1:][same]
    return out


def _recompress(names: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name runs, then pairs in rounds. Returns each symbol's name and the words [lo, hi) that fix it."""
    at = np.arange(len(names))
    head = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (row[1:] != row[:-1])))
    after = np.append(head[1:], len(names))
    lo = _neighbours(at, row, back=True)[head]  # a run is fixed by the words that end it
    hi = _neighbours(at + 1, row, back=False)[after - 1]
    long = after - head > 1
    name, row = names[head], row[head]
    name[long] = words.mix(name[long] + (after - head)[long].astype(np.uint64))
    for turn in range(PAIR_ROUNDS):
        left = words.mix(name + np.uint64(turn + 1)) >> np.uint64(63) == 1
        joins = np.append(left[:-1] & ~left[1:] & (row[1:] == row[:-1]), False)
        joined = np.append(False, joins[:-1])
        # A pair is fixed by both parts; a single left symbol also by what follows it, a right one by what precedes it.
        lo = np.where(~left & ~joined, _neighbours(lo, row, back=True), lo)
        hi = np.where(left, _neighbours(hi, row, back=False), hi)
        both = np.flatnonzero(joins)
        name[both] = words.mix(name[both] * np.uint64(3) + name[both + 1])
        keep = ~joined
        name, lo, hi, row = name[keep], lo[keep], hi[keep], row[keep]
    return name, lo, hi


def _symbol_of(starts: np.ndarray, window: int, name: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """For each window the least-named symbol that its own words fix, or -1."""
    begin = np.searchsorted(np.maximum.accumulate(lo), starts, "left")
    best, least = np.full(len(starts), -1), np.full(len(starts), np.iinfo(np.uint64).max, np.uint64)
    live = np.arange(len(starts))
    while len(live):
        live = live[begin[live] < len(name)]
        live = live[hi[begin[live]] <= starts[live] + window]
        at = begin[live]
        less = (lo[at] >= starts[live]) & (name[at] < least[live])
        best[live[less]], least[live[less]] = at[less], name[at[less]]
        begin[live] += 1
    return best


def _repeats(names: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which entries repeat an entry of lower order; entries stand in ascending order."""
    by = np.argsort(names, kind="stable")
    head = np.append(True, names[by][1:] != names[by][:-1])
    first = by[head][np.cumsum(head) - 1]
    out = np.zeros(len(names), bool)
    out[by] = order[by] > order[first]
    return out


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    head = np.flatnonzero(breaks)
    return head, np.diff(np.append(head, len(breaks)))


def _symbols(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches, "text"):
            piece = piece.take(pa.array(np.argsort(piece.column(0).to_numpy(), kind="stable")))
            ids = piece.column(0).to_numpy()
            w = words.split(piece.column(1))
            start = np.arange(len(w.names))
            start = start[start + window <= w.first[1:][w.row]]
            if not len(start):
                continue
            row, at = w.row[start], start - w.first[w.row[start]]
            full = words.range_names(w.names, start, start + window)
            rank = np.cumsum(np.append(False, ids[1:] != ids[:-1]))[row]
            known = _repeats(full, rank * _FAR + at)

            head, n = _runs(np.append(True, (known[1:] != known[:-1]) | (np.diff(start) != 1)))
            head, n = head[known[head]], n[known[head]]
            doc = ids[row[head]]
            yield pa.record_batch(
                [
                    pa.array(words.mix(doc.astype(np.uint64) + at[head].astype(np.uint64)).view(np.int64)),
                    pa.array(doc),
                    pa.array(at[head] << 32 | n),
                    pa.nulls(len(head), pa.binary()),
                ],
                names=["key", "doc_id", "span", "names"],
            )

            new = np.flatnonzero(~known)
            start, row, at, full = start[new], row[new], at[new], full[new]
            name, lo, hi = _recompress(w.names, w.row)
            symbol = _symbol_of(start, window, name, lo, hi)
            head, n = _runs(np.append(True, (symbol[1:] != symbol[:-1]) | (symbol[1:] < 0) | (np.diff(start) != 1)))
            own = symbol[head]
            key = full[head].copy()
            key[own >= 0] = words.mix(
                words.range_names(w.names, lo[own[own >= 0]], hi[own[own >= 0]]) ^ name[own[own >= 0]]
            )
            ends = np.append(head, len(full)).astype(np.int32) * 8
            yield pa.record_batch(
                [
                    pa.array(key.view(np.int64)),
                    pa.array(ids[row[head]]),
                    pa.array(at[head] << 32),
                    pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(ends), pa.py_buffer(full)]),
                ],
                names=["key", "doc_id", "span", "names"],
            )

    return run


def _ranges(doc: np.ndarray, at: np.ndarray, n: np.ndarray, name: np.ndarray | None = None) -> pa.RecordBatch:
    """Repeated windows at at, at + 1, ... of a document or, with names, single windows still to be compared."""
    named = pa.nulls(len(doc), pa.int64()) if name is None else pa.array(name.view(np.int64))
    columns = [pa.array(doc), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)), named]
    return pa.record_batch(columns, names=["doc_id", "at", "n", "name"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of symbols sorted by (key, doc_id, span) whose name an earlier window of the symbol has.

    Between batches only the last symbol's distinct windows are held. Once they are more than HOT, they and
    all later windows of the symbol are passed on with their names.
    """
    last, hot, held = None, False, (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in batches:
        doc, span = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        known = batch.column(3).is_null().to_numpy(zero_copy_only=False)
        if known.any():
            yield _ranges(doc[known], span[known] >> 32, span[known] & 0xFFFFFFFF)
        rows = batch.filter(pa.array(~known))
        if not rows.num_rows:
            continue
        key, doc, at = rows.column(0).to_numpy(), rows.column(1).to_numpy(), rows.column(2).to_numpy() >> 32
        names = rows.column(3).cast(pa.large_binary())
        ends = np.frombuffer(names.buffers()[1], np.int64)[names.offset : names.offset + len(names) + 1]
        n = np.diff(ends) // 8
        full = np.frombuffer(names.buffers()[2], np.uint64, int(n.sum()), int(ends[0]))
        of = np.repeat(np.arange(len(n)), n)
        place = at[of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        group, docs = np.cumsum(np.append(False, key[1:] != key[:-1]))[of], doc[of]
        if hot and last == key[0]:
            more = group == 0
            yield _ranges(docs[more], place[more], np.ones(more.sum()), full[more])
            full, group, docs, place = (x[~more] for x in (full, group, docs, place))
            if not len(group):
                continue
        elif last == key[0]:
            full, group = np.append(held[0], full), np.append(np.zeros(len(held[0]), np.int64), group)
            docs, place = np.append(held[1], docs), np.append(held[2], place)
        by = np.lexsort((full, group))
        head = np.append(True, (full[by][1:] != full[by][:-1]) | (group[by][1:] != group[by][:-1]))
        first = np.empty(len(by), np.int64)
        first[by] = by[head][np.cumsum(head) - 1]
        again = (docs != docs[first]) | (place != place[first])
        if again.any():
            d, p = docs[again], place[again]
            head, size = _runs(np.append(True, (d[1:] != d[:-1]) | (np.diff(p) != 1)))
            yield _ranges(d[head], p[head], size)
        keep = np.flatnonzero((first == np.arange(len(first))) & (group == group[-1]))
        last, hot = key[-1], len(keep) > HOT
        if hot:
            yield _ranges(docs[keep], place[keep], np.ones(len(keep)), full[keep])
            keep = keep[:0]
        held = (full[keep], docs[keep], place[keep])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (name, doc_id, at), those without a name and the windows after the first of their name."""
    first = None
    for batch in batches:
        told = batch.column(3).is_null()
        yield batch.filter(told)
        rows = batch.filter(pc.invert(told))
        if not rows.num_rows:
            continue
        doc, at, _, name = (c.to_numpy() for c in rows.columns)
        if first and first[2] == name[0]:
            doc, at, name = (np.append(a, b) for a, b in zip(first, (doc, at, name), strict=True))
        head = np.append(True, name[1:] != name[:-1])
        of = np.flatnonzero(head)[np.cumsum(head) - 1]
        again = (doc != doc[of]) | (at != at[of])
        yield _ranges(doc[again], at[again], np.ones(again.sum()))
        first = doc[of[-1]], at[of[-1]], name[-1]


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches, "text"):
            i = piece.schema.get_field_index("text")
            w = words.split(piece.column(i), names=False)
            removed = np.zeros(len(w.starts) + 1, np.int64)
            lists = piece.column(piece.schema.get_field_index("_ranges"))
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            flat = lists.flatten()
            lo = w.first[owner] + flat.field(0).to_numpy()
            hi = lo + flat.field(1).to_numpy() + window - 1
            np.add.at(removed, np.minimum(lo, w.first[owner + 1]), 1)
            np.add.at(removed, np.minimum(hi, w.first[owner + 1]), -1)
            gone = np.cumsum(removed)[:-1] > 0
            cut = np.bincount(w.row[gone], minlength=len(lists))
            texts = piece.column(i).to_pylist()
            for r in np.flatnonzero(cut):
                begin, end = w.first[r], w.first[r + 1]
                edge = np.append(w.starts[begin:end], w.offsets[r + 1])  # a word takes the white space after it along
                stays = np.repeat(~gone[begin:end], np.diff(edge))
                texts[r] = w.data[edge[0] : edge[-1]][stays].tobytes().decode("utf-8", "replace")
            columns = [c for k, c in enumerate(piece.columns[:-1])]
            columns[i] = pa.array(texts, pa.string())
            counts = [pa.array(np.diff(w.first)), pa.array(cut.astype(np.int64))]
            yield pa.record_batch([*columns, *counts], names=[*piece.schema.names[:-1], "n_words", "n_removed"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier.

    docs: doc_id long, text string and any other columns, which stay. Earlier means a smaller doc_id,
    or the same document and an earlier start; windows are judged on the input. Words are separated by
    ASCII white space. Adds n_words and n_removed (replacing columns of those names); text keeps the
    remaining words with the white space that followed them, and is unchanged where nothing is removed.

    A null text has no words and stays null; texts shorter than the window stay whole. Rows that
    repeat a doc_id with the same text count as one document and all get its result. Rows without a
    doc_id have no place in the order: they stay whole and remove nothing. An empty table gives an
    empty result.
    """
    docs = docs.drop("n_words", "n_removed")
    source = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    symbols = source.select(F.col("doc_id").cast("long"), "text").mapInArrow(_symbols(window), _SYMBOLS)
    ranges = (
        symbols.repartition("key")
        .sortWithinPartitions("key", "doc_id", "span")
        .mapInArrow(_verify, _RANGES)
        .repartition(F.coalesce("name", F.xxhash64("doc_id", "at")))
        .sortWithinPartitions("name", "doc_id", "at")
        .mapInArrow(_later, _RANGES)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("at", "n")).alias("_ranges"))
    )
    joined = docs.join(ranges, "doc_id", "left").select(*docs.columns, "_ranges")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(_cut(window), f"{schema}, n_words long, n_removed long")
