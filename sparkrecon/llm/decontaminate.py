"""Benchmark passages in training documents, found with spaced seeds that tolerate replaced words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm import words

#: Words at the positions marked 1 must be equal; those marked 0 are ignored.
MASKS = ("11011011", "111001011", "1100110101", "11111")
SHORTEST = 5  # words of an item from which on it is found by its masks; shorter ones must stand word for word
BLOCK_CHARS = 8_000_000  # text of benchmark items that one pass over the documents looks for
GAP = 8  # words in a row that may differ within an overlap
_HITS = 1 << 20  # hits listed at a time
_FOLLOWED = 1 << 15  # hits followed at a time
_STRIDE = 32  # words compared at a time
#: Words to pass in both texts until they are equal again, the fewest first: one equal word is enough on the
#: same diagonal, two are needed on another.
_STEPS = np.array([s for far in range(1, GAP + 1) for near in range(far + 1) for s in ((far, near), (near, far))]).T
_FOUND = "doc_id long, item_id long, first_word long, n_words long, n_matched long"


def _seeds(names: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the masked words from each position on."""
    n = len(names) - len(mask) + 1
    total = np.zeros(max(n, 0), np.uint64)
    for at in [i for i, kept in enumerate(mask) if kept == "1"] if n > 0 else []:
        total = (total + names[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


@dataclass
class _Index:
    """Benchmark words end to end, the items' ids and ends, the places of each seed per mask, and short items by length."""

    ids: np.ndarray
    names: np.ndarray
    first: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    short: list[tuple[np.ndarray, np.ndarray]]


def _index(ids: list[int], texts: list[str]) -> _Index:
    w = words.split(pa.array(texts, pa.string()), words.ALNUM_BREAK, lower=True)
    n, seeds, short = np.diff(w.first), [], []
    for mask in MASKS:
        seed = _seeds(w.names, mask)
        at = np.arange(len(seed))
        at = at[(at + len(mask) <= w.first[1:][w.row[at]]) & (n[w.row[at]] >= SHORTEST)]
        at = at[np.argsort(seed[at], kind="stable")]
        likely = np.zeros(1 << max(16, int(len(at) * 4).bit_length()), bool)  # most positions end at this table
        likely[seed[at] & np.uint64(len(likely) - 1)] = True
        seeds.append((seed[at], at.astype(np.int32), likely))
    for k in range(1, SHORTEST):
        item = np.flatnonzero(n == k)
        seed = _seeds(w.names, "1" * k)[w.first[item]] if len(item) else np.zeros(0, np.uint64)
        by = np.argsort(seed, kind="stable")
        short.append((seed[by], item[by]))
    return _Index(np.array(ids, np.int64), w.names, w.first, seeds, short)


def _matches(own: np.ndarray, at: np.ndarray, seed: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the document and of the index with equal seeds, about _HITS at a time."""
    lo, hi = np.searchsorted(seed, own[at], "left"), np.searchsorted(seed, own[at], "right")
    at, lo, hi = at[hi > lo], lo[hi > lo], hi[hi > lo]
    part = np.cumsum(hi - lo) // _HITS
    for k in np.unique(part):
        a, b, n = at[part == k], lo[part == k], (hi - lo)[part == k]
        yield np.repeat(a, n), place[np.repeat(b, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]


def _overlaps(w: words.Words, index: _Index, share: float, least: int) -> np.ndarray:
    """Rows of (row, item, first word, words, equal words), one for each overlap."""
    found = [np.zeros((0, 5), np.int64)]
    for k, (seed, items) in enumerate(index.short, 1):
        if len(items):
            at = np.arange(max(0, len(w.names) - k + 1))
            for at, item in _matches(_seeds(w.names, "1" * k), at[at + k <= w.first[1:][w.row[at]]], seed, items):
                size = np.full(len(at), k)
                found.append(np.stack([w.row[at], item, at - w.first[w.row[at]], size, size], 1))
    hits = [np.zeros((0, 4), np.int64)]
    item_of = np.repeat(np.arange(len(index.ids)), np.diff(index.first))
    for mask, (seed, place, likely) in zip(MASKS, index.seeds, strict=True):
        own = _seeds(w.names, mask)
        at = np.flatnonzero(likely[own & np.uint64(len(likely) - 1)])
        for at, which in _matches(own, at[at + len(mask) <= w.first[1:][w.row[at]]], seed, place):
            item = item_of[which]
            hits.append(_heads(np.stack([w.row[at], item, at - (which - index.first[item]), at], 1)))
    hits = _heads(np.concatenate(hits))
    hits = hits[np.lexsort((hits[:, 2], hits[:, 3], hits[:, 1], hits[:, 0]))]
    need = np.minimum(least, share * np.diff(index.first))[hits[:, 1]]
    kept = []
    for lo in range(0, len(hits), _FOLLOWED):
        part = hits[lo : lo + _FOLLOWED]
        runs = _follow(w, index, part)
        equal = np.bincount(runs[:, 0], runs[:, 3], len(part))
        good = equal >= need[lo : lo + _FOLLOWED]  # most hits on a frequent phrase end here
        runs = runs[good[runs[:, 0]]]
        ends = np.searchsorted(runs[:, 0], np.flatnonzero(good), "right")
        kept += zip(part[good], np.split(runs[:, 1:], ends[:-1]), strict=False)
    last, seen, end = None, {}, 0
    for (row, item, diagonal, at), runs in kept:
        if last != (row, item):
            last, seen, end = (row, item), {}, w.first[row]  # seen: how far each diagonal has been followed
        if seen.get(diagonal, -1) >= max(at, end):
            continue
        seen |= {d - i + index.first[item]: d + n - 1 for d, i, n in runs.tolist()}
        pairs = np.concatenate([np.arange(n)[:, None] + (d, i) for d, i, n in runs.tolist()])
        least_here = min(least, share * (index.first[item + 1] - index.first[item]))
        for first, n, equal in _stretches(pairs[pairs[:, 0] >= end], share, least_here):
            found.append(np.array([[row, item, first - w.first[row], n, equal]]))
            end = max(end, first + n)
    return np.concatenate(found)


def _heads(hits: np.ndarray) -> np.ndarray:
    """Of hits (row, item, diagonal, word) that follow each other closely on one diagonal, the first."""
    hits = hits[np.lexsort(hits.T[::-1])]
    step = np.diff(hits, axis=0)
    return hits[np.append(True, step[:, :3].any(1) | (step[:, 3] > GAP))[: len(hits)]]


def _stretches(pairs: np.ndarray, share: float, need: float) -> Iterator[tuple[int, int, int]]:
    """First word, words and equal words of the overlaps among places of equal words, which do not overlap each other."""
    column = np.append(0, np.cumsum(np.diff(pairs, axis=0).max(1)))  # a replaced, added or missing word takes one
    parts = [(0, len(pairs))]
    while parts:
        lo, hi = parts.pop()
        if hi - lo < max(need, 1):
            continue
        # The longest part with enough equal words: those up to j less their due must not be fewer than before i.
        surplus = np.arange(lo, hi) - share * column[lo:hi]
        i = np.searchsorted(-np.minimum.accumulate(surplus), -(surplus + 1 - share + 1e-9), "left")
        j = int(np.argmax(np.arange(hi - lo) - i))
        i, j = lo + int(i[j]), lo + j + 1
        if j - i >= need:
            yield int(pairs[i, 0]), int(pairs[j - 1, 0] + 1 - pairs[i, 0]), j - i
            parts += [(lo, i), (j, hi)]


def _follow(w: words.Words, index: _Index, hits: np.ndarray) -> np.ndarray:
    """Runs of equal words around hits (row, item, diagonal, word): rows of (hit, word, item's word, words), in order.

    All hits are followed at once, both ways, past up to GAP replaced, added or missing words at a time.
    """
    row, item, diagonal, at = hits.T
    to = at - diagonal + index.first[item]
    found = [np.zeros((0, 4), np.int64)]
    for way in (1, -1):
        ends = (w.first[row + 1], index.first[item + 1]) if way > 0 else (w.first[row] - 1, index.first[item] - 1)
        live, d, i = np.arange(len(hits)), at + min(way, 0), to + min(way, 0)

        def ahead(n, way=way, ends=ends):
            """The next n words of both texts for each live hit, and whether they are there."""
            for names, start, end in ((w.names, d, ends[0][live]), (index.names, i, ends[1][live])):
                place = start[:, None] + way * np.arange(n)
                yield names[np.clip(place, 0, len(names) - 1)], (end[:, None] - place) * way > 0

        while len(live):
            (a, in_a), (b, in_b) = ahead(_STRIDE)
            differs = (a != b) | ~in_a | ~in_b
            run = np.where(differs.any(1), differs.argmax(1), _STRIDE)
            back = run - 1 if way < 0 else 0
            found.append(np.stack([live, d - back, i - back, run], 1)[run > 0])
            d, i = d + way * run, i + way * run
            (a, in_a), (b, in_b) = ahead(GAP + 2)
            equal = (a[:, :, None] == b[:, None, :]) & in_a[:, :, None] & in_b[:, None, :]
            x, y = _STEPS
            steps = equal[:, x, y] & (equal[:, x + 1, y + 1] | (x == y))
            goes, step = steps.any(1) | (run == _STRIDE), steps.argmax(1)
            x, y = (np.where(run == _STRIDE, 0, s[step]) for s in (x, y))
            live, d, i = live[goes], (d + way * x)[goes], (i + way * y)[goes]
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def _blocks(benchmark: DataFrame) -> Iterator[_Index]:
    """Indexes of the benchmark, each over a part of a bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + total // BLOCK_CHARS
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(parts)) == k).collect()
        if rows:
            yield _index([-1 if r.item_id is None else r.item_id for r in rows], [r.text for r in rows])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, least: int = 20) -> DataFrame:
    """Every place where a passage of a benchmark item, or the whole item, stands in a document.

    docs: doc_id, text; benchmark: item_id, text; other columns are ignored. Words are lower-cased runs
    of letters and digits. Hashes of both sides under fixed masks are matched, so a hit survives
    replaced words; from each hit the overlap is followed both ways, past replaced, added and missing
    words. It counts if ``share`` of its words are equal, and these are at least ``least`` words or, for
    short items, ``share`` of the item. Returns doc_id, item_id, first_word (from 0), n_words (of the
    document, from the first equal word to the last) and n_matched.

    The benchmark is read in parts of a bounded size, each sent to all tasks for one pass over the
    documents, which are never shuffled. Items under SHORTEST words are found wherever they stand word for
    word. Null and empty texts overlap with nothing; repeated rows repeat their overlaps; a null item_id is
    given as -1 and a null doc_id stays null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for index in _blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for piece in words.pieces(batches, "text"):
                w = words.split(piece.column(1), words.ALNUM_BREAK, lower=True)
                rows = _overlaps(w, sent.value, share, least)
                columns = [piece.column(0).take(pa.array(rows[:, 0])), pa.array(sent.value.ids[rows[:, 1]])]
                columns += [pa.array(rows[:, k]) for k in (2, 3, 4)]
                yield pa.record_batch(columns, names=["doc_id", "item_id", "first_word", "n_words", "n_matched"])

        found = found.union(docs.mapInArrow(run, _FOUND))
    return found


def _leaks(texts: pa.Array, index: _Index, share: float, least: int) -> np.ndarray:
    """Which texts overlap with an item; one under SHORTEST words must be the whole text."""
    w = words.split(texts, words.ALNUM_BREAK, lower=True)
    rows = _overlaps(w, index, share, least)
    told = (np.diff(index.first)[rows[:, 1]] >= SHORTEST) | (np.diff(w.first)[rows[:, 0]] == rows[:, 4])
    return np.bincount(rows[told, 0], minlength=len(texts)) > 0


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, least: int = 20) -> DataFrame:
    """The documents without any overlap found by the rule of ``benchmark_overlaps``; all columns stay.

    Items under SHORTEST words are ordinary phrases within longer texts, so they count only where they are
    the whole text. Null and empty texts stay, repeated rows share their fate. A benchmark that takes one
    part is looked for while the documents pass by; with more, each part has a pass of its own, so that no task
    holds several, and the texts found are taken out by their digests.
    """
    sent = [docs.sparkSession.sparkContext.broadcast(index) for index in _blocks(benchmark)]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches, "text"):
            leaks = _leaks(piece.column(piece.schema.get_field_index("text")), sent[0].value, share, least)
            yield piece.filter(pa.array(~leaks))

    def digests(part):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in words.pieces(batches, "text"):
                leaks = _leaks(piece.column(0), part.value, share, least)
                found = [hashlib.sha256(t.encode()).digest() for t in piece.column(0).filter(pa.array(leaks)).to_pylist()]
                yield pa.record_batch([pa.array(found, pa.binary())], names=["_leak"])

        return run

    if len(sent) < 2:
        return docs.mapInArrow(keep, docs.schema) if sent else docs
    found = reduce(DataFrame.union, [docs.select("text").mapInArrow(digests(part), "_leak binary") for part in sent])
    return docs.join(found.distinct(), F.unhex(F.sha2("text", 256)) == F.col("_leak"), "left_anti")
