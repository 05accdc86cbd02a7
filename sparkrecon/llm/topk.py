"""Exact top-k search by inner product over a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 24  # vector components that one index block may hold, 8 bytes each
SMALLEST = 1 << 18  # components that are worth a block, and a task, of their own
FINE = 2  # bits that the slices keep below a typical component's highest
WORDS = 32  # 64-bit words of a bitmap that are added at a time, so that sums stay in the processor's cache
TOGETHER = 16  # queries added up at a time


class _Index(NamedTuple):
    """Rows of one width and their bitmaps."""

    ids: np.ndarray
    x: np.ndarray
    shift: int  # low bits left out of the slices
    low: int  # smallest coarse value; slices hold what is above it
    bits: int
    planes: np.ndarray  # piece of rows x (component's slices, then their complements, then an empty one) x words
    live: np.ndarray  # bitmap of the rows that exist
    norm: float  # length of the longest row
    lost: float  # and of the longest remainder that the slices leave out


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", x, x, dtype=float))


def _coarse(x: np.ndarray, shift: int | np.ndarray) -> np.ndarray:
    """x / 2**shift, rounded."""
    return (x >> shift) + (x & (np.int64(1) << shift) >> 1 != 0)


def _useful(ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among a query's k best: not those that over k smaller ids with the same vector precede."""
    names = x @ np.random.default_rng(0).integers(1 << 62, size=x.shape[1])  # only brings equal vectors together
    order = np.lexsort((ids, names))
    first = np.append(True, (x[order[1:]] != x[order[:-1]]).any(axis=1))
    place = np.cumsum(first | np.append(True, np.diff(ids[order]) != 0))
    return np.sort(order[place - place[first][np.cumsum(first) - 1] <= k])


def _index(ids: np.ndarray, x: np.ndarray, k: int) -> _Index:
    """Bitmaps over the rows: for each component the bits of its coarse value, from the lowest."""
    useful = _useful(ids, x, k)
    if len(useful) < len(ids):
        ids, x = ids[useful], x[useful]
    lengths = _lengths(x)
    shift = max(0, int(np.median(lengths) / x.shape[1] ** 0.5).bit_length() - 1 - FINE)
    coarse = _coarse(x, shift)
    lost, low = _lengths(x - (coarse << shift)).max(), int(coarse.min())
    coarse -= low
    bits = max(1, int(coarse.max()).bit_length())
    pieces = -(-len(x) // (64 * WORDS))
    words = -(-len(x) // (64 * pieces))
    planes = np.zeros((pieces, 2 * x.shape[1] * bits + 1, words), np.uint64)
    plane = np.zeros((x.shape[1], pieces * words * 64), np.uint8)
    for bit in range(bits):
        plane[:, : len(x)] = (coarse >> bit & 1).T
        packed = np.packbits(plane, axis=1, bitorder="little").view(np.uint64).reshape(-1, pieces, words).swapaxes(0, 1)
        planes[:, bit : x.shape[1] * bits : bits] = packed
        planes[:, x.shape[1] * bits + bit : -1 : bits] = ~packed
    live = np.packbits(np.arange(plane.shape[1]) < len(x), bitorder="little").view(np.uint64)
    return _Index(ids, x, shift, low, bits, planes, live, lengths.max(), lost)


def _places(index: _Index, queries: np.ndarray) -> list[np.ndarray]:
    """For each place value the planes that each query adds up there, one column a query, filled up with the empty plane."""
    factors, width = np.abs(queries), queries.shape[1]
    start = (np.arange(width) + width * (queries < 0)) * index.bits  # a negative factor takes the complements
    digits = max(1, int(factors.max()).bit_length())
    out = []
    for place in range(digits + index.bits - 1):
        slices = range(max(0, place - digits + 1), min(index.bits, place + 1))
        query, column = np.nonzero(np.concatenate([factors >> place - k & 1 for k in slices], axis=1))
        count = np.bincount(query, minlength=len(queries))
        planes = np.full((count.max(), len(queries)), index.planes.shape[1] - 1)
        turn = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
        planes[turn, query] = np.concatenate([start + k for k in slices], axis=1)[query, column]
        out.append(planes)
    return out


def _add(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps of one place value with full adders: the sum's bitmap and those carried to the next place."""
    n, done = len(column), 0
    carry = np.empty((n // 2, *column.shape[1:]), np.uint64)
    while n > 2:
        third = n // 3
        rest = n - 3 * third
        a, b, c = (column[rest + i * third : rest + (i + 1) * third] for i in range(3))
        half, out = a ^ b, carry[done : done + third]
        np.bitwise_and(a, b, out=out)
        np.bitwise_xor(half, c, out=a)
        half &= c
        out |= half
        n, done = rest + third, done + third
    if n == 2:
        np.bitwise_and(column[0], column[1], out=carry[done])
        column[0] ^= column[1]
    return column[0], carry


def _coarse_sums(index: _Index, queries: np.ndarray) -> np.ndarray:
    """Slices, lowest first, of each query's sums: its factors' sizes times the rows' slices or complements."""
    places, (pieces, _, words) = _places(index, queries), index.planes.shape
    most = max(sum(row) for row in np.abs(queries).tolist()) * ((1 << index.bits) - 1)
    out = np.zeros((max(1, most.bit_length()), len(queries), pieces, words), np.uint64)
    for piece, planes in enumerate(index.planes):
        carry = np.empty((0, len(queries), words), np.uint64)
        for place in range(len(out)):
            column = np.concatenate([carry, planes.take(places[place], axis=0)]) if place < len(places) else carry
            if not len(column):
                carry = column
                continue
            out[place, :, piece], carry = _add(column)
    return out.reshape(len(out), len(queries), -1)


def _top(sums: np.ndarray, live: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Rows with each query's k largest sums and those equal to the last, from the highest slice downward."""
    above, equal = np.zeros((len(k), len(live)), np.uint64), np.tile(live, (len(k), 1))
    for plane in sums[::-1]:
        more = above | equal & plane
        enough = np.bitwise_count(more).sum(axis=1, dtype=np.int64)[:, None] >= k[:, None]
        above, equal = np.where(enough, above, more), equal & np.where(enough, plane, ~plane)
    return above | equal


def _from(sums: np.ndarray, live: np.ndarray, least: list[int]) -> np.ndarray:
    """Rows whose sum is at least the query's own limit."""
    above, equal = np.zeros((len(least), len(live)), np.uint64), np.tile(live, (len(least), 1))
    for place in range(len(sums) - 1, -1, -1):
        plane, wanted = sums[place], np.array([[bool(n >> place & 1)] for n in least])
        above, equal = np.where(wanted, above, above | equal & plane), equal & np.where(wanted, plane, ~plane)
    return above | equal


def _best(own: int, query: np.ndarray, index: _Index, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the query's k best among the rows of a bitmap."""
    rows = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
    rows = rows[index.ids[rows] != own]
    score = index.x[rows] @ query
    best = np.lexsort((index.ids[rows], -score))[:k]
    return index.ids[rows][best], score[best]


def _nearest(own: np.ndarray, queries: np.ndarray, index: _Index, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the index's k best rows for each query.

    The rows with the largest coarse sums give k exact scores. What rounding can change is bounded by the lengths of the
    vectors and of their remainders, so only rows whose coarse sum comes that near to the k-th score are left to compare.
    """
    lengths = _lengths(queries)
    step = lengths / max(index.norm, 1.0) * 2.0**index.shift  # the query's remainder then weighs as much as the rows'
    shift = np.log2(np.maximum(step, 1.0)).astype(np.int64)
    coarse = _coarse(queries, shift[:, None])
    lost = _lengths(queries - (coarse << shift[:, None]))
    error = lost * index.norm + (lengths + lost) * index.lost
    sums = _coarse_sums(index, coarse)
    found = _top(sums, index.live, np.array([k + int((index.ids == i).sum()) for i in own]))
    first = [_best(i, query, index, rows, k) for i, query, rows in zip(own, queries, found, strict=True)]

    least = []
    for (_, score), factors, s, e in zip(first, coarse.tolist(), shift.tolist(), error.tolist(), strict=True):
        # Complements and the smallest coarse value add a constant to every sum.
        constant = sum(abs(f) * ((1 << index.bits) - 1) for f in factors if f < 0) - sum(factors) * index.low
        reach = int((e * (1 + 1e-9) + 1) / 2.0 ** (s + index.shift)) + 2
        least.append(max(0, (int(score[-1]) >> s + index.shift) + constant - reach) if len(score) == k else 0)
    found = _from(sums, index.live, least)
    return [_best(i, query, index, rows, k) for i, query, rows in zip(own, queries, found, strict=True)]


def _search(k: int):
    """Answer the queries of each cell from its rows; both come sorted by cell and width, rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, index = None, [], None
        for batch in batches:
            cell, width, asked, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            change = (np.diff(cell) != 0) | (np.diff(width) != 0) | (asked[1:] != asked[:-1])
            cuts = [0, *(np.flatnonzero(change) + 1), len(ids)] if len(ids) else []
            for lo, hi in zip(cuts, cuts[1:], strict=False):
                x = batch.column(4).slice(lo, hi - lo).flatten().to_numpy().reshape(hi - lo, -1)
                if group != (cell[lo], width[lo]):
                    group, held, index = (cell[lo], width[lo]), [], None
                if not asked[lo]:
                    held.append((ids[lo:hi].copy(), x.copy()))
                    continue
                if held:
                    rows, held = [np.concatenate(part) for part in zip(*held, strict=True)], []
                    index = _index(*rows, k)
                if index:
                    parts = [slice(i, i + TOGETHER) for i in range(0, hi - lo, TOGETHER)]
                    found = [f for part in parts for f in _nearest(ids[lo:hi][part], x[part], index, k)]
                    query_ids = np.repeat(ids[lo:hi], [len(f[0]) for f in found])
                    columns = [query_ids, *(np.concatenate(c) for c in zip(*found, strict=True))]
                    yield pa.record_batch([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the k rows with the largest inner products, itself left out, ties to smaller ids.

    rows and queries: vec_id long and vector array<long>; other columns are ignored. Returns query_id,
    rank (from 1), vec_id and score. Rows are dealt evenly into blocks of up to about BLOCK components, each
    with one bitmap for each upper bit of each component; queries add them up with bitmap arithmetic, take
    the top rows from the highest slice downward and settle those near the boundary by their exact
    products. A block stays in its task while the queries stream past it, so only the queries are copied
    to every block. Blocks are smaller when there would be fewer of them than tasks. Every query meets every
    row, so the work grows with queries times rows; of equal vectors a block compares only those that can be
    among the k best.

    Rows with a null id or vector, or a null component, take no part; a query meets rows of its own
    width only. Fewer than k rows give fewer results. Rows that repeat the query's id are left out
    with it; other repeated rows each count. Repeated queries are answered once. Products must fit 64 bits.
    """

    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        return table.where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL) AND size(vector) > 0")

    # The dealt number is stored with the row, so that a repeated task deals it to the same block.
    number = F.xxhash64(F.monotonically_increasing_id()).alias("number")
    held = usable(rows).select("*", number).checkpoint()
    components = held.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = 1 + components // min(BLOCK, max(SMALLEST, components // tasks))

    def dealt(table: DataFrame, asked: bool, block: Column) -> DataFrame:
        return table.select(block.alias("cell"), F.size("vector").alias("width"), F.lit(asked).alias("asked"), "vec_id", "vector")

    asked = usable(queries).distinct()
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    cells = dealt(held, False, F.pmod("number", F.lit(blocks)).cast("int")).unionByName(dealt(asked, True, every))
    cells = cells.repartitionById(blocks, "cell").sortWithinPartitions("cell", "width", "asked")
    found = cells.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
