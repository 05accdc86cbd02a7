"""Words of Arrow text columns as NumPy arrays: where they stand and a 64-bit name for each.

Names depend on a word's bytes alone, so every task and every run gives equal words equal names.
All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = 1 << 20  # bytes (or words) hashed at a time, which bounds the working arrays
PIECE = 4 << 20  # bytes of text handled at a time
_BASE = 0x9E3779B97F4A7C15

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True  # words end at ASCII white space
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32  # A-Z only
ALNUM_BREAK = np.ones(256, bool)  # words of lower-case letters, digits and anything beyond ASCII
ALNUM_BREAK[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the SplitMix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.ones(size, np.uint64), np.ones(size, np.uint64)
    up[1:], down[1:] = np.uint64(_BASE), np.uint64(inverse)
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def range_names(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """A name for each range values[lo:hi]; equal contents give equal names. lo must not fall."""
    out = np.zeros(len(lo), np.uint64)
    i = 0
    while i < len(lo):
        j = max(i + 1, int(np.searchsorted(lo, lo[i] + STEP, "left")))
        first, last = int(lo[i]), int(hi[i:j].max())
        size = STEP * 2
        while size < last - first + 1:
            size *= 2
        up, down = _powers(size)
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum(values[first:last] * up[: last - first], out=total[1:])
        out[i:j] = (total[hi[i:j] - first] - total[lo[i:j] - first]) * down[lo[i:j] - first]
        i = j
    return mix(out + (hi - lo).astype(np.uint64) * np.uint64(_BASE))


def byte_names(data: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """A name for each byte range data[lo:hi]."""
    return range_names(_LETTER[data], lo, hi) if len(lo) else np.zeros(0, np.uint64)


@dataclass
class Words:
    """The words of some rows of text: byte range, row and name of each; first[r] is row r's first."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    first: np.ndarray
    names: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column without its nulls' contents, and each row's offsets in them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split(texts: pa.Array, breaks: np.ndarray = SPACE, lower: bool = False, names: bool = True) -> Words:
    """Split every row of a text column into words (a null row has none)."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]  # a row's end also ends its last word
    begins[edge] = inside[1:-1][edge]
    stops[edge - 1] = inside[1:-1][edge - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets, "left")
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    named = byte_names(data, starts, ends) if names else np.zeros(len(starts), np.uint64)
    return Words(data, offsets, starts, ends, row, first, named)


def binary_names(values: pa.Array) -> np.ndarray:
    """A name for each value of a large binary column without nulls."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return byte_names(data, offsets[:-1], offsets[1:])


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows, so that each piece holds about PIECE bytes of text or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        part = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64)) // PIECE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(lo, hi - lo)
