"""Fill-in-the-middle training texts: a document cut in three and reordered so that a model learns to infill.

Cuts are given in code points while texts are stored as UTF-8. Only the characters of several bytes are
indexed, with the bytes they have beyond one; a binary search there turns a cut into a byte position, and
between them positions are plain arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm import words

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ADDED = "n long, form string, prefix_chars long, middle_chars long, output string"


class CodePoints:
    """Byte positions of code points in a text column, from an index of its characters of several bytes."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = words.text_bytes(texts)
        lead = np.flatnonzero(self.data >= 0xC0)
        first = self.data[lead]
        self.excess = np.append(0, np.cumsum(1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)))
        self.places = lead - self.excess[:-1]  # in code points from the column's beginning
        self.starts = self.offsets - self.excess[np.searchsorted(lead, self.offsets)]
        self.lengths = np.diff(self.starts)

    def bytes_at(self, cuts: np.ndarray) -> np.ndarray:
        """The byte position of one cut in each row, given in code points from the row's beginning."""
        cuts = self.starts[:-1] + cuts
        return cuts + self.excess[np.searchsorted(self.places, cuts)]


def _arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add n, form, cut lengths and output; the last four columns are the draws."""
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    for piece in words.pieces(batches, "text"):
        points = CodePoints(piece.column(piece.schema.get_field_index("text")))
        n = points.lengths
        one, two, keep, swap = (c.to_numpy() for c in piece.columns[-4:])
        one, two = one % (n + 1), two % (n + 1)
        lo, hi = np.minimum(one, two), np.maximum(one, two)
        data, ends = memoryview(points.data), points.offsets
        form, output = [], []
        for start, a, b, end, plain, spm in zip(
            ends[:-1], points.bytes_at(lo), points.bytes_at(hi), ends[1:], keep, swap, strict=True
        ):
            text = bytes(data[start:end])
            if plain or not text or any(m in text for m in marks):
                form.append("plain")
                output.append(text)
                continue
            prefix, middle, suffix = text[: a - start], text[a - start : b - start], text[b - start :]
            parts = (marks[1], suffix, marks[0], prefix) if spm else (marks[0], prefix, marks[1], suffix)
            form.append("spm" if spm else "psm")
            output.append(b"".join((*parts, marks[2], middle)))
        form = pa.array(form, pa.string())
        plain = np.array(form) == "plain"
        added = [pa.array(n), form, pa.array(lo, mask=plain), pa.array(hi - lo, mask=plain), pa.array(output, pa.binary()).cast(pa.string())]
        names = [*piece.schema.names[:-4], *(f.split()[0] for f in _ADDED.split(", "))]
        yield pa.record_batch([*piece.columns[:-4], *added], names=names)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Cut each text at two random code points and put its middle last.

    docs: doc_id, text and any other columns, which stay. Adds (replacing columns of those names) n, the text's
    code points; form; prefix_chars and middle_chars (null if plain); and output:

    * ``psm``: <P>prefix<S>suffix<M>middle
    * ``spm``: <S>suffix<P>prefix<M>middle, for ``spm_percent`` of the cut texts
    * ``plain``: the text as it is, for ``plain_percent`` of the documents, empty texts and texts that hold a marker

    Cuts and forms follow from a digest of the seed and doc_id, so reruns agree, and rows that repeat a
    doc_id are drawn alike. Rows without a doc_id are drawn as if it were empty. A null text counts as
    empty: its output is empty. An empty table gives an empty result. The cut may leave any part empty.
    """
    added = [f.split()[0] for f in _ADDED.split(", ")]
    docs = docs.drop(*added)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    draws[2:] = [(draws[2] % 100 >= 100 - plain_percent).cast("int"), (draws[3] % 100 < spm_percent).cast("int")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    free = "_" * (1 + max(map(len, docs.columns)))  # longer than any name in use
    drawn = docs.select("*", *(d.alias(f"{free}{i}") for i, d in enumerate(draws)))
    return drawn.mapInArrow(_arrange, f"{schema}, {_ADDED}")


def restore(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made an output."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    psm, spm = F.concat(first, middle, second), F.concat(second, middle, first)
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
