"""Document quality by gated attention over passages (multiple-instance learning)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm import words
from sparkrecon.llm.samples import labelled_sample

SAMPLE_DOCS = 6000  # labelled documents to fit on
PASSAGE = 50  # words
HIDDEN = 12
BUCKETS = 64  # that the words of a passage are hashed to
DECAY = 0.01  # pull of the words' weights towards 0, so that chance words count for little


def _byte_classes() -> np.ndarray:
    """One row for each kind of byte: lower case, upper case, digit, full stop or comma, other sign, beyond ASCII, line end."""
    kinds = np.zeros((7, 256), np.int32)
    kinds[0, 0x61:0x7B] = kinds[1, 0x41:0x5B] = kinds[2, 0x30:0x3A] = kinds[5, 0x80:] = kinds[6, 0x0A] = 1
    kinds[3, [ord("."), ord(",")]] = 1
    kinds[4, 0x21:0x7F] = 1 - kinds[:4, 0x21:0x7F].sum(0)
    return kinds


_KINDS = _byte_classes()


def _passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of every passage of PASSAGE words, and its features: measures of its characters and words, and its
    words hashed to BUCKETS signed counts. A text without words has one blank passage."""
    w = words.split(texts)
    number = (np.arange(len(w.row)) - w.first[w.row]) // PASSAGE
    head = np.flatnonzero(np.append(True, (w.row[1:] != w.row[:-1]) | (number[1:] != number[:-1]))[: len(w.row)])
    size = np.diff(np.append(head, len(w.row)))
    lo, hi = w.starts[head], w.ends[head + size - 1]
    length = np.maximum(hi - lo, 1)
    measures = []
    for kind in _KINDS:
        total = np.zeros(len(w.data) + 1, np.int64)
        np.cumsum(kind[w.data], out=total[1:])
        measures.append((total[hi] - total[lo]) / length)
    passage = np.repeat(np.arange(len(head)), size)
    names = w.names[np.lexsort((w.names, passage))]
    fresh = np.append(True, (names[1:] != names[:-1]) | (passage[1:] != passage[:-1]))[: len(names)]
    measures += [np.bincount(passage, fresh, len(head)) / size, np.log(length / size), np.log(size)]
    named = words.mix(w.names)
    bucket, sign = (named >> np.uint64(1)) % np.uint64(BUCKETS), (named & np.uint64(1)) * 2.0 - 1
    counts = np.bincount(passage * BUCKETS + bucket.astype(np.int64), sign, len(head) * BUCKETS).reshape(-1, BUCKETS)
    x = np.hstack([np.stack(measures, 1), counts / np.sqrt(size)[:, None]]).astype(np.float32)
    blank = np.flatnonzero(np.diff(w.first) == 0)
    row = np.append(w.row[head], blank)
    order = np.argsort(row, kind="stable")
    return row[order], np.vstack([x, np.zeros((len(blank), x.shape[1]), np.float32)])[order]


def _forward(model: dict[str, np.ndarray], x: np.ndarray, row: np.ndarray, n: int) -> dict[str, np.ndarray]:
    """Encode passages, weigh them by gated attention and score each document's weighted mean."""
    h = np.tanh(((x - model["mean"]) / model["scale"]) @ model["encode"] + model["bias"])
    t, g = np.tanh(h @ model["look"]), 1 / (1 + np.exp(-h @ model["gate"]))
    force = np.exp(np.clip((t * g) @ model["attend"], -30, 30))
    a = force / np.bincount(row, force, n)[row]
    z = np.stack([np.bincount(row, a * h[:, k], n) for k in range(h.shape[1])], 1)
    score = 1 / (1 + np.exp(-np.clip(z @ model["weigh"] + model["level"], -30, 30)))
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": score}


def _fit(x: np.ndarray, row: np.ndarray, label: np.ndarray, turns: int = 400) -> dict[str, np.ndarray]:
    """Minimise log loss with weight decay by Adam from a fixed start."""
    rng, n, width = np.random.default_rng(0), len(label), x.shape[1]
    shapes = {"encode": (width, HIDDEN), "bias": (HIDDEN,), "look": (HIDDEN, 6), "gate": (HIDDEN, 6), "attend": (6,), "weigh": (HIDDEN,), "level": (1,)}
    model = {k: rng.normal(0, 0.3, s) for k, s in shapes.items()}
    model |= {"mean": x.mean(0), "scale": x.std(0) + 1e-3}
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    scaled = (x - model["mean"]) / model["scale"]
    decay = np.where(np.arange(width) < width - BUCKETS, 0, DECAY)[:, None]
    for turn in range(1, turns + 1):
        f = _forward(model, x, row, n)
        d = (f["score"] - label) / n
        by_h = f["a"][:, None] * d[row, None] * model["weigh"]
        by_force = f["a"] * ((f["h"] - f["z"][row]) @ model["weigh"]) * d[row]
        by_t = by_force[:, None] * model["attend"] * f["g"] * (1 - f["t"] ** 2)
        by_g = by_force[:, None] * model["attend"] * f["t"] * f["g"] * (1 - f["g"])
        by_h = (by_h + by_t @ model["look"].T + by_g @ model["gate"].T) * (1 - f["h"] ** 2)
        slopes = {
            "encode": scaled.T @ by_h + decay * model["encode"], "bias": by_h.sum(0), "look": f["h"].T @ by_t, "gate": f["h"].T @ by_g,
            "attend": (f["t"] * f["g"]).T @ by_force, "weigh": f["z"].T @ d, "level": d.sum(keepdims=True),
        }
        for k, slope in slopes.items():
            first[k], second[k] = 0.9 * first[k] + 0.1 * slope, 0.99 * second[k] + 0.01 * slope**2
            model[k] = model[k] - 0.03 * (first[k] / (1 - 0.9**turn)) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-8)
    return model


def _collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in words.pieces(batches, "text"):
        row, x = _passages(piece.column(1))
        ends = np.searchsorted(row, np.arange(piece.num_rows + 1))
        held = [x[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
        yield pa.record_batch([piece.column(2), pa.array(held, pa.binary())], names=["label", "passages"])


def fit_quality(docs: DataFrame, labels: DataFrame, learn: str = "true") -> dict[str, np.ndarray] | None:
    """Fit on at most SAMPLE_DOCS documents whose ``quality`` is known and whose doc_id meets ``learn``.

    Returns None if there is no such document.
    """
    rows = labelled_sample(docs, labels, "quality", SAMPLE_DOCS, learn)
    rows = rows.mapInArrow(_collect, "label int, passages binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.label, r.passages))  # the same start and order whatever task ends first
    held = [np.frombuffer(r.passages, np.float32).reshape(-1, len(_KINDS) + 3 + BUCKETS) for r in rows]
    return _fit(np.concatenate(held), np.repeat(np.arange(len(held)), [len(x) for x in held]), np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """The probability that each whole text is of good quality, and the weight of its most telling passage.

    docs: doc_id, text; other columns are ignored. Returns doc_id, score and top_weight. Null, empty and
    blank texts are scored as one blank passage; without a model every score is 0.5. Repeated rows each
    get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches, "text"):
            score, top = np.full(piece.num_rows, 0.5), np.ones(piece.num_rows)
            if model is not None:
                row, x = _passages(piece.column(1))
                found = _forward(model, x, row, piece.num_rows)
                score, top = found["score"], np.maximum.reduceat(found["a"], np.searchsorted(row, np.arange(piece.num_rows)))
            yield pa.record_batch([piece.column(0), pa.array(score), pa.array(top)], names=["doc_id", "score", "top_weight"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, score double, top_weight double")
