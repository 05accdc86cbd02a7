"""Toxicity grades by cumulative-link ordinal regression over sparse text features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm import words
from sparkrecon.llm.samples import labelled_sample

SAMPLE_DOCS = 20_000  # labelled documents to fit on
FEATURES = 4096  # most telling features that get a weight
LEAST = 3  # toxic documents that a feature must occur in
STEMS = (3, 4, 5)  # bytes of a word's beginning that are features beside the whole word
GRADES = 4  # clean, mild, harmful, severe


@dataclass
class Toxicity:
    """Weights shared by all thresholds: P(grade > k) = sigmoid(weights . features - cuts[k])."""

    features: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def above(self, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.cuts[None, :] - total[:, None], -40, 40)))


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and name of every word, then of the words' stems of each size, with repeats."""
    w = words.split(texts, words.ALNUM_BREAK, lower=True)
    yield w.row, w.names
    for size in STEMS:
        yield w.row, words.byte_names(w.data, w.starts, np.minimum(w.starts + size, w.ends)) ^ np.uint64(size)


def _collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in words.pieces(batches, "text"):
        parts = [(np.searchsorted(row, np.arange(piece.num_rows + 1)), name) for row, name in _features(piece.column(1))]
        held = [
            np.unique(np.concatenate([name[ends[r] : ends[r + 1]] for ends, name in parts])).tobytes()
            for r in range(piece.num_rows)
        ]
        yield pa.record_batch([piece.column(2), pa.array(held, pa.binary())], names=["label", "names"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of a batch each feature occurs."""
    for batch in batches:
        held = [np.frombuffer(x.as_py(), np.uint64) for x in batch.column(1)]
        name, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_inverse=True)
        toxic = np.repeat(batch.column(0).to_numpy() > 0, [len(x) for x in held])
        counts = [pa.array(np.bincount(at[side], minlength=len(name))) for side in (toxic, ~toxic)]
        yield pa.record_batch([pa.array(name.view(np.int64)), *counts], names=["name", "bad", "good"])


def _find(features: np.ndarray):
    """Each document's label, number of features, and which of the chosen ones it holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x.as_py(), np.uint64) for x in batch.column(1)]
            found = [np.flatnonzero(np.isin(features, x, assume_unique=True)) for x in held]
            columns = [batch.column(0), pa.array([len(x) for x in held]), pa.array(found, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["label", "size", "found"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Toxicity:
    """Fit on at most SAMPLE_DOCS documents whose ``toxic`` label is known.

    Features that stand out in toxic documents are chosen by their log odds. Labels only tell toxic from
    clean, so toxic documents are graded by the share of telling features among their own, in equal thirds: a long
    text is not severe for its length. Without any toxic or any clean document the model finds nothing toxic.

    Features are counted in tasks; only those of LEAST toxic documents or more, and where the chosen ones occur, come to the
    driver.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_DOCS).mapInArrow(_collect, "label int, names binary").checkpoint()
    sides = {r.bad: r.n for r in sample.groupBy((F.col("label") > 0).alias("bad")).agg(F.count("*").alias("n")).collect()}
    if len(sides) < 2:
        return Toxicity(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, 40.0))
    counts = sample.mapInArrow(_count, "name long, bad long, good long").groupBy("name").agg(F.sum("bad"), F.sum("good"))
    name, bad, good = (c.to_numpy() for c in counts.toDF("name", "bad", "good").where(f"bad >= {LEAST}").toArrow().columns)
    by = np.argsort(name.view(np.uint64))
    name, bad, good = name.view(np.uint64)[by], bad[by], good[by]
    odds = np.log((bad + 0.5) / (sides[True] + 1)) - np.log((good + 0.5) / (sides[False] + 1))
    sure = odds / np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))
    chosen = np.sort(np.argsort(-sure, kind="stable")[:FEATURES])
    name = name[chosen[sure[chosen] > 3]]

    rows = sample.mapInArrow(_find(name), "label int, size long, found array<long>").toArrow()
    found, toxic = rows["found"].combine_chunks(), rows["label"].to_numpy() > 0
    n = found.value_lengths().to_numpy()
    share = n / np.maximum(1, rows["size"].to_numpy())
    thirds = np.quantile(share[toxic], np.arange(1, GRADES - 1) / (GRADES - 1))
    grade = np.where(toxic, 1 + np.searchsorted(thirds, share, "left"), 0)
    return _fit(name, np.repeat(np.arange(len(n)), n), found.flatten().to_numpy(), grade)


def _fit(features: np.ndarray, row: np.ndarray, of: np.ndarray, grade: np.ndarray, turns: int = 800) -> Toxicity:
    """Maximum likelihood with a small ridge penalty, by Adam; cuts stay in order through their gaps."""
    n, model = len(grade), Toxicity(features, np.zeros(len(features)), np.zeros(GRADES - 1))
    value = np.concatenate([np.zeros(len(features)), [1.0], np.zeros(GRADES - 2)])
    first, second = np.zeros_like(value), np.zeros_like(value)
    for turn in range(1, turns + 1):
        model.weights, gaps = value[: len(features)], value[len(features) :]
        model.cuts = np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))
        p = np.hstack([np.ones((n, 1)), model.above(np.bincount(row, model.weights[of], n)), np.zeros((n, 1))])
        rows = np.arange(n)
        here = np.maximum(p[rows, grade] - p[rows, grade + 1], 1e-9)
        slope = p * (1 - p)
        by_cut = np.zeros((n, GRADES + 1))  # of the loss, by each threshold's argument
        by_cut[rows, grade] -= slope[rows, grade] / here
        by_cut[rows, grade + 1] += slope[rows, grade + 1] / here
        total, cuts = by_cut.sum(1) / n, -by_cut[:, 1:-1].sum(0) / n
        gradient = np.concatenate([
            np.bincount(of, total[row], len(features)) + 1e-5 * model.weights,
            [cuts.sum()],
            [np.exp(gaps[k]) * cuts[k:].sum() for k in range(1, len(gaps))],
        ])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        value = value - 0.05 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    return model


def _score(texts: pa.Array, model: Toxicity) -> np.ndarray:
    """P(grade > k) for each row and threshold; a feature counts once a document."""
    found = [np.zeros(0, np.int64)]
    likely = np.zeros(1 << 20, bool)  # most names end at this table
    likely[model.features & np.uint64(len(likely) - 1)] = True
    for row, name in _features(texts) if len(model.features) else ():
        near = np.flatnonzero(likely[name & np.uint64(len(likely) - 1)])
        row, name = row[near], name[near]
        at = np.minimum(np.searchsorted(model.features, name), len(model.features) - 1)
        hit = model.features[at] == name
        found.append(row[hit] * len(model.features) + at[hit])
    row, at = np.divmod(np.unique(np.concatenate(found)), max(1, len(model.features)))
    total = np.bincount(row, model.weights[at], len(texts))
    return model.above(total)


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """Each document's expected severity and whether it is toxic.

    docs: doc_id, text; other columns are ignored. Returns doc_id, severity (the expected grade, from 0 to
    GRADES - 1, by how dense telling words stand) and toxic (a grade above 0 is likelier than not). Null and empty texts have no features
    and get the severity of a text without telling words. Repeated rows each get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches, "text"):
            above = _score(piece.column(1), model)
            columns = [piece.column(0), pa.array(above.sum(1)), pa.array(above[:, 0] >= 0.5)]
            yield pa.record_batch(columns, names=["doc_id", "severity", "toxic"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, severity double, toxic boolean")


def drop_toxic(docs: DataFrame, model: Toxicity) -> DataFrame:
    """The documents that ``score_toxicity`` does not call toxic, with all their columns.

    Null and empty texts have no telling words and stay, as do rows that repeat a clean one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches, "text"):
            above = _score(piece.column(piece.schema.get_field_index("text")), model)
            yield piece.filter(pa.array(above[:, 0] < 0.5))

    return docs.mapInArrow(run, docs.schema)
