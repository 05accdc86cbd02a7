"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, learn: str = "true") -> DataFrame:
    """At most ``size`` labelled documents: doc_id, text and label.

    docs: doc_id, text; labels: doc_id and the label column. ``learn`` is an SQL condition on doc_id that
    a document must meet. Documents are picked by a hash of their id, so a rerun picks the same. Rows with
    a null id, text or label are left out. The ids come to the driver, at most ``size`` of them.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IS NOT NULL")
    usable = usable.where(learn).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).collect()
    picked = docs.sparkSession.createDataFrame([(r.doc_id, r.label) for r in picked], "doc_id long, label int")
    return docs.select("doc_id", F.col("text").cast("string")).where("text IS NOT NULL").join(F.broadcast(picked), "doc_id")
