"""Prepare a training corpus from ``documents``: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, tables_dir) and returns what it keeps, with the columns of documents; the
last adds how many words the mix takes of each document. Between stages the documents are written as
Parquet, so a lost executor repeats only the tasks of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.llm import decontaminate, mixing, simhash, substrings, toxicity


def toxicity_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents called toxic by a model fitted on the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates.

    Rows that repeat an id stay once for each text; rows without an id stay, as they cannot be told apart.
    """
    groups = simhash.near_duplicates(docs, shingle=4, distance=4)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    found = docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").dropDuplicates(["doc_id", "text"])
    return found.unionByName(docs.where("doc_id IS NULL"))


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words that stand earlier in the corpus; a document may be left empty."""
    cut = substrings.remove_repeated_passages(docs, window=20)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def benchmark_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add size, source_size, target and taken: the words that the mix takes of each document."""
    docs = docs.drop("size", "source_size", "target", "taken", "first_slot")
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "source", "text"))  # equal rows are taken alike
    mixed = mixing.mix_sources(keyed, keep=("_row",)).drop("doc_id", "source").dropDuplicates(["_row"])
    return keyed.join(mixed.hint("merge"), "_row").drop("_row")


STAGES = [
    ("toxicity", toxicity_filter),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_filter),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a table under the checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    folder = f"{folder}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
