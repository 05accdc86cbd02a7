"""Corpus jobs over a folder of tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.llm import (
    collocations,
    decontaminate,
    exactdup,
    html,
    infill,
    langid,
    licenses,
    mixing,
    quality,
    simhash,
    substrings,
    topk,
    toxicity,
)


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of each document once passages of 20 words that stood earlier are removed."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    return substrings.remove_repeated_passages(docs, window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages standing in documents."""
    return decontaminate.benchmark_overlaps(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = html.extract_main_text(_read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 rows of largest integer inner product for every hundredth vector."""
    x = F.transform(F.col("embedding"), lambda v: v.cast("double"))
    usable = "embedding IS NOT NULL AND NOT exists(embedding, v -> v IS NULL OR isnan(v) OR abs(v) = double('Infinity'))"
    rows = _read(spark, tables_dir, "embeddings").where(usable)
    rows = rows.select("vec_id", F.transform(x, lambda v: F.floor(v * 1024).cast("long")).alias("vector"))
    found = topk.top_inner_products(rows, rows.where("vec_id % 100 = 0"), k=10)
    return found.select("query_id", "rank", "vec_id", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan_licenses(_read(spark, tables_dir, "documents"))
    joined = [F.array_join(c, ",").alias(name) for c, name in (("base", "base_labels"), ("labels", "labels"))]
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", *joined, "score", "notices")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = "crc32(cast(cast(doc_id AS string) AS binary)) % 3 = 1"
    model = quality.fit_quality(docs, _read(spark, tables_dir, "labels"), learn=f"NOT ({held_out})")
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document and whether it is toxic."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _read(spark, tables_dir, "labels")))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = "crc32(cast(cast(doc_id AS string) AS binary)) % 4 = 2"
    found = langid.identify_language(docs, langid.learn_dictionaries(docs.where(f"NOT ({held_out})")))
    return found.select("doc_id", F.expr(held_out).alias("held_out"), "lang_pred", "score", "reliable")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle=4, distance=4)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2, 3 in turn, takes of every document."""
    mixed = mixing.mix_sources(_read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle form and of the text rebuilt from it."""
    made = infill.fill_in_middle(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = infill.restore(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return exactdup.exact_duplicates(_read(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language."""
    return collocations.collocations(_read(spark, tables_dir, "documents"))
