"""Language identification by compression: the language whose sample text helps most wins."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCS = 200  # documents of each language that its dictionary may draw on
DICTIONARY_BYTES = 60_000
PIECES = 5  # pieces that a long document gives to the dictionary
LEVEL = 6
PART = 500  # bytes compressed at a time, so that the dictionary and not the text's own repeats decides

_WORD = re.compile(r"[^\W\d_]")  # letters, but also characters such as ½
#: ASCII letters in lower case, bytes of other characters as they are, anything else a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _WORD.finditer(text))


def _plain(text: str) -> bytes:
    return b" ".join(text.encode("utf-8", "replace").translate(_PLAIN).split())


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Sample text of each language, at most DICTIONARY_BYTES: docs has doc_id, text and lang.

    Takes the documents with the smallest hashes of their ids, at most SAMPLE_DOCS for each language, so
    a rerun learns the same. Rows with a null text or lang are left out.
    """
    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", F.xxhash64("doc_id").alias("h"))
    ranked = usable.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h", "doc_id")))
    picked = ranked.where(f"n <= {SAMPLE_DOCS}").select("doc_id", "lang").collect()
    ids = docs.sparkSession.createDataFrame([(r.doc_id,) for r in picked], "doc_id long").distinct()
    # A long document gives its share of the dictionary in PIECES pieces, evenly spaced over the whole text.
    size = DICTIONARY_BYTES // 50 // PIECES
    spread = f"transform(sequence(0, {PIECES - 1}), i -> substring(text, 1 + int(i * (length(text) - {size}) / {PIECES - 1}), {size}))"
    share = F.expr(f"if(length(text) <= {size * PIECES}, text, array_join({spread}, ' '))")
    texts = docs.join(F.broadcast(ids), "doc_id").where("text IS NOT NULL AND lang IS NOT NULL")
    texts = texts.select("lang", "doc_id", share.alias("text"))
    found: dict[str, list[bytes]] = {}
    for r in sorted(texts.collect(), key=lambda r: (r.lang, r.doc_id, r.text)):
        found.setdefault(r.lang, []).append(_plain(r.text))
    return {lang: b"\n".join(parts)[:DICTIONARY_BYTES] for lang, parts in found.items()}


def sizes(text: bytes, compressors: dict[str, zstandard.ZstdCompressor]) -> dict[str, int]:
    parts = [text[i : i + PART] for i in range(0, len(text), PART)]
    return {lang: sum(len(c.compress(p)) for p in parts) for lang, c in compressors.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.02) -> DataFrame:
    """The language under whose dictionary each whole text compresses smallest.

    docs: doc_id, text; other columns are ignored. Returns doc_id, lang_pred, score and reliable. score is
    1 minus half the ratio of the smallest size to the next; reliable is false where the next is within
    ``margin`` of the smallest, so callers can reject narrow decisions. Ties go to the first language in
    order. A text that is null or has no letter is ``und`` with score 0, as is every text when there are no
    dictionaries. Repeated rows each get a row.
    """
    dictionaries = dict(sorted(dictionaries.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = {}
        for lang, content in dictionaries.items():
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(
                dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False
            )
        for batch in batches:
            rows = []
            for text in (t.as_py() for t in batch.column(1)):
                if not text or not compressors or not _has_letter(text):
                    rows.append(("und", 0.0, False))
                    continue
                best = sorted((n, lang) for lang, n in sizes(_plain(text) or b" ", compressors).items())
                ratio = best[0][0] / best[1][0] if len(best) > 1 else 0.0
                rows.append((best[0][1], 1 - ratio / 2, ratio <= 1 - margin))
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "lang_pred", "score", "reliable"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double, reliable boolean")
