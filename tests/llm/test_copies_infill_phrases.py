"""Exact duplicates, fill-in-the-middle and collocations against brute force. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import functions as F

from sparkrecon.llm import collocations, exactdup, infill

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    some = ["", "a", "a b", "a  b", "a\tb", "b a", "é", "é", "日本 語", "🙂 b", "x" * 100_000, "x" * 100_000 + "y"]
    rows = [(i, rng.choice(some)) for i in range(0, 400, 2)]
    rows += [(1000 + i, "one text that a third of all rows share") for i in range(150)]
    rows += [(7, None), (9, " "), (9, " "), (11, "only one"), (None, "a b"), (None, "no id"), (None, "no id")]
    rng.shuffle(rows)
    return rows


def test_exact_duplicates_match_brute_force(spark, texts):
    docs = spark.createDataFrame(texts, DOCS).withColumn("name", F.lit("clash")).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the large group spans ranges
    try:
        got = exactdup.exact_duplicates(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, keep, len(ids), digest) for i in ids]
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(want)
    kept = [(r.text_sha256, r.doc_id) for r in got if r.kept]
    assert sorted(kept, key=str) == sorted({(w[3], w[1]) for w in want}, key=str)


def test_rows_without_their_copies_keep_all_columns(spark):
    rows = [(3, "a  b", 1), (2, "a b", 2), (5, "c", 3), (None, "c", 4)]
    got = exactdup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, keep_id int"))
    assert sorted(r.keep_id for r in got.collect()) == [2, 3, 4]
    assert got.columns == ["doc_id", "text", "keep_id"]


def test_no_documents_have_no_duplicates(spark):
    assert exactdup.exact_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def _infill(i, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * j : 8 * j + 8], 16) for j in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return len(text), "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_infilling_cuts_at_code_points_and_can_be_undone(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices("ab<PSM> é日🙂\n", k=rng.randint(0, 60)))) for i in range(600)]
    rows += [(601, None), (602, ""), (603, "has <M> in it"), (604, "é" * 200_000), (None, "no id"), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n", F.lit("clash")).withColumn("_draw0", F.lit(1)).repartition(3)
    made = infill.fill_in_middle(docs)
    got = made.withColumn("back", infill.restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _infill(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert made.columns == ["doc_id", "text", "_draw0", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert infill.fill_in_middle(docs.limit(0)).collect() == []


def _collocations(rows, longest, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            tokens = tuple(re.findall(r"[^\x20\x09]+", piece))
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tokens[i : i + k] for i in range(len(tokens) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and c >= f[p[i:j]]}
        scored = []
        for p in found.keys() - inside:
            cuts = [(floor(Fraction(1000 * f[p] * n, f[p[:k]] * f[p[k:]])), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("bits", [26, 6])
def test_collocations_match_brute_force(spark, monkeypatch, bits):
    """Also with a sieve so small that it lets nearly everything through."""
    rng = random.Random(11)
    letters = ["a", "B", "c", "d", "é", "the", "of", "\x01", "x y", "🙂"]
    rows = []
    for i in range(300):
        parts = rng.choices([*letters, "new york city", "the the the the the the"], k=rng.randint(0, 40))
        rows.append((rng.choice(["en", "de", None, "und"]), "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for p in parts)))
    rows += [("fr", None), ("fr", ""), ("it", "rare words only"), ("en", "long " * 30_000)] + [("en", "equal rows here")] * 30
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit(1)).repartition(5)
    counts = collocations.phrase_counts
    monkeypatch.setattr(collocations, "phrase_counts", lambda d, longest, least: counts(d, longest, least, bits))
    got = collocations.collocations(docs, least=12, top=60)
    assert sorted(tuple(r) for r in got.collect()) == _collocations(rows, 5, 12, 60)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_frequent_phrases_are_not_returned_by_every_task(spark, monkeypatch):
    """Else the rows to sum up would grow with the tasks times the phrases."""
    rng = random.Random(7)
    some = [f"w{i} v{i} u{i}" for i in range(100)]
    rows = [("en", ", ".join(rng.sample(some, 50))) for _ in range(640)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(32)
    returned, plain = spark.sparkContext.accumulator(0), type(docs).mapInArrow

    def counted(self, func, schema, *args, **kwargs):
        def run(batches):
            for batch in func(batches):
                returned.add(batch.num_rows)
                yield batch

        return plain(self, run if "phrase" in schema else func, schema, *args, **kwargs)

    monkeypatch.setattr(type(docs), "mapInArrow", counted)
    found = {r.phrase: r.n for r in collocations.phrase_counts(docs).collect()}
    assert len(found) == 601
    assert found["w3 v3 u3"] == sum("w3 v3 u3" in text.split(", ") for _, text in rows)
    assert returned.value < 6 * len(found)  # 32 tasks have nearly all of them


def test_language_codes_count_as_words(spark):
    rows = [("de", "de en a"), ("en", "de en a"), ("en", "en de"), ("de", "a de")]
    got = collocations.phrase_counts(spark.createDataFrame(rows, "lang string, text string"), least=1).collect()
    want = Counter()
    for lang, text in rows:
        tokens = text.split()
        want.update((lang, " ".join(tokens[i:j])) for i in range(len(tokens)) for j in range(i + 1, len(tokens) + 1))
        want[lang, ""] += len(tokens)
    assert sorted(tuple(r) for r in got) == sorted((*k, n) for k, n in want.items())


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    n, pair, left, right = 3_000_000_000_019, 700_000_000_003, 900_000_000_001, 800_000_000_017
    counts = [("en", "", n), ("en", "new york", pair), ("en", "new", left), ("en", "york", right)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda d, *_: spark.createDataFrame(counts, "lang string, phrase string, n long"))
    (row,) = collocations.collocations(None).collect()
    assert row.score == 1000 * pair * n // (left * right)
