"""Corpus operators against brute force, exact expectations or held-out accuracy.

All texts are made up for the tests.
"""

import heapq
import random
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from sparkrecon.llm import decontaminate, html, langid, licenses, mixing, quality, simhash, substrings, topk, toxicity

DOCS = "doc_id long, text string"


def _prose(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Unique prose, copies, a passage that many share, runs, periods, blanks, nulls and a very long text."""
    shared, rng = _prose("shared", 60), random.Random(7)
    rows = [(i, _prose(i, rng.randint(1, 300))) for i in range(60)]
    rows += [(100 + i, f"{_prose(100 + i, 30)}\n{shared}  {_prose(200 + i, 25)}") for i in range(15)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(12)]
    near = rows[5][1].split()
    rows += [(400 + i, " ".join(near[:i] + ["changed"] + near[i + 1 :])) for i in range(20)]
    rows += [(500, None), (501, ""), (502, " \t\n"), (503, "same " * 500), (504, "one two three " * 90), (505, _prose("long", 60_000))]
    rows += [(506, "É ÀB c d"), (507, "same " * 30)]
    return rows


def _brute_passages(rows, k):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        tokens = (text or "").encode().split()
        covered = [False] * len(tokens)
        for j in range(len(tokens) - k + 1):
            gram = tuple(tokens[j : j + k])
            if gram in seen:
                covered[j : j + k] = [True] * k
            seen.add(gram)
        out[i] = (len(tokens), sum(covered), [t for t, c in zip(tokens, covered, strict=True) if not c])
    return out


def test_repeated_passages_match_brute_force(spark, texts):
    docs = spark.createDataFrame(texts, DOCS).withColumn("ranges", F.lit(1)).repartition(5)
    found = substrings.remove_repeated_passages(docs)
    got = {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in found.collect()}
    assert got == _brute_passages(texts, 20)
    assert found.columns == ["doc_id", "text", "ranges", "n_words", "n_removed"]


def test_rows_repeating_an_id_count_as_one_document(spark):
    text = _prose(1, 50)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], DOCS)
    got = sorted((str(r.doc_id), r.n_removed) for r in substrings.remove_repeated_passages(docs).collect())
    assert got == [("1", 0), ("1", 0), ("2", 50), ("None", 0)]


def test_windows_around_one_phrase_are_told_apart_by_whole_names(monkeypatch):
    """With names that differ in their upper half only, as some among millions of windows do."""
    whole, phrase = substrings.words.range_names, _prose("phrase", 18)
    monkeypatch.setattr(substrings.words, "range_names", lambda *x: whole(*x) & np.uint64(0xFFFFFFFF00000000))
    rows = [{"doc_id": i, "text": f"{_prose(i, 5)} {phrase} {_prose(100 + i, 5)}"} for i in range(20)]
    rows.append({"doc_id": 20, "text": rows[3]["text"]})
    batches = [b for row in rows for b in substrings._symbols(20)(iter([pa.RecordBatch.from_pylist([row])]))]
    symbols = pa.Table.from_batches(batches).sort_by([(k, "ascending") for k in ("key", "doc_id", "span")])
    found = [r for b in substrings._verify(iter(symbols.combine_chunks().to_batches())) for r in b.to_pylist()]
    assert {r["doc_id"] for r in found} == {20} and sum(r["n"] for r in found) == 9


@pytest.mark.parametrize("block", [4096, 3])
def test_near_duplicate_groups_match_brute_force(spark, texts, block):
    def bits(text):
        tokens = (text or "").encode().lower().split()
        grams = [b" ".join(tokens[j : j + 4]) for j in range(max(1, len(tokens) - 3))] if tokens else []
        hashes = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], np.uint64)
        return sum(1 << b for b in range(64) if int((hashes >> np.uint64(b) & np.uint64(1)).sum()) * 2 > len(hashes))

    marks, group = {i: bits(t) for i, t in texts}, {}
    for i in sorted(marks):
        stack = [] if i in group else [i]
        while stack:
            node = stack.pop()
            if node not in group:
                group[node] = i
                stack += [j for j in marks if j not in group and (marks[j] ^ marks[node]).bit_count() <= 4]
    got = simhash.near_duplicates(spark.createDataFrame(texts, DOCS), block=block).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{marks[i]:016x}", group[i]) for i in marks}


@pytest.mark.parametrize("hot", [0, 5, 1 << 16])
def test_windows_of_frequent_phrases_are_compared_by_their_names(monkeypatch, hot):
    """Many different windows around one phrase, some repeated, whether or not they are dealt out again."""
    monkeypatch.setattr(substrings, "HOT", hot)
    phrase = _prose("phrase", 18)
    rows = [(i, f"{_prose(i % 40, 5)} {phrase} {_prose(i % 30, 5)}") for i in range(300)]
    symbols = pa.Table.from_batches(substrings._symbols(20)(iter([pa.record_batch([*zip(*rows)], names=["doc_id", "text"])])))
    symbols = symbols.sort_by([("key", "ascending"), ("doc_id", "ascending"), ("span", "ascending")]).combine_chunks()
    passed = pa.Table.from_batches(substrings._verify(iter(symbols.to_batches(max_chunksize=7))))
    assert (passed["name"].null_count < len(passed)) == (hot < 1 << 16)
    order = [("name", "ascending"), ("doc_id", "ascending"), ("at", "ascending")]
    nulls, named = (passed.filter(pc.is_null(passed["name"])), passed.filter(pc.is_valid(passed["name"])).sort_by(order))
    later = substrings._later(iter([*nulls.to_batches(), *named.combine_chunks().to_batches(max_chunksize=7)]))
    got, seen, want = set(), set(), set()
    for r in pa.Table.from_batches(later).to_pylist():
        got |= {(r["doc_id"], r["at"] + k) for k in range(r["n"])}
    for i, text in rows:
        tokens = text.split()
        for k in range(len(tokens) - 19):
            gram = tuple(tokens[k : k + 20])
            want |= {(i, k)} if gram in seen else set()
            seen.add(gram)
    assert got == want


def test_benchmark_passages_with_replaced_words_are_found(spark):
    item, other = _prose("item", 30), _prose("other", 12)
    words = item.split()
    for i in (4, 11, 19, 26):
        words[i] = "replaced"
    docs = [(1, f"{_prose(1, 80)} {item.upper()}."), (2, f"{' '.join(words)} {_prose(2, 9)}"), (3, _prose(3, 400)),
            (4, " ".join(item.split()[:15])), (5, None), (6, ""), (None, other)]
    docs = spark.createDataFrame(docs, DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "a b")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.n_matched) for r in decontaminate.benchmark_overlaps(docs, benchmark).collect()}
    assert got == {(1, 7, 80, 30), (2, 7, 0, 26), (None, 8, 0, 12)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}


@pytest.mark.parametrize("chars", [8_000_000, 60])
def test_short_benchmark_items_are_found_word_for_word(spark, monkeypatch, chars):
    """With the benchmark in one part and in several."""
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", chars)
    items = [(1, "Blue whale?"), (2, "yes"), (3, "!"), (4, _prose("item", 30)), (5, "one two three four"), (6, _prose("more", 25))]
    docs = [(1, "a blue  whale, a BLUE whale"), (2, "Yes."), (3, "whale blue"), (4, f"x {items[3][1]}"), (5, "one two three"), (6, None), (7, "")]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r) for r in decontaminate.benchmark_overlaps(docs, items).collect())
    assert got == [(1, 1, 1, 2, 2), (1, 1, 4, 2, 2), (2, 2, 0, 1, 1), (4, 4, 1, 30, 30)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [1, 3, 5, 6, 7]


def test_whole_benchmark_items_match_brute_force():
    """Among texts of few different words, each item found or not found as a plain search tells."""
    rng = random.Random(11)
    items = [" ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 9))) for _ in range(80)]
    docs = [" ".join(rng.choices("abcdefghijkl", k=60)) + " . " + rng.choice(items) for _ in range(60)] + ["", "a " * 400]
    w = decontaminate.words.split(pa.array(docs), decontaminate.words.ALNUM_BREAK, lower=True)
    rows = decontaminate._overlaps(w, decontaminate._index(list(range(80)), items), 1.0, 99)
    plain = [" ".join(d.replace(".", "").split()) for d in docs]
    assert {(d, i) for d, i in rows[:, :2].tolist()} == {(d, i) for d, x in enumerate(plain) for i, y in enumerate(items) if f" {y} " in f" {x} "}


def test_openings_that_many_benchmark_items_share_are_passed_quickly():
    opening = "which of the following statements about the passage is the most accurate"
    index = decontaminate._index(list(range(2000)), [f"{opening} {_prose(i, 30)}" for i in range(2000)])
    docs = pa.array([f"{_prose(5000 + i, 20)} {opening} {_prose(9000 + i, 60)}" for i in range(100)])
    w = decontaminate.words.split(docs, decontaminate.words.ALNUM_BREAK, lower=True)
    begin = time.monotonic()
    assert len(decontaminate._overlaps(w, index, 0.8, 20)) == 0
    assert time.monotonic() - begin < 5


def test_parts_of_benchmark_items_and_items_with_added_or_missing_words_are_found(spark):
    long, short = _prose("long item", 200).split(), _prose("short item", 30).split()
    before, after = _prose(1, 40), _prose(2, 40)
    docs = {1: long[50:150], 2: [*short[:15], "added", *short[15:]], 3: short[:14] + short[15:], 4: long[50:69],
            5: [*long[:30], *_prose(3, 50).split(), *long[100:130]], 6: [*short[:3], "added", *short[3:]]}
    docs = spark.createDataFrame([(i, f"{before} {' '.join(x)} {after}") for i, x in docs.items()], DOCS)
    benchmark = spark.createDataFrame([(7, " ".join(long)), (8, " ".join(short))], "item_id long, text string")
    got = sorted(tuple(r) for r in decontaminate.benchmark_overlaps(docs, benchmark).collect())
    assert got == [(1, 7, 40, 100, 100), (2, 8, 40, 31, 30), (3, 8, 40, 29, 29), (5, 7, 40, 30, 30), (5, 7, 120, 30, 30), (6, 8, 40, 31, 30)]
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()] == [4]


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>"</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies, a long notice that goes on and on for quite a while.</div>
    <article><h1>A &amp; B</h1><p><b>First   long paragraph with many words to read.<br>Next
    line<p>Short.</p></article><section class="comments"><p>A reader says a lot of things here, too.</p></section>
    <form>Sign up</form><footer>&copy; Someone</footer></body></html>"""
    assert html.main_text(page) == "A & B\nFirst long paragraph with many words to read. Next line\nShort."
    assert [html.main_text(x) for x in (None, "", "<p>", "<div></div>")] == ["", "", "", ""]


@pytest.mark.parametrize("holder", ["article", "main", "div", "body"])
def test_main_text_keeps_short_parts_of_the_article(holder):
    long = [_prose(i, 100) for i in range(16)]
    cells = "".join(f"<tr><td>{i}</td><td>{i * i}</td></tr>" for i in range(6))
    before, after = ("".join(f"<p>{x}</p>" for x in part) for part in (long[:8], long[8:]))
    page = f"{before}<table>{cells}</table>{after}"
    expected = [*long[:8], *(str(x) for i in range(6) for x in (i, i * i)), *long[8:]]
    if holder != "body":
        page = f"<div><h1>Head</h1></div>{page}<section><p>In short.</p><p>The end.</p></section>"
        expected = ["Head", *expected, "In short.", "The end."]
    page = f"<{holder}>{page}</{holder}>"
    assert html.main_text(page).split("\n") == expected


STORY = "A paragraph of the story with many words in it that people read. " * 3
READER = "A reader of the page has a lot to say about all of this as well. " * 3


@pytest.mark.parametrize(
    "page",
    [
        "<article><header class='entry-header'>{story}</header></article>",
        "<div class='post'><header class='entry-header'><h1>Head</h1></header>{rest}</div>",
        "<div class='elementor-widget'>{story}</div>",
        "<div class='content with-sidebar'>{story}</div><div class='left-sidebar'><p>{reader}</p></div>",
        "<form>{story}<div class='sidebar'><p>{reader}</p></div></form>",
        "<div class='post'>{story}</div><div class='comments'>{long}</div>",
        "<div class='widget'>{story}</div><form><p>Sign up for all the news</p></form>",
    ],
)
def test_class_names_are_only_hints(page):
    """Articles in oddly named holders stay; real sidebars and comments go, also when longer than the article."""
    rest = f"<p>{STORY}</p>" * 4
    body = page.format(story=f"<h1>Head</h1>{rest}", rest=rest, reader=READER, long=f"<p>{READER}</p>" * 9)
    found = html.main_text(f"<body><nav><a href=x>Home</a></nav>{body}<footer>&copy; Someone</footer></body>")
    assert found.split("\n") == ["Head", *[STORY.strip()] * 4]


def test_deeply_nested_pages_take_seconds():
    begin = time.monotonic()
    assert html.main_text("<div>" * 100_000 + "deep text" + "</section></p>" * 1000 + "</div>" * 100_000) == "deep text"
    assert time.monotonic() - begin < 30


def test_characters_that_only_look_like_letters_tell_no_language(spark):
    docs = spark.createDataFrame([(1, "½ ² Ⅷ 12"), (2, "½ é")], DOCS)
    found = langid.identify_language(docs, {"fr": b"\xc3\xa9t\xc3\xa9"}).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "fr"}


@pytest.mark.parametrize("smallest", [1 << 18, 500])
def test_top_inner_products_match_brute_force(spark, monkeypatch, smallest):
    """With one index block and with several."""
    monkeypatch.setattr(topk, "SMALLEST", smallest)
    rng = np.random.default_rng(3)
    rows = [(i, [int(v) for v in rng.integers(-900, 900, 8)]) for i in range(300)]
    rows += [(1000 + i, rows[i][1]) for i in range(20)] + [(2000, None), (2001, [1, None]), (2002, [5, 5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_inner_products(table, table.where("vec_id % 50 = 0")).collect()}
    usable, want = [(i, v) for i, v in rows if v and len(v) == 8], {}
    for i, q in usable:
        if i % 50 == 0:
            best = heapq.nsmallest(10, ((-sum(a * b for a, b in zip(q, v, strict=True)), j) for j, v in usable if j != i))
            want |= {(i, k): (j, -s) for k, (s, j) in enumerate(best, 1)}
    assert got == want


def _search_one_block(ids, x, asked, queries, k):
    """Answers of one index block: per query the ids and scores, best first."""
    parts = [(False, ids, x), (True, asked, queries)]
    batches = [
        pa.RecordBatch.from_pydict({
            "cell": np.zeros(len(i), np.int32), "width": np.full(len(i), v.shape[1], np.int32), "asked": np.full(len(i), flag),
            "vec_id": i, "vector": pa.ListArray.from_arrays(np.arange(len(i) + 1, dtype=np.int32) * v.shape[1], v.ravel()),
        })
        for flag, i, v in parts
    ]
    found = {int(i): [] for i in asked}
    for batch in topk._search(k)(iter(batches)):
        for query, row, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found[query].append((row, score))
    return found


@pytest.mark.parametrize("kind", ["plain", "one long row", "few vectors", "all equal", "mostly zero", "positive", "large"])
def test_index_block_matches_brute_force(kind):
    rng = np.random.default_rng(len(kind))
    for n, width in ((1, 3), (9, 1), (64, 5), (2500, 12)):
        x = rng.integers(-900, 901, (n, width))
        if kind == "one long row":
            x[0] *= 100_000
        elif kind in ("few vectors", "all equal"):
            x = x[rng.integers(0, 3 if kind == "few vectors" and n > 3 else 1, n)]
        elif kind == "mostly zero":
            x *= rng.random(x.shape) < 0.1
        elif kind == "positive":
            x = np.abs(x)
        elif kind == "large":
            x *= 1_000_000
        ids = rng.integers(0, n, n)  # some repeat
        asked, at = np.unique(ids, return_index=True)
        asked, at = asked[:40], at[:40]
        want = {}
        for own, query in zip(asked.tolist(), x[at], strict=True):
            rows = np.flatnonzero(ids != own)
            want[own] = sorted(zip(ids[rows].tolist(), (x[rows] @ query).tolist(), strict=True), key=lambda r: (-r[1], r[0]))[:7]
        assert _search_one_block(ids, x, asked, x[at], 7) == want


def _cpu_seconds(work):
    """The least of three runs."""
    spent = []
    for _ in range(3):
        begin = time.process_time()
        work()
        spent.append(time.process_time() - begin)
    return min(spent)


def test_vector_search_costs_a_few_times_the_plain_products():
    x = np.random.default_rng(4).normal(0, 128, (4096, 64)).astype(np.int64)
    ids = np.arange(4096)
    asked = ids[::16]
    search = _cpu_seconds(lambda: _search_one_block(ids, x, asked, x[asked], 10))
    assert search < 15 * _cpu_seconds(lambda: x @ x[asked].T)


def test_license_phrases_and_notices(spark):
    mit = licenses.TEMPLATES[12][1].replace("free of charge", "free of any charge")
    docs = [(1, "Apache-License, x MIT License"), (2, f"{_prose(2, 40)} {mit}"), (3, "the license of mit"), (4, None), (5, "cc by")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(docs, DOCS)).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for i, r in got.items() if i != 2} == {
        1: (5, 2, 0, 3, ["apache", "mit"]), 3: (4, 0, None, None, []), 4: (0, 0, None, None, []), 5: (2, 1, 0, 0, ["cc-by"]),
    }
    assert (got[2].n_base, got[2].labels, got[2].score > 0.9) == (0, ["mit"], True)
    assert all((n.first_word, n.label) == (40, "mit") for n in got[2].notices) and got[2].notices
    assert {i: got[i].score for i in (1, 3, 4, 5)} == {1: 0.5, 3: 0.0, 4: 0.0, 5: 0.5}  # mentions, not notices


def _mixed_by_hand(rows, goal, block):
    """Fill the slots one by one. rows: the sources' documents (key, source, size) in their shuffled order."""
    streams = {s: [key for key, source, size in rows if source == s for _ in range(size)] for s in goal}
    whole, taken, first, turn = sum(goal.values()), {key: 0 for key, _, _ in rows}, {}, dict.fromkeys(goal, 0)
    for slot in range(round(whole / block)):
        point, reached = int(f"{slot:0{mixing.BITS}b}"[::-1], 2) / 2**mixing.BITS, 0.0
        for source, share in goal.items():
            reached += share
            if point < reached / whole:
                break
        stream, at = streams[source], turn[source] * block
        for place in range(at, min(at + block, 3 * len(stream))):
            key = stream[place % len(stream)]
            taken[key] += 1
            first.setdefault(key, slot)
        turn[source] += 1
    return {key: (n, first.get(key)) for key, n in taken.items()}


def test_mix_fills_the_slots_of_its_schedule(spark, texts):
    docs = spark.createDataFrame([(i, t, [None, "a", "b", "c", "a"][i % 5], i % 7) for i, t in texts], DOCS + ", source string, size int")
    mixed = mixing.mix_sources(docs.repartition(3), block=16)
    rows = mixed.withColumn("h", F.xxhash64("doc_id", "size")).orderBy("h").collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    goal = {r.source: r.target for r in sorted(rows, key=lambda r: (r.source is None, r.source or ""))}
    block = max(1, min(16, int(min(goal.values()) // 1000)))
    want = _mixed_by_hand([(r.doc_id, r.source, r["size"]) for r in rows], goal, block)
    assert {r.doc_id: (r.taken, r.first_slot) for r in rows} == want
    for source, target in goal.items():
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - target) <= 0.01 * target
    assert mixing.targets({"a": 10, "b": 90}, {"a": 1, "b": 1}) == {"a": 30, "b": 70}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS + ", source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (
        substrings.remove_repeated_passages(none), simhash.near_duplicates(none), mixing.mix_sources(none),
        decontaminate.benchmark_overlaps(none, items), licenses.scan_licenses(none),
        langid.identify_language(none, langid.learn_dictionaries(none)),
        quality.score_quality(none, quality.fit_quality(none, labels)),
        toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)),
        html.extract_main_text(none.withColumn("html", F.col("text"))),
        topk.top_inner_products(*[spark.createDataFrame([], "vec_id long, vector array<long>")] * 2),
    ):
        assert found.count() == 0


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(5)
    rows, labels, vocabulary = [], [], {"x": _prose("x", 200, "abcdefg").split(), "y": _prose("y", 200, "cdefghi").split()}
    for i in range(600):
        lang, bad, rude = ("x", "y")[i % 2], i % 5 == 0, i % 3 == 0
        words = rng.choices(vocabulary[lang], k=80)
        if rude:
            for _ in range(4):
                words[rng.randrange(80)] = "zzrude"
        rows.append((i, " ".join(w + "%%%" if bad else w for w in words), lang))
        labels.append((i, int(not bad), int(rude)))
    rows += [(900, None, None), (901, "123 !", "x"), (902, "", None)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn, truth = docs.where("doc_id < 400"), {r[0]: r for r in labels.collect()}

    found = langid.identify_language(docs, langid.learn_dictionaries(learn)).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found if 400 <= r.doc_id < 600)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels, "doc_id < 400")).collect()
    assert all((r.score >= 0.5) == bool(truth[r.doc_id].quality) for r in scored if 400 <= r.doc_id < 600)
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == len(rows)
    model = toxicity.fit_toxicity(learn, labels.where("doc_id < 400"))
    graded = toxicity.score_toxicity(docs, model).collect()
    assert all(r.toxic == bool(truth[r.doc_id].toxic) for r in graded if 400 <= r.doc_id < 600)
    assert not any(r.toxic for r in graded if r.doc_id >= 900)
    assert toxicity.drop_toxic(docs, model).count() == sum(not r.toxic for r in graded)


def test_quality_tells_texts_apart_by_their_words(spark):
    """Both kinds of text have the same letters, lengths and signs; only the words differ."""
    rng, words = random.Random(3), _prose("both", 60).split()
    rows = [(i, " ".join(w if i % 2 else w[::-1] for w in rng.choices(words, k=150))) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels, "doc_id < 200")).collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if r.doc_id >= 200) >= 95


def test_pipeline_keeps_clean_documents(spark, scratch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    item = _prose("item", 30)
    docs = [(i, _prose(i, 120), "en", f"s{i % 2}", 1) for i in range(40)]
    docs += [(50, docs[3][1], "en", "s0", 1), (51, f"{_prose(51, 60)} {item}", "en", "s1", 1)]
    docs += [(60 + i, f"{_prose(60 + i, 90)} zzrude zzrude", "en", "s0", 1) for i in range(12)]
    schema = DOCS + ", lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(d[0], 1, int(d[0] >= 60)) for d in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == list(range(40))
