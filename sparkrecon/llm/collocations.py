"""Phrases whose words stand together more often than their parts would by chance.

Phrase counts are kept as two sorted streams, as in building a language model from disk: in prefix order
every phrase follows the phrases it begins with, in suffix order those it ends with. One pass over each
stream therefore gives the counts of all first parts, or of all last parts, and tells which phrase an
extension makes superfluous. Merging the two streams gives both parts of every cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrecon.llm import words

HELD = 1 << 21  # names that a task gathers before it counts and returns them
ROWS = 1 << 17  # rows returned at a time
SALTS = 8  # groups among which phrases with the same first (or last) two words are dealt

_ENDS = np.zeros(256, bool)
_ENDS[[0x0A, 0x0B, 0x0C, 0x0D, *b".,;:!?"]] = True  # no phrase goes on past these
_BREAKS = _ENDS.copy()
_BREAKS[[0x09, 0x20]] = True


class _Tokens:
    """The words of some rows: a number, word, language and name for each, and whether a phrase can go on after it.

    ``side`` deals the rows into 256 groups by their text alone, so that every pass over them finds the same.
    """

    def __init__(self, langs: pa.Array, texts: pa.Array):
        w = words.split(texts, _BREAKS, lower=True, names=False)
        edge = np.append(0, np.cumsum(w.ends - w.starts))
        letters = w.data[~_BREAKS[w.data]]
        held = pa.Array.from_buffers(pa.large_binary(), len(w.starts), [None, pa.py_buffer(edge), pa.py_buffer(letters)])
        coded, langs = held.dictionary_encode(), langs.dictionary_encode()
        self.number, self.words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        self.lang, self.langs = langs.indices.to_numpy().astype(np.int64)[w.row], langs.dictionary
        part = np.cumsum(_ENDS[w.data], dtype=np.int32)[w.starts] if len(w.starts) else np.zeros(0, np.int32)
        self.goes_on = np.append((part[1:] == part[:-1]) & (w.row[1:] == w.row[:-1]), False)[: len(part)]

        name = words.binary_names(self.words)[self.number]
        total = np.append(np.uint64(0), np.cumsum(name, dtype=np.uint64))[w.first]
        self.side = (words.mix(np.diff(total)) >> np.uint64(56))[w.row]
        # Mixed once more, since the word "de" in language "de" would else have the name 0.
        self.name = name ^ words.mix(words.binary_names(self.langs.cast(pa.large_binary())))[self.lang]

    def phrases(self, longest: int, sieve: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each number of words, where such phrases begin and their names; all their pairs must pass the sieve."""
        at, names, goes_on = np.arange(len(self.name)), words.mix(self.name), self.goes_on
        for length in range(1, longest + 1):
            yield at, names
            more = goes_on[at + length - 1]
            at = at[more]
            names = words.mix(names[more] * np.uint64(3) + self.name[at + length])
            if length == 1 and sieve is not None:
                passed = _passes(sieve, names)
                at, names = at[passed], names[passed]
                goes_on = np.zeros(len(goes_on), bool)
                goes_on[at] = True


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    for piece in words.pieces(batches, "text"):
        yield _Tokens(piece.column(0), piece.column(1))


def _passes(sieve: np.ndarray, names: np.ndarray) -> np.ndarray:
    spot = names >> np.uint64(65 - (len(sieve) * 64).bit_length())
    return sieve[spot >> np.uint64(6)] >> (spot & np.uint64(63)) & np.uint64(1) == 1


def _count_names(shortest: int, longest: int, sieve=None):
    """How often each name of a phrase occurs, times 256, plus the side of a row that has it; a name may come several times."""

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        names, sides = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(names)
        names = names[order]
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
        tally = np.diff(np.append(first, len(names))) * 256 + sides[order[first]].astype(np.int64)
        yield from pa.table({"name": names[first].view(np.int64), "tally": tally}).to_batches(max_chunksize=ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for t in _tokens(batches):
            found = t.phrases(longest, sieve and sieve.value)
            held += [(names, t.side[at]) for length, (at, names) in enumerate(found, 1) if length >= shortest]
            if sum(len(names) for names, _ in held) > HELD:
                yield from counted(held)
                held.clear()
        if held:
            yield from counted(held)

    return run


def _spell(longest: int, sieves):
    """The words of frequent phrases, from rows of the side chosen for each; and as phrase '' the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, chosen = sieves.value
        told = np.zeros(0, np.uint64)
        for t in _tokens(batches):
            total = np.bincount(t.lang, minlength=len(t.langs))
            none = pa.nulls(len(total), pa.int64())
            yield from pa.table({"name": none, "lang": t.langs, "phrase": pa.array([""] * len(total), pa.string()), "words": total}).to_batches()
            for length, (at, names) in enumerate(t.phrases(longest, frequent), 1):
                passed = np.flatnonzero(_passes(frequent, names))
                passed = passed[_passes(chosen, names[passed] ^ t.side[at[passed]] << np.uint64(56))]
                names, first = np.unique(names[passed], return_index=True)
                new = ~np.isin(names, told)
                names, at = names[new], at[passed[first[new]]]
                told = np.append(told, names)
                parts = [t.words.take(pa.array(t.number[at + i])) for i in range(length)]
                phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.binary()).cast(pa.string())
                lang, none = t.langs.take(pa.array(t.lang[at])), pa.nulls(len(at), pa.int64())
                yield from pa.table({"name": names.view(np.int64), "lang": lang, "phrase": phrase, "words": none}).to_batches(max_chunksize=ROWS)

    return run


def _sieve(names: DataFrame, sieve_bits: int) -> np.ndarray:
    """2**sieve_bits bits, of which those are set that the column ``name`` points at with its first bits."""
    spot = F.shiftrightunsigned("name", 64 - sieve_bits)
    bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned(name, {64 - sieve_bits}) & 63))")
    marked = names.groupBy(F.shiftright(spot, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << sieve_bits - 6, np.uint64)
    bits[marked["place"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return bits


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100, sieve_bits: int = 26) -> DataFrame:
    """lang, phrase and n of every phrase of up to ``longest`` words with n >= ``least``; phrase '' counts all words.

    Phrases are counted by 64-bit names. A phrase can't be more frequent than its pairs of words, so a first pass
    counts words and pairs, and a second one only longer phrases made of frequent pairs, which a sieve of
    2**sieve_bits bits tells to all tasks. The sieve has a fixed size and lets nothing frequent be lost.

    Frequent phrases stand in nearly every task's text. So that not every task returns them all, each count
    keeps a side (one of 256 groups of rows) where the phrase occurs, and only rows of that side spell it out.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")
    )

    def frequent(count) -> DataFrame:
        # Most names occur once in a task, so they are dealt out as they are: summing them before would only take memory.
        names = texts.mapInArrow(count, "name long, tally long").repartition("name")
        found = names.groupBy("name").agg(F.sum(F.shiftright("tally", 8)).alias("n"), F.max(F.expr("tally & 255")).alias("side"))
        return found.where(f"n >= {least}").checkpoint()

    short = frequent(_count_names(1, 2))
    pairs = _sieve(short, sieve_bits)
    long = frequent(_count_names(3, longest, context.broadcast(pairs)))
    found = short.union(long)
    chosen = _sieve(found.select(F.expr("name ^ shiftleft(side, 56)").alias("name")), sieve_bits)
    sieves = context.broadcast((pairs | _sieve(long, sieve_bits), chosen))
    spelled = texts.mapInArrow(_spell(longest, sieves), "name long, lang string, phrase string, words long")
    spelled = spelled.groupBy("name", "lang", "phrase").agg(F.sum("words").alias("words"))
    counts = spelled.join(found, "name", "left").select("lang", "phrase", F.coalesce("n", "words").alias("n"))
    return counts.where("n IS NOT NULL")


def _parts(counts: DataFrame, longest: int, name: str) -> DataFrame:
    """Every phrase with the counts of what it begins with, an array by number of words.

    counts: lang, phrase, n and key, the phrase's words; with keys from the last word to the first the
    parts are those it ends with. Phrases sort by key within the first two words, each after its beginnings.
    Phrases of one or two words are repeated for each salt, so that frequent beginnings spread over tasks.
    """
    size = F.size("key")
    salts = F.when(size < 3, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.pmod(F.hash(F.get("key", F.lit(2))), F.lit(SALTS))))
    rows = counts.select("lang", "phrase", "n", "key", F.explode(salts).alias("salt"), *(F.get("key", F.lit(i)).alias(f"_{i}") for i in range(longest)))
    spelled = [f"_{i}" for i in range(longest)]
    parts = []
    for k in range(1, longest):
        same = Window.partitionBy("lang", "_0", "salt", *spelled[1:k]).orderBy(*spelled[k:])
        parts.append(F.first("n").over(same.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.select("lang", "phrase", "n", "key", "salt", F.array(*parts).alias(name)).where("salt = 0 OR size(key) > 2")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    docs: lang, text; other columns are ignored. Text is lower-cased (A-Z) and cut at ``.,;:!?`` and line
    breaks; phrases are words between blanks and tabs inside one such piece. For a phrase of 2 to ``longest`` words
    that occurs a >= ``least`` times, each cut in two parts with counts l and r scores floor(1000 a n / (l r)), where
    n is the number of all words; the lowest score counts, on a tie that of the shortest first part.
    A phrase that occurs only inside one longer phrase (of up to ``longest`` words) is left out.

    Returns lang, rank, phrase, a, l, r, n, score; ties go to the larger a, then the lesser phrase. A null
    lang is ``und``, a null text empty. Repeated rows count each time. No text, or no frequent phrase, gives
    an empty result.
    """
    counts = phrase_counts(docs, longest, least).checkpoint()
    phrases = counts.where("phrase != ''").withColumn("key", F.split("phrase", " "))
    firsts = _parts(phrases, longest, "firsts")
    lasts = _parts(phrases.withColumn("key", F.reverse("key")), longest, "lasts")

    # An extension by one word that occurs as often tells that its part never stands alone.
    def covered(stream: DataFrame, parts: str, part: str) -> DataFrame:
        return stream.where(f"size(key) > 2 AND get({parts}, size(key) - 2) = n").select("lang", F.expr(part).alias("phrase"))

    inside = covered(firsts, "firsts", "array_join(slice(key, 1, size(key) - 1), ' ')").union(
        covered(lasts, "lasts", "array_join(reverse(slice(key, 1, size(key) - 1)), ' ')")
    )
    both = firsts.where("size(key) > 1").join(lasts.select("lang", "phrase", "lasts").hint("merge"), ["lang", "phrase"])
    both = both.join(inside.hint("merge"), ["lang", "phrase"], "left_anti")
    words_in = counts.where("phrase = ''").select("lang", F.col("n").alias("words"))
    both = both.join(F.broadcast(words_in), "lang")
    # Decimals hold the products, which may pass 64 bits.
    score = "cast(1000 AS decimal(4)) * cast(n AS decimal(16)) * cast(words AS decimal(16)) div (cast(firsts[k - 1] AS decimal(18)) * cast(lasts[size(key) - k - 1] AS decimal(18)))"
    cut = F.expr(f"array_min(transform(sequence(1, size(key) - 1), k -> struct({score} AS score, k, firsts[k - 1] AS l, lasts[size(key) - k - 1] AS r)))")
    found = both.select("lang", "phrase", F.col("n").alias("a"), F.col("words").alias("n"), cut.alias("cut"))
    found = found.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {top}")
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
