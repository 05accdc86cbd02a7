"""Mix sources to target weights along a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrecon.llm import words

BITS = 40  # slots are numbered, and their points spaced, by this many bits
CHUNK = 1 << 13  # documents, on average, that are ordered together

Weights = Callable[[list[str | None]], dict[str | None, float]]


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float = 3.0) -> dict[str | None, float]:
    """Words to take from each source: all words shared by weight, none above ``most`` times its size.

    What a source cannot give is shared again among the others by weight.
    """
    out, left, rest = {}, float(sum(sizes.values())), sum(weights[s] for s in sizes)
    for s in sorted(sizes, key=lambda s: most * sizes[s] / weights[s]):  # the first to be full comes first
        out[s] = min(most * sizes[s], left * weights[s] / rest) if rest else 0.0
        left, rest = left - out[s], rest - weights[s]
    return out


def cyclic_weights(sources: list[str | None], cycle: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights that repeat over the sources in code point order, null last."""
    ordered = sorted((s for s in sources if s is not None), key=lambda s: [ord(c) for c in s])
    ordered += [None] * (None in sources)
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def points_below(slots: np.ndarray, bound: int) -> np.ndarray:
    """How many of the first ``slots`` van der Corput points lie below bound / 2**BITS.

    Point i is i with its binary digits mirrored behind the point. The first n slots are runs of 2**j slots, one for each
    binary digit j of n; the points of a run are evenly spaced, so they are counted at once.
    """
    slots = np.asarray(slots, np.int64)
    count, first = np.zeros_like(slots), np.zeros_like(slots)
    for j in reversed(range(BITS)):
        run, step = slots >> j & 1, 1 << BITS - j
        count += run * np.clip((bound - first + step - 1) // step, 0, 1 << j)
        first += run << BITS - 1 - j
    return count


def slots_at(turns: np.ndarray, low: int, high: int, slots: int) -> np.ndarray:
    """The slot in which a source with the points from low to high has its turn (from 0), by binary search."""
    least, most = np.zeros_like(turns), np.full_like(turns, slots)
    while (least < most).any():
        middle = (least + most) // 2
        enough = points_below(middle, high) - points_below(middle, low) > turns
        least, most = np.where(enough, least, np.minimum(middle + 1, most)), np.where(enough, middle, most)
    return least - 1


def _before(totals: DataFrame, value: str) -> DataFrame:
    """For each source and chunk the sum over the source's earlier chunks."""
    earlier = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("number", "chunk", F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias("before"))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text, the last column, by its number of words."""
    for piece in words.pieces(batches, "text"):
        size = np.diff(words.split(piece.column(piece.num_columns - 1), names=False).first)
        yield pa.record_batch([*piece.columns[:-1], pa.array(size)], names=[*piece.schema.names[:-1], "size"])


def _first_slots(spans: list[tuple[int, int]], slots: int):
    """Replace turn, the last column but one, and number, the last one, by the slot of that turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turn, number = (c.fill_null(-1).to_numpy() for c in batch.columns[-2:])
            slot = np.full(len(turn), -1, np.int64)
            for source in np.unique(number[turn >= 0]):
                rows = (number == source) & (turn >= 0)
                slot[rows] = slots_at(turn[rows], *spans[source], slots)
            columns = [*batch.columns[:-2], pa.array(slot, mask=slot < 0)]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-2], "first_slot"])

    return run


def mix_sources(
    docs: DataFrame, weights: Weights = cyclic_weights, block: int = 256, most: float = 3.0, keep: tuple[str, ...] = ()
) -> DataFrame:
    """How many words of each document a mix of the sources takes, repeats counted, and where they first come.

    docs: doc_id, text, source; other columns are ignored but for those in ``keep``. weights gives each source its
    weight. Returns doc_id, the kept columns, source, size (words between ASCII white space), source_size, target (of the source),
    taken and first_slot.

    The mix is a row of slots of ``block`` words each. Slot i belongs to the source in whose share of all words the ith
    van der Corput point falls, so every stretch of the mix holds the sources nearly at their weights. The documents of a source,
    shuffled by a hash, are laid end to end, and its slots take their words in turn, beginning again after the last. So a
    source gives as many words as its slots hold, within a few blocks of its target, and never a document more than
    ``most`` times. Blocks are shorter where the smallest source needs it. Slots are counted, not listed, and places in a source are
    summed in small chunks first, so no source is gathered in one task. One row for each source comes to the driver.

    A null or blank text has size 0 and nothing is taken of it; a null source is a source of its own.
    Equal rows each have their own place. An empty table gives an empty result. Reruns give the same mix.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", *keep, F.col("source").cast("string"), F.col("text").cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sized.schema.fields[:-1])
    sized = sized.mapInArrow(_sizes, f"{schema}, size long").checkpoint()

    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r.source: r["size"] for r in totals}
    goal = targets(sizes, weights(list(sizes)), most) if totals else {}
    whole, chunks = sum(goal.values()), 1 + sum(r.n for r in totals) // CHUNK
    smallest = min((g for g in goal.values() if g), default=0)
    block = max(1, int(min(block, smallest // 1000)), int(whole) >> BITS - 2)
    slots, reached = round(whole / block), 0.0
    rows, spans = [], []
    for number, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        low = round(reached / whole * 2**BITS) if whole else 0
        reached += goal[source]
        spans.append((low, round(reached / whole * 2**BITS) if whole else 0))
        own = points_below(np.array([slots]), spans[-1][1]) - points_below(np.array([slots]), low)
        rows.append((number, source, sizes[source], goal[source], min(int(own[0]) * block, int(most * sizes[source]))))
    sources = spark.createDataFrame(rows, "number int, source string, source_size long, target double, given long")

    named = sized.join(F.broadcast(sources), sized.source.eqNullSafe(sources.source)).drop(sources.source)
    named = named.withColumn("hash", F.xxhash64("doc_id", "size")).withColumn("chunk", F.expr(f"pmod(hash, {chunks})"))
    order = Window.partitionBy("number", "chunk").orderBy("hash", "doc_id", "size")
    until = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    offsets = _before(named.groupBy("number", "chunk").agg(F.sum("size").alias("size")), "size")
    placed = named.withColumn("until", until).join(offsets, ["number", "chunk"]).withColumn("start", F.expr("before + until - size"))
    rounds, rest = (f"given {sign} nullif(source_size, 0)" for sign in ("div", "%"))
    taken = F.expr(f"({rounds}) * size + greatest(least(start + size, {rest}) - start, 0)")
    placed = placed.withColumn("taken", F.when(F.col("size") > 0, taken).otherwise(0))
    turn = F.when(F.col("taken") > 0, F.expr(f"start div {block}")).alias("turn")
    columns = ["doc_id", *keep, "source", "size", "source_size", "target", "taken"]
    found = placed.select(*columns, turn, "number")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema.fields[:-2])
    return found.mapInArrow(_first_slots(spans, slots), f"{schema}, first_slot long")
