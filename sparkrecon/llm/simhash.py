"""Near-duplicate documents by SimHash, linked through an inverted index of fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm.components import components

SEED = 42
_SLICE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles (the whole text if it is shorter); 0 without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII white space only
    digest = xxhash.xxh64_intdigest
    if not tokens:
        return 0
    if len(tokens) <= shingle:
        return digest(b" ".join(tokens), SEED)
    joined = zip(*(tokens[i:] for i in range(shingle)), strict=False)
    hashes = np.fromiter((digest(b" ".join(x), SEED) for x in joined), np.uint64, len(tokens) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _SLICE):
        ones += np.unpackbits(hashes[i : i + _SLICE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    return run


def _postings(shared: int):
    """A posting for every choice of `shared` byte positions: the positions and the bytes there."""
    choices = list(combinations(range(8), shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy().view(np.uint64)
            for number, choice in enumerate(choices):
                key = np.full(len(bits), number, np.uint64)
                for at in choice:
                    key = key * np.uint64(256) + (bits >> np.uint64(8 * at) & np.uint64(255))
                    if shared > 7:
                        key = key * np.uint64(0x9E3779B97F4A7C15)
                yield pa.record_batch([pa.array(key.view(np.int64)), batch.column(0)], names=["key", "bits"])

    return run


def _near(bits: np.ndarray, others: np.ndarray, shared: int, distance: int) -> np.ndarray:
    """Tally the equal bytes of each pair, keep those with enough, and verify their bit distance."""
    differ = bits ^ others
    tally = (differ[:, None].view(np.uint8).reshape(-1, 8) == 0).sum(1)
    return (tally >= shared) & (np.bitwise_count(differ) <= distance)


def _forest(bits: np.ndarray, shared: int, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that keep a posting list's near fingerprints connected, at most one for each of them."""
    left, right, rest, queue = [], [], bits, []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        node = queue.pop()
        near = _near(rest, node, shared, distance)
        if near.any():
            found = rest[near]
            left.append(np.full(len(found), node)), right.append(found)
            queue.extend(found)
            rest = rest[~near]
    return left, right


def _links(left: list[np.ndarray], right: list[np.ndarray]) -> pa.RecordBatch:
    a, b = (np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (left, right))
    none = [pa.nulls(len(a), t) for t in (pa.int64(), pa.int32(), pa.binary())]
    return pa.record_batch([pa.array(a), pa.array(b), *none], names=["a", "b", "key", "block", "held"])


def _blocks(key: int, bits: np.ndarray, number: int, block: int) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(bits), block):
        held = pa.array([bits[i : i + block].tobytes()], pa.binary())
        row = [*[pa.nulls(1, pa.int64())] * 2, pa.array([int(key)]), pa.array([number + i // block], pa.int32()), held]
        yield pa.record_batch(row, names=["a", "b", "key", "block", "held"])


def _compare(shared: int, distance: int, block: int):
    """Links within the posting lists of a partition sorted by key. Lists over `block` come back as blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bits, sent = np.zeros(0, np.int64), np.zeros(0, np.uint64), 0  # sent: blocks of the first list so far
        for batch in chain(batches, [None]):
            if batch is not None:
                key = np.append(key, batch.column(0).to_numpy())
                bits = np.append(bits, batch.column(1).to_numpy().view(np.uint64))
            head = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
            size = np.diff(np.append(head, len(key)))
            if batch is not None:  # the last list may go on in the next batch
                head, size = head[:-1], size[:-1]
            split = size > block
            split[:1] |= sent > 0
            for i, n in zip(head[split], size[split], strict=True):
                yield from _blocks(key[i], bits[i : i + n], sent if i == 0 else 0, block)
            two = head[(size == 2) & ~split]
            near = _near(bits[two], bits[two + 1], shared, distance)
            left, right = [bits[two][near]], [bits[two + 1][near]]
            more = (size > 2) & ~split
            for i, n in zip(head[more], size[more], strict=True):
                a, b = _forest(bits[i : i + n], shared, distance)
                left += a
                right += b
            yield _links(left, right)
            if len(head):
                done, sent = head[-1] + size[-1], 0
                key, bits = key[done:], bits[done:]
            if batch is not None and len(bits) > block:
                whole = len(bits) // block * block
                yield from _blocks(key[0], bits[:whole], sent, block)
                key, bits, sent = key[whole:], bits[whole:], sent + whole // block

    return run


def _across(shared: int, distance: int):
    """Links between (or within) two blocks of one posting list, at most one for each fingerprint and block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(batch.column(0), batch.column(1), strict=True):
                bits = np.unique(np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in (one, two)]))
                yield _links(*_forest(bits, shared, distance)).select(["a", "b"])

    return run


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, block: int = 4096) -> DataFrame:
    """Each document's SimHash and its group of near duplicates.

    docs: doc_id long, text string; other columns are ignored. Words are separated by ASCII white
    space, A-Z are lower-cased. Two fingerprints are linked when at most ``distance`` (0 to 7) of their
    64 bits differ; groups are the components of these links. Returns doc_id, fingerprint (16 hex
    digits) and component_id, the least doc_id of the group.

    Bits that differ touch at most ``distance`` bytes, so linked fingerprints have at least
    8 - distance bytes in common at the same positions. The index keeps one posting list for each
    choice of so many positions and their bytes; pairs in a list are tallied and verified, and only
    links that keep its members connected leave it. Equal fingerprints enter once. Lists over
    ``block`` fingerprints are split into blocks that are compared in separate tasks.

    Null, empty and blank texts have fingerprint 0, like each other. Repeated rows each get a row. A
    row without doc_id gets its group's id, or null if the whole group has none.
    """
    if not 0 <= distance <= 7:
        raise ValueError("distance must be from 0 to 7")
    shared = 8 - distance
    marked = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = marked.mapInArrow(_fingerprints(shingle), "doc_id long, bits long").checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = (
        nodes.select("bits")
        .repartition(tasks)  # few small rows come in, many postings leave
        .mapInArrow(_postings(shared), "key long, bits long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_compare(shared, distance, block), "a long, b long, key long, block int, held binary")
        .checkpoint()
    )
    blocks = compared.where("held IS NOT NULL").select("key", "block", "held")
    # Numbers are paired first, so that a long list's fingerprints meet in many tasks.
    numbers = blocks.select("key", "block")
    pairs = numbers.join(numbers.withColumnRenamed("block", "other"), "key").where("block <= other")
    others = blocks.select("key", F.col("block").alias("other"), F.col("held").alias("beside"))
    across = pairs.repartition("key", "block", "other").join(blocks, ["key", "block"]).join(others, ["key", "other"])
    across = across.repartition("key", "block", "other").select("held", "beside").mapInArrow(_across(shared, distance), "a long, b long")
    links = compared.where("held IS NULL").select("a", "b").union(across)
    # Fingerprints can be negative as signed numbers; any order serves to find components.
    groups = components(links).select(F.col("a").alias("bits"), F.col("b").alias("root"))
    nodes = nodes.join(groups, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = nodes.join(least, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
