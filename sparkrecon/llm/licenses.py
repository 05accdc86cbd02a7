"""License notices in documents: exact phrases, and templates found by diagonal voting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm import words

#: Phrases whose words must stand consecutively, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual notices of well-known licenses, as (label, text).
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("apache", 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "This work is licensed under CC BY 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mit", "Released under the MIT License"),
    ("mit", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
GRAM = 4  # words hashed together
SHARE = 0.7  # of a template's words that must stand in a span
MENTION = 0.5  # score of a phrase outside any notice
DRIFT = 3  # words that may be missing or added between parts of one span


def _split(texts: pa.Array) -> words.Words:
    return words.split(texts, words.ALNUM_BREAK, lower=True)


def _grams(w: words.Words) -> tuple[np.ndarray, np.ndarray]:
    at = np.arange(len(w.row))
    at = at[at + GRAM <= w.first[1:][w.row]]
    return at, words.range_names(w.names, at, at + GRAM).view(np.int64)


def _doc_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in words.pieces(batches, "text"):
        w = _split(piece.column(1))
        at, gram = _grams(w)
        place = (at - w.first[w.row[at]]).astype(np.int32)
        yield pa.record_batch([piece.column(0).take(pa.array(w.row[at])), pa.array(place), pa.array(gram)], names=["doc_id", "at", "gram"])


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the exact phrases: their count, first and last start, and labels."""
    p = _split(pa.array(list(PHRASES)))
    wanted = [p.names[a:b] for a, b in zip(p.first, p.first[1:], strict=False)]
    for piece in words.pieces(batches, "text"):
        w = _split(piece.column(1))
        n = np.diff(w.first)
        count = np.zeros(len(n), np.int64)
        low, high = np.full(len(n), np.iinfo(np.int64).max), np.full(len(n), -1)
        labels: list[set[str]] = [set() for _ in n]
        for phrase, label in zip(wanted, PHRASES.values(), strict=True):
            at = np.flatnonzero(w.names[: max(0, len(w.names) - len(phrase) + 1)] == phrase[0])
            at = at[at + len(phrase) <= w.first[1:][w.row[at]]]
            for k in range(1, len(phrase)):
                at = at[w.names[at + k] == phrase[k]]
            row = w.row[at]
            np.add.at(count, row, 1)
            np.minimum.at(low, row, at - w.first[row])
            np.maximum.at(high, row, at - w.first[row])
            for r in set(row.tolist()):
                labels[r].add(label)
        none = count == 0
        columns = [pa.array(n), pa.array(count), pa.array(low, mask=none), pa.array(high, mask=none)]
        columns.append(pa.array([sorted(x) for x in labels], pa.list_(pa.string())))
        yield pa.record_batch([piece.column(0), *columns], names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base"])


def license_spans(docs: DataFrame) -> DataFrame:
    """Spans of license notices: doc_id, label, template, first_word, last_word and share of the template.

    Hashes of all rolling GRAM-word windows are joined to their places in the templates. A match votes for
    its diagonal, the document's place less the template's; diagonals at most DRIFT apart are merged, so
    a few missing or added words do no harm, and a span stays if it covers at least SHARE of its template.
    The templates are a fixed short list and go to every task; only matches are shuffled.
    """
    w = _split(pa.array([text for _, text in TEMPLATES]))
    at, gram = _grams(w)
    places = [(int(w.row[a]), int(a - w.first[w.row[a]]), int(g)) for a, g in zip(at, gram, strict=True)]
    spark = docs.sparkSession
    places = spark.createDataFrame(places, "template int, place int, gram long")
    sizes = [(i, label, int(n)) for i, ((label, _), n) in enumerate(zip(TEMPLATES, np.diff(w.first), strict=True))]
    sizes = spark.createDataFrame(sizes, "template int, label string, n int")

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    hits = docs.mapInArrow(_doc_grams, "doc_id long, at int, gram long").join(F.broadcast(places), "gram")
    votes = hits.groupBy("doc_id", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places")  # at most the template's words
    )
    # Neighbouring diagonals come together in overlapping bands, so that no document's matches meet in one row.
    band = F.expr(f"explode(array(diagonal div {DRIFT + 1}, diagonal div {DRIFT + 1} + 1))")
    spans = votes.withColumn("band", band).groupBy("doc_id", "template", "band").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        F.min(F.expr("diagonal + array_min(places)")).alias("first_word"),
        F.max(F.expr(f"diagonal + array_max(places) + {GRAM - 1}")).alias("last_word"),
    )
    steps = ", ".join(f"p + {k}" for k in range(GRAM))
    covered = F.expr(f"size(array_distinct(flatten(transform(places, p -> array({steps})))))")
    found = spans.join(F.broadcast(sizes), "template").withColumn("share", covered / F.col("n")).where(f"share >= {SHARE}")
    return found.select("doc_id", "label", "template", "first_word", "last_word", "share").distinct()


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices of every document.

    docs: doc_id, text; other columns are ignored. Words are runs of letters, digits and characters beyond
    ASCII, A-Z lower-cased. Returns doc_id, n_words, the places of PHRASES (n_base, first_word, last_word,
    base: their labels), labels (base and those of ``license_spans``; both sorted arrays), notices (the spans
    voted for, in text order: first_word, last_word, label, share) and score: the largest share of a notice
    found. A phrase outside any notice only mentions a license, so it scores MENTION.

    Null and empty texts have no words or labels. Rows that repeat a doc_id each get a row and share the
    notices found in any of them; a row without doc_id has only its phrases.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base array<string>"
    found = license_spans(docs).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"),
        F.max("share").alias("share"),
        F.array_sort(F.collect_set(F.struct("first_word", "last_word", "label", "share"))).alias("notices"),
    )
    labels = F.array_sort(F.array_distinct(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))))
    score = F.greatest("share", F.when(F.col("n_base") > 0, MENTION).otherwise(0.0))
    joined = docs.mapInArrow(_phrases, schema).join(found, "doc_id", "left")
    base = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base"]
    return joined.select(*base, labels.alias("labels"), score.alias("score"), "notices")
