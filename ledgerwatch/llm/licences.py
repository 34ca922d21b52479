"""Licence notices in texts, found by votes on diagonals.

Rolling hashes of three words are taken from every text and joined with the
places of the same hashes in the templates.  A hit at word ``p`` of a text and
place ``t`` of a template votes for the diagonal ``p - t``.  A phrase stands at
a place if all of its places vote for one diagonal.  For longer notices the
votes of neighbouring diagonals are added up.  They only name a span worth
reading: the words there are aligned with the notice, and few may be changed,
missing or added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.text import LETTER_OR_DIGIT, ngrams, pieces, words
from ledgerwatch.operators.execution import frozen, is_bounded

GRAM = 3
# Exact phrases, and the labels that they stand for.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Sentences of standard notices, which may be quoted with small changes.
# Numbers and words in capitals tell licences apart and must stand as they are.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions"
    " of the software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission": "bsd",
    "licensed under the APACHE license version 2 0": "apache-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license V3": "gpl-3",
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license V2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2",
    "gnu LESSER general public license": "lgpl",
    "gnu AFFERO general public license": "agpl",
    "this source code form is subject to the terms of the MOZILLA public license v 2 0": "mpl-2",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under a creative commons attribution SHAREALIKE 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution NONCOMMERCIAL 4 0 international license": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "spdx license identifier MIT": "mit",
    "spdx license identifier APACHE 2 0": "apache-2",
    "spdx license identifier GPL 3 0": "gpl-3",
    "spdx license identifier GPL 2 0": "gpl-2",
}
TEXTS, LABELS = [*PHRASES, *NOTICES], [*PHRASES.values(), *NOTICES.values()]
# Diagonals so close belong to one span; a fifth of a notice's triples makes it worth reading.
DRIFT, WORTH_READING = 2, 0.2
# One word in so many may differ.
WORDS_PER_CHANGE = 5
# Spans that are sent to all tasks; more of them are joined by a shuffle.
BROADCAST_SPANS = 200_000


def _grams(with_hashes: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = words(piece["text"], LETTER_OR_DIGIT)
                if not with_hashes:
                    yield pa.RecordBatch.from_arrays(
                        [piece["doc_id"], piece["key"], pa.array(np.diff(found.first), pa.int64())],
                        ["doc_id", "key", "n_words"])
                    continue
                grams, at = ngrams(found, GRAM)
                row = found.row()[at]
                yield pa.RecordBatch.from_arrays(
                    [piece["key"].take(pa.array(row)), pa.array(at - found.first[row]), pa.array(grams.view(np.int64))],
                    ["key", "word", "gram"])
    return run


def _templates(docs: DataFrame) -> DataFrame:
    """Every place of every template, with its hash."""
    found = words(pa.array(TEXTS), LETTER_OR_DIGIT)
    grams, at = ngrams(found, GRAM)
    row = found.row()[at]
    places = np.bincount(row)
    rows = [(int(r), int(a - found.first[r]), int(places[r]), int(g)) for r, a, g in zip(row, at, grams.view(np.int64))]
    return docs.sparkSession.createDataFrame(rows, "template int, place long, places int, gram long")


def changes(notice: np.ndarray, price: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Cost of turning ``notice`` into the run of ``text`` most like it, and where that run ends.

    Both are word hashes.  An added word costs 1, a changed or missing one its
    ``price``.
    """
    step = np.arange(len(text) + 1)
    cost = np.zeros(len(text) + 1, np.int64)
    for word, missing in zip(notice, price):
        best = cost + missing
        best[1:] = np.minimum(best[1:], cost[:-1] + missing * (text != word))
        cost = np.minimum.accumulate(best - step) + step
    return int(cost.min()), int(cost.argmin())


def _notices_in(text: np.ndarray, spans: list[dict], notices: dict) -> tuple[list[str], float]:
    """Labels of the notices that stand in the named spans, and the best aligned share of one."""
    found = []
    for span in spans:
        notice, price = notices[span["template"]]
        spare = len(notice) // WORDS_PER_CHANGE + 1
        start = max(0, span["low"] - spare)
        cost, end = changes(notice, price, text[start:span["high"] + len(notice) + spare])
        found.append((max(0.0, 1 - cost / len(notice)), len(notice), start + end, span["template"],
                      cost <= (len(notice) - 1) // WORDS_PER_CHANGE))
    taken, labels = np.zeros(len(text), bool), set()
    # Where notices of several licences fit, the one with the fewest changes is meant.
    for _, size, end, template, fits in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
        run = slice(max(0, end - size), end)
        if fits and not taken[run].any():
            taken[run] = True
            labels.add(LABELS[template])
    return sorted(labels), max(f[0] for f in found)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the spans worth reading of each text."""
    notices = {}
    for i in range(len(PHRASES), len(TEXTS)):
        hashes = words(pa.array([TEXTS[i]]), LETTER_OR_DIGIT).hash
        notices[i] = hashes, np.array([1 if w.islower() else len(hashes) for w in TEXTS[i].split()])
    for batch in batches:
        for piece in pieces(batch):
            found = words(piece["text"], LETTER_OR_DIGIT)
            rows = [_notices_in(found.hash[a:b], spans, notices)
                    for a, b, spans in zip(found.first, found.first[1:], piece["spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [piece["key"], pa.array([r[0] for r in rows], pa.list_(pa.string())), pa.array([r[1] for r in rows], pa.float64())],
                ["key", "notices", "share"])


def licence_labels(docs: DataFrame) -> DataFrame:
    """Licences named in every row of ``docs(doc_id, text)``.

    Returns ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number
    of places of ``PHRASES`` and the smallest and largest word they start at;
    ``base_labels`` of these phrases; ``labels`` with those of ``NOTICES`` too;
    and ``score``, 1 for a phrase, else the best aligned share of a notice.  NULL
    and empty texts have no words and no labels.  Repeated rows and rows without
    ``doc_id`` get their findings like all others; other columns are ignored.
    """
    # Findings belong to an id and its text, so neither has to be unique or present.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    # The templates are fixed and few, so their broadcast is bounded.
    hits = (docs.mapInArrow(_grams(True), "key long, word long, gram long")
            .join(F.broadcast(_templates(docs)), "gram"))
    votes = hits.groupBy("key", "template", "places", (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("covered"))
    line = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > DRIFT, F.lit(True)).cast("int")
    whole = F.size("covered") == F.col("places")
    spans = frozen(votes.withColumn("apart", apart).withColumn("band", F.sum("apart").over(line))
                   .groupBy("key", "template", "places", "band").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("covered"), F.count_if(whole).alias("whole"),
        F.min(F.when(whole, F.col("diagonal"))).alias("first"), F.max(F.when(whole, F.col("diagonal"))).alias("last"),
        F.min("diagonal").alias("low"), F.max("diagonal").alias("high")))

    label = F.element_at(F.lit(LABELS), F.col("template") + 1)
    base = spans.filter((F.col("template") < len(PHRASES)) & (F.col("whole") > 0)).groupBy("key").agg(
        F.sum("whole").alias("n_base"), F.min("first").alias("first_word"), F.max("last").alias("last_word"),
        F.collect_set(label).alias("base"))
    worth = spans.filter((F.col("template") >= len(PHRASES)) & (F.col("covered") >= F.col("places") * WORTH_READING))
    wanted = worth.groupBy("key").agg(F.collect_list(F.struct("template", "low", "high")).alias("spans"))
    if is_bounded(worth, BROADCAST_SPANS):
        wanted = F.broadcast(wanted)
    read = (docs.select("key", "text").join(wanted, "key")
            .mapInArrow(_aligned, "key long, notices array<string>, share double").dropDuplicates(["key"]))

    none = F.array().cast("array<string>")
    sizes = docs.mapInArrow(_grams(False), "doc_id long, key long, n_words long")
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    own = F.coalesce("base", none)
    return sizes.join(base.join(read, "key", "full"), "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        listed(own).alias("base_labels"), listed(F.array_union(own, F.coalesce("notices", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
