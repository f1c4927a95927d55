"""License scan: find license notices in documents, whole, edited or in part.

Every run of ``GRAM`` words of every document is joined by hash to the positions it has in
known notices. A notice that stands in a document gives many such matches with the same
difference between document and notice position, a *diagonal*; inserted or lost words shift
it a little. So matches are counted per diagonal, neighbouring diagonals are merged, and
the document's words in each well-supported span are compared with the notice itself.

Set phrases that name a license are counted as well. Words are alphanumeric and lower-cased.

Results depend on the text alone. Null and empty texts have no words and no labels; repeated
rows give equal results; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm import text as tx
from clinlake.operators.joins import broadcast_if_small
from clinlake.session import ensure_checkpoint_dir

GRAM = 4
# Diagonals closer than this belong to one copy of a notice.
NEIGHBOURS = 4
# Share of a notice's runs that must match before its words are compared, and of its words after.
MIN_VOTES = 0.3
MIN_SHARE = 0.7

# Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Public license notices as projects print them.
NOTICES = [
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
]


def _grams(docs: DataFrame) -> DataFrame:
    """(text_key, position, gram): every run of words in every text."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = tx.WordHashes()
        for batch in batches:
            found = [tx.window_hashes(hashes.of(tx.alnum_words_of(t.as_py())), GRAM).view(np.int64) for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, found)])
            flat = pa.array(np.concatenate([*found, np.empty(0, np.int64)]))
            lists = pa.LargeListArray.from_arrays(ends, flat).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["text_key", "grams"])

    keyed = docs.select(F.md5("text").alias("text_key"), "text").where("text IS NOT NULL")
    return keyed.mapInArrow(grams, "text_key string, grams array<bigint>").select("text_key", F.posexplode("grams").alias("position", "gram"))


def notice_spans(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(text_key, spans): where a text may hold a notice, as (notice, start, end) in words."""
    words, rows = tx.WordHashes(), []
    for number, (_, notice) in enumerate(notices):
        hashed = tx.window_hashes(words.of(tx.alnum_words_of(notice)), GRAM).view(np.int64).tolist()
        rows += [(gram, number, place, len(hashed)) for place, gram in enumerate(hashed)]
    known = docs.sparkSession.createDataFrame(rows, "gram bigint, notice int, place int, n_places int")
    diagonals = (
        _grams(docs)
        .join(F.broadcast(known), "gram")
        .groupBy("text_key", "notice", "n_places", (F.col("position") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"), F.min("position").alias("start"), F.max("position").alias("end"))
    )
    along = Window.partitionBy("text_key", "notice").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) >= NEIGHBOURS, F.lit(True)).cast("int")
    return (
        diagonals.withColumn("begins", begins)
        .withColumn("band", F.sum("begins").over(along))
        .groupBy("text_key", "notice", "n_places", "band")
        .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.min("start").alias("start"), (F.max("end") + GRAM).alias("end"))
        .where(F.size("places") >= MIN_VOTES * F.col("n_places"))
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("notice", "start", "end")).alias("spans"))
    )


def _phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at, counted, word = line.find(wanted), 0, 0
        while at >= 0:
            word, counted = word + line.count(b" ", counted, at), at
            found.append((word, label))
            at = line.find(wanted, at + 1)
    return found


def license_report(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document: phrase counts and places, labels from phrases, all labels, and the best notice match.

    ``matches`` lists the confirmed notices as (label, start word, end word, share of its words found);
    ``score`` is the largest share, 0 without a match.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    split = [tx.alnum_words_of(notice) for _, notice in notices]

    def share(words: list[bytes], notice: list[bytes]) -> float:
        return sum(b.size for b in SequenceMatcher(None, words, notice, autojunk=False).get_matching_blocks()) / len(notice)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(i) for i in range(3))):
                words = tx.alnum_words_of(text.as_py())
                places = _phrase_places(words)
                matches = []
                for s in spans.as_py() or ():
                    # Words at the edges that no whole run covered belong to the notice, too.
                    start, end = max(0, s["start"] - GRAM), s["end"] + GRAM
                    found = share(words[start:end], split[s["notice"]])
                    if found >= MIN_SHARE:
                        matches.append({"label": notices[s["notice"]][0], "start": s["start"], "end": s["end"], "share": found})
                starts, base = [at for at, _ in places], {label for _, label in places}
                rows.append(
                    {
                        "doc_id": doc_id.as_py(),
                        "n_words": len(words),
                        "n_base": len(places),
                        "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted(base)),
                        "labels": ",".join(sorted(base | {m["label"] for m in matches})),
                        "score": max((m["share"] for m in matches), default=0.0),
                        "matches": sorted(matches, key=lambda m: (m["start"], m["label"])),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    match = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])
    longs, texts = ("doc_id", "n_words", "n_base", "first_word", "last_word"), ("base_labels", "labels")
    schema = pa.schema([*[(c, pa.int64()) for c in longs], *[(c, pa.string()) for c in texts], ("score", pa.float64()), ("matches", pa.list_(match))])
    spans = broadcast_if_small(notice_spans(docs, notices).checkpoint(), max_rows=200_000)
    joined = docs.select(docs["doc_id"].cast("bigint"), "text", F.md5("text").alias("text_key")).join(spans, "text_key", "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        scan,
        ", ".join([*[f"{c} bigint" for c in longs], *[f"{c} string" for c in texts]])
        + ", score double, matches array<struct<label: string, start: bigint, end: bigint, share: double>>",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in the stored documents."""
    return license_report(tx.documents(spark, root))
