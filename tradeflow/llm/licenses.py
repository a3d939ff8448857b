"""Finding licence notices by diagonal voting.

Every run of four words of a text is looked up among the runs of the templates.
Each hit votes for a *diagonal*: its place in the text minus its place in the
template. A copied notice votes for one diagonal; words put in or left out move
it a little, so neighbouring diagonals are merged into one span. Spans are then
compared with their template word by word.

Plain mentions such as "MIT license" are counted beside that.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sizing import broadcast_if_small
from . import scan
from .tables import row_key, stored

# Words in a row that are looked up.
RUN = 4

# Diagonals of one span differ by this many words at most, from one to the next.
SHIFT = 4

# The share of a template's words that a span has to hold, in their order.
LEAST_SHARE = 0.8

# Mentions: these words in a row name the licence.
MENTIONS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices by which texts state their licence, as the licences word them.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "licensed under the GNU General Public License, version 2"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)

# Bytes of words: digits, lower-case letters and everything outside ASCII.
_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


_NOTICE = pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])
_RESULTS = {
    "n_words": ("long", pa.int64()),
    "n_mentions": ("long", pa.int64()),
    "first_word": ("long", pa.int64()),
    "last_word": ("long", pa.int64()),
    "mentioned": ("array<string>", pa.list_(pa.string())),
    "notices": ("array<struct<label:string,first:long,end:long,share:double>>", pa.list_(_NOTICE)),
    "score": ("double", pa.float64()),
}


class Words:
    """The words of joined texts, ASCII letters in lower case. ``first`` has the
    number of each text's first word, and at its end the number of all."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = _LOWER[data]
        inside = np.concatenate([[False], _INSIDE[self.data], [False]])
        # A text's end also ends a word.
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = scan.PrefixHash(scan.byte_symbols(self.data)).between(self.starts, self.ends)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, place and hash of every ``length`` words in a row."""
        n = len(self.starts) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        text = np.searchsorted(self.first, np.arange(len(self.starts)), side="right") - 1
        whole = np.flatnonzero(text[:n] == text[length - 1 :])
        hashes = scan.mix(scan.PrefixHash(self.hashes).fixed(length)[whole])
        return text[whole], whole - self.first[text[whole]], hashes.view(np.int64)


def _texts(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    data, offsets = scan.text_buffer(column)
    for first, last in scan.chunks(offsets):
        bounds = offsets[first : last + 1]
        yield first, last, Words(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def common_words(template: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence. Bit i of ``free`` is cleared
    where the template's words up to i match one more word than those before."""
    places: dict[int, int] = {}
    for i, word in enumerate(template):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(template)) - 1
    free = every
    for word in text:
        match = free & places.get(word, 0)
        free = ((free + match) | (free - match)) & every
    return len(template) - free.bit_count()


def _merged(hits: DataFrame) -> DataFrame:
    """``(row, template, low, high)``: spans of words that the votes of
    neighbouring diagonals cover, from ``hits(row, at, template, place)``."""
    diagonals = hits.groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.min("at").alias("low"), F.max("at").alias("high")
    )
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT, F.lit(True))
    spans = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
    return spans.groupBy("row", "template", "span").agg(F.min("low").alias("low"), (F.max("high") + RUN).alias("high"))


def find_licenses(
    documents: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    mentions: Mapping[str, str] = MENTIONS,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The licences that each text names or quotes.

    Words are runs of ASCII digits and letters, in lower case, and characters
    outside ASCII. Returns one row per input row: the identifier, ``n_words``,
    ``n_mentions`` (places where the words of one of ``mentions`` stand in a row),
    the ``first_word`` and ``last_word`` of these places (null if none),
    ``mentioned`` (their labels), ``notices`` (label, first word, end and share of
    every span that holds at least LEAST_SHARE of a notice's words in their
    order) and ``score`` (the highest share; 0 if none).

    Null, empty and blank texts have no words. Repeated rows are judged alike. An
    empty table gives an empty result. Other columns are not read. A notice
    needs at least RUN words.
    """
    templates = [Words(*scan.text_buffer(pa.array([t]))) for _, t in notices]
    if any(len(t.starts) < RUN for t in templates):
        raise ValueError(f"a notice needs at least {RUN} words")
    spark = documents.sparkSession
    places = [(int(h), i, int(at)) for i, t in enumerate(templates) for at, h in zip(*t.runs(RUN)[1:])]
    index, _ = broadcast_if_small(spark.createDataFrame(places, "run long, template int, place long"))
    rows = documents.select(
        row_key(f"`{identifier}`", f"`{text}`").alias("row"), F.col(f"`{identifier}`"), F.col(f"`{text}`").alias("text")
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0).to_numpy()
            for first, last, words in _texts(batch.column(1)):
                which, at, runs = words.runs(RUN)
                yield pa.RecordBatch.from_arrays([pa.array(row[first:last][which]), pa.array(at), pa.array(runs)], ["row", "at", "run"])

    hits = rows.select("row", "text").mapInArrow(look_up, "row long, at long, run long").join(index, "run")
    spans = stored(_merged(hits).groupBy("row").agg(F.collect_set(F.struct("template", "low", "high")).alias("spans")))
    spans, _ = broadcast_if_small(spans.withColumnRenamed("row", "of"))

    phrases = [Words(*scan.text_buffer(pa.array([m]))).hashes for m in mentions]
    labels = list(mentions.values())
    wanted = [t.hashes.tolist() for t in templates]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in _texts(batch.column(1)):
                part = batch.slice(first, last - first)
                found = _mentions(words, phrases)
                results = []
                for i, listed in enumerate(part.column(2).to_pylist()):
                    a, b = words.first[i], words.first[i + 1]
                    at, kind = found[0][found[2][i] : found[2][i + 1]] - a, found[1][found[2][i] : found[2][i + 1]]
                    quoted = []
                    for span in listed or []:
                        own = words.hashes[a + span["low"] : a + span["high"]].tolist()
                        goal = wanted[span["template"]]
                        share = common_words(goal, own) / len(goal)
                        if share >= LEAST_SHARE:
                            quoted.append((notices[span["template"]][0], span["low"], span["high"], share))
                    results.append(
                        (
                            int(b - a),
                            len(at),
                            int(at.min()) if len(at) else None,
                            int(at.max()) if len(at) else None,
                            sorted({labels[k] for k in kind.tolist()}),
                            [dict(zip(("label", "first", "end", "share"), q)) for q in sorted(quoted)],
                            max((q[3] for q in quoted), default=0.0),
                        )
                    )
                made = [pa.array(c, k) for c, (_, k) in zip(zip(*results), _RESULTS.values())]
                yield pa.RecordBatch.from_arrays([part.column(0), *made], [identifier, *_RESULTS])

    results = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, (kind, _) in _RESULTS.items()))
    schema = T.StructType(rows.select(f"`{identifier}`").schema.fields + results.fields)
    joined = rows.join(spans, F.col("row") == F.col("of"), "left")
    return joined.select(f"`{identifier}`", "text", "spans").mapInArrow(judge, schema)


def _mentions(words: Words, phrases: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (word numbers) and phrase numbers of all mentions in their order,
    and where each text's mentions begin."""
    places, kinds = [], []
    for kind, phrase in enumerate(phrases):
        at = np.flatnonzero(words.hashes == phrase[0])
        text = np.searchsorted(words.first, at, side="right")
        at = at[at + len(phrase) <= words.first[text]]
        for i, word in enumerate(phrase[1:], 1):
            at = at[words.hashes[at + i] == word]
        places.append(at)
        kinds.append(np.full(len(at), kind))
    places, kinds = np.concatenate(places), np.concatenate(kinds)
    order = np.argsort(places, kind="stable")
    return places[order], kinds[order], np.searchsorted(places[order], words.first)


def document_licenses_job(spark, source_dir: str) -> DataFrame:
    """Which licences every document names or quotes."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = F.array_sort(F.array_union("mentioned", F.transform("notices", lambda n: n["label"])))
    return find_licenses(documents).select(
        "doc_id",
        "n_words",
        F.col("n_mentions").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("mentioned", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        "score",
    )
