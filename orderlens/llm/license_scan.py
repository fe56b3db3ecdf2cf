"""License notices in documents, found by diagonal voting.

Every run of three words of every text is hashed and joined to the same runs of known
notices.  Where a notice is quoted, matches share one offset between text and notice (a
diagonal); an inserted or missing word only moves them to a neighbouring one.  Diagonals
collect votes, neighbours merge, and a notice counts when most of its words are covered.
Fixed phrases, whose places are counted exactly, give further labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.text_bytes import Texts, map_texts, runs_of_words

#: Phrases whose every occurrence is counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Common license notices, as (label, text).
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
            " Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]

RUN = 3
#: Letters, digits and every byte of a character beyond ASCII.
_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def _hashed_words(column: pa.Array) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    texts = Texts(column)
    starts, ends = texts.words(_WORD)
    return texts, starts, ends, texts.hashes(starts, ends), texts.owner(starts)


def _count_phrases(phrases: dict[str, str]):
    """A function from texts to their word count and the places of the phrases."""
    known = []
    for phrase, label in phrases.items():
        length = len(phrase.split())
        known.append((length, runs_of_words(_hashed_words(pa.array([phrase]))[3], length)[0], phrase.encode(), label))

    def count(column: pa.Array) -> list[pa.Array]:
        texts, starts, ends, hashes, owner = _hashed_words(column)
        before = np.searchsorted(owner, np.arange(texts.count))
        places: list[list[int]] = [[] for _ in range(texts.count)]
        labels: list[set[str]] = [set() for _ in range(texts.count)]
        for length, wanted, phrase, label in known:
            for at in np.flatnonzero(runs_of_words(hashes, length) == wanted).tolist():
                words = [texts.bytes[starts[i]:ends[i]].tobytes() for i in range(at, at + length)]
                if owner[at] == owner[at + length - 1] and b" ".join(words) == phrase:
                    places[owner[at]].append(at - int(before[owner[at]]))
                    labels[owner[at]].add(label)
        return [pa.array(np.bincount(owner, minlength=texts.count).astype(np.int64)),
                pa.array([len(found) for found in places], pa.int64()),
                pa.array([min(found, default=None) for found in places], pa.int64()),
                pa.array([max(found, default=None) for found in places], pa.int64()),
                pa.array([sorted(found) for found in labels], pa.list_(pa.string()))]

    return count


def _word_runs(column: pa.Array) -> list[pa.Array]:
    """The hash of every run of words of each text, in order."""
    texts, _, _, hashes, owner = _hashed_words(column)
    runs = runs_of_words(hashes, RUN)
    same = owner[:len(runs)] == owner[RUN - 1:RUN - 1 + len(runs)]
    offsets = np.searchsorted(owner[:len(runs)][same], np.arange(texts.count + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(runs[same].view(np.int64)))]


def _notice_positions(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    rows = []
    for number, (label, text) in enumerate(notices):
        length = len(_hashed_words(pa.array([text]))[3])
        runs = _word_runs(pa.array([text]))[0].to_pylist()[0]
        rows += [(run, number, label, length, position) for position, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, notice int, label string, length int, notice_position int")


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                  diagonal_gap: int = 4, coverage: float = 0.8) -> DataFrame:
    """One row per input row: id, word count, phrase places, labels and score.

    ``n_base``, ``first_word`` and ``last_word`` are the count and the first and last start
    (in words from 0) of the phrases; ``base_labels`` and ``labels`` are sorted and
    comma-joined, empty when nothing was found.  ``score`` is 1 with a phrase, else the
    best share of a notice's words that a text covers if that reaches ``coverage``, else 0.
    Null texts count as empty; repeated rows and null ids each keep their row.  Notices and
    phrases are lists held in code, so their table is small enough to broadcast.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    counted = map_texts(rows, "text", [T.StructField(name, T.LongType()) for name in ("n_words", "n_base", "first_word", "last_word")]
                        + [T.StructField("found", T.ArrayType(T.StringType()))], lambda: _count_phrases(phrases))
    runs = map_texts(rows, "text", [T.StructField("runs", T.ArrayType(T.LongType()))], lambda: _word_runs)
    matches = (runs.select("doc_id", "text_key", F.posexplode("runs").alias("position", "run"))
               .join(F.broadcast(_notice_positions(docs.sparkSession, notices)), "run"))
    text = ["doc_id", "text_key", "notice", "label", "length"]
    diagonals = (matches.withColumn("diagonal", F.col("position") - F.col("notice_position"))
                 .groupBy(*text, "diagonal").agg(F.collect_set("notice_position").alias("votes")))
    ordered = Window.partitionBy(*text).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > diagonal_gap, F.lit(True))
    spans = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(ordered))
             .groupBy(*text, "span").agg(F.flatten(F.collect_list("votes")).alias("votes")))
    words = F.array_distinct(F.flatten(F.transform("votes", lambda at: F.sequence(at, at + RUN - 1))))
    quoted = (spans.withColumn("covered", F.size(words) / F.col("length")).where(F.col("covered") >= coverage)
              .groupBy(F.col("doc_id").alias("quoted_id"), F.col("text_key").alias("quoted_key"))
              .agg(F.collect_set("label").alias("more"), F.max("covered").alias("covered")))
    return (counted.join(quoted, F.col("doc_id").eqNullSafe(F.col("quoted_id")) & (F.col("text_key") == F.col("quoted_key")), "left")
            .select(F.col("doc_id"), "n_words", "n_base", "first_word", "last_word",
                    F.array_join("found", ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("found", F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("covered", F.lit(0.0))).alias("score")))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels and phrase places of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
