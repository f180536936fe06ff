"""Finds licence notices in documents by diagonal voting.

Every run of ``K`` words in a document is joined to the places where licence
templates have the same run. A match votes for the diagonal "document place
minus template place", which is where the template would begin. A phrase
stands word for word where its diagonal has all its votes. A longer notice may
have words added or missing, which shifts the diagonal a little, so votes of
neighbouring diagonals are put together. Where these stand for enough of the
template, the words are then compared with it in order, and only what follows
the template counts.

The templates are a fixed list, so their side of the join is small; a
document's runs stream through it and only matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import ALPHANUMERIC, byte_views, shingles, word_hashes

#: Words in a run.
K = 3
#: Phrases that name a licence, and its label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
#: Openings of well-known notices, and their labels; these may be changed a little.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("this work is licensed under a creative commons attribution noncommercial 4 0 international license", "cc-by-nc"),
)
#: How far votes for one notice may lie apart, and the share of them it needs.
_SLACK, _SHARE = 3, 0.6
#: Stands for the row that every document sends besides its runs.
_WHOLE = 0
_ROWS = 1 << 20


def _hashes(text: str) -> np.ndarray:
    return word_hashes(np.frombuffer(text.encode(), np.uint8), ALPHANUMERIC)


def _runs() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["row", "doc_id", "place", "run"]

    def batch_of(batch: pa.RecordBatch, rows: list[int], places: list[np.ndarray], runs: list[np.ndarray]) -> pa.RecordBatch:
        at = pa.array(np.repeat(rows, [len(r) for r in runs]))
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(np.concatenate(places)), pa.array(np.concatenate(runs))], names)

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, runs, held = [], [], [], 0
            for row, text in enumerate(byte_views(batch.column(2))):
                words = word_hashes(text, ALPHANUMERIC)
                run = shingles(words, K).view(np.int64) if len(words) >= K else np.empty(0, np.int64)
                rows.append(row)
                places.append(np.append(np.arange(len(run)), len(words)))
                runs.append(np.append(run, _WHOLE))
                held += len(run)
                if held > _ROWS:
                    yield batch_of(batch, rows, places, runs)
                    rows, places, runs, held = [], [], [], 0
            if rows:
                yield batch_of(batch, rows, places, runs)

    return runs_of


def follow_template(matches: list[tuple[int, int]] | None) -> tuple[int, int, int] | None:
    """(start, last, runs) of the longest part of a document that follows a
    template, from (document place, template place) of equal runs. From one run
    to the next both places grow, by amounts that differ by at most the slack."""
    if not matches:
        return None
    chains: list[tuple[int, int, int, int]] = []  # runs, where the template would begin, place, template place
    longest = 1 + max(at for _, at in matches) + _SLACK
    low = 0
    best = (0, 0, 0, 0)
    for place, at in sorted(matches):
        while low < len(chains) and chains[low][2] < place - longest:
            low += 1
        before = [c for c in chains[low:] if c[2] < place and c[3] < at and abs((place - at) - (c[2] - c[3])) <= _SLACK]
        runs, start = max(((c[0], c[1]) for c in before), default=(0, place - at))
        chains.append((runs + 1, start, place, at))
        best = max(best, chains[-1], key=lambda c: c[0])
    return best[1], best[2], best[0]


def find_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``n_words`` and
    ``places``, an array by ``first`` of ``first`` and ``last`` (start and end
    word of a notice, from 0), ``label``, ``exact`` (a whole phrase) and
    ``share`` of the template's runs that were found.

    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased. Phrases need at least three words. A null text is empty;
    repeated rows stay; other columns are ignored.
    """
    spark = docs.sparkSession
    templates = [(_WHOLE, -1, 0, 1, "", False)]
    for number, (text, label) in enumerate([*phrases, *notices]):
        words = _hashes(text)
        runs = shingles(words, K).view(np.int64).tolist()
        if len(words) < K:
            raise ValueError(f"a licence phrase needs {K} words: {text!r}")
        templates += [(run, number, at, len(runs), label, number < len(phrases)) for at, run in enumerate(runs)]
    known = spark.createDataFrame(templates, "run long, template int, at long, runs long, label string, exact boolean")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        _runs(), f"row long, doc_id {kind}, place long, run long")
    votes = (sent.join(F.broadcast(known), "run").groupBy("row", "doc_id", "template", "runs", "label", "exact", (F.col("place") - F.col("at")).alias("start"))
             .agg(F.count_distinct("at").alias("votes"), F.max("place").alias("last"),
                  F.collect_list(F.when(~F.col("exact") & (F.col("template") >= 0), F.struct("place", "at"))).alias("matches")))
    by_start = Window.partitionBy("row", "template").orderBy("start")
    apart = F.coalesce((F.col("start") - F.lag("start").over(by_start) > _SLACK) | F.col("exact"), F.lit(True))
    merged = (votes.withColumn("apart", apart.cast("int"))
              .withColumn("span", F.sum("apart").over(by_start))
              .groupBy("row", "doc_id", "template", "runs", "label", "exact", "span")
              .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("last").alias("last"), F.flatten(F.collect_list("matches")).alias("matches")))
    enough = F.size(F.array_distinct("matches.at")) >= _SHARE * F.col("runs")
    followed = F.udf(lambda matches: follow_template(matches), "start long, last long, votes long")(F.when(enough, F.col("matches")))
    merged = (merged.withColumn("followed", followed)
              .select("row", "doc_id", "template", "runs", "label", "exact", *[F.coalesce(f"followed.{c}", c).alias(c) for c in ("start", "last")],
                      F.when(F.col("exact") | (F.col("template") < 0), F.col("votes")).otherwise(F.coalesce("followed.votes", F.lit(0))).alias("votes"))
              .withColumn("share", F.col("votes") / F.col("runs")))
    found = (F.col("template") >= 0) & F.when(F.col("exact"), F.col("votes") == F.col("runs")).otherwise(F.col("share") >= _SHARE)
    place = F.struct(F.greatest("start", F.lit(0)).alias("first"), (F.col("last") + K - 1).alias("last"), "label", "exact", "share")
    return merged.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template") < 0, F.col("start"))).alias("n_words"),
        F.sort_array(F.collect_list(F.when(found, place))).alias("places")).drop("row")
