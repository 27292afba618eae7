"""License scans by diagonal voting.

The hashes of all pairs of consecutive words join with the positions of the same pairs in known
license texts. Pairs of one passage lie on one diagonal (place in the document minus place in the
template); words added or left out shift it a little. Votes are added up for each diagonal,
neighbouring diagonals are merged, and a span counts if it covers enough of its template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from contrail.llm.textbytes import ALPHANUMERIC, slices, text_grams

#: Phrases that count wherever they stand word for word, with their labels.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

#: License notices that also count with small changes, with their labels.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at", "apache-2.0"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
)

_PAIR = 2
#: Diagonals at most this many words apart belong to one span.
NEAR_DIAGONALS = 3
#: Votes that the strongest diagonal of a span must have, so that scattered pairs make no notice.
LEAST_VOTES = 2
#: Share of a notice's word pairs that a span must hold.
LEAST_COVER = 0.75
#: Stands for the document itself among its hashes, so that documents without a match stay.
_DOCUMENT = 0


def templates(spark: SparkSession) -> DataFrame:
    """A row for each word pair of each template: ``gram, template, label, exact, place, pairs``."""
    rows = [(_DOCUMENT, -1, "", False, 0, 1)]
    texts = [(*x, True) for x in PHRASES] + [(*x, False) for x in NOTICES]
    grams, begins, _ = text_grams(pa.array([t for t, _, _ in texts]), ALPHANUMERIC, _PAIR)
    for i, (_, label, exact) in enumerate(texts):
        own = grams[begins[i]:begins[i + 1]].view(np.int64).tolist()
        rows += [(g, i, label, exact, place, len(own)) for place, g in enumerate(own)]
    return spark.createDataFrame(rows, "gram long, template int, label string, exact boolean, place int, pairs int")


def word_pairs(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words`` and ``grams``, the hashes of all pairs of consecutive words, then a mark for the document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, begins, counts = text_grams(batch.column(1), ALPHANUMERIC, _PAIR)
            begins = begins + np.arange(len(begins))
            marked = np.full(begins[-1], _DOCUMENT, np.int64)
            inside = np.ones(len(marked), bool)
            inside[begins[1:] - 1] = False
            marked[inside] = grams.view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.ListArray.from_arrays(begins.astype(np.int32), marked)],
                                             ["doc_id", "n_words", "grams"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, grams array<long>")


def scan_licenses(documents: DataFrame) -> DataFrame:
    """The license spans of each whole text, one row for each ``doc_id``.

    Returns ``doc_id, n_words`` and ``spans``, an array of ``label, exact, start, cover``: the first word (from 0)
    and the share of the template found, in order of start and label. Words are runs of ASCII letters and digits and
    of all characters beyond ASCII; A-Z count as a-z. A null text has no words. Rows with equal ``doc_id`` count as
    one document with the spans of each. Other columns are not read.
    """
    known = F.broadcast(templates(documents.sparkSession))  # about 200 rows, fixed by the lists above
    votes = (word_pairs(documents).select("doc_id", "n_words", F.posexplode("grams").alias("at", "gram")).join(known, "gram")
             .groupBy("doc_id", "template", "label", "exact", "pairs", F.when(F.col("template") >= 0, F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.max("n_words").alias("n_words"), F.collect_set("place").alias("places")))
    strong = F.col("exact") | (F.size("places") >= LEAST_VOTES)
    along = W.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEAR_DIAGONALS)
    merged = (votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("new").over(along))
              .groupBy("doc_id", "template", "label", "exact", "pairs", "span")
              .agg(F.max("n_words").alias("n_words"), F.min(F.when(strong, F.col("diagonal"))).alias("start"),
                   F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
              .withColumn("cover", F.size("places") / F.col("pairs")))
    counts = (F.col("template") >= 0) & F.col("start").isNotNull() & (F.col("cover") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_COVER))
    return merged.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_list(F.when(counts, F.struct(F.greatest("start", F.lit(0)).cast("long").alias("start"), "label", "exact", "cover")))).alias("spans"))
