"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log probabilities (n-gram buckets by languages) of fixed size. It is
broadcast, and each batch of texts is scored from its own n-grams alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.textbytes import slices

#: Predicted for texts without a letter.
UNDETERMINED = "und"
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: Labelled texts that a model learns from, for each language on average.
TRAINING_TEXTS = 5_000
_TRAINING_TASKS = 16


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_probability: np.ndarray


@cache
def _is_letter() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def letter_grams(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """The bucket of every n-gram that starts with a letter, for each order, and where each
    text's n-grams begin (the same for all orders; one more than texts).

    Characters other than letters count as blanks, and two blanks follow each text.
    """
    lower = [f"{(t or '').lower()}  " for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le"), "<u4").astype(np.uint32)
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    at = np.flatnonzero(letter)
    begins = np.searchsorted(at, np.concatenate([[0], np.cumsum([len(t) for t in lower])]))
    grams, value = [], np.zeros(len(at), np.uint32)
    for order in range(max(ORDERS)):
        value = (value ^ codes[at + order]) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        if order + 1 in ORDERS:
            grams.append(value * np.uint32(0x85EBCA6B) >> np.uint32(32 - (BUCKETS - 1).bit_length()))
    return grams, begins


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from rows with a text and a language.

    Takes about ``max_texts`` texts of each language, chosen by a hash of the text, so the fit costs
    the same for any corpus. Rows without text or language are left out; without any row left the
    model knows no language.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, max_texts / counts[k]))))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in slices(batches, "text"):
            grams, begins = letter_grams(batch.column(1).to_pylist())
            row = np.repeat([languages.index(x) for x in batch.column(0).to_pylist()], np.diff(begins))
            for buckets in grams:
                totals += np.bincount(row * BUCKETS + buckets, minlength=totals.size).reshape(totals.shape)
        row, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(bucket), pa.array(totals[row, bucket])], ["row", "bucket", "n"])

    found = (rows.where(chosen).repartition(_TRAINING_TASKS).mapInArrow(count, "row long, bucket long, n long")
             .groupBy("row", "bucket").agg(F.sum("n").alias("n")).toPandas())  # at most languages x buckets rows
    seen = np.ones((BUCKETS, len(languages)))
    seen[found["bucket"], found["row"]] += found["n"]
    totals = np.array([counts[k] for k in languages], float)
    return LanguageModel(languages, np.log(totals / totals.sum()), np.log(seen / seen.sum(axis=0)).astype(np.float32))


def classify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str | None], np.ndarray]:
    """The likeliest language of each text and its posterior probability; no language (None) if the model knows none."""
    grams, begins = letter_grams(texts)
    known = np.flatnonzero(np.diff(begins))
    if not len(known) or not model.languages:
        return [None if spoken else UNDETERMINED for spoken in np.diff(begins)], np.zeros(len(texts))
    total = np.tile(model.log_prior, (len(known), 1))
    for buckets in grams:
        total += np.add.reduceat(model.log_probability[buckets], begins[known], axis=0, dtype=np.float64)
    best = total.argmax(axis=1)
    score = np.zeros(len(texts))
    score[known] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    found = np.full(len(texts), UNDETERMINED, object)
    found[known] = np.array(model.languages, object)[best]
    return found.tolist(), score


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language of each whole text and its probability.

    The text itself is dropped, and columns of these names are replaced; all other columns and all
    rows stay. A text that is null or has no letter is ``und`` with score 0. Of equally likely
    languages the first by name is taken. If the model knows no language, other texts get null with score 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c.lower() not in (text.lower(), "lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text to classify"):
            languages, scores = classify(sent.value, batch.column(len(kept)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(languages, pa.string()), pa.array(scores)],
                                             [*kept, "lang_pred", "score"])

    schema = T.StructType([*(documents.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return documents.select(*(documents[c] for c in kept), documents[text].alias("text to classify")).mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that a model is tested on and never learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
