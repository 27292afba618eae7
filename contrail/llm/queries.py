"""The corpus operators as functions of ``(spark, root)`` over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import alignment, bpe, credentials, decontamination, language, licenses, neighbours, quality, similarity, token_files
from contrail.llm.folders import fresh_folder
from contrail.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder or the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_file_offsets(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to ORC files and list what the files hold of each."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"), path)
    return token_files.checksum_ids(token_files.read_token_files(spark, path))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document by a model that learns from three quarters of the labelled ones."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    test = language.held_out(F.col("doc_id"))
    model = language.train(documents.where(~test))
    return language.identify(documents.select("doc_id", "text", test.alias("held_out")), model)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return similarity.near_duplicates(read_table(spark, root, "documents"))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts of the known patterns, and all spans."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = credentials.find_secrets(documents, credentials.learn_formats(documents))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "format")
    return found.select("doc_id", *(count(k) for k in credentials.KINDS[:3]), F.sha2(_joined(known), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"), count("format"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", neighbours.quantize(F.col("embedding")).alias("vector"))
    return neighbours.top_matches(vectors, F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license labels of every document, and where license phrases stand."""
    found = licenses.scan_licenses(read_table(spark, root, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(exact, lambda s: s["start"])
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"))


def document_encodings(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Digests of the byte-level BPE ids of every document and of the bytes they decode to."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return bpe.audit_encoding(documents, rank_file or tokenizer_file("byte_bpe_50k.tiktoken"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and the items of which it holds one with few changes or none."""
    found = decontamination.measure_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
                        F.array_join("near_item_ids", ",").alias("near_items"))


def document_alignments(spark: SparkSession, root: str, byte_level_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how usual their links are in the whole corpus."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return alignment.align_tokens(documents, byte_level_file or tokenizer_file("byte_bpe_50k.json"), piece_file or tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good every document is, by a model that learns from three quarters of the labelled ones."""
    documents, test = read_table(spark, root, "documents").select("doc_id", "text"), language.held_out(F.col("doc_id"))
    model = quality.train(documents, read_table(spark, root, "labels").where(~test))
    found = quality.score_documents(documents.select("doc_id", test.alias("held_out"), "text"), model)
    return found.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))
