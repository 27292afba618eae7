"""Token totals by source, language and tokenizer, kept up to date from changes alone.

Each batch of inserted, revised and deleted documents is turned into signed counts: what a changed document counted before is
taken off, what it counts now is added. Totals are sums of these. What each document was last is kept in parts by a hash of its id, and
a batch reads only the parts that its own documents lie in. A batch takes effect when its line is written to the list of commits, and
only once, however often it is sent.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.bpe import count_tokens
from contrail.llm.folders import written
from contrail.operators.joins import broadcast_if_small

#: Parts of the record of documents.
PARTS = 256

_ENTRY = "attempt string, doc_id long, tokenizer string, version long, deleted boolean, source string, lang string, n_tokens long, part int"
_TOTAL = "attempt string, source string, lang string, tokenizer string, documents long, tokens long"
_COMMIT = "batch_id string, attempt string"
_GROUP = ("source", "lang", "tokenizer")


class TokenRollup:
    """Totals below the folder ``path``, with ``entries``, ``totals`` and ``commits`` as appended Parquet tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self._spark.read.schema(schema).parquet(f"{self._path}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._spark.createDataFrame([], schema)

    def _committed(self, table: str, schema: str) -> DataFrame:
        """Rows of the attempt that counts for each batch."""
        attempts = self._read("commits", _COMMIT).groupBy("batch_id").agg(F.min("attempt").alias("attempt")).select("attempt")
        return self._read(table, schema).join(broadcast_if_small(attempts), "attempt").drop("attempt")

    def commit(self, batch_id: str, changes: DataFrame, tokenizer: str, rank_file: str) -> bool:
        """Apply a batch of changes (``doc_id, version, deleted, source, lang, text``) once; false if it was applied before.

        Of all changes to one document, in this batch or another, the highest version counts, and of equal ones the last by deletion,
        source, language and tokens, with nulls first; so batches may come in any order. Inserting a known document revises it, deleting an
        unknown one only keeps older changes out. Changes without ``doc_id`` are left out; a null text has no tokens; null
        sources and languages are groups of their own. Counts under other tokenizers stay. Batches must be committed one after another.
        """
        if not self._read("commits", _COMMIT).where(F.col("batch_id") == batch_id).isEmpty():
            return False
        attempt, state = uuid.uuid4().hex, F.struct("version", "deleted", "source", "lang", "n_tokens")
        deleted = F.coalesce("deleted", F.lit(False))
        counted = count_tokens(changes.where("doc_id is not null").select(
            F.col("doc_id").cast("long"), F.col("version").cast("long"), deleted.alias("deleted"), "source", "lang", F.when(~deleted, F.col("text")).alias("text")), rank_file)
        part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
        latest = written(counted.groupBy("doc_id").agg(F.max(state).alias("new")).withColumn("part", part), "changes")
        parts = [r["part"] for r in latest.select("part").distinct().collect()]  # PARTS rows at most
        known = self._committed("entries", _ENTRY).where(F.col("part").isin(parts) & (F.col("tokenizer") == tokenizer))
        before = known.join(broadcast_if_small(latest.select("doc_id")), "doc_id").groupBy("doc_id").agg(F.max(state).alias("old"))
        applied = written(latest.join(before, "doc_id", "left").where("old is null or new > old"), "applied")
        mark, own = F.lit(attempt).alias("attempt"), F.lit(tokenizer).alias("tokenizer")
        self._append("entries", applied.select(mark, "doc_id", own, "new.*", "part"), "part")
        signed = lambda side, sign: applied.where(f"not {side}.deleted").select(
            mark, f"{side}.source", f"{side}.lang", own, F.lit(sign).cast("long").alias("documents"), (sign * F.col(f"{side}.n_tokens")).alias("tokens"))
        self._append("totals", signed("new", 1).union(signed("old", -1)).groupBy("attempt", *_GROUP)
                     .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))
        self._append("commits", self._spark.createDataFrame([(batch_id, attempt)], _COMMIT))
        return True

    def _append(self, table: str, rows: DataFrame, *parts: str) -> None:
        rows.write.mode("append").partitionBy(*parts).parquet(f"{self._path}/{table}")

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` of all groups that have documents."""
        return (self._committed("totals", _TOTAL).groupBy(*_GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))
