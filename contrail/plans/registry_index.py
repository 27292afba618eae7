"""An inverted index of the airplane registry, to rank entries by free search words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import all_tokens, tokens
from contrail.operators.search import AIRPLANE_COLUMNS, AIRPLANE_TEXT_FIELDS
from contrail.sources.versions import current_version, publish_version

#: Weight of repeated words, and how much long entries count less (the usual constants of the BM25 formula).
REPEAT_WEIGHT, LENGTH_WEIGHT = 1.2, 0.75


def publish_registry_index(airplanes: DataFrame, root: str) -> str:
    """Replace the index below ``root`` by one of the distinct registry rows, and return its folder.

    It holds the entries, for each token its ``postings`` (entry and frequency) in token order, so that a search reads those of
    its own words, and the number of entries with their mean length.
    """
    spark = airplanes.sparkSession

    def write(folder: str) -> None:
        words = F.flatten(F.array(*(F.coalesce(all_tokens(F.col(c)), F.array().cast("array<string>")) for c in AIRPLANE_TEXT_FIELDS)))
        entries = airplanes.select(*AIRPLANE_COLUMNS).distinct().withColumn("entry", F.monotonically_increasing_id()).withColumn("words", words)
        entries.withColumn("length", F.size("words")).write.parquet(f"{folder}/entries")
        stored = spark.read.parquet(f"{folder}/entries")
        (stored.select("entry", "length", F.explode("words").alias("token")).groupBy("token", "entry", "length").agg(F.count(F.lit(1)).alias("frequency"))
         .orderBy("token", "entry").write.option("parquet.page.row.count.limit", 1_000).parquet(f"{folder}/postings"))
        stored.agg(F.count(F.lit(1)).alias("entries"), F.avg("length").alias("mean_length")).write.parquet(f"{folder}/totals")

    return publish_version(spark, root, write)


def _weight(entries: Column, holding: Column, frequency: Column, length: Column, mean_length: Column) -> Column:
    rarity = F.log(1 + (entries - holding + 0.5) / (holding + 0.5))
    return rarity * (REPEAT_WEIGHT + 1) * frequency / (frequency + REPEAT_WEIGHT * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / mean_length))


def rank_airplanes(spark: SparkSession, root: str, words: str) -> DataFrame:
    """The registry entries that hold one of the words, each with its ``score``; the best fit has the highest.

    Rare words count more, and so do repeated ones and those in short entries. Case, order and repetition of the words don't matter.
    """
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no registry index has been published below {root}")
    wanted = spark.range(1).select(tokens(F.lit(words))).first()[0]
    found = spark.read.parquet(f"{folder}/postings").where(F.col("token").isin(wanted))
    holding = found.groupBy("token").agg(F.count(F.lit(1)).alias("holding"))  # at most a row for each search word
    totals = spark.read.parquet(f"{folder}/totals").first()
    score = _weight(F.lit(totals["entries"]), F.col("holding"), F.col("frequency"), F.col("length"), F.lit(totals["mean_length"]))
    scores = found.join(F.broadcast(holding), "token").groupBy("entry").agg(F.sum(score).alias("score"))
    return spark.read.parquet(f"{folder}/entries").join(scores, "entry").select(*AIRPLANE_COLUMNS, "score")
