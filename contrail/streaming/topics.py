"""Topic sources and the replay-safe batch log that streaming sinks write.

A topic is read from Kafka when a broker is configured, or from a folder of Parquet
files with the same message columns (``key, value, topic, partition, offset,
timestamp, timestampType``), which is how topics are archived and tested offline.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from contrail.operators.joins import broadcast_if_small

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


#: Message files count however much older than the newest one they are; by default Spark skips them after a week.
_ANY_AGE = "36500d"


def read_topic_stream(spark: SparkSession, path: str, *, fmt: str = "parquet",
                      options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a streaming DataFrame with the message columns.

    For ``fmt="kafka"`` the options name the brokers and topic. Otherwise ``path`` is a
    Parquet folder of messages, or one Parquet file (read through its folder with a
    file-name filter, because a stream source watches folders).
    """
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**(options or {})).load()
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", _ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: int, attempt: int | None = None) -> None:
    """Append one micro-batch's rows to an append-only log, tagged with batch and attempt.

    A replayed batch (after a failure) is written again under a newer attempt; readers
    keep only the newest attempt of each batch, so replays never duplicate rows and
    nothing is ever deleted.
    """
    attempt = attempt if attempt is not None else time.time_ns()
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .withColumn("attempt", F.lit(attempt).cast("long"))
     .write.mode("append").partitionBy("batch_id").parquet(path))


def read_log(spark: SparkSession, path: str, schema: T.StructType, after: int | None = None,
             upto: int | None = None) -> DataFrame:
    """The rows of a batch log, newest attempt of every batch only, without the tags.

    ``after`` and ``upto`` bound the batch ids read (partition pruning on ``batch_id``).
    The (batch, attempt) table has one row per micro-batch; it is broadcast once its
    size is proven small.
    """
    try:
        log = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if after is not None:
        log = log.where(F.col("batch_id") > F.lit(after))
    if upto is not None:
        log = log.where(F.col("batch_id") <= F.lit(upto))
    newest = log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    kept = log.join(broadcast_if_small(newest), ["batch_id", "attempt"], "left_semi")
    return kept.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _latest_per_key(rows: DataFrame, key: str, seq: str) -> DataFrame:
    payload = [F.col(c) for c in rows.columns if c != key]
    return (rows.groupBy(key).agg(F.max_by(F.struct(*payload), F.col(seq)).alias("_latest"))
            .select(key, "_latest.*"))


def _snapshot_mark(spark: SparkSession, path: str) -> int | None:
    """The last batch covered by the newest complete snapshot of a keyed view, if any."""
    try:
        return spark.read.parquet(f"{path}/_snapshots/marks").agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None


def keyed_log(path: str) -> str:
    """Where the streaming sink of a keyed view appends its batches."""
    return f"{path}/log"


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, key: str, seq: str) -> DataFrame:
    """The latest row per key of a keyed view: its newest snapshot plus the batches after it.

    Among rows of one key the largest ``seq`` wins (``max_by``, combined map-side), and
    replays resolve as in ``read_log``. The cost of a read follows the number of keys
    and the batches since the last compaction, not the whole history of the log.
    """
    upto = _snapshot_mark(spark, path)
    rows = read_log(spark, keyed_log(path), schema, after=upto)
    if upto is not None:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{path}/_snapshots/upto={upto}"))
    return _latest_per_key(rows, key, seq).select(*schema.fieldNames())


def compact_keyed(spark: SparkSession, path: str, schema: T.StructType, key: str, seq: str,
                  every: int = 100) -> int | None:
    """Fold a keyed view's log into a new snapshot once ``every`` batches have piled up.

    The snapshot goes to a new folder named after the last batch it covers, and its
    mark is appended only after the snapshot is complete, so an interrupted compaction
    leaves the previous snapshot in use. Nothing is deleted. Returns the covered batch.
    """
    upto = _snapshot_mark(spark, path)
    try:
        batches = spark.read.parquet(keyed_log(path)).select("batch_id")
    except AnalysisException:
        return upto
    if upto is not None:
        batches = batches.where(F.col("batch_id") > F.lit(upto))
    stats = batches.agg(F.count_distinct("batch_id").alias("n"), F.max("batch_id").alias("last")).first()
    if stats["n"] < every:
        return upto
    last = int(stats["last"])
    rows = read_log(spark, keyed_log(path), schema, after=upto, upto=last)
    if upto is not None:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{path}/_snapshots/upto={upto}"))
    folded = _latest_per_key(rows, key, seq).select(*schema.fieldNames())
    folded.write.mode("errorifexists").parquet(f"{path}/_snapshots/upto={last}")
    spark.createDataFrame([(last,)], "upto bigint").write.mode("append").parquet(f"{path}/_snapshots/marks")
    return last


def run_available(query_builder, checkpoint: str, *, trigger: dict | None = None, keep_running: bool = False) -> None:
    """Start a streaming write with a durable checkpoint, process what is available, stop.

    ``query_builder`` is a ``DataStreamWriter``. With the default trigger the query runs
    in ``availableNow`` mode; with a processing-time trigger it runs until every
    available input is processed and is then stopped. With ``keep_running`` it goes on
    until it fails or another thread stops it.
    """
    writer = query_builder.option("checkpointLocation", checkpoint)
    if keep_running:
        query = writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()
        query.awaitTermination()
    elif trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(**trigger).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    if query.exception() is not None:
        raise query.exception()

