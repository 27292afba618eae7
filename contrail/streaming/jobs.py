"""Streaming jobs: request validation, response tracking, the keyed result table and scoring.

Each job is one streaming query with one durable checkpoint. Topics are Parquet folders
of messages by default; ``source_format="kafka"`` with ``source_options`` (brokers,
topic, ``maxOffsetsPerTrigger``) subscribes to a broker instead (connector jar
required). Work is done once per micro-batch inside ``foreachBatch`` and fanned out to
every sink from that batch, and sinks are append-only logs read through latest-per-key
or newest-attempt views, so a replayed batch leaves results unchanged and a restart
resumes where it stopped.
"""

from __future__ import annotations

import logging
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators import messages as msg
from contrail.operators.model import score
from contrail.plans.models import SavedModels
from contrail.streaming.state import LATE, keep_latest, state_session
from contrail.streaming.topics import (append_batch, compact_keyed, keyed_log, read_keyed, read_log,
                                      read_topic_stream, run_available)

log = logging.getLogger(__name__)

DECODED_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()), T.StructField("UUID", T.StringType()),
    T.StructField("Carrier", T.StringType()), T.StructField("DayOfMonth", T.IntegerType()),
    T.StructField("DayOfWeek", T.IntegerType()), T.StructField("DayOfYear", T.IntegerType()),
    T.StructField("DepDelay", T.DoubleType()), T.StructField("Dest", T.StringType()),
    T.StructField("Distance", T.DoubleType()), T.StructField("FlightDate", T.DateType()),
    T.StructField("FlightNum", T.StringType()), T.StructField("Origin", T.StringType()),
    T.StructField("Timestamp", T.TimestampType()), T.StructField("reject_reason", T.StringType()),
])

LATEST_SCHEMA = T.StructType([
    T.StructField("UUID", T.StringType()), T.StructField("Prediction", T.DoubleType()),
    T.StructField("Route", T.StringType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("RequestTime", T.TimestampType()),
])

RESULT_LOG_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()), T.StructField("carrier", T.StringType()),
    T.StructField("flight_date", T.DateType()), T.StructField("flight_num", T.StringType()),
    T.StructField("dep_delay", T.DoubleType()), T.StructField("distance", T.DoubleType()),
    T.StructField("route", T.StringType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("offset", T.LongType()),
])

STREAM_REJECT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("UUID", T.StringType()), T.StructField("reject_reason", T.StringType()),
])

PREDICTION_LOG_SCHEMA = T.StructType(
    [f for f in DECODED_SCHEMA.fields if f.name != "reject_reason"]
    + [T.StructField("Route", T.StringType()), T.StructField("Prediction", T.DoubleType())])


def validate_request_stream(spark: SparkSession, topic_path: str, out: str, *, source_format: str = "parquet",
                            source_options: dict[str, str] | None = None) -> DataFrame:
    """Decode every request message and mark rejects; rejects also go to a side output.

    Returns one row per message over everything processed so far.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        decoded = msg.decode_requests(batch).select(*DECODED_SCHEMA.fieldNames()).persist()
        attempt = time.time_ns()
        append_batch(decoded, f"{out}/decoded", batch_id, attempt)
        append_batch(decoded.where(F.col("reject_reason").isNotNull()).select("offset", "reject_reason"),
                     f"{out}/rejects", batch_id, attempt)
        decoded.unpersist()

    stream = read_topic_stream(spark, topic_path, fmt=source_format, options=source_options)
    run_available(stream.writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    return read_log(spark, f"{out}/decoded", DECODED_SCHEMA)


def track_latest_responses(spark: SparkSession, topic_path: str, out: str, *, source_format: str = "parquet",
                           source_options: dict[str, str] | None = None, keep_running: bool = False) -> DataFrame:
    """Consume the response topic and keep the latest prediction per request id.

    The latest rows are the query's own keyed state, so they survive restarts. With ``keep_running`` the job goes on, and
    ``state.latest_rows(spark, out, LATEST_SCHEMA)`` looks them up meanwhile.
    """
    stream = read_topic_stream(state_session(spark), topic_path, fmt=source_format, options=source_options)
    rows = msg.response_rows(stream).select(*LATEST_SCHEMA.fieldNames())
    return keep_latest(rows, "UUID", "offset", out, keep_running=keep_running)


def keyed_result_table(spark: SparkSession, topic_path: str, out: str, *, source_format: str = "parquet",
                       source_options: dict[str, str] | None = None, keep_running: bool = False) -> DataFrame:
    """Write response messages into the keyed result table, a repeated id overwriting; kept like the latest responses."""
    stream = read_topic_stream(state_session(spark), topic_path, fmt=source_format, options=source_options)
    rows = msg.result_rows_from_responses(stream).select(*RESULT_LOG_SCHEMA.fieldNames())
    return keep_latest(rows, "uuid", "offset", out, keep_running=keep_running).select(*msg.RESULT_COLUMNS)


def _result_table(spark: SparkSession, path: str, compact_every: int) -> DataFrame:
    compact_keyed(spark, path, RESULT_LOG_SCHEMA, "uuid", "offset", compact_every)
    return read_keyed(spark, path, RESULT_LOG_SCHEMA, "uuid", "offset").select(*msg.RESULT_COLUMNS)


def _newest(model: PipelineModel | SavedModels) -> PipelineModel:
    return model.newest() if isinstance(model, SavedModels) else model


def _score_accepted(model: PipelineModel, decoded: DataFrame) -> DataFrame:
    accepted = decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")
    return score(model, accepted, weekday_shift=1)


def score_request_stream(spark: SparkSession, topic_path: str, model: PipelineModel | SavedModels, out: str, *,
                         response_format: str = "parquet", response_options: dict[str, str] | None = None,
                         console: bool = False, compact_every: int = 100, source_format: str = "parquet",
                         source_options: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
                         trigger: dict | None = None, keep_running: bool = False) -> DataFrame:
    """Score request messages as they arrive and fan the result out to every sink.

    Per micro-batch: decode and validate once, write rejects with their reason, score the
    accepted requests once, then append keyed JSON responses to the response topic and
    upsert the keyed result table (an append log read as latest per uuid). Returns the
    keyed result table. A response takes the partition and offset of its request, so a
    replay gives the same message. ``max_files_per_trigger`` limits a batch of a file
    topic; with ``keep_running`` the job goes on scoring at the pace of ``trigger``. Given
    :class:`SavedModels`, each batch takes the newest model saved by then.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        decoded = msg.decode_requests(batch).persist()
        scored = _score_accepted(_newest(model), decoded).persist()
        attempt = time.time_ns()
        append_batch(decoded.where(F.col("reject_reason").isNotNull()).select("partition", "offset", "UUID", "reject_reason"),
                     f"{out}/rejects", batch_id, attempt)
        responses = msg.response_messages(scored)
        if response_format == "kafka":
            responses.select("key", "value").write.format("kafka").options(**(response_options or {})).save()
        else:
            append_batch(msg.archived(responses, "responses"), f"{out}/response_topic", batch_id, attempt)
        append_batch(msg.result_rows_from_scored(scored), keyed_log(f"{out}/results"), batch_id, attempt)
        if console:
            scored.show(20, truncate=False)
        scored.unpersist()
        decoded.unpersist()

    stream = read_topic_stream(spark, topic_path, fmt=source_format, options=source_options,
                               max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(sink), f"{out}/_checkpoint", trigger=trigger, keep_running=keep_running)
    return _result_table(spark, f"{out}/results", compact_every)


def score_with_model_versions(spark: SparkSession, topic_path: str, models: SavedModels, out: str, *, source_format: str = "parquet",
                              source_options: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
                              trigger: dict | None = None, keep_running: bool = False) -> DataFrame:
    """Score the request stream while models are retrained: each request gets the version in force when it was sent.

    A version that is published while the job runs is used from the next batch on. A message that comes again with the same id and
    value within a day is scored once; of copies in one batch the one read first stays. Each batch writes folders of its own below
    ``out``, which a replay overwrites: scored requests, and rejected messages with their reason. Returns :func:`scored_by_version`.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.persist()
        (decoded.where("reject_reason is not null").select(*STREAM_REJECT_SCHEMA.fieldNames())
         .write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}"))
        scored = models.score_by_time(decoded.where("reject_reason is null"), F.col("message_time"), weekday_shift=1)
        scored.select("UUID", "offset", "model_version", "Prediction").write.mode("overwrite").parquet(f"{out}/scored/batch={batch_id}")
        decoded.unpersist()

    stream = read_topic_stream(state_session(spark), topic_path, fmt=source_format, options=source_options, max_files_per_trigger=max_files_per_trigger)
    decoded = msg.decode_requests(stream, keep=("value",)).withWatermark("message_time", LATE)
    copy = F.when(F.col("reject_reason").isNull(), F.col("value")).otherwise(F.concat_ws(":", "partition", "offset").cast("binary"))
    once = decoded.withColumn("copy", copy).dropDuplicatesWithinWatermark(["UUID", "copy"]).drop("copy", "value")
    run_available(once.writeStream.foreachBatch(sink), f"{out}/_checkpoint", trigger=trigger, keep_running=keep_running)
    return scored_by_version(spark, out)


def scored_by_version(spark: SparkSession, out: str) -> DataFrame:
    """``uuid, model_version, prediction`` of each request scored below ``out``; the message with the largest offset counts."""
    rows = spark.read.schema("UUID string, offset long, model_version int, Prediction double, batch long").parquet(f"{out}/scored")
    last = F.max(F.struct("offset", "model_version", "Prediction")).alias("last")
    return rows.groupBy(F.col("UUID").alias("uuid")).agg(last).select("uuid", "last.model_version", F.col("last.Prediction").alias("prediction"))


def stream_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The request messages that the scoring stream rejected, from its side output."""
    return read_log(spark, f"{out}/rejects", STREAM_REJECT_SCHEMA)


def score_micro_batches(spark: SparkSession, topic_path: str, model: PipelineModel, out: str, *,
                        period: str = "10 seconds", max_files_per_trigger: int | None = None,
                        source_format: str = "parquet", source_options: dict[str, str] | None = None) -> DataFrame:
    """Older scoring form: fixed-period micro-batches, empty ones skipped, each batch's predictions saved."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            log.info("batch %s is empty; skipped", batch_id)
            return
        decoded = msg.decode_requests(batch).persist()
        scored = _score_accepted(model, decoded).withColumn("Route", F.concat("Origin", F.lit("-"), "Dest"))
        append_batch(scored.select(*PREDICTION_LOG_SCHEMA.fieldNames()), f"{out}/predictions", batch_id)
        decoded.unpersist()

    stream = read_topic_stream(spark, topic_path, fmt=source_format, options=source_options,
                               max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(sink), f"{out}/_checkpoint",
                  trigger={"processingTime": period})
    return read_log(spark, f"{out}/predictions", PREDICTION_LOG_SCHEMA)
