"""Streaming jobs whose memory is Spark's own keyed state: the latest row of each id, and answers matched with requests.

State lies in a RocksDB store below the query's checkpoint. It survives restarts, needs no log beside it, and can be read as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from contrail.operators import messages as msg
from contrail.streaming.topics import read_topic_stream, run_available

#: How far a message may lie behind the newest one of its topic and still count: a day, and an hour to spare.
LATE = "25 hours"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session beside the given one whose streaming queries keep state in RocksDB, in as many parts as there are cores.

    A query keeps the number of its parts for as long as its checkpoint lives, so name a larger one for a topic that will grow.
    """
    own = spark.newSession()
    for key, value in {"spark.sql.session.timeZone": "UTC", "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
                       "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
                       "spark.sql.shuffle.partitions": partitions or spark.sparkContext.defaultParallelism}.items():
        own.conf.set(key, str(value))
    return own


def keep_latest(rows: DataFrame, key: str, seq: str, out: str, *, trigger: dict | None = None, keep_running: bool = False) -> DataFrame:
    """Keep the row with the largest ``seq`` of each ``key`` of a stream, and return them as they are now.

    With ``keep_running`` the job goes on; :func:`latest_rows` then reads the state of its last finished batch at any time.
    """
    latest = rows.groupBy(key).agg(F.max(F.struct(seq, *(c for c in rows.columns if c not in (key, seq)))).alias("latest"))
    run_available(latest.writeStream.outputMode("update").format("noop"), f"{out}/_checkpoint", trigger=trigger, keep_running=keep_running)
    return latest_rows(rows.sparkSession, out, rows.schema)


def latest_rows(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The rows that :func:`keep_latest` holds below ``out``."""
    try:
        state = spark.read.format("statestore").load(f"{out}/_checkpoint")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    key, latest = state.schema["key"].dataType.names[0], state.schema["value"].dataType.names[0]
    rows = state.select(F.col("key").getField(key).alias(key), F.col("value").getField(latest).alias("latest")).select(key, "latest.*")
    return rows.select(*schema.fieldNames())


_ANSWERS = "UUID string, request_offset long, sent timestamp, status string, response_offset long, Prediction double, answered timestamp"


def answer_requests(spark: SparkSession, request_topic: str, response_topic: str, out: str, limit: str = "10 seconds", *,
                    source_format: str = "parquet", request_options: dict[str, str] | None = None, response_options: dict[str, str] | None = None,
                    max_files_per_trigger: int | None = None, trigger: dict | None = None, keep_running: bool = False) -> DataFrame:
    """Pair each request with its answer as both topics arrive, or with a timeout if none comes within ``limit``.

    A join of both streams delivers an answer in the batch in which the later of the two messages arrives. Once both topics are
    :data:`LATE` past a request's limit it times out and is forgotten, and so are answers that no request can claim any more. Each
    request message is noted as open too, so that :func:`answered_requests` knows those still waiting. Returns that table.
    """
    own = state_session(spark)

    def read(path: str, options: dict[str, str] | None) -> DataFrame:
        return read_topic_stream(own, path, fmt=source_format, options=options, max_files_per_trigger=max_files_per_trigger)

    def requests() -> DataFrame:
        return msg.request_ids(msg.decode_requests(read(request_topic, request_options))).select(
            "UUID", F.col("offset").alias("request_offset"), F.col("message_time").alias("sent"))

    answers = msg.response_fields(read(response_topic, response_options)).select(
        "id", F.col("offset").alias("response_offset"), F.col("m.Prediction").alias("Prediction"), F.col("timestamp").alias("answered"))
    in_time = F.expr(f"UUID = id AND answered >= sent AND answered <= sent + INTERVAL {limit}")
    paired = requests().withWatermark("sent", LATE).join(answers.withWatermark("answered", LATE), in_time, "left_outer")
    status = F.when(F.col("id").isNull(), F.lit("TIMEOUT")).otherwise(F.lit("OK"))
    opened = requests().withColumns({"status": F.lit("OPEN"), "response_offset": F.lit(None).cast("long"), "Prediction": F.lit(None).cast("double"),
                                     "answered": F.lit(None).cast("timestamp")})
    names = [field.split()[0] for field in _ANSWERS.split(", ")]
    events = opened.select(*names).union(paired.withColumn("status", status).select(*names))
    run_available(events.writeStream.outputMode("append").format("parquet").option("path", f"{out}/events"), f"{out}/_checkpoint",
                  trigger=trigger, keep_running=keep_running)
    return answered_requests(spark, out)


def answered_requests(spark: SparkSession, out: str, ended: bool = True) -> DataFrame:
    """``UUID, sent, status, Prediction, answered`` of every request so far.

    The first message of an id is the request and its first answer in time counts, whatever is sent again later. If the input
    has ``ended``, requests that still wait have timed out; otherwise their status is ``OPEN``.
    """
    events = spark.read.schema(_ANSWERS).parquet(f"{out}/events")
    rank = F.when(F.col("status") == "OK", 0).when(F.col("status") == "TIMEOUT", 1).otherwise(2)
    first = F.min(F.struct("request_offset", rank.alias("rank"), "response_offset", "sent", "status", "Prediction", "answered"))
    status = F.when(F.col("e.status") == "OPEN", F.lit("TIMEOUT" if ended else "OPEN")).otherwise(F.col("e.status"))
    return events.groupBy("UUID").agg(first.alias("e")).select("UUID", "e.sent", status.alias("status"), "e.Prediction", "e.answered")
