"""Request intake jobs: batch prediction tasks and realtime request messages.

Both keep a durable store keyed by ``request_id`` and add only ids the store does not
hold yet, so rerunning a job over the same posts adds nothing. Rejected posts, with
their reason, go to a side output.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from contrail.operators.messages import archived
from contrail.operators.requests import prepare_requests, request_messages


#: Partition column of the task store and the published-request archive: the request's UTC day.
DAY_COLUMN = "day"


def _existing_ids(spark: SparkSession, path: str, id_col: str, day_col: str | None, days: list | None) -> DataFrame:
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], T.StructType([T.StructField("_id", T.StringType())]))
    if day_col is not None:
        stored = stored.where(F.col(day_col).isin(days))
    return stored.select(F.col(id_col).alias("_id"))


def unseen(df: DataFrame, path: str, id_col: str, day_col: str | None = None) -> DataFrame:
    """The rows whose id the store at ``path`` does not hold yet.

    With ``day_col`` the store is partitioned by that column; only the partitions of
    days present in ``df`` are read for the check (a handful of values reaches the
    driver), so the cost follows the new rows, not the store's history. An id always
    falls on the same day, since the day comes from the request's own time stamp.
    """
    days = [r[0] for r in df.select(day_col).distinct().collect()] if day_col else None
    seen = _existing_ids(df.sparkSession, path, id_col, day_col, days)
    return df.join(seen, df[id_col] == seen["_id"], "left_anti")


def append_new(df: DataFrame, path: str, id_col: str, day_col: str | None = None) -> None:
    """Append the rows whose id the store at ``path`` does not hold yet (see :func:`unseen`)."""
    writer = unseen(df, path, id_col, day_col).write.mode("append")
    if day_col:
        writer = writer.partitionBy(day_col)
    writer.parquet(path)


def write_rejects(judged: DataFrame, path: str, accepted: str | None = None, id_col: str = "request_id") -> None:
    """Keep the rejected requests at ``path`` true to the latest judgement, with the time of the run that first rejected each.

    ``judged`` holds all requests of a run, ``reject_reason`` being null for those accepted. Requests that the store ``accepted``
    (partitioned by day) holds under ``id_col`` are not rejected any more, and requests of other runs stay.
    """
    spark, key = judged.sparkSession, "request_id"
    rejected = judged.where(F.col("reject_reason").isNotNull())
    if accepted:
        rejected = rejected.withColumn(DAY_COLUMN, F.to_date("Timestamp"))
        days = [r[0] for r in rejected.select(DAY_COLUMN).distinct().collect()]  # the days of one run
        held = _existing_ids(spark, accepted, id_col, DAY_COLUMN, days)
        rejected = rejected.join(held, rejected[key] == held["_id"], "left_anti").drop(DAY_COLUMN)
    now = F.lit(int(time.time()))
    try:
        before = spark.read.parquet(path)
        first = before.select(key, F.col("rejected_at").alias("_first"))
        rejected = rejected.join(first, key, "left").withColumn("rejected_at", F.coalesce("_first", now)).drop("_first")
        rejected = before.join(judged, key, "left_anti").unionByName(rejected).checkpoint()  # read in full before it is replaced
    except AnalysisException:
        rejected = rejected.withColumn("rejected_at", now)
    rejected.write.mode("overwrite").parquet(path)


def _check_strict(prepared: DataFrame, strict: bool) -> None:
    """In strict mode, fail before writing anything when any post was rejected."""
    if not strict:
        return
    reasons = prepared.where(F.col("reject_reason").isNotNull()).groupBy("reject_reason").count().collect()
    if reasons:
        raise ValueError(f"rejected posts: { {r['reject_reason']: r['count'] for r in reasons} }")


def prepare_batch_requests(posts: DataFrame, store: DataFrame, task_store: str, rejects: str,
                           strict: bool = False) -> DataFrame:
    """Typed, enriched batch tasks; accepted ones are appended to the task store once per id.

    Returns every distinct batch post with its reject reason (null when accepted).
    The result is materialised once (checkpointed) and then written to both outputs.
    With ``strict`` the job fails, writing nothing, if any post is rejected.
    """
    prepared = prepare_requests(posts, store, "batch").checkpoint()
    _check_strict(prepared, strict)
    accepted = prepared.where(F.col("reject_reason").isNull()).drop("reject_reason")
    append_new(accepted.withColumn(DAY_COLUMN, F.to_date("Timestamp")), task_store, "request_id", DAY_COLUMN)
    write_rejects(prepared, rejects, task_store)
    return prepared


def publish_realtime_requests(posts: DataFrame, store: DataFrame, topic_path: str, rejects: str,
                              topic_format: str = "parquet", topic_options: dict[str, str] | None = None,
                              strict: bool = False) -> DataFrame:
    """Publish each accepted realtime post as a keyless JSON request message.

    All published messages are archived at ``topic_path``, and ids found there are skipped, so a rerun
    publishes no request twice. By default the archive is the topic. With ``topic_format="kafka"`` the messages also go to the
    broker named in ``topic_options`` (connector jar required), before they are archived: a run that fails in between sends them
    again. With ``strict`` the job fails, publishing nothing, if any post is rejected.
    """
    prepared = prepare_requests(posts, store, "realtime").checkpoint()
    _check_strict(prepared, strict)
    ok = prepared.where(F.col("reject_reason").isNull()).withColumn(DAY_COLUMN, F.to_date("Timestamp"))
    messages = request_messages(ok, keep=(DAY_COLUMN, "Timestamp"))
    # the log sequence of the post is its offset, which stays the same when a job runs again
    placed = messages.withColumnRenamed("Timestamp", "timestamp").withColumns({"partition": F.lit(0), "offset": F.col("UUID").cast("long")})
    archive = archived(placed, "requests", keep=("UUID", DAY_COLUMN))
    if topic_format == "kafka":
        archive = unseen(archive, topic_path, "UUID", DAY_COLUMN).checkpoint()
        archive.select("key", "value").write.format("kafka").options(**(topic_options or {})).save()
    append_new(archive, topic_path, "UUID", DAY_COLUMN)
    write_rejects(prepared, rejects, topic_path, "UUID")
    return messages.drop(DAY_COLUMN, "Timestamp")
