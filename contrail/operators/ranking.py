"""Ranking rows by a total order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ``order``, computed in parallel.

    The rows are range-partitioned by the order (a distributed sort), each row takes
    its position inside its partition, and a table with one row per partition supplies
    how many rows come before that partition. Only that small table is broadcast; no
    task ever holds more than its own range of rows. The sorted, numbered rows are
    checkpointed to the session's checkpoint folder, so the positions and the
    per-partition counts come from one sort even if executors are lost and work reruns.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint())
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition of the sort: a size bounded by the number of partitions.
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    offsets = per_part.select("_part", "_first", before.alias("_before"))
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return (ranked.withColumn(rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long"))
            .drop("_part", "_pos", "_first", "_before"))
