"""File sinks and sources: JSON Lines exports, day folders and replaceable tables.

Writers never delete anything they did not create: exports and day folders are
replaced through Spark's own overwrite of the exact target path, and keyed stores are
written as new versions next to the one being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

#: Lines of a compressed file: most compressed files can't be split, so each is read by one task.
COMPRESSED_FILE_LINES = 1_000_000


def export_json(df: DataFrame, path: str, *, compression: str | None = None,
                single_file: bool = False, sort_by: list[str] | None = None) -> None:
    """Overwrite a JSON Lines export.

    With ``sort_by`` the export is globally ordered: many files in range order, or one
    file sorted inside its single partition when ``single_file`` is set (a shuffle into
    one partition does not keep an earlier order, so the sort comes after it). An
    unsorted export of an input with fewer partitions than cores is spread first, so
    the writers run in parallel. A compressed export gets files of at most
    :data:`COMPRESSED_FILE_LINES` lines, unless it is to be a single file.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    elif sort_by:
        out = out.orderBy(*sort_by)
    else:
        target = df.sparkSession.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            out = out.repartition(target)
    writer = out.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if compression:
        writer = writer.option("compression", compression).option("maxRecordsPerFile", 0 if single_file else COMPRESSED_FILE_LINES)
    writer.json(path)


def read_json_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines (plain or compressed) with a declared schema, no inference."""
    return (spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
            .json(path))


def day_folder(root: str, day: str) -> str:
    return f"{root.rstrip('/')}/day={day}"


def overwrite_day(df: DataFrame, root: str, day: str) -> None:
    """Replace one day's folder and leave the other days alone.

    The named day is rewritten even when ``df`` is empty, so a rerun over a day that
    lost its rows empties it instead of keeping stale results.
    """
    (df.write.mode("overwrite")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .json(day_folder(root, day)))


def overwrite_days(df: DataFrame, root: str, file_format: str = "json") -> None:
    """Replace the folders of all days by the rows of ``df``, dealt by their ``Timestamp``; a day without rows has none afterwards.

    A large day is split among tasks, and small ones are gathered, so that days get few files.
    """
    dated = df.withColumn("day", F.to_date("Timestamp")).hint("rebalance", F.col("day"))
    (dated.write.mode("overwrite").partitionBy("day").format(file_format)
     .option("partitionOverwriteMode", "static")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .save(root))


def read_days(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read the folders of all days with their schema."""
    return read_json_typed(spark, root, schema).select(*schema.fieldNames())


def read_day(spark: SparkSession, root: str, day: str, schema: StructType) -> DataFrame:
    """Read exactly one day's folder with its schema; a missing day has no rows."""
    try:
        return read_json_typed(spark, day_folder(root, day), schema)
    except AnalysisException:
        return spark.createDataFrame([], schema)
