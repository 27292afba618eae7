"""Tables and models that are replaced as a whole while others read them.

Each version is written to a folder of its own, and a mark is added once the folder is complete. Readers take the
folder of the newest mark, so they see the old version or the new one, never a part. Nothing is deleted: versions that no reader
needs any more can be expired by whoever owns the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_MARKS = "number long, folder string, since timestamp"


class Version(NamedTuple):
    """One complete version: its number from 1, its folder, and from when on it counts (None: always)."""

    number: int
    folder: str
    since: datetime | None


def published_versions(spark: SparkSession, root: str) -> list[Version]:
    """All complete versions below ``root``, the oldest first; one small mark is read for each."""
    try:
        marks = spark.read.schema(_MARKS).parquet(f"{root}/published").orderBy("number", "folder").collect()
    except AnalysisException:
        return []
    return [Version(r["number"], f"{root}/{r['folder']}", r["since"]) for r in marks]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version below ``root``, if there is one."""
    versions = published_versions(spark, root)
    return versions[-1].folder if versions else None


def publish_version(spark: SparkSession, root: str, write: Callable[[str], None], since: str | None = None) -> str:
    """Let ``write`` fill a new folder, then make it the current version. A failed write leaves the earlier version in use.

    ``since`` (a time in UTC, as text) is noted for readers that choose the version by the time of their rows.
    """
    folder = f"version-{uuid.uuid4().hex}"
    write(f"{root}/{folder}")
    number = max((v.number for v in published_versions(spark, root)), default=0) + 1
    mark = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"), F.lit(since).cast("timestamp").alias("since"))
    mark.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return f"{root}/{folder}"
