"""Session settings and the shared work folder.

All jobs pin the session time zone to UTC so that dates and clocks never depend on the
machine's zone. Jobs that write intermediate tables, models or streaming checkpoints
put them under the folder named by ``spark.checkpoint.dir``: on a cluster that setting
must point at shared storage; only a local session without it gets a private folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_STATE_KEY = "contrail.state.dir"

#: Version of the layout of job state (logs, stores, models); a new layout gets new folders.
STATE_VERSION = 3


def build_session(master: str | None = "local[*]", app_name: str = "contrail",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on."""
    builder = SparkSession.builder.master(master) if master else SparkSession.builder
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    pin_session(spark)
    return spark


def pin_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is ``contrail.state.dir`` when a caller sets it (a session-level setting for
    isolating runs), else the configured ``spark.checkpoint.dir`` itself. The folder
    Spark derives for one application (``getCheckpointDir``, which adds a per-context
    id) is not used for job state, so streams, stores and models survive restarts of
    the application. When nothing is configured, a local session gets a fresh private
    folder; any other master must name shared storage, so the call fails.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_STATE_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if not folder and sc.getCheckpointDir():
        folder = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="contrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def root_key(root: str) -> str:
    """A short stable name for an input folder, used to keep its jobs' state apart."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def work_dir(spark: SparkSession, root: str, job: str) -> str:
    """A stable folder for one job's outputs over one input folder.

    The same inputs map to the same folder, so a rerun or restart finds its earlier
    checkpoint and outputs; different input folders never share state.
    """
    return f"{checkpoint_root(spark)}/contrail/state-v{STATE_VERSION}/{root_key(root)}/{job}"
