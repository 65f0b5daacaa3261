"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables (landing data, targets, quarantine folders) write
under a *work root*.  On a cluster that root must be a shared, durable
folder; it is read from the session, never invented here:

* ``spark.jobtide.workDir`` when set, otherwise
* the folder named by ``spark.checkpoint.dir``.

Each job run takes a fresh sub-folder of the root, so runs never overwrite
each other's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.jobtide.workDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "jobtide", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are written for.

    UTC session time zone, adaptive execution with partition coalescing and
    skew-join splitting, and the UI off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings that hold inside the block; '__' in a name stands for a dot."""
    names = {name.replace("__", "."): value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under (see module docstring)."""
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            f"no shared work folder: set {WORK_DIR_CONF} or {CHECKPOINT_CONF} "
            "to a folder every executor can reach")
    return root.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/jobtide/{label}-{uuid.uuid4().hex[:12]}"


def require_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a shared folder to go to.

    Uses the configured ``spark.checkpoint.dir``; when only the work root is
    configured, checkpoints go to a sub-folder of it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    sc.setCheckpointDir(f"{work_root(spark)}/jobtide/checkpoints")
