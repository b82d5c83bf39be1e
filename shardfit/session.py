"""Session helpers: building a session for scripts and choosing where to cut lineage."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def build_session(master: str = "local[*]", app: str = "shardfit", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder; a local session without one gets a temporary folder, which no other machine could read."""
    if checkpoint_dir(spark) is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shardfit-checkpoints-"))
    return checkpoint_dir(spark).rstrip("/")


def result_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """``output``, or a new folder for the tables that ``job`` leaves behind, below the checkpoint folder."""
    if output is None:
        output = f"{shared_folder(spark)}/results/{job}-{uuid.uuid4().hex}"
        log.info("%s writes to %s", job, output)
    return output.rstrip("/")


# Rows per partition of a pinned table: large enough that a pass over small data
# is a handful of tasks, small enough (a few hundred MB of features) for one task.
ROWS_PER_PARTITION = 250_000
_PARENTS: dict = {}


def pin(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Materialise a table that an iterative job scans many times.

    With a shared checkpoint folder the table is written there (reliable
    checkpoint), so losing an executor never re-runs the upstream shuffles and the
    lineage of every later pass stays one scan long. Without one the table is
    persisted in memory and on disk, and a lost block is recomputed from lineage.
    The result is coalesced (no shuffle) to one partition per
    ``rows_per_partition`` rows but no fewer than the cluster's cores, so every
    pass runs as many tasks as the data and the cluster can use, whatever the
    shuffle settings that produced it.
    """
    if checkpoint_dir(df.sparkSession):
        base = df.checkpoint(eager=True)
        parent = None
    else:
        base = df.persist(StorageLevel.MEMORY_AND_DISK)
        parent = base
    n = base.count()
    current = base.rdd.getNumPartitions()
    want = max(1, -(-n // rows_per_partition), min(current, df.sparkSession.sparkContext.defaultParallelism))
    pinned = base.coalesce(want) if want < current else base
    if parent is not None and pinned is not parent:
        _PARENTS[id(pinned)] = parent
    return pinned


def release(df: DataFrame) -> None:
    """Drop a persisted copy made by :func:`pin` (checkpoint files stay with the session)."""
    for target in (df, _PARENTS.pop(id(df), None)):
        if target is None:
            continue
        try:
            target.unpersist()
        except Exception:
            pass


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Kernels that run in ``mapInArrow`` / ``applyInPandas`` refer to functions of
    this package. When the package is installed on the workers this is a no-op
    in effect; otherwise a zip of the package is added with ``addPyFile``, which
    Spark distributes to every executor.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="shardfit-code-")
    target = os.path.join(folder, "shardfit.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("shardfit", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def reuse(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder when one is set, so several passes read it once computed.

    Without a checkpoint folder ``df`` is returned unchanged and each pass
    recomputes it (nothing is cached that would outlive the caller).
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` on any Hadoop file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if not fs.exists(target):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(target) if st.isDirectory())


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether the write of the table in ``path`` came to its end."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
