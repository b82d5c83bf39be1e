"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shardfit.session import checkpoint_dir


class Workspace:
    """Tables written once and read back, so that losing an executor never repeats the work behind them.

    They lie in a new folder below the cluster's checkpoint folder. Only a session
    without one (a test or a notebook) gets a temporary folder of its own.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        root = checkpoint_dir(spark)
        if root is None:
            root = tempfile.mkdtemp(prefix="shardfit-checkpoints-")
            spark.sparkContext.setCheckpointDir(root)
        self.folder = f"{root.rstrip('/')}/tables-{uuid.uuid4().hex}"
        self._made = 0

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet; returns the stored table."""
        self._made += 1
        path = f"{self.folder}/{self._made:04d}"
        df.write.option("compression", "zstd").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored._stored_at = path
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Delete tables made by :meth:`save` that no later step reads."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for df in stored:
            path = jvm.org.apache.hadoop.fs.Path(df._stored_at)
            path.getFileSystem(conf).delete(path, True)
        self.free()

    def free(self) -> None:
        """Have Spark delete the shuffle files of jobs that are done, which it does when the JVM has collected their plans."""
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()
