"""Session-level helpers: where jobs may write, storing steps of a job, size-checked broadcasting."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import defaults

# Unknown size: what a DataFrame reports when its plan statistics cannot be read.
UNKNOWN_SIZE = 2**63 - 1


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when none is set.

    Sessions without a JVM context (Spark Connect) report the configured setting.
    """
    try:
        checkpoint = spark.sparkContext._jsc.sc().getCheckpointDir()
        if checkpoint.isDefined():
            return checkpoint.get()
    except (AttributeError, PySparkException):
        pass
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_work_root(spark: SparkSession) -> str:
    """The folder that the driver and every executor share, for job output and stored steps.

    It is the one in ``spark.checkpoint.dir``. A session that runs in one process on one machine
    gets a scratch folder when that is unset; on a cluster a missing folder is an error, because
    executors would each write to a disk of their own.
    """
    root = checkpoint_dir(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="hirelake-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{shared_work_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class Steps:
    """Steps of one job, stored as Parquet in a shared folder of their own.

    A stored step cuts the lineage: several consumers do not recompute it, and a lost executor
    does not force the stages before it to rerun. ``drop`` removes steps that later ones have
    replaced; the rest go when the Python process ends, since lazy results may still read them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_work_folder(spark, name)
        atexit.register(self._remove, self.folder)

    def path(self, step: str) -> str:
        return f"{self.folder}/{step}"

    def store(self, step: str, df: DataFrame) -> DataFrame:
        """Writes a step once and returns a DataFrame that reads it."""
        df.write.parquet(self.path(step))
        return self.spark.read.schema(df.schema).parquet(self.path(step))

    def drop(self, *steps: str) -> None:
        for step in steps:
            self._remove(self.path(step))

    def _remove(self, path: str) -> None:
        try:
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        except (AttributeError, OSError, Py4JError, PySparkException):
            pass  # the session has ended; its folder goes with the cluster's scratch space


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and returns a DataFrame that reads the stored result."""
    return Steps(df.sparkSession, "stage").store("rows", df)


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of a DataFrame from its plan statistics (file sizes scaled by
    the columns kept); no job runs. Sources without statistics report a huge size."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
    except (AttributeError, PySparkException):
        return UNKNOWN_SIZE
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = defaults.BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Marks a dimension for broadcast only after checking its estimated size.

    Larger inputs, or inputs whose size is unknown, are returned unmarked, so Catalyst
    and adaptive execution choose a shuffle join (and may still broadcast at run time
    when the measured size turns out small).
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
