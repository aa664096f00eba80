"""Where jobs put the tables they write when the caller names no location.

Jobs that persist intermediate tables (to cut lineage or to hand a stored
layer to the next step) write under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage every executor can
reach.  A local-mode session without that setting gets a fresh folder under
the system temporary directory; a cluster session without it is an error,
because a machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task of ``in_ranges`` gets, so that it can sort or group them in memory.
TASK_ROWS = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting a local one only when unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="airshed-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of one job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/airshed/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a work folder and read back, for results that several steps use."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run got from ``new_work_dir`` and no longer needs."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def in_ranges(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows out by ranges of ``columns``, about ``TASK_ROWS`` to a task however many there are.

    Readings compress so well that partitions sized by their shuffled bytes hold more rows than a task can sort
    in memory.  The rows are counted first, so ``df`` should be cheap to read.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / TASK_ROWS))
    return df.repartitionByRange(tasks, *columns)


def by_date(df: DataFrame, date_col: str) -> DataFrame:
    """Cluster rows by their partition date before a partitioned write.

    The ``rebalance`` hint lets adaptive execution coalesce small dates into
    one task and split a large date over several, so each date is written as
    a few files without any date having to fit one task.
    """
    return sorted_by_date(df.hint("rebalance", date_col), date_col)


def sorted_by_date(df: DataFrame, date_col: str) -> DataFrame:
    """Sort each task's rows by date, as a partitioned write needs, then by site and time.

    Neighbours are alike then, so the files, and whatever is shuffled after reading them, compress well.
    """
    return df.sortWithinPartitions(date_col, *[c for c in ("region", "ts", "measurement_time") if c in df.columns])
