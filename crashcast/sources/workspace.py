"""Shared working folders for job outputs, stream checkpoints and lineage cuts.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``, a
location every executor can reach.  The library never picks a machine-local
folder itself; the session must name one.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running crashcast jobs")
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named path under the shared root for one run of ``purpose``."""
    return os.path.join(shared_root(spark), "crashcast", f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back, which cuts its lineage.

    It takes far less disk than a checkpoint, which isn't compressed.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (via the Hadoop API, so any scheme works)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder, sorted; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def new_attempt(folder: str) -> str:
    """A path of its own for one try at writing ``folder``; a failed try never mixes with the next."""
    return os.path.join(folder, f"attempt-{uuid.uuid4().hex}")


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first attempt at ``folder`` that was written to its end."""
    tries = (os.path.join(folder, name) for name in children(spark, folder) if name.startswith("attempt-"))
    return next((path for path in tries if exists(spark, os.path.join(path, "_SUCCESS"))), None)
