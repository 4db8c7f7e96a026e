"""Where jobs keep their checkpoints and written tables.

Jobs write state, progress and intermediate tables under the shared folder that
the cluster names in ``spark.checkpoint.dir``, so that lost executors or a
restarted driver find them again.  The setting is read from the session; it is
never replaced when set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    A session running in local mode without the setting gets a fresh folder
    of its own, recorded in the setting; on a cluster the setting is required,
    because a folder on one machine would not survive the loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tallyflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for the session "
            "or pass explicit output and checkpoint folders to the job")
    return root


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system its scheme names."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "tallyflow", job, uuid.uuid4().hex)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared checkpoint folder and read back, so that it is
    computed once and survives lost executors."""
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made with :func:`new_job_dir` in this run."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path``."""
    hpath, fs = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def run_of(spark: SparkSession, checkpoint: str) -> str:
    """The name of the run that ``checkpoint`` belongs to, made at its first start.

    Output kept under this name is never mixed with that of an earlier run whose
    checkpoint was removed.
    """
    names = os.path.join(checkpoint, "run")
    if path_exists(spark, names) and (found := list_names(spark, names)):
        return found[0]
    name = uuid.uuid4().hex
    hpath, fs = _hadoop_path(spark, os.path.join(names, name))
    fs.mkdirs(hpath)
    return name
