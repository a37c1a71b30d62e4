"""File-system helpers that go through Hadoop, so they work on any store
Spark can write to (local disk in tests, HDFS or object stores on a cluster)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def remove(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively. Callers pass only folders they made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Make an empty file that marks something as done."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [x.strip("/") for x in parts[1:]])


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    Checkpoints and file-backed tables live under it, so any executor, and a
    restarted driver, can reach them. There is no default: a local folder
    would lose data on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return join(shared_root(spark), "tidewater", f"{name}-{uuid.uuid4().hex[:12]}")


def materialise(df: DataFrame, run: str, name: str) -> DataFrame:
    """Write ``df`` as a table in the run's folder and read it back. This cuts
    the lineage, and the files outlive any executor."""
    target = join(run, name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob
    naming just that file (file streams need a folder or a pattern)."""
    if is_file(spark, path):
        head, _, tail = path.rstrip("/").rpartition("/")
        return f"{head}/{{{tail}}}"
    return path
