"""Session helpers: shared scratch locations and the spreading of scans."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state write below it.  It must be set: a
    folder local to one machine would be lost with its executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a glob pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """The folders of a glob pattern whose write has finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().getParent().toString() for f in found or []]


def drop_table(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run and that nothing reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/granary/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    Later stages then restart from the stored copy, not from the source, when
    an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet into a new folder of the shared checkpoint area and read it back.

    Cuts lineage like a checkpoint, and the stored copy is columnar, so later
    reads that need a few columns or rows (with pushed filters) read little.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of a scan over the default parallelism by hashing ``keys``.

    A file written as one row group is read by one task, so all per-line
    parsing would run on one core.  A unique id spreads evenly and, unlike
    round-robin, needs no sort to be repeatable after a task retry.  This
    shuffles the whole input, so ask for it only for tables in one or a few
    row groups.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
