"""Session-level helpers: shared storage for lineage cuts and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a private
    temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="newsignal-ckpt-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/newsignal/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Used where a job reuses one expensive table several times (feature tables
    feeding several model fits): the plan downstream starts from files, not
    from a recomputation.
    """
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def first_line(spark: SparkSession, path: str) -> str | None:
    """First line of a text file, compressed or not, without its line feed; None if the file is empty."""
    p, fs = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(p)
    stream = fs.open(p)
    try:
        lines = jvm.java.util.Scanner(codec.createInputStream(stream) if codec else stream, "UTF-8").useDelimiter("\n")
        return lines.next() if lines.hasNext() else None
    finally:
        stream.close()


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that hold a completed Spark write (_SUCCESS)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        if st.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(st.getPath().getName())
    return sorted(names)
