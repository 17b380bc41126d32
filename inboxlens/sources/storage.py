"""The shared work folder, file-system checks and lineage cuts.

Intermediate and saved tables go under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Each job run takes a fresh
sub-folder, so runs never overwrite each other and nothing needs deleting.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

APP_FOLDER = "inboxlens"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. for tables reused across runs."""
    return "/".join([shared_root(spark), APP_FOLDER, *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; it does not exist yet."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return work_path(spark, job, f"run-{stamp}-{uuid.uuid4().hex[:10]}")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Renames ``src`` to ``dst`` (atomic on HDFS); False when ``dst`` already exists."""
    fs, s = _hadoop_path(spark, src)
    _, d = _hadoop_path(spark, dst)
    if fs.exists(d):
        return False
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small UTF-8 text file (settings, markers) through the Hadoop file system."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet at a new ``path`` and returns a scan of it.

    This cuts the lineage: later stages read the written table instead of recomputing
    it, and a lost executor costs only the tasks of the stage it was running.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder, to key artifacts derived from it."""
    fs, p = _hadoop_path(spark, path)
    status = fs.getFileStatus(p)
    size = fs.getContentSummary(p).getLength() if status.isDirectory() else status.getLen()
    return f"{fs.makeQualified(p).toString()}|{size}|{status.getModificationTime()}"


def publish(spark: SparkSession, staging: str, target: str) -> bool:
    """Moves a completed ``staging`` folder to ``target`` unless ``target`` exists.

    Readers only ever see a complete ``target``.  Returns False when another run
    published first; its ``target`` is then used and ``staging`` stays as it is.
    """
    return rename_path(spark, staging, target)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
