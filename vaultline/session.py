"""Session helpers: where jobs keep their intermediate and stored data.

Jobs that need durable scratch space (checkpoints, history tables, stream
progress) use the folder the cluster names in ``spark.checkpoint.dir``. It is
read from the running session; a private folder is made only when the setting
is missing and Spark runs in local mode (as in tests).
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vaultline-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder for stored tables of jobs that are not given an explicit root.

    It lives beside Spark's own checkpoint folder, so it is shared storage on
    a cluster.
    """
    root = checkpoint_root(spark).rstrip("/")
    # SparkContext appends a per-application uuid folder; go one level up so
    # stored warehouses outlive the application.
    parent = root.rsplit("/", 1)[0]
    return f"{parent}/vaultline"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def file_signature(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the sizes and modification times of ``paths``, used
    to tell whether stored results derived from them are still current."""
    import hashlib

    parts = []
    for p in paths:
        fs, hpath = _hadoop_path(spark, p)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        summary = fs.getContentSummary(hpath)
        status = fs.getFileStatus(hpath)
        parts.append(f"{p}:{summary.getLength()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


_RUN = threading.local()


class ScratchRun:
    """The scratch folders of one run, removed when the run ends.

    Folders belong to the run that is active in the thread asking for them, so
    runs side by side never remove each other's data. Worker threads join with
    ``adopt``. Folders asked for outside any run stay.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folders, self.outer = spark, [], None

    def adopt(self) -> None:
        _RUN.active = self

    def __enter__(self) -> ScratchRun:
        self.outer = getattr(_RUN, "active", None)
        self.adopt()
        return self

    def __exit__(self, *_) -> None:
        _RUN.active = self.outer
        for path in self.folders:
            remove_own_folder(self.spark, path)


def scratch_folder(spark: SparkSession, purpose: str = "scratch") -> str:
    """A new folder for intermediate results, inside the shared checkpoint folder."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    run = getattr(_RUN, "active", None)
    if run is not None:
        run.folders.append(path)
    return path


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once to shared scratch storage and read it back.

    This computes a plan exactly once for several consumers and cuts its
    lineage; unlike a cache it survives the loss of executors, and unlike an
    RDD checkpoint it runs the plan a single time.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small text file (metadata) through the Hadoop file system.

    Without ``replace`` an existing file stays as it is and an error is raised.
    """
    fs, hpath = _hadoop_path(spark, path)
    out = fs.create(hpath, replace)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_texts(spark: SparkSession, folder: str, suffix: str = ".json") -> list[str]:
    """Contents of the small ``suffix`` files directly under ``folder``, by name."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in sorted(fs.listStatus(hpath), key=lambda s: str(s.getPath().getName())):
        name = str(status.getPath().getName())
        if name.startswith(("_", ".")) or status.isDirectory() or not name.endswith(suffix):
            continue
        stream = fs.open(status.getPath())
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            out.append("\n".join(lines))
        finally:
            stream.close()
    return out
