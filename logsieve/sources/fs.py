"""Small file-system helpers over the Hadoop FileSystem of the session.

They work on any Hadoop-compatible store (local, HDFS, object stores through
their connectors). Publishing by rename is atomic on HDFS and local disks; on
object stores a rename is a copy, so a single writer per ledger is assumed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _jvm_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_jvm_path(spark, path))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; the parent of ``dst`` is created if needed."""
    fs = _fs(spark, dst)
    parent = _jvm_path(spark, dst).getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(_jvm_path(spark, src), _jvm_path(spark, dst)))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path``; empty when it does not exist."""
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``; empty when it does not exist."""
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


def holding(spark: SparkSession, path: str, name: str) -> list[str]:
    """Names of the sub-directories of ``path`` that hold a file or folder ``name``, found by one listing."""
    found = _fs(spark, path).globStatus(_jvm_path(spark, f"{path}/*/{name}"))
    return sorted(st.getPath().getParent().getName() for st in found or ())


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file (a marker or pointer) through the Hadoop API."""
    fs = _fs(spark, path)
    out = fs.create(_jvm_path(spark, path), True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def new_token() -> str:
    """Sortable unique name: UTC time then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Give the session a checkpoint folder if it has none, and return it.

    A cluster names a shared folder in ``spark.checkpoint.dir``. Only a local
    master may do without: it gets a temporary folder of its own, which no
    other machine has to see.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        import tempfile

        shared = tempfile.mkdtemp(prefix="sieve-work-")
    spark.sparkContext.setCheckpointDir(shared)
    return spark.sparkContext.getCheckpointDir() or shared


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and go on from there, so that what it was made from may go."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_root(spark: SparkSession) -> str:
    """The shared folder for jobs' intermediate tables: the session's checkpoint dir."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    # The context appends a random sub-folder; its parent is the shared root.
    return ensure_checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the work root for one run's outputs."""
    return f"{work_root(spark)}/{prefix}-{new_token()}"


def new_session_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the work root that Spark removes when the application ends."""
    path = new_run_dir(spark, prefix)
    mkdirs(spark, path)
    _fs(spark, path).deleteOnExit(_jvm_path(spark, path))
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has made itself."""
    _fs(spark, path).delete(_jvm_path(spark, path), True)


class RunTables:
    """Intermediate Parquet tables of one run, in a folder of its own under the work root.

    Use it as a context: on leaving, it removes the folder that it made, so no
    table of the run may be read afterwards.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.folder = new_run_dir(spark, prefix)
        self.count = 0

    def __enter__(self) -> RunTables:
        mkdirs(self.spark, self.folder)
        return self

    def __exit__(self, *error: object) -> None:
        remove_own(self.spark, self.folder)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and go on from the written table."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
