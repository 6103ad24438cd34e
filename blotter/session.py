"""Session helpers: the shared work folder and safe defaults.

Intermediate tables and streaming checkpoints go under the folder the
cluster names in `spark.checkpoint.dir`, which every executor can reach.
Only a local-mode session without that setting gets a fresh folder of its
own (as in tests); on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions when unset."""
    conf_dir = spark.conf.get(_CONF, None) or spark.sparkContext.getConf().get(_CONF, None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"{_CONF} must name a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="blotter-")
    spark.conf.set(_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder (not created)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise to the shared checkpoint folder; survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder of intermediate results that the caller made with `new_folder` and no longer needs."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove each query's shuffle files when it ends, for steps whose results are written and read again."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


@contextmanager
def open_folders(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Let a task write to several partition folders at a time, so that rows that have few of them aren't sorted first."""
    before = spark.conf.get(_WRITERS)
    spark.conf.set(_WRITERS, str(most))
    try:
        yield
    finally:
        spark.conf.set(_WRITERS, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Hadoop path exists (any file system the session can reach)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a Hadoop path is a folder, as a table written by Spark is."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def file_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of the files at a path, which change when its data does."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return ()
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hpath)))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or state file through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def observed_count(obs, written: DataFrame) -> int:
    """The row count an Observation saw, or the count of what was written.

    An observation over an empty result reports no row at all; then the
    written table (cheap: Parquet footers) gives the count instead.
    """
    try:
        metrics = obs.get
    except Exception:
        metrics = {}
    if metrics and metrics.get("n") is not None:
        return int(metrics["n"])
    return int(written.count())


def local_session(app: str = "blotter", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("BLOTTER_DRIVER_MEMORY", "8g"))
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    return builder.getOrCreate()
