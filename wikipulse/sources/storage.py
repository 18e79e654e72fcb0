"""Small file operations through Hadoop's FileSystem, so they work on any cluster store.

Also locates the shared working folder: the session's checkpoint folder
(spark.checkpoint.dir), which a cluster points at shared storage.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a new file atomically: write a hidden temporary file, then rename it.

    Returns False (and leaves the existing file) when the target already exists.
    """
    fs, p = _path(spark, path)
    if fs.exists(p):
        return False
    tmp = spark._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        return False
    return True


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, a = _path(spark, src)
    _, b = _path(spark, dst)
    return bool(fs.rename(a, b))


def new_suffix() -> str:
    return uuid.uuid4().hex[:12]


def work_root(spark: SparkSession) -> str:
    """The shared working folder named by the session's checkpoint setting.

    A local session without that setting uses the folder in WIKIPULSE_LOCAL_WORK.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and context.master.startswith("local") and not context.master.startswith("local-cluster"):
            root = os.environ.get("WIKIPULSE_LOCAL_WORK")
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """The folder that holds the working folders of all sessions; what lies here outlives them."""
    return f"{work_root(spark).rsplit('/', 1)[0]}/wikipulse"


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files under path, which changes when files come, go or are rewritten."""
    fs, p = _path(spark, path)
    files, seen = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the working folder."""
    return f"{work_root(spark)}/wikipulse/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder for tables that nothing reads after the block; it is removed when the block ends."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, p = _path(spark, folder)
        fs.delete(p, True)


@contextmanager
def passing_table(spark: SparkSession, purpose: str) -> Iterator[tuple[str, str]]:
    """The name and the folder for a new table that nothing reads after the block; both are removed when the block ends."""
    with passing_folder(spark, purpose) as folder:
        name = f"wikipulse_{uuid.uuid4().hex[:12]}"
        try:
            yield name, folder
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """In the block, a query's shuffle files go when the query ends, not when the driver next collects its garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of df kept in the working folder, so that several readers compute them once and a lost executor loses nothing."""
    work_root(df.sparkSession)
    return df.checkpoint()
