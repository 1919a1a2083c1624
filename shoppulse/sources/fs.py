"""Small file-system helpers over the Hadoop FileSystem API.

They work against any store Spark can read (local disk, HDFS, object
storage), from the Spark driver, and touch only folder listings and marker
files -- never table data.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata text file (overwriting it)."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath.getParent())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata text file."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (``*``, ``{a,b}``), resolved in one call."""
    fs, hpath = _fs(spark, pattern)
    found = fs.globStatus(hpath)
    return [] if found is None else [str(s.getPath().toString()) for s in found]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that does not exist yet, in one step where the store can."""
    fs, hpath = _fs(spark, source)
    target_path = _fs(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if not fs.rename(hpath, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def modified_ms(spark: SparkSession, path: str) -> int:
    """When a file was last written, in epoch milliseconds."""
    fs, hpath = _fs(spark, path)
    return int(fs.getFileStatus(hpath).getModificationTime())


def now_ms() -> int:
    return int(time.time() * 1000)
