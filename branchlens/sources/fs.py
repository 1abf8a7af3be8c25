"""File-system calls on the cluster's storage (HDFS, object stores, local), through
the Hadoop API that Spark itself uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path) if isinstance(path, str) else path
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def parent_and_name(spark: SparkSession, path: str) -> tuple[str, str]:
    _, p = _path(spark, path)
    return str(p.getParent()), p.getName()


def subfolders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, full path) of the folders directly inside ``path``; [] when it is absent."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Moves a folder written aside into its final place (creating the parent)."""
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    fs.mkdirs(d.getParent())
    fs.rename(s, d)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Paths, sizes and modification times of every file below ``path``."""
    fs, p = _path(spark, path)
    files = fs.listFiles(p, True)
    parts = []
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return "\n".join(sorted(parts))
