"""Small text files and folders in any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def write(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path``, in place of what it held."""
    files, target = _opened(spark, path)
    out = files.create(target, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read(spark: SparkSession, path: str) -> str:
    """The text of the file ``path``."""
    files, target = _opened(spark, path)
    source = files.open(target)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in the folder ``path``."""
    files, target = _opened(spark, path)
    return [status.getPath().getName() for status in files.listStatus(target)]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or a folder with all it holds; only for what the caller itself has written."""
    files, target = _opened(spark, path)
    files.delete(target, True)
