"""Small files and folder listings on any store that Spark can reach."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    store, found = _at(spark, path)
    return store.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, found = _at(spark, path)
    return store.exists(found) and store.getFileStatus(found).isDirectory()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern; none if nothing does."""
    store, found = _at(spark, pattern)
    return [str(f.getPath()) for f in store.globStatus(found) or []]


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    return [path.rsplit("/", 1)[1] for path in matching(spark, f"{folder}/*")]


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty file."""
    store, found = _at(spark, path)
    store.create(found, True).close()
