"""Readers for the landed tables.

Tables are Parquet folders or files named ``<table>.parquet`` below a root.
Reads apply the declared schema, so column pruning and filter push-down
reach the scan and type drift surfaces at read time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callscope.sources.schemas import DDL, schema


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    reader = spark.read
    if name in DDL:
        reader = reader.schema(schema(name))
    return reader.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files landing at ``path`` as a stream with the declared schema of ``name``.

    ``path`` is a folder that files land in, a glob of such folders, or a
    single file (then its folder is watched for files of that name only).
    """
    reader = spark.readStream.schema(schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if any(ch in path for ch in "*?[{") or _is_dir(spark, path):
        return reader.parquet(path)
    folder, base = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", base).parquet(folder)


class Tables:
    """Lazy access to every table below one root: ``Tables(spark, root).coach_analyses``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
