"""Readers for the pipeline's raw landing formats.

* call files: one ``transcription.json`` and one ``metadata.json`` per
  conversation under ``<root>/<DATE>/<ID>/`` (multi-line JSON documents);
* knowledge-base folder: markdown files read whole, with their path and
  modification time;
* component logs: JSON lines, one object per component call;
* golden evaluation sets: one JSON document holding a ``test_cases`` list.

Every reader applies the declared schema (no inference pass over the data)
and keeps the source path, so rows trace back to their file. Malformed JSON
is kept aside as a corrupt-record row instead of failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callscope.sources.schemas import schema

CORRUPT = "_corrupt_record"

GOLDEN_FILE_SCHEMA = (
    "name string, version string, test_cases array<struct<id:string, name:string, category:string, tags:array<string>, "
    "prompt:string, eval_method:string, expected:string, weight:double>>"
)


def _with_corrupt(s: StructType) -> StructType:
    return StructType([f for f in s.fields if f.name != "file_uri"] + [StructField(CORRUPT, StringType(), True)])


def _call_files(spark: SparkSession, root: str, date: str | None, file_name: str, table: str) -> tuple[DataFrame, DataFrame]:
    pattern = os.path.join(root, date or "*", "*", file_name)
    if not _matches(spark, pattern):
        empty = spark.createDataFrame([], schema(table))
        return empty, spark.createDataFrame([], "file_uri string, content string")
    raw = (
        spark.read.schema(_with_corrupt(schema(table)))
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(pattern)
        .withColumn("file_uri", F.col("_metadata.file_path"))
    )
    cols = [f.name for f in schema(table).fields]
    good = raw.filter(F.col(CORRUPT).isNull()).select(*cols)
    # The corrupt-record column cannot be read alone from raw JSON (e.g. under count()); the content
    # expression and the filter both reference a data column so that column is never pruned from the scan.
    content = F.coalesce(F.col(CORRUPT), F.col("conversation_id"))
    bad = raw.filter(F.col(CORRUPT).isNotNull() & (F.length(content) >= 0)).select("file_uri", content.alias("content"))
    return good, bad


def _matches(spark: SparkSession, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def read_calls(spark: SparkSession, root: str, date: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(transcripts, metadata, corrupt) landed under ``root`` for one ``date`` folder (default: all dates).

    ``transcripts`` and ``metadata`` have the columns of the call_transcripts
    and call_metadata tables, ``file_uri`` being the file's path; ``corrupt``
    lists files that are not valid JSON, with their text.
    """
    t, tb = _call_files(spark, root, date, "transcription.json", "call_transcripts")
    m, mb = _call_files(spark, root, date, "metadata.json", "call_metadata")
    return t, m, tb.unionByName(mb)


def read_kb_docs(spark: SparkSession, root: str, scan_id: int = 1) -> DataFrame:
    """Every file below ``root`` as a knowledge-base row: scan_id, path relative to ``root``, text content, modified_at.

    Non-markdown files and README/CHANGELOG/LICENSE stay in the result; the
    ingest job filters them (``kb.markdown_files``) so they are reported.
    """
    base = root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(os.path.basename(base)) + "/", "")
    return files.select(
        F.lit(scan_id).cast("bigint").alias("scan_id"),
        rel.alias("file_path"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
        F.col("modificationTime").alias("modified_at"),
    )


def _escape(s: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\/" else c for c in s)


def read_component_logs(spark: SparkSession, path: str, day: str | None = None, component: str | None = None) -> DataFrame:
    """Component log lines (JSON lines) with the declared schema, optionally for one UTC day and one component."""
    logs = spark.read.schema(schema("component_logs")).json(path)
    if day is not None:
        logs = logs.filter(F.to_date("logged_at") == F.lit(day).cast("date"))
    if component is not None:
        logs = logs.filter(F.col("component") == component)
    return logs


def read_golden_cases(spark: SparkSession, path: str) -> DataFrame:
    """Golden evaluation cases from JSON documents holding ``test_cases``.

    ``expected`` keeps its JSON text whatever its shape (list, object or
    string); missing category defaults to ``general``, tags to an empty list
    and weight to 1.0. Columns are those of the golden_cases table.
    """
    docs = spark.read.schema(GOLDEN_FILE_SCHEMA).option("multiLine", True).json(path)
    c = docs.select(F.explode("test_cases").alias("c")).select("c.*")
    return c.select(
        F.col("id").alias("case_id"),
        "name",
        F.coalesce("category", F.lit("general")).alias("category"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        "prompt",
        "eval_method",
        "expected",
        F.coalesce("weight", F.lit(1.0)).alias("weight"),
    )


def read_billing(spark: SparkSession, pattern: str) -> DataFrame:
    """Sharded billing export tables (one Parquet folder per shard) matched by a wildcard, with the shard name."""
    df = spark.read.parquet(pattern)
    return df.withColumn("shard", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1))
