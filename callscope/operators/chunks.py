"""Chunking of knowledge-base documents for retrieval.

Splitting runs per document in a pandas UDF (Arrow batches); Spark spreads
documents over tasks, and every document is split whole.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from callscope.functions.chunking import split_by_heading, split_recursive

RECURSIVE_TYPE = "array<string>"
HEADING_TYPE = "array<struct<heading_path:string,text:string>>"


def _recursive_udf(size: int, overlap: int):
    @pandas_udf(RECURSIVE_TYPE)
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: split_recursive(t or "", size, overlap))

    return split


def _heading_udf(max_tokens: int, min_tokens: int):
    @pandas_udf(HEADING_TYPE)
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"heading_path": p, "text": x} for p, x in split_by_heading(t or "", max_tokens, min_tokens)])

    return split


def chunk_recursive(docs: DataFrame, size: int = 500, overlap: int = 50) -> DataFrame:
    """Character chunks (``size`` with ``overlap``) along preferred separators; ids ``{doc}_chunk_{i}``.

    ``embed_text`` prepends the document title, as used for embedding.
    """
    c = docs.select("doc_id", "version", "title", _recursive_udf(size, overlap)(F.col("body")).alias("_c"))
    ex = c.select("doc_id", "version", "title", F.posexplode("_c").alias("chunk_index", "text"))
    return ex.select(
        F.concat(F.col("doc_id"), F.lit("_chunk_"), F.col("chunk_index").cast("string")).alias("chunk_id"),
        "doc_id",
        "version",
        F.col("chunk_index").cast("bigint"),
        "text",
        F.length("text").cast("bigint").alias("chars"),
        F.concat_ws("\n\n", F.col("title"), F.col("text")).alias("embed_text"),
    )


def chunk_by_heading(docs: DataFrame, max_tokens: int = 500, min_tokens: int = 100) -> DataFrame:
    """Heading-path chunks per document (``A > B``), packed by paragraphs above ``max_tokens`` and merged below ``min_tokens``."""
    c = docs.select("doc_id", "version", _heading_udf(max_tokens, min_tokens)(F.col("body")).alias("_c"))
    ex = c.select("doc_id", "version", F.posexplode("_c").alias("_i", "x"))
    return ex.select(
        F.format_string("%s-v%s-%03d", F.lower("doc_id"), F.col("version"), F.col("_i") + 1).alias("chunk_id"),
        "doc_id",
        "version",
        (F.col("_i") + 1).cast("bigint").alias("chunk_index"),
        F.col("x.heading_path").alias("heading_path"),
        F.col("x.text").alias("text"),
        F.floor(F.length("x.text") / 4).cast("bigint").alias("token_count"),
    )
