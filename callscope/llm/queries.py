"""The operators applied to whole tables: each function takes (spark, folder holding the tables)."""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from callscope.llm import chat, decontamination, features, language, packing, quality, simhash, suffixes, token_files, tokens, topk
from callscope.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A tokenizer file's content, read from the folder that TOKENIZER_DIR names for the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items and words found in every document."""
    out = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return out.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of the ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held = features.remainder(F.col("doc_id"), 5) == 0
    model = quality.train(docs, _table(spark, folder, "labels").where(~held))
    return quality.quality_scores(docs, model).select("doc_id", held.alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the lower-case word vocabulary."""
    return tokens.token_counts(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the ids."""
    docs = _table(spark, folder, "documents")
    held = features.remainder(F.col("doc_id"), 3) == 1
    model = language.train(docs.where(~held))
    out = language.identify(docs.select("doc_id", "text"), model)
    return out.select("doc_id", held.alias("held_out"), "lang_pred", "score", "rejected")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, rendered for each of its participants."""
    return chat.perspectives(_table(spark, folder, "conversations"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1024 byte-level tokens, with a checksum of each piece's ids."""
    out = packing.packed(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most similar vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), topk.quantized(F.col("embedding")).alias("v"))
    out = topk.top_k(vectors, vectors.where("id % 20 = 0"), 20)
    return out.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur more than once."""
    out = suffixes.without_repeats(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


@F.pandas_udf(LongType())
def _ids_crc32(ids: pd.Series) -> pd.Series:
    """Checksum of ids as little-endian 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(x.astype("<u4").tobytes())).astype("int64")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files of the whole table, with a checksum of the ids read back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), path)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", _ids_crc32("ids").alias("ids_crc32"))
