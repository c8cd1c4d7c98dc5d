"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A 64-bit fingerprint is two segments of 32 bits, and a table lists the
fingerprints of every segment value. Of two fingerprints that differ in at most
two bits, one segment differs in at most one. So each fingerprint looks up the
small Hamming ball around either of its segments, fetches what the table lists
there and verifies the whole distance.

Many near copies can share a segment. An entry with more than ``FULL``
fingerprints is not fetched; those in and next to it meet by whole codes one
bit away instead, of which none is shared by more than 65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.components import connected_components
from callscope.session import reuse

MAX_BITS = 2
#: Fingerprints in a table entry that a lookup fetches.
FULL = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    repeated shingles count each time. A text of fewer words is one shingle.
    """
    w = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return 0
    n = max(1, len(w) - words + 1)
    grams = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(g, 42) for g in grams), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, 0, np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed 64-bit number) of every row."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fps = np.array([fingerprint(t, words) for t in b["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": fps.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(add, "doc_id long, fp long")


def segment_links(table: DataFrame) -> DataFrame:
    """Links between fingerprints of ``table`` (``fp``, ``key``) that the lookups of all segment balls verify.

    Where two segments differ in one bit, the lookup comes from the one without it.
    """
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i).cast("long") for i in range(32)))
    ball = table.select("fp", "key", F.explode(flips).alias("flip")).where(F.col("key").bitwiseAND(F.col("flip")) == 0)
    lookups = ball.select("fp", F.col("key").bitwiseOR(F.col("flip")).alias("key"))
    pairs = lookups.join(table.select("key", F.col("fp").alias("other")), "key").where("fp <> other")
    pairs = pairs.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= MAX_BITS)
    return pairs.select(F.least("fp", "other").alias("a"), F.greatest("fp", "other").alias("b"))


def code_links(fps: DataFrame) -> DataFrame:
    """Links that connect the fingerprints ``fp`` sharing a code within one bit of each; that is, two bits apart or fewer."""
    flips = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) - (1 << 64 if i == 63 else 0)) for i in range(64)))
    codes = fps.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("code"))
    met = codes.groupBy("code").agg(F.collect_list("fp").alias("met")).where(F.size("met") > 1)
    return met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a <> b")


def near_links(fps: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` at ``MAX_BITS`` or fewer differing bits."""
    low, high = F.col("fp").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned("fp", 32)
    table = fps.select("fp", F.explode(F.array(low, high.bitwiseOR(F.lit(1 << 32)))).alias("key"))
    full = reuse(table.groupBy("key").count().where(F.col("count") > FULL).select("key"))
    if full.isEmpty():
        return segment_links(table).distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i).cast("long") for i in range(32)))
    beside = full.select(F.explode(F.transform(flips, lambda f: F.col("key").bitwiseXOR(f))).alias("key")).distinct()
    crowd = table.join(beside, "key", "left_semi").select("fp").distinct()
    return segment_links(table.join(full, "key", "left_anti")).union(code_links(crowd)).distinct()


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of
    ``MAX_BITS`` or fewer differing bits. Null and blank texts have fingerprint
    0 and link like any other. Repeated rows stay; a null ``doc_id`` keeps its
    row and takes part, but never names a component unless all ids are null.
    """
    own = reuse(fingerprints(docs, words))
    groups = own.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    # a fingerprint has some 35 lookups, so few rows are spread over all tasks before
    groups = reuse(groups.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp"))
    roots = connected_components(near_links(groups))
    joined = groups.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "root").select("fp", "component_id")
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return own.join(named, "fp").select("doc_id", hexed.alias("fingerprint"), "component_id")
