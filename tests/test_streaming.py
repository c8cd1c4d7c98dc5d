"""Streaming jobs fed in several micro-batches agree with their batch twins."""

import os

from pyspark.sql import functions as F
from tests.oracle import assert_same


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per hash bucket, landing one after another."""
    os.makedirs(folder, exist_ok=True)
    b = df.withColumn("_b", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        b.filter(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land_in_arrival_order(df, folder, parts):
    """Write ``df`` as ``parts`` files of consecutive landed_at ranges, the order a bucket notifies them in."""
    os.makedirs(folder, exist_ok=True)
    lo, hi = df.agg(F.min("landed_at").cast("double"), F.max("landed_at").cast("double")).first()
    width = (hi - lo) / parts + 1
    b = df.withColumn("_b", F.floor((F.col("landed_at").cast("double") - F.lit(lo)) / F.lit(width)))
    for i in range(parts):
        b.filter(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _first_pairs(rows, max_gap_s=7 * 86400):
    first = {}
    for r in rows:
        if r.event_type != "OBJECT_FINALIZE":
            continue
        rest = r.object_uri.split("://", 1)[1] if "://" in r.object_uri else ""
        parts = rest.split("/")
        if len(parts) < 4 or parts[-1] not in ("transcription.json", "metadata.json"):
            continue
        key = (parts[-2], parts[-1])
        first[key] = min(first.get(key, r.landed_at), r.landed_at)
    want = {}
    for (cid, f), ts in first.items():
        if f == "transcription.json" and (cid, "metadata.json") in first:
            m = first[(cid, "metadata.json")]
            if abs((ts - m).total_seconds()) <= max_gap_s:
                want[cid] = max(ts, m)
    return want


def test_assert_same_helper_is_strict(spark):
    a = spark.createDataFrame([(1, 1.0)], "a int, b double")
    import duckdb

    con = duckdb.connect()
    try:
        assert_same(a, con, "SELECT 1 AS a, 2.0 AS b")
    except AssertionError:
        return
    raise AssertionError("different rows were accepted")
