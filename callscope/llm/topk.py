"""Exact top-k search by inner product over integer vectors.

Queries and candidates are dealt into tiles of bounded size. A tile is one
matrix product; only its best ``k`` candidates per query leave it, and the
partial lists are merged level by level, so neither a query's full score list
nor a whole side is ever held in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE = 4096
FAN_IN = 16


def quantized(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or holds null, NaN or infinity."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out


def tile_top(q: pd.DataFrame, c: pd.DataFrame, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, candidate ids, scores) of each query's best ``k`` in one tile; ties go to the smaller id."""
    c = c.sort_values("id", kind="stable")
    width = max(q["v"].map(len).max(), c["v"].map(len).max())
    a, b = _matrix(q["v"], width), _matrix(c["v"], width)
    qid, cid = q["id"].to_numpy(), c["id"].to_numpy()
    peak = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * max(width, 1)
    if peak < 2**53:  # doubles are exact up to here and multiply much faster
        a, b = a.astype(float), b.astype(float)
    for at in range(0, len(qid), 256):
        ids = qid[at : at + 256]
        s = (a[at : at + 256] @ b.T).astype(np.int64)
        own = ids[:, None] == cid[None, :]
        low = np.iinfo(np.int64).min
        s[own] = low
        least = np.partition(s, -k, axis=1)[:, -k] if s.shape[1] > k else np.full(len(ids), low)
        row, col = np.nonzero((s >= least[:, None]) & ~own)
        order = np.lexsort((col, -s[row, col], row))
        row, col = row[order], col[order]
        first = np.searchsorted(row, np.arange(len(ids)))
        keep = np.arange(len(row)) - first[row] < k
        row, col = row[keep], col[keep]
        yield ids[row], cid[col], s[row, col]


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best candidates of every query by exact integer inner product.

    Both sides have ``id`` (long) and ``v`` (array of long). Rows with a null
    id or vector take no part, a missing trailing component counts as 0, and a
    query never meets a candidate with its own id. Of repeated query ids the
    smallest vector asks; a repeated candidate counts as often as it stands
    there. Fewer than ``k`` candidates give fewer rows; an empty side gives
    none. Scores must fit 64 bits.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``.
    """
    c = candidates.select(F.col("id").cast("long"), "v").where("id is not null and v is not null")
    q = queries.select(F.col("id").cast("long"), "v").where("id is not null and v is not null")
    q = q.groupBy("id").agg(F.min("v").alias("v"))
    shards = max(1, math.ceil(c.count() / TILE))
    blocks = max(1, math.ceil(q.count() / TILE))
    # every row gets one shard or block at random, and a copy for each tile of the other side
    spread = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n)).cast("int")
    fan = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    c = c.withColumn("shard", spread(shards, "id", "v")).withColumn("block", fan(blocks))
    q = q.withColumn("block", spread(blocks, "id")).withColumn("shard", fan(shards))

    def tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "shard": [], "id": [], "score": []}).astype("int64")
        parts = list(tile_top(left, right, k))
        qid, cid, score = (np.concatenate([p[i] for p in parts]) for i in range(3))
        return pd.DataFrame({"query_id": qid, "shard": left["shard"].iloc[0], "id": cid, "score": score})

    out = q.groupBy("shard", "block").cogroup(c.groupBy("shard", "block")).applyInPandas(
        tile, "query_id long, shard int, id long, score long"
    )
    best = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    while shards > FAN_IN:
        shards = math.ceil(shards / FAN_IN)
        out = out.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
        out = out.withColumn("rank", best("query_id", "shard")).where(F.col("rank") <= k).drop("rank")
    out = out.withColumn("rank", best("query_id")).where(F.col("rank") <= k)
    return out.select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")
