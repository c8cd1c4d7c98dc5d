"""Token ids of whole documents in ORC files, in the order of document ids.

ORC stores the ids as run-length encoded integers in stripes. Stripes are read
in parallel; a filter on ``doc_id`` skips stripes and row groups by their least
and greatest id and by Bloom filters, without reading their tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.packing import encoder

#: Bytes of ids and of other columns that a writer holds before it ends a stripe.
STRIPE = 16 << 20
#: Rows that share an entry of a stripe's row index.
STRIDE = 1000


def write(docs: DataFrame, vocabulary: str, path: str, end_id: int = 0) -> None:
    """Writes one row per row of ``docs`` (``doc_id``, ``text``): its ids by the byte-level ``vocabulary`` and then ``end_id``.

    Files and rows within them are in ascending order of ``doc_id``, null ids
    first, and rows with the same id in an order that depends on their text alone.
    A null text is empty. ``before`` counts the ids of the rows before in the same
    ``part``, so that no later step has to add them up row by row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.select("doc_id").schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(shared.value), np.array([end_id], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for b in batches:
            bodies = [encode(t or "") + end for t in b.column("text").to_pylist()]
            sizes = np.array([len(x) // 4 for x in bodies], np.int64)
            ends = np.cumsum(sizes)
            ids = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), np.frombuffer(b"".join(bodies), "<i4"))
            columns = [b.column("doc_id"), pa.array(np.full(len(sizes), part, np.int32)), pa.array(before + ends - sizes), pa.array(sizes), ids]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "before", "n_tokens", "ids"])
            before += int(sizes.sum())

    own = F.xxhash64("text")
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id", own).sortWithinPartitions("doc_id", own)
    out = rows.mapInArrow(run, f"doc_id {id_type}, part int, before long, n_tokens long, ids array<int>")
    options = {"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.row.index.stride": STRIDE, "orc.stripe.size": STRIPE}
    out.write.options(**options).orc(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` of every document in files of ``write``."""
    rows = spark.read.orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # a row per file, so it fits every executor whatever the files hold
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")
