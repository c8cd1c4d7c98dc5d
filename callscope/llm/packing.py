"""Cost-balanced packing of tokenized documents into training sequences.

Attention makes a piece of ``n`` tokens cost ``linear * n + quadratic * n**2``.
Each task packs a window of documents: the costliest first, always into the
sequence that costs least so far and still has room. A piece is cut where the
sequence is full, so a window leaves less than one sequence of padding. Every
window lies within one task: nothing is shuffled, and a task that is run again
after a lost executor gives the same pieces.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callscope.llm.tokens import byte_symbols

#: Tokens that one task packs together.
WINDOW = 1 << 22


#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(vocabulary: str) -> Callable[[str], bytes]:
    """From a byte-level vocabulary file's content, the function from a text to its ids as little-endian 32-bit bytes.

    The ids are those of the ``tokenizers`` library for the same file; the
    vocabulary's order is also its merge order, so ``tiktoken`` gives them
    several times faster. Special tokens within a text count as such.
    """
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = {c: b for b, c in enumerate(byte_symbols())}
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        try:
            ids = encoding.encode(text, allowed_special="all")
        except ValueError:  # a run of millions of blanks outgrows the splitter's stack
            ids = Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    return encode


def pack(lengths: list[int], size: int, linear: float, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece of documents with these token counts."""
    cost = lambda n: linear * n + quadratic * n * n
    rest = []
    n_seq = -(-sum(lengths) // size)
    full = 0
    for d, n in enumerate(lengths):
        for start in range(0, n - size + 1, size):  # a whole sequence has the highest cost a piece can have
            yield d, start, size, full, 0
            full += 1
        if n % size:
            rest.append((-(n % size), d))
    open_ = [(0.0, s, 0) for s in range(full, n_seq)]
    for left, d in sorted(rest):
        start, left = lengths[d] + left, -left
        passed = []
        while left and open_:
            spent, s, used = heapq.heappop(open_)
            if size - used < left and len(passed) < 8 and open_:  # look a little further for a place without a cut
                passed.append((spent, s, used))
                continue
            if size - used < left and passed:
                passed.append((spent, s, used))
                spent, s, used = passed.pop(0)
            take = min(left, size - used)
            yield d, start, take, s, used
            start, left, used = start + take, left - take, used + take
            if used < size:
                heapq.heappush(open_, (spent + cost(take), s, used))
            if not open_ and passed:
                open_, passed = passed, []
        for x in passed:
            heapq.heappush(open_, x)


def packed(
    docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 0, linear: float = 1.0, quadratic: float = 1 / 1024
) -> DataFrame:
    """The pieces of all ``docs`` in sequences of at most ``size`` tokens, one row per piece.

    A document is its text's ids and then ``end_id``; a null text is empty, so
    every row, repeated ones and those with null ids included, has a token at
    least. ``start`` counts its document's ids before the piece and ``offset``
    the ids before it in its sequence; ``ids`` holds its
    little-endian 32-bit ids, ``doc_tokens`` is its document's length.
    ``sequence_id`` is unique over all tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.select("doc_id").schema["doc_id"].dataType.simpleString()

    def window(ids: list, bodies: list[bytes], first: int) -> pd.DataFrame:
        rows = []
        for d, start, n, s, offset in pack([len(b) // 4 for b in bodies], size, linear, quadratic):
            own = bodies[d][4 * start : 4 * (start + n)]
            rows.append((ids[d], start, n, own, len(bodies[d]) // 4, first + s, offset))
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(shared.value), np.array([end_id], "<u4").tobytes()
        ids, bodies, held, first = [], [], 0, TaskContext.get().partitionId() << 32
        for b in batches:
            for i, text in zip(b["doc_id"], b["text"]):
                ids.append(i)
                bodies.append(encode(text or "") + end)
                held += len(bodies[-1]) // 4
                if held >= WINDOW:
                    yield (out := window(ids, bodies, first))
                    ids, bodies, held, first = [], [], 0, int(out["sequence_id"].max()) + 1
        if ids:
            yield window(ids, bodies, first)

    columns = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInPandas(run, columns)
