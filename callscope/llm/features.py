"""Hashed character features of whole texts and bounded labelled samples, shared by the text classifiers."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes worked on at once, so that a very long text needs no more memory than this.
PIECE = 1 << 20


def subword_counts(text: str | None, bits: int) -> np.ndarray:
    """How often each of ``2**bits`` hash buckets is hit by the lower-cased text's runs of three and four bytes."""
    raw = f" {(text or '').lower()} ".encode("utf-8", "replace")
    out = np.zeros(1 << bits, np.int64)
    for at in range(0, max(len(raw) - 2, 1), PIECE):
        a = np.frombuffer(raw[at : at + PIECE + 3], np.uint8).astype(np.uint32)
        three = (a[:-2] << 16) | (a[1:-1] << 8) | a[2:]
        four = (three[:-1] << 8) | a[3:]
        for grams in (three[:PIECE], four[:PIECE]):
            out += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(32 - bits), minlength=1 << bits)
    return out


def drawn(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``labelled``, never over twice as many.

    Every label gets an equal share, or all its rows where it has fewer; rows
    without one are left out. Rows are chosen by a hash of their content, so a
    rerun chooses the same.
    """
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect() if r[0] is not None}
    share = rows / max(len(sizes), 1)
    cut: Column = F.lit(None)
    for value, n in sizes.items():
        cut = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, share / n))).otherwise(cut)
    draw = F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(draw < cut).limit(2 * rows)


def sample_counts(labelled: DataFrame, label: str, rows: int, featurize: Callable[[str | None], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels of a sample of about ``rows`` rows of ``labelled`` (``text`` and ``label``).

    Texts become features where they lie; only those reach the driver.
    """
    chosen = drawn(labelled, label, rows).select("text", F.col(label).alias("label"))

    def features(batches):
        for b in batches:
            found = [featurize(t) for t in b["text"]]
            hit = [np.flatnonzero(x) for x in found]
            yield pd.DataFrame(
                {
                    "label": b["label"],
                    "at": [h.astype("<u4").tobytes() for h in hit],
                    "n": [x[h].astype("<f4").tobytes() for x, h in zip(found, hit)],
                }
            )

    kind = chosen.schema["label"].dataType.simpleString()
    got = sorted(map(tuple, chosen.mapInPandas(features, f"label {kind}, at binary, n binary").collect()))
    x = np.zeros((len(got), len(featurize(""))), np.float32)
    for row, (_, at, n) in zip(x, got):
        row[np.frombuffer(at, "<u4")] = np.frombuffer(n, "<f4")
    return x, np.array([g[0] for g in got])


def remainder(doc_id: Column, by: int) -> Column:
    """CRC-32 of a document id's digits, modulo ``by``: a fold that does not depend on the order of rows; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % by, F.lit(-1))


def steps(n: int, size: int, rng: np.random.Generator):
    """Index batches of one shuffled pass over ``n`` rows."""
    order = rng.permutation(n)
    return (order[i * size : (i + 1) * size] for i in range(math.ceil(n / size)))
