"""Text quality by similarity-weighted votes of labelled neighbours in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.features import PIECE, drawn, sample_counts, subword_counts

NEIGHBOURS = 15
#: Hash buckets of subword terms, as a power of two.
SUBWORD_BITS = 10


def _shapes() -> np.ndarray:
    """A class for each byte: small letter, capital, digit, blank, new line, other control, sentence mark, other mark, non-ASCII."""
    kind = np.full(256, 8, np.uint16)
    for i in range(128):
        c = chr(i)
        kind[i] = (
            0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if c == " " else 4 if c == "\n"
            else 5 if i < 32 or i == 127 else 6 if c in ".,;:'-" else 7
        )
    return kind


SHAPES = _shapes()
KINDS = 9


def shape_counts(text: str | None) -> np.ndarray:
    """Term counts that say how a text is written rather than what about.

    Terms are runs of four character classes, and two more: words equal to
    the one before, and words seen before at all.
    """
    text = text or ""
    raw = text.encode("utf-8", "replace")
    out = np.zeros(KINDS**4 + 2, np.float32)
    for at in range(0, max(len(raw) - 3, 0), PIECE):
        k = SHAPES[np.frombuffer(raw[at : at + PIECE + 3], np.uint8)]
        grams = ((k[:-3] * KINDS + k[1:-2]) * KINDS + k[2:-1]) * KINDS + k[3:]
        out[:-2] += np.bincount(grams, minlength=KINDS**4)
    words = text.split()
    out[-2] = 4 * sum(map(eq, words, words[1:]))
    out[-1] = max(0, len(words) - len(set(words)) - len(words) // 3)
    return out


def term_counts(text: str | None) -> np.ndarray:
    """All terms of a text: its hashed subwords and how it is written."""
    return np.concatenate([shape_counts(text), subword_counts(text, SUBWORD_BITS).astype(np.float32)])


@dataclass
class Neighbourhood:
    """Labelled documents as unit vectors of a latent space, and the way there."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of documents; the root of each term's share keeps a few frequent terms from hiding the rest."""
        v = (np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) - self.mean) @ self.axes
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the most similar labelled documents, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.place(counts) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, top, 1), 0) ** 4 + 1e-6
        return np.clip((weight * self.labels[top]).sum(1) / weight.sum(1), 0, 1).astype(float)


def fit(counts: np.ndarray, labels: np.ndarray, dim: int = 32) -> Neighbourhood:
    """The latent space is spanned by the leading singular vectors of the centred term matrix."""
    x = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    mean = x.mean(0) if len(x) else np.zeros(x.shape[1], np.float32)
    x = x - mean
    used = np.flatnonzero(np.abs(x).sum(0))
    values, vectors = np.linalg.eigh(x[:, used].T @ x[:, used])
    axes = np.zeros((x.shape[1], min(dim, len(used))), np.float32)
    axes[used] = vectors[:, ::-1][:, : axes.shape[1]]
    space = Neighbourhood(mean.astype(np.float32), axes, np.zeros((0, axes.shape[1])), labels.astype(np.float32))
    space.vectors = space.place(counts).astype(np.float32)
    return space


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> Neighbourhood:
    """A neighbourhood from the ``text`` in ``docs`` and the ``quality`` (0 or 1) in ``labels`` of about ``sample_rows`` ids.

    The ids are drawn first, so only the texts of the sample leave their files.
    """
    chosen = drawn(labels.select("doc_id", "quality"), "quality", sample_rows)
    # at most twice sample_rows rows of two numbers
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    return fit(*sample_counts(rows, "quality", 2 * sample_rows, term_counts))


def quality_scores(docs: DataFrame, model: Neighbourhood, least: float = 0.3) -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1, higher for label 1) and ``predicted`` (1 from ``least``).

    Whole texts are read; a null text counts as empty and is scored by the
    neighbours of an empty text. Columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                np.concatenate(
                    [shared.value.scores(np.array([term_counts(t) for t in texts.iloc[at : at + 256]])) for at in range(0, len(texts), 256)]
                    or [np.zeros(0)]
                )
            )

    out = docs.withColumn("score", F.pandas_udf(add, "double")("text"))
    return out.withColumn("predicted", (F.col("score") >= least).cast("int"))
