"""Language identification with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.features import sample_counts, steps, subword_counts

BITS = 13


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights`` and ``bias`` give a text's logits from its share of subwords per bucket; below ``least`` it is rejected."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least: float

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(counts / np.maximum(counts.sum(1, keepdims=True), 1) @ self.weights + self.bias)


def fit(counts: np.ndarray, labels: np.ndarray, dim: int = 16, epochs: int = 20, rate: float = 60.0, seed: int = 7) -> LanguageModel:
    """Trains by stochastic gradient descent; a fifth of the rows only calibrates.

    On that fifth a temperature is chosen by log loss, and the rejection limit
    so that at most one row in 200 would be turned away, and never one that is
    more likely of its language than not.
    """
    languages = sorted(set(labels.tolist()))
    if len(languages) < 2:
        return LanguageModel(languages or ["und"], np.zeros((counts.shape[1], max(len(languages), 1)), np.float32), np.zeros(max(len(languages), 1)), 0.0)
    totals = np.maximum(counts.sum(1, keepdims=True), 1)
    share = lambda i: np.divide(counts[i], totals[i], dtype=np.float32)  # by batch, without a second copy of all features
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(counts))
    held, learn = (order[: len(counts) // 5], order[len(counts) // 5 :]) if len(counts) >= 20 else (order, order)
    embed = rng.normal(0, 0.5, (counts.shape[1], dim)).astype(np.float32)
    out, bias = np.zeros((dim, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in steps(len(learn), 32, rng):
            rows, want = share(learn[i]), y[learn[i]]
            mean = rows @ embed
            error = _softmax(mean @ out + bias)
            error[np.arange(len(want)), want] -= 1
            error /= len(want)
            back = error @ out.T
            out -= step * 0.1 * (mean.T @ error)
            bias -= step * 0.01 * error.sum(0)
            embed -= step * (rows.T @ back)
    weights = embed @ out
    logits = share(held) @ weights + bias
    loss = lambda t: -np.log(_softmax(logits * t)[np.arange(len(held)), y[held]] + 1e-12).mean()
    heat = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0), key=loss)
    sure = _softmax(logits * heat)[np.arange(len(held)), y[held]]
    return LanguageModel(languages, weights * heat, bias * heat, min(0.5, float(np.quantile(sure, 0.005))))


def train(labelled: DataFrame, sample_rows: int = 2000) -> LanguageModel:
    """A model from ``text`` and ``lang``; about ``sample_rows`` rows are learnt from, whatever the size of the table."""
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    return fit(*sample_counts(rows, "lang", sample_rows, lambda t: subword_counts(t, BITS)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` and ``rejected``.

    Whole texts are read. A text that is null or has no letter is ``und`` with
    score 0 and rejected; any other gets a language, and is rejected if its
    score is below the model's limit. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for texts in batches:
            parts = []
            for at in range(0, len(texts), 256):
                counts = np.array([subword_counts(t, BITS) for t in texts.iloc[at : at + 256]], np.float32)
                s = m.scores(counts)
                parts.append(pd.DataFrame({"lang": np.array(m.languages, object)[s.argmax(1)], "score": s.max(1).astype(float)}))
            yield pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": []})

    guess = F.pandas_udf(add, "lang string, score double")
    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    out = docs.withColumn("_guess", guess("text")).withColumn("_written", written)
    return out.select(
        *(F.col(f"`{c}`") for c in docs.columns),
        F.when(F.col("_written"), F.col("_guess.lang")).otherwise("und").alias("lang_pred"),
        F.when(F.col("_written"), F.col("_guess.score")).otherwise(0.0).alias("score"),
        (~F.col("_written") | (F.col("_guess.score") < model.least)).alias("rejected"),
    )
