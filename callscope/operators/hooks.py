"""Pluggable Python hooks, run in Arrow batches inside Spark tasks.

* custom evaluators: named functions scoring model outputs against expected
  text, applied to the rows whose evaluation method names them;
* batch model scoring: a function from a list of prompts to a list of
  responses, called once per batch of rows of a partition, with retries and
  per-row token, latency and error columns;
* embedder: a function from a list of texts to vectors, called on batches of
  at most 250 texts; without one, the letter-presence vector (JVM-side) is used.

Each hook sees one batch at a time, so memory per task is bounded by the
batch size, and Spark spreads the batches over the cluster.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from callscope.functions.vectors import LETTERS, letter_mask

# evaluator(outputs, expected) -> (passed, score, details), each a pandas Series aligned with the inputs.
Evaluator = Callable[[pd.Series, pd.Series], tuple[pd.Series, pd.Series, pd.Series]]

_EVALUATORS: dict[str, Evaluator] = {}

EVAL_TYPE = "struct<passed:boolean,score:double,details:string>"


def register_evaluator(name: str, fn: Evaluator) -> None:
    """Make ``fn`` the evaluator of cases whose eval_method is ``name``."""
    _EVALUATORS[name] = fn


def registered_evaluators() -> list[str]:
    return sorted(_EVALUATORS)


def _evaluator_udf(fn: Evaluator):
    @pandas_udf(EVAL_TYPE)
    def run(outputs: pd.Series, expected: pd.Series) -> pd.DataFrame:
        passed, score, details = fn(outputs, expected)
        return pd.DataFrame({"passed": passed.astype("boolean"), "score": score.astype("float64"), "details": details.astype("object")})

    return run


def eval_custom(rows: DataFrame, output_col: str = "output", expected_col: str = "expected", method_col: str = "eval_method") -> DataFrame:
    """Rows whose method names a registered evaluator, with its verdict struct in ``result``; other rows get null."""
    result = F.lit(None).cast(EVAL_TYPE)
    for name in registered_evaluators():
        result = F.when(F.col(method_col) == name, _evaluator_udf(_EVALUATORS[name])(F.col(output_col), F.col(expected_col))).otherwise(result)
    return rows.withColumn("result", result)


# model(prompts) -> responses, one per prompt, in order.
Model = Callable[[list[str]], list[str]]

SCORED_SCHEMA = "conversation_id string, response string, input_tokens bigint, output_tokens bigint, latency_ms bigint, attempts int, error string"


def _answers(model: Model, texts: list[str], tries: int, backoff_s: float) -> tuple[list[tuple[str | None, str | None]], int]:
    """(response, error) of every text and the number of calls made.

    What still fails after ``tries`` calls is split in two, each half asked
    once more on its own, until the failing texts alone are left.
    """
    error = ""
    for attempt in range(1, tries + 1):
        try:
            found = list(model(texts))
            if len(found) != len(texts):
                raise ValueError(f"model returned {len(found)} responses for {len(texts)} prompts")
            return [(r, None) for r in found], attempt
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if attempt < tries:
                time.sleep(backoff_s * attempt)
    if len(texts) == 1:
        return [(None, error)], tries
    half = len(texts) // 2
    (left, n), (right, m) = (_answers(model, part, 1, backoff_s) for part in (texts[:half], texts[half:]))
    return left + right, tries + n + m


def score_calls(prompts: DataFrame, model: Model, batch_size: int = 16, max_retries: int = 2, backoff_s: float = 0.5) -> DataFrame:
    """Call ``model`` on batches of (conversation_id, prompt) rows and return one response row per call.

    A failing batch is retried up to ``max_retries`` times with growing
    back-off and then split, so that only the rows the model fails on get a
    null response and the error text. Tokens are estimated as characters / 4.
    """

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start : start + batch_size]
                texts = part["prompt"].fillna("").tolist()
                t0 = time.monotonic()
                found, attempts = _answers(model, texts, max_retries + 1, backoff_s)
                yield pd.DataFrame(
                    {
                        "conversation_id": part["conversation_id"].tolist(),
                        "response": [r for r, _ in found],
                        "input_tokens": [len(t) // 4 for t in texts],
                        "output_tokens": [len(r) // 4 if r else 0 for r, _ in found],
                        "latency_ms": int((time.monotonic() - t0) * 1000),
                        "attempts": attempts,
                        "error": [e for _, e in found],
                    }
                )

    return prompts.select("conversation_id", "prompt").mapInPandas(run, SCORED_SCHEMA)


# embedder(texts) -> vectors, one per text.
Embedder = Callable[[list[str]], list[list[float]]]

MAX_EMBED_BATCH = 250


def embed(df: DataFrame, text_col: str, embedder: Embedder | None = None, batch_size: int = MAX_EMBED_BATCH, out_col: str = "embedding") -> DataFrame:
    """Add ``out_col`` with the vector of ``text_col``: the embedder on batches of at most ``batch_size`` texts, else letter presence."""
    if embedder is None:
        # The mask is computed once per row, then expanded into the 26 entries.
        masked = df.withColumn("_mask", letter_mask(text_col))
        vec = F.array(*[F.shiftright(F.col("_mask"), i).bitwiseAND(F.lit(1)).cast("double") for i in range(len(LETTERS))])
        return masked.withColumn(out_col, vec).drop("_mask")
    size = min(batch_size, MAX_EMBED_BATCH)

    @pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        out: list[list[float]] = []
        values = texts.fillna("").tolist()
        for start in range(0, len(values), size):
            out.extend([list(map(float, v)) for v in embedder(values[start : start + size])])
        return pd.Series(out)

    return df.withColumn(out_col, run(F.col(text_col)))
