"""Written summaries of an agent's day or week, by a pluggable model.

A writer gets one row per scorecard with the ``prompt`` that tells its figures,
trend, issues and example calls, and adds ``summary``, ``focus_area`` and, where
it fails, ``error``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators import hooks
from callscope.operators.coaching import day_prompt, week_prompt

FOCUS_AREAS = ("empathy", "compliance", "resolution", "professionalism", "de_escalation", "efficiency")
KEYS = ["grain", "agent_id", "period_start"]

Writer = Callable[[DataFrame], DataFrame]


def cards(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Daily and weekly scorecard rows as one table of prompts with the averages a rule can judge by."""
    shares = ("avg_empathy", "avg_compliance", (F.col("resolution_rate") * 10).alias("avg_resolution"))
    day = daily.select(F.lit("day").alias("grain"), "agent_id", F.col("day").alias("period_start"), F.col("call_count").alias("calls"), *shares, day_prompt().alias("prompt"))
    week = weekly.select(
        F.lit("week").alias("grain"), "agent_id", F.col("week_start").alias("period_start"), F.col("total_calls").alias("calls"), *shares, week_prompt().alias("prompt")
    )
    return day.union(week)


def rule_writer(rows: DataFrame) -> DataFrame:
    """Without a model: names the lowest average as the focus area, ties in the order of ``FOCUS_AREAS``."""
    areas = FOCUS_AREAS[:3]
    low = F.array_min(F.array(*(F.struct(F.coalesce(F.col(f"avg_{a}"), F.lit(10.0)).alias("v"), F.lit(i).alias("i"), F.lit(a).alias("a")) for i, a in enumerate(areas))))
    text = F.format_string("%d calls this %s; the lowest average is %s at %.1f out of 10.", "calls", "grain", low["a"], low["v"])
    return rows.withColumns({"summary": text, "focus_area": low["a"], "error": F.lit(None).cast("string")})


def model_writer(model: hooks.Model, **options) -> Writer:
    """A writer that sends every prompt to ``model`` and reads its answer as a JSON object with summary and focus_area."""

    def write(rows: DataFrame) -> DataFrame:
        named = rows.withColumn("conversation_id", F.to_json(F.struct(*KEYS)))
        answers = hooks.score_calls(named, model, **options).select("conversation_id", "error", F.from_json("response", "summary string, focus_area string").alias("a"))
        return named.join(answers, "conversation_id", "left").select(*rows.columns, "a.summary", "a.focus_area", "error")

    return write


def written(rows: DataFrame, writer: Writer) -> DataFrame:
    """``rows`` of ``cards`` with status success, or failed where the writer gives an error, no text or no known focus area."""
    out = writer(rows)
    good = F.col("error").isNull() & F.coalesce(F.trim("summary") != "", F.lit(False)) & F.coalesce(F.col("focus_area").isin(*FOCUS_AREAS), F.lit(False))
    return out.select(
        *KEYS,
        "calls",
        F.when(good, "success").otherwise("failed").alias("status"),
        F.when(good, F.col("summary")).alias("summary"),
        F.when(good, F.col("focus_area")).alias("focus_area"),
        F.sha2("prompt", 256).alias("prompt_hash"),
    )
