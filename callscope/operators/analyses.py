"""Coaching analysis runs: current run per call, supersede chains, repeats and output checks.

``coach_analyses`` holds one row per analysis *run*; a call analysed twice
has two rows. Aggregations over calls use the current run only: the one with
the greatest ``analyzed_at``, ties broken by the greatest ``analysis_id``.
The current run is found with a grouped ``max_by`` (map-side partial
aggregation), so a call re-analysed thousands of times never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.scores import SCORE_COLUMNS, overall_score, valid_score


def latest_analyses(analyses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current analysis row of every conversation, restricted to ``columns``."""
    cols = list(columns) if columns else list(analyses.columns)
    for needed in ("conversation_id", "analyzed_at", "analysis_id"):
        if needed not in cols:
            cols.append(needed)
    others = [c for c in cols if c != "conversation_id"]
    return (
        analyses.select(*cols)
        .groupBy("conversation_id")
        .agg(F.max_by(F.struct(*others), F.struct("analyzed_at", "analysis_id")).alias("_r"))
        .select("conversation_id", "_r.*")
    )


def scored(analyses: DataFrame) -> DataFrame:
    """Scores cleaned to 1..10 (else null), plus ``overall`` and UTC ``day``."""
    present = [c for c in SCORE_COLUMNS if c in analyses.columns]
    df = analyses.withColumns({c: valid_score(c) for c in present})
    if len(present) == len(SCORE_COLUMNS):
        df = df.withColumn("overall", overall_score())
    if "analyzed_at" in df.columns:
        df = df.withColumn("day", F.to_date("analyzed_at"))
    return df


def analysis_latest(analyses: DataFrame) -> DataFrame:
    """Every analysis row with ``is_current`` (exactly one per call) and the call's run count."""
    per_call = analyses.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.struct("analyzed_at", "analysis_id")).alias("_cur"),
    )
    return (
        analyses.select("analysis_id", "conversation_id", "analyzed_at")
        .join(per_call, "conversation_id")
        .select(
            "analysis_id",
            "conversation_id",
            (F.col("_cur.analysis_id") == F.col("analysis_id")).alias("is_current"),
            F.col("runs").cast("bigint").alias("runs"),
        )
    )


def next_run(analyses: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Each run with the next run of the same call in (analyzed_at, analysis_id) order: next_id, next_at (null for the last).

    Runs are ordered within (call, day bucket); the last run of a bucket
    takes the first run of the call's next non-empty bucket from a
    per-bucket table, so a call analysed a great many times is still spread
    over many window partitions.
    """
    r = analyses.select("analysis_id", "conversation_id", "analyzed_at").withColumn(
        "_b", F.floor(F.unix_seconds("analyzed_at") / F.lit(86400 * bucket_days))
    )
    w = Window.partitionBy("conversation_id", "_b").orderBy("analyzed_at", "analysis_id")
    r = r.withColumn("_n", F.lead(F.struct("analysis_id", "analyzed_at")).over(w))
    by_bucket = Window.partitionBy("conversation_id").orderBy("_b")
    first = r.groupBy("conversation_id", "_b").agg(F.min(F.struct("analyzed_at", "analysis_id")).alias("_first"))
    following = first.select("conversation_id", "_b", F.lead("_first").over(by_bucket).alias("_nb"))
    r = r.join(following, ["conversation_id", "_b"], "left")
    last_in_bucket = F.col("_n").isNull()
    return r.select(
        "analysis_id",
        "conversation_id",
        "analyzed_at",
        F.when(last_in_bucket, F.col("_nb.analysis_id")).otherwise(F.col("_n.analysis_id")).alias("next_id"),
        F.when(last_in_bucket, F.col("_nb.analyzed_at")).otherwise(F.col("_n.analyzed_at")).alias("next_at"),
    )


def supersede_chain(analyses: DataFrame) -> DataFrame:
    """Link each run to the next run of the same call (by analyzed_at, then analysis_id)."""
    n = next_run(analyses)
    return n.select("analysis_id", "conversation_id", F.col("next_id").alias("superseded_by"), F.col("next_at").alias("superseded_at"))


def duplicate_analyses(analyses: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Calls with more than one run: run count, overall spread and a consistency verdict."""
    s = scored(analyses.select("conversation_id", *SCORE_COLUMNS))
    agg = s.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("overall").alias("overall_min"),
        F.max("overall").alias("overall_max"),
        F.count("overall").alias("_n"),
    )
    return agg.filter(F.col("runs") > 1).select(
        "conversation_id",
        F.col("runs").cast("bigint"),
        "overall_min",
        "overall_max",
        F.when(F.col("_n") >= 2, (F.col("overall_max") - F.col("overall_min")) <= F.lit(tolerance) * F.col("overall_max")).alias(
            "consistent"
        ),
    )


# Evidence severities allowed by the scorer output contract.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")


def _empty(c: str):
    return F.col(c).isNull() | (F.size(F.col(c)) == 0)


def coach_output_check(analyses: DataFrame, max_quote: int = 150, low_score: int = 4) -> DataFrame:
    """Check every run against the scorer output contract; ``errors`` lists broken rules."""
    scores = [F.col(c) for c in SCORE_COLUMNS]
    any_null = None
    any_out = None
    any_low = None
    for c in scores:
        n = c.isNull()
        o = c.isNotNull() & ((c < 1) | (c > 10))
        lo = c.isNotNull() & (c <= low_score)
        any_null = n if any_null is None else any_null | n
        any_out = o if any_out is None else any_out | o
        any_low = lo if any_low is None else any_low | lo
    evidence = F.flatten(
        F.transform(
            F.coalesce(F.col("assessments"), F.array()),
            lambda a: F.coalesce(a.getField("evidence"), F.array().cast("array<struct<turn_index:bigint,speaker:string,quote:string,issue_type:string,severity:string>>")),
        )
    )
    sev_ok = F.array(*[F.lit(s) for s in SEVERITIES])
    bad_sev = F.exists(evidence, lambda e: ~F.coalesce(F.array_contains(sev_ok, e.getField("severity")), F.lit(False)))
    bad_turn = F.exists(
        evidence,
        lambda e: (e.getField("turn_index") < 0) | (e.getField("turn_index") >= F.col("turn_count")),
    )
    long_quote = F.exists(evidence, lambda e: F.length(e.getField("quote")) > max_quote)
    items = [
        F.when(any_null, F.lit("score_missing")),
        F.when(any_out, F.lit("score_range")),
        F.when(_empty("strengths"), F.lit("no_strength")),
        F.when(_empty("coaching_points") & F.coalesce(any_low, F.lit(False)), F.lit("no_point")),
        F.when(F.coalesce(bad_sev, F.lit(False)), F.lit("bad_severity")),
        F.when(F.coalesce(bad_turn, F.lit(False)), F.lit("bad_turn")),
        F.when(F.coalesce(long_quote, F.lit(False)), F.lit("long_quote")),
    ]
    errors = F.array_sort(F.array_distinct(F.array_compact(F.array(*items))))
    return analyses.select("analysis_id", errors.alias("errors")).withColumn("valid", F.size("errors") == 0)


def analysis_get(analyses: DataFrame, analysis_id: str) -> DataFrame:
    """One coaching run by id (empty when unknown)."""
    return analyses.filter(F.col("analysis_id") == analysis_id)
