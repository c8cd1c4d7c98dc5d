"""Conversation registry: one row per conversation with its pipeline status.

Status runs NEW -> (SANITIZED) -> INGESTED -> ENRICHED -> COACHED, or FAILED.
``registry_state`` derives the registry from what the pipeline has produced
(landings, analysis-service results, coaching runs); the selection queries
below (work queues, backlog, candidates for re-analysis) read any registry
of the same shape, including the table that
``callscope.plans.publish.publish_registry`` maintains. Queues are returned
unordered by position; each names its ordering column so a caller that wants
a batch takes ``orderBy(...).limit(n)`` (a top-n over the whole queue, which
Spark plans as a bounded ``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import conversation_key, uri_parts
from callscope.operators.intake import register_landings

STATUS_ORDER = ["NEW", "SANITIZED", "INGESTED", "ENRICHED", "COACHED", "FAILED"]

# Retention of each data class in years: raw landed files, redacted transcripts, enrichment, coaching, deletion log.
RETENTION_YEARS = {"raw": 7, "redacted": 2, "enrichment": 2, "coaching": 2, "deletion_log": 10}


def status_rank(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    out = F.lit(-1)
    for i, s in enumerate(STATUS_ORDER):
        out = F.when(c == s, F.lit(i)).otherwise(out)
    return out


def registry_state(landings: DataFrame, insights: DataFrame, analyses: DataFrame) -> DataFrame:
    """Registry rows as the pipeline's outputs imply them.

    A conversation is COACHED when it has a coaching run (latest_analysis_id
    = its current run), else ENRICHED when the analysis service returned a
    result, else NEW. created_at is the first landing; enriched_at the latest
    analysis-service completion; coached_at the current run's time.
    """
    reg = register_landings(landings)
    ins = insights.select(conversation_key("conversation_id").alias("conversation_id"), "analysis_completed_at").groupBy("conversation_id").agg(
        F.max("analysis_completed_at").alias("enriched_at")
    )
    cur = (
        analyses.select(conversation_key("conversation_id").alias("conversation_id"), "analysis_id", "analyzed_at")
        .groupBy("conversation_id")
        .agg(F.max(F.struct("analyzed_at", "analysis_id")).alias("_cur"))
        .select("conversation_id", F.col("_cur.analyzed_at").alias("coached_at"), F.col("_cur.analysis_id").alias("latest_analysis_id"))
    )
    j = reg.drop("status").join(ins, "conversation_id", "left").join(cur, "conversation_id", "left")
    status = F.when(F.col("latest_analysis_id").isNotNull(), F.lit("COACHED")).when(F.col("enriched_at").isNotNull(), F.lit("ENRICHED")).otherwise(F.lit("NEW"))
    return j.select(
        "conversation_id",
        status.alias("status"),
        "has_transcript",
        "has_metadata",
        "ready_for_ci",
        F.col("first_seen_at").alias("created_at"),
        "enriched_at",
        "coached_at",
        "latest_analysis_id",
        F.greatest("first_seen_at", "enriched_at", "coached_at").alias("updated_at"),
    )


def registry_status_counts(registry: DataFrame) -> DataFrame:
    """Per status: conversations, the oldest and newest created_at (the backlog per stage)."""
    return registry.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("conversations"),
        F.min("created_at").alias("oldest_created_at"),
        F.max("created_at").alias("newest_created_at"),
    )


def stream_backlog(registry: DataFrame, as_of=None, max_age_hours: float = 24.0) -> DataFrame:
    """Per unfinished status (not COACHED): count, age in hours of the oldest row at ``as_of`` and an alert past ``max_age_hours``.

    ``as_of`` defaults to the registry's latest ``updated_at``, so a rerun
    over the same registry gives the same rows.
    """
    r = registry.filter(F.col("status") != "COACHED")
    g = r.groupBy("status").agg(F.count(F.lit(1)).alias("backlog"), F.min("created_at").alias("oldest"))
    if as_of is None:
        # One-row aggregate beside a handful of status rows.
        g = g.crossJoin(F.broadcast(registry.agg(F.max("updated_at").alias("_now"))))
    else:
        g = g.withColumn("_now", F.lit(as_of).cast("timestamp"))
    age = (F.col("_now").cast("double") - F.col("oldest").cast("double")) / 3600.0
    return g.select(
        "status", F.col("backlog").cast("bigint"), F.col("oldest").alias("oldest_created_at"), age.alias("oldest_age_hours"), (age > max_age_hours).alias("alert")
    )


def pending_ingestion(registry: DataFrame, limit: int | None = None) -> DataFrame:
    """NEW conversations with both files landed; the queue is worked oldest created_at first."""
    q = registry.filter((F.col("status") == "NEW") & F.col("has_transcript") & F.col("has_metadata"))
    return q.orderBy(F.col("created_at").asc(), F.col("conversation_id").asc()).limit(limit) if limit else q


def pending_coaching(registry: DataFrame, limit: int | None = None) -> DataFrame:
    """ENRICHED conversations awaiting coaching; worked oldest enriched_at first."""
    q = registry.filter(F.col("status") == "ENRICHED")
    return q.orderBy(F.col("enriched_at").asc_nulls_last(), F.col("conversation_id").asc()).limit(limit) if limit else q


def registry_list(registry: DataFrame, status: str | None = None, limit: int = 100) -> DataFrame:
    """The most recently updated registry rows, optionally of one status."""
    r = registry if status is None else registry.filter(F.col("status") == status)
    return r.orderBy(F.col("updated_at").desc_nulls_last(), F.col("conversation_id").asc()).limit(limit)


def registry_get(registry: DataFrame, conversation_id: str) -> DataFrame:
    """The registry row of one conversation (empty when unknown)."""
    return registry.filter(F.col("conversation_id") == conversation_id)


def reanalysis_candidates(registry: DataFrame, statuses: tuple[str, ...] = ("COACHED", "FAILED")) -> DataFrame:
    """Conversations in one of ``statuses`` that have already been through the analysis service."""
    ingested = F.col("enriched_at").isNotNull() | (status_rank("status").between(STATUS_ORDER.index("INGESTED"), STATUS_ORDER.index("COACHED")))
    return registry.filter(F.col("status").isin(*statuses) & ingested)


def pending_with_enrichment(registry: DataFrame, enriched: DataFrame) -> DataFrame:
    """ENRICHED, not yet coached conversations with their enrichment row (left join: a missing row leaves nulls)."""
    r = registry.filter((F.col("status") == "ENRICHED") & F.col("latest_analysis_id").isNull()).select("conversation_id", "enriched_at")
    e = enriched.select("conversation_id", "agent_id", "business_line", "ci_flags", "ci_flag_count", "customer_sentiment_score")
    return r.join(e, "conversation_id", "left")


def analysis_via_pointer(registry: DataFrame, analyses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The analysis row each registry row points to through latest_analysis_id."""
    cols = columns or ["analysis_id", "agent_id", "analyzed_at", "model_version", "prompt_version"]
    a = analyses.select(*[c for c in dict.fromkeys(["analysis_id", *cols])])
    return registry.filter(F.col("latest_analysis_id").isNotNull()).select("conversation_id", "status", "latest_analysis_id").join(
        a, F.col("latest_analysis_id") == F.col("analysis_id")
    ).drop("latest_analysis_id")


def validate_pairs(transcripts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per conversation folder holding a landed file: which of the two files exist and whether their ids match the folder.

    The folder id is the second-to-last segment of ``file_uri``; each file's
    own ``conversation_id`` is compared after trimming and lower-casing.
    ``issues`` lists missing_transcript, missing_metadata,
    transcript_id_mismatch and metadata_id_mismatch.
    """

    def side(df, name):
        p = uri_parts("file_uri")
        return (
            df.select(F.lower(F.element_at(p, -2)).alias("folder_id"), F.element_at(p, -1).alias("_file"), conversation_key("conversation_id").alias("_id"))
            .filter(F.col("folder_id").isNotNull())
            .groupBy("folder_id")
            .agg(
                F.lit(True).alias("has_" + name),
                F.max(F.coalesce(F.col("_id") != F.col("folder_id"), F.lit(True))).alias(name + "_id_mismatch"),
            )
        )

    t = side(transcripts, "transcript")
    m = side(metadata, "metadata")
    j = t.join(m, "folder_id", "full")
    ht = F.coalesce(F.col("has_transcript"), F.lit(False))
    hm = F.coalesce(F.col("has_metadata"), F.lit(False))
    issues = F.array_compact(
        F.array(
            F.when(~ht, F.lit("missing_transcript")),
            F.when(~hm, F.lit("missing_metadata")),
            F.when(F.coalesce(F.col("transcript_id_mismatch"), F.lit(False)), F.lit("transcript_id_mismatch")),
            F.when(F.coalesce(F.col("metadata_id_mismatch"), F.lit(False)), F.lit("metadata_id_mismatch")),
        )
    )
    return j.select(F.col("folder_id").alias("conversation_id"), ht.alias("has_transcript"), hm.alias("has_metadata"), issues.alias("issues")).withColumn(
        "valid", F.size("issues") == 0
    )


def retention_split(df: DataFrame, ts_col: str, data_class: str, as_of) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, expired) by the class's retention in years before ``as_of``."""
    years = RETENTION_YEARS[data_class]
    cutoff = F.add_months(F.lit(as_of).cast("timestamp"), -12 * years).cast("timestamp")
    expired = F.col(ts_col) < cutoff
    return df.filter(~expired | F.col(ts_col).isNull()), df.filter(expired)

