"""Writers: how each job's result lands in its table.

Keyed tables are files of changed rows (``callscope.sources.changes``); tables
that a rerun replaces by whole days are day-partitioned Parquet with dynamic
partition overwrite. Every writer is idempotent: running it twice with the same
input leaves the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.intake import register_landings
from callscope.operators.registry import status_rank
from callscope.sources import changes


def publish_daily_scorecard(scorecard: DataFrame, path: str) -> None:
    """Merge daily scorecard rows by (agent_id, day); rerun days are replaced, unchanged rows keep their time of writing."""
    changes.merge(scorecard, path, ["agent_id", "day"], within="day")


def publish_weekly_scorecard(weekly: DataFrame, path: str) -> None:
    """Merge weekly reports by (agent_id, week_start)."""
    changes.merge(weekly, path, ["agent_id", "week_start"], within="week_start")


REGISTRY = (
    "conversation_id string, has_transcript boolean, has_metadata boolean, has_audio boolean, ready_for_ci boolean, first_seen_at timestamp,"
    " status string, created_at timestamp, enriched_at timestamp, coached_at timestamp, latest_analysis_id string, retry_count bigint, last_error string"
)


def registry(spark: SparkSession, path: str) -> DataFrame:
    """The conversation registry at ``path``: one row per conversation, ``updated_at`` being when it last changed."""
    return changes.current(spark, path, REGISTRY, ["conversation_id"]).withColumnRenamed("written_at", "updated_at")


def register_files(spark: SparkSession, landings: DataFrame, path: str) -> None:
    """Fold landing events into the registry at ``path``: file presence, readiness, status NEW for new rows.

    Existing rows keep everything that later steps wrote; rows that the events
    do not change are not written again.
    """
    landed = register_landings(landings)
    files = [c for c in landed.columns if c not in ("conversation_id", "status")]
    old = registry(spark, path).drop(*files, "updated_at")
    rows = landed.withColumnRenamed("status", "_new").join(old, "conversation_id", "left")
    rows = rows.withColumns(
        {"status": F.coalesce("status", "_new"), "created_at": F.coalesce("created_at", F.current_timestamp()), "retry_count": F.coalesce("retry_count", F.lit(0))}
    )
    changes.merge(rows.select(*_names(REGISTRY)), path, ["conversation_id"])


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(",")]


#: Step results: what a step reached for a conversation, or why it failed.
RESULTS = "conversation_id string, status string, analysis_id string, error string"


def advance_status(spark: SparkSession, path: str, results: DataFrame) -> None:
    """Apply step ``results`` (conversation_id, status reached, analysis_id, error) to the registry at ``path``.

    A status only moves forward, and each stage is stamped when it is first
    reached. A result with an error makes the row FAILED and counts a retry,
    unless the row has failed for that reason already.
    """
    cur = registry(spark, path).drop("updated_at")
    r = results.select("conversation_id", *(F.col(c).alias(f"_{c}") for c in ("status", "analysis_id", "error")))
    j = cur.join(r, "conversation_id")
    bad = F.col("_error").isNotNull()
    known = bad & F.col("last_error").eqNullSafe(F.col("_error")) & (F.col("status") == "FAILED")
    # a failed row starts again, so any stage is further
    further = ~bad & ((F.col("status") == "FAILED") | (status_rank("_status") > status_rank("status")))
    stamp = lambda column, stage: F.when(
        ~bad & F.col(column).isNull() & (status_rank("_status") >= status_rank(F.lit(stage))), F.current_timestamp()
    ).otherwise(F.col(column))
    out = j.withColumns(
        {
            "enriched_at": stamp("enriched_at", "ENRICHED"),
            "coached_at": stamp("coached_at", "COACHED"),
            "latest_analysis_id": F.coalesce("_analysis_id", "latest_analysis_id"),
            "retry_count": F.col("retry_count") + F.when(bad & ~known, 1).otherwise(0),
            "last_error": F.when(bad, F.col("_error")).when(further, None).otherwise(F.col("last_error")),
            "status": F.when(bad, "FAILED").when(further, F.col("_status")).otherwise(F.col("status")),
        }
    )
    changes.merge(out.select(*_names(REGISTRY)), path, ["conversation_id"])


def write_by_day(df: DataFrame, path: str, day_col: str = "day") -> None:
    """Write rows partitioned by day; a rerun replaces exactly the days present in ``df``."""
    df.repartition(day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path)


@dataclass
class IngestReport:
    inserted: int
    updated: int
    skipped: int
    errors: int


def kb_ingest_publish(spark: SparkSession, parsed: DataFrame, quarantine: DataFrame, path: str, dry_run: bool = False) -> IngestReport:
    """Upsert valid documents by uuid (same checksum skipped, changed updated, new inserted).

    Invalid documents are counted as errors and written to ``path``/quarantine
    (the run continues); the active corpus is the ``active`` status subset of
    the stored table. With ``dry_run`` nothing is written.
    """
    from callscope.operators.kb import ingest_actions

    documents = f"{path}/documents"
    acts = ingest_actions(changes.current(spark, documents, changes.schema_of(parsed), ["uuid"]), parsed)
    counts = {r["action"]: r["n"] for r in acts.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    errors = quarantine.count()
    if not dry_run:
        changes.append(acts.filter(F.col("action") != "skip").select(*parsed.columns), documents)
        changes.merge(quarantine, f"{path}/quarantine", ["file_path"])
    return IngestReport(counts.get("insert", 0), counts.get("update", 0), counts.get("skip", 0), errors)


class EvalGateFailed(RuntimeError):
    """Raised when an evaluation run's pass rate falls under the gate."""


def eval_publish(results: DataFrame, path: str, gate: float = 0.8) -> float:
    """Write per-output results and fail the run when the overall pass rate is under ``gate``."""
    results.write.mode("overwrite").parquet(path)
    row = results.agg(F.avg((F.col("status") == "PASS").cast("double")).alias("r")).first()
    rate = row["r"] if row and row["r"] is not None else 0.0
    if rate < gate:
        raise EvalGateFailed(f"pass rate {rate:.3f} below gate {gate}")
    return rate


def write_partitioned(df: DataFrame, path: str, day_col: str = "day", cluster_by: tuple[str, ...] = ("agent_id", "business_line")) -> None:
    """Write rows partitioned by day and sorted within each file by the clustering columns.

    Files of one day hold rows ordered by (agent_id, business_line), so
    Parquet row-group statistics let agent and business-line filters skip
    data; a rerun replaces exactly the days present in ``df``.
    """
    cols = [c for c in cluster_by if c in df.columns]
    out = df.repartition(day_col)
    if cols:
        out = out.sortWithinPartitions(day_col, *cols)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path)


def metrics_sink(metrics: DataFrame, path: str, day_col: str = "day") -> None:
    """Write one JSON metrics document per day: ``<path>/day=<date>/`` holds that day's rows as JSON lines.

    Rewriting a day replaces its document only.
    """
    metrics.repartition(day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).json(path)


def read_metrics(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Metrics documents written by ``metrics_sink``; one day's when ``day`` is given (partition pruning)."""
    m = spark.read.json(path)
    return m.filter(F.col("day") == F.lit(day).cast("date")) if day is not None else m
