"""Jobs that keep tables of their own: each run adds what earlier runs lack below ``out`` and returns what it did.

A run can be repeated at any time. What an earlier or a broken run has written
already is found by its key and not written again. Without ``out`` a job starts
with empty tables in a new folder below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.docs import uuid5
from callscope.functions.text import conversation_key
from callscope.operators import analyses as an
from callscope.operators import coaching as co
from callscope.operators import corpus as cp
from callscope.operators import enrich as en
from callscope.operators import evals as ev
from callscope.operators import intake as ik
from callscope.operators import kb
from callscope.operators import retrieval as rt
from callscope.operators import scorecards as sc
from callscope.operators import summaries as sm
from callscope.plans import jobs, publish
from callscope.session import reuse, scratch_path
from callscope.sources import changes
from callscope.sources.tables import Tables, table_path

#: What later runs need to know of the analyses that earlier ones appended.
ANALYSES = "analysis_id string, conversation_id string, analyzed_at timestamp, rag_docs_used string, model_version string, prompt_version string"


def _coach(t: Tables, hits: DataFrame, todo: DataFrame, out: str, scorer: co.Scorer, **versions: str) -> DataFrame:
    """Analyses of the enriched calls ``todo``; the policy sections behind their prompts go to the retrieval log."""
    active = kb.active_docs(jobs.scanned_docs(t))
    topics = reuse(jobs.call_topics(t, hits).join(todo.select("conversation_id"), "conversation_id", "left_semi"))
    sections = reuse(cp.retrieved_sections(topics, active))
    changes.append(cp.context_audit(sections, active), f"{out}/retrievals")
    transcripts = ik.valid_transcripts(t.call_transcripts, ["file_uri", "turns"])
    none = todo.select("conversation_id").limit(0)
    return reuse(co.coach_calls(todo, none, transcripts, jobs.scoring_facts(t, hits), topics, active, scorer, sections=sections, **versions))


def process_calls(spark: SparkSession, root: str, out: str | None = None, scorer: co.Scorer = co.rule_scores) -> DataFrame:
    """Take every landed conversation through registration, intake, enrichment and coaching; how far each one got.

    Tables below ``out``: registry, quarantine, enrichment, analyses and
    retrievals. A call that fails at a step is marked with the reason and never
    holds up the others; the next run tries it again.
    """
    out = out or scratch_path(spark, "process-calls")
    t = Tables(spark, root)
    t.call_insights = t.call_insights.withColumn("conversation_id", conversation_key())
    registry = f"{out}/registry"
    publish.register_files(spark, t.file_landings, registry)
    changes.merge(ik.intake_quarantine(t.call_transcripts, t.call_metadata), f"{out}/quarantine", ["kind", "file_uri"])

    landed = publish.registry(spark, registry).where("has_transcript and has_metadata").select(F.col("conversation_id").alias("id"), conversation_key().alias("conversation_id"))
    landed = reuse(landed)
    clean = reuse(ik.call_intake(t.call_transcripts, t.call_metadata).join(landed, "conversation_id", "left_semi"))
    hits = reuse(jobs.phrase_hits(t))
    enriched = reuse(en.enrich_calls(clean, t.call_insights, hits, jobs.phrase_calls(t)))
    changes.merge(enriched, f"{out}/enrichment", ["conversation_id"])

    done = changes.current(spark, f"{out}/analyses", ANALYSES, ["analysis_id"]).select("conversation_id")
    coached = _coach(t, hits, enriched.join(done, "conversation_id", "left_anti"), out, scorer)
    changes.append(coached.where("error is null").drop("error"), f"{out}/analyses")

    ids = changes.current(spark, f"{out}/analyses", ANALYSES, ["analysis_id"]).groupBy("conversation_id").agg(F.max_by("analysis_id", "analyzed_at").alias("analysis_id"))
    steps = landed.join(clean.select("conversation_id", F.lit(True).alias("clean")), "conversation_id", "left")
    steps = steps.join(enriched.select("conversation_id", F.lit(True).alias("enriched")), "conversation_id", "left")
    steps = steps.join(ids, "conversation_id", "left").join(coached.select("conversation_id", "error"), "conversation_id", "left")
    error = F.when(F.col("clean").isNull(), "no transcript and metadata that pass intake").when(F.col("analysis_id").isNull() & F.col("enriched"), F.coalesce("error", F.lit("not coached")))
    status = F.when(F.col("analysis_id").isNotNull(), "COACHED").otherwise("INGESTED")
    publish.advance_status(spark, registry, steps.select(F.col("id").alias("conversation_id"), status.alias("status"), "analysis_id", error.alias("error")))
    return publish.registry(spark, registry).select("conversation_id", "status", "retry_count", "last_error")


def retrieval_audit(spark: SparkSession, root: str, out: str | None = None, doc_types: list[str] | None = None) -> DataFrame:
    """Search the active policies for every logged call topic within the call's business line; one audit row per topic with a hit."""
    out = out or scratch_path(spark, "retrieval-audit")
    t = Tables(spark, root)
    keys = ["conversation_id", "query_text", "business_line"]
    found = cp.retrieval_audit(t.retrieval_log.select(*keys).distinct(), kb.active_docs(jobs.scanned_docs(t)), doc_types=doc_types)
    changes.append(found, out)
    stored = changes.current(spark, out, changes.schema_of(found), keys)
    short = F.transform("retrieved_docs", lambda d: F.struct(*(d[c].alias(c) for c in ("uuid", "doc_id", "version", "relevance_score"))))
    return stored.select(*keys, short.alias("retrieved_docs"))


SUMMARIES = "grain string, agent_id string, period_start date, calls bigint, status string, summary string, focus_area string, prompt_hash string"


def period_summaries(spark: SparkSession, root: str, out: str | None = None, writer: sm.Writer = sm.rule_writer) -> DataFrame:
    """Have the model write every agent's daily and weekly summary.

    Tables below ``out``: daily, weekly, and runs with the number of summaries
    written, failed and skipped. A summary is skipped if it was written before
    from the same scorecard row.
    """
    out = out or scratch_path(spark, "period-summaries")
    analyses = Tables(spark, root).coach_analyses
    cards = reuse(sm.cards(sc.agent_daily_scorecard(analyses), sc.agent_weekly_scorecard(analyses)))
    tables = {"day": f"{out}/daily", "week": f"{out}/weekly"}
    stored = lambda: changes.current(spark, tables["day"], SUMMARIES, sm.KEYS).union(changes.current(spark, tables["week"], SUMMARIES, sm.KEYS))
    known = stored().where("status = 'success'").select(*sm.KEYS, F.col("prompt_hash").alias("_hash"))
    todo = cards.withColumn("_hash", F.sha2("prompt", 256)).join(known, [*sm.KEYS, "_hash"], "left_anti").drop("_hash")
    new = reuse(sm.written(todo, writer))
    for grain, path in tables.items():
        changes.append(new.where(F.col("grain") == grain), path)
    status = lambda s: F.count_if(F.col("status") == s).alias(s)
    report = new.agg(status("success"), status("failed")).crossJoin(cards.agg(F.count("*").alias("_all")))
    changes.append(report.select("success", "failed", (F.col("_all") - F.col("success") - F.col("failed")).alias("skipped")), f"{out}/runs")
    return stored().join(cards.select(*sm.KEYS), sm.KEYS, "left_semi").select(*sm.KEYS, "calls", "status", "summary", "focus_area")


def reanalyse_calls(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    model_version: str | None = None,
    prompt_version: str | None = None,
    scorer: co.Scorer = co.rule_scores,
) -> DataFrame:
    """Coach again every call whose current analysis rests on an outdated policy, model or prompt.

    Without target versions the greatest ones in use are taken. Tables below
    ``out``: analyses (the new ones), superseded (the old ones with time and
    reasons), retrievals and registry. An id of a new analysis follows from the
    old one's and the target versions, so a run that is repeated adds no other.
    """
    out = out or scratch_path(spark, "reanalyse-calls")
    t = Tables(spark, root)
    t.call_insights = t.call_insights.withColumn("conversation_id", conversation_key())
    columns = [c.split()[0] for c in ANALYSES.split(", ")]
    greatest = t.coach_analyses.agg(F.max("model_version"), F.max("prompt_version")).first()
    target = {"model_version": model_version or greatest[0] or "", "prompt_version": prompt_version or greatest[1] or ""}

    earlier = changes.current(spark, f"{out}/analyses", ANALYSES, ["analysis_id"]).select(*columns)
    latest = an.latest_analyses(t.coach_analyses.select(*columns).union(earlier), columns)
    outdated = rt.analyses_outdated_doc(latest, kb.active_docs(jobs.scanned_docs(t))).select("analysis_id", F.lit(True).alias("_kb")).distinct()
    differs = lambda c: ~F.col(c).eqNullSafe(F.lit(target[c]))
    reasons = F.array_compact(
        F.array(F.when(F.col("_kb"), "kb_update"), F.when(differs("model_version"), "model_update"), F.when(differs("prompt_version"), "prompt_update"))
    )
    stale = latest.join(outdated, "analysis_id", "left").withColumn("reasons", reasons).where(F.size("reasons") > 0)
    stale = reuse(
        stale.select("conversation_id", F.col("analysis_id").alias("old_analysis_id"), F.col("analyzed_at").alias("old_at"), "reasons", conversation_key().alias("key"))
    )

    hits = reuse(jobs.phrase_hits(t))
    clean = ik.call_intake(t.call_transcripts, t.call_metadata).join(stale.select(F.col("key").alias("conversation_id")), "conversation_id", "left_semi")
    enriched = reuse(en.enrich_calls(clean, t.call_insights, hits, jobs.phrase_calls(t)))
    coached = _coach(t, hits, enriched, out, scorer, **target).where("error is null").drop("error", "analysis_id").withColumnRenamed("conversation_id", "key")
    new_id = uuid5(F.concat_ws(":", "old_analysis_id", F.lit(target["model_version"]), F.lit(target["prompt_version"])))
    new = stale.join(coached, "key").withColumn("analysis_id", new_id)
    # later than the analysis it replaces, whatever clock that one was stamped by
    new = reuse(new.withColumn("analyzed_at", F.greatest("analyzed_at", F.col("old_at") + F.expr("interval 1 second"))))
    changes.append(new.drop("key", "old_analysis_id", "old_at", "reasons"), f"{out}/analyses")
    changes.append(new.select("old_analysis_id", "analysis_id", "reasons", F.col("analyzed_at").alias("superseded_at")), f"{out}/superseded")

    publish.register_files(spark, t.file_landings, f"{out}/registry")
    known = publish.registry(spark, f"{out}/registry").select("conversation_id", conversation_key().alias("key"))
    pointers = new.groupBy("key").agg(F.max_by("analysis_id", "analyzed_at").alias("analysis_id"))
    pointers = known.join(pointers, "key").select("conversation_id", F.lit("COACHED").alias("status"), "analysis_id", F.lit(None).cast("string").alias("error"))
    publish.advance_status(spark, f"{out}/registry", pointers)

    made = new.select("old_analysis_id", F.col("analysis_id").alias("new_analysis_id"))
    status = F.when(F.col("new_analysis_id").isNotNull(), "done").otherwise("failed").alias("status")
    return stale.join(made, "old_analysis_id", "left").select("conversation_id", "old_analysis_id", "reasons", status, "new_analysis_id")


CALL_TABLES = ("call_metadata", "call_transcripts", "call_insights", "coach_analyses")


def purge_customers(spark: SparkSession, root: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Carry out deletion ``requests`` (distinct ``customer_id``) across the call tables; one row per request.

    Writes all four tables without the deleted rows below ``out``, where other
    jobs read them like those below ``root``, and appends the report to
    deletion_log. The old files are the caller's to remove.
    """
    out = out or scratch_path(spark, "purge-customers")
    t = Tables(spark, root)
    report, kept = ik.purge_plan({name: getattr(t, name) for name in CALL_TABLES}, requests)
    report = reuse(report)
    for name, table in kept.items():
        table.write.parquet(table_path(out, name))
    changes.append(report, f"{out}/deletion_log")
    return report


class ReleaseRejected(RuntimeError):
    """Raised when a release makes a golden case worse."""


def release_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare the newest model version with the one before it on every golden case."""
    t = Tables(spark, root)
    return ev.release_check(ev.eval_run(t.eval_outputs, t.golden_cases), t.eval_outputs, t.golden_cases)


def release_gate(checks: DataFrame, shown: int = 20) -> None:
    """Rejects the release if a case of ``release_check`` regressed, naming the first ``shown``."""
    worse = [r.case_id for r in checks.where("verdict = 'regressed'").select("case_id").orderBy("case_id").limit(shown).collect()]
    if worse:
        raise ReleaseRejected("regressed: " + ", ".join(worse))
