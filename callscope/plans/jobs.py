"""Named jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls. Each reads only the tables it
needs (with declared schemas), runs the operators, and returns a DataFrame;
writers in ``callscope.plans.publish`` persist results where a job owns a
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import analyses as an
from callscope.operators import chunks as ch
from callscope.operators import drivers as dr
from callscope.operators import coaching as co
from callscope.operators import corpus as cp
from callscope.operators import enrich as en
from callscope.operators import evals as ev
from callscope.operators import gates as gt
from callscope.operators import hooks as hk
from callscope.operators import insights as ins
from callscope.operators import intake as ik
from callscope.operators import kb
from callscope.operators import privacy as pv
from callscope.operators import registry as rg
from callscope.operators import retrieval as rt
from callscope.operators import scorecards as sc
from callscope.operators import supervision as sv
from callscope.operators import telemetry as tm
from callscope.operators import usage as us
from callscope.session import reuse
from callscope.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- coaching runs and scorecards -------------------------------------------------


def agent_daily_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return sc.agent_daily_scorecard(_t(spark, root).coach_analyses)


def agent_daily_averages(spark: SparkSession, root: str) -> DataFrame:
    return sc.agent_daily_averages(_t(spark, root).coach_analyses)


def agent_weekly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return sc.agent_weekly_scorecard(_t(spark, root).coach_analyses)


def agent_weekly_from_daily(spark: SparkSession, root: str) -> DataFrame:
    return sc.agent_weekly_from_daily(sc.agent_daily_averages(_t(spark, root).coach_analyses))


def agent_month_trend(spark: SparkSession, root: str) -> DataFrame:
    return sc.agent_month_trend(_t(spark, root).coach_analyses)


def issue_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sc.issue_distribution(_t(spark, root).coach_analyses)


def top_strengths(spark: SparkSession, root: str) -> DataFrame:
    return sc.top_strengths(_t(spark, root).coach_analyses)


def best_worst_calls(spark: SparkSession, root: str) -> DataFrame:
    return sc.best_worst_calls(_t(spark, root).coach_analyses)


def recurring_patterns(spark: SparkSession, root: str) -> DataFrame:
    return sc.recurring_patterns(_t(spark, root).coach_analyses)


def trend_streaks(spark: SparkSession, root: str) -> DataFrame:
    return sc.trend_streaks(sc.agent_weekly_scorecard(_t(spark, root).coach_analyses))


def distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    return sc.distribution_drift(_t(spark, root).coach_analyses)


def stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    return sc.stratified_sample(_t(spark, root).coach_analyses)


def analysis_latest(spark: SparkSession, root: str) -> DataFrame:
    return an.analysis_latest(_t(spark, root).coach_analyses)


def supersede_chain(spark: SparkSession, root: str) -> DataFrame:
    return an.supersede_chain(_t(spark, root).coach_analyses)


def duplicate_analyses(spark: SparkSession, root: str) -> DataFrame:
    return an.duplicate_analyses(_t(spark, root).coach_analyses)


def coach_output_check(spark: SparkSession, root: str) -> DataFrame:
    return an.coach_output_check(_t(spark, root).coach_analyses)


# --- telemetry ---------------------------------------------------------------------


def component_metrics(spark: SparkSession, root: str) -> DataFrame:
    return tm.component_metrics(_t(spark, root).component_logs)


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return tm.approx_latency_percentiles(_t(spark, root).component_logs)


def cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return tm.cost_summary(_t(spark, root).component_logs)


def price_lookup(spark: SparkSession, root: str) -> DataFrame:
    return tm.price_lookup(_t(spark, root).component_logs).select("request_id", "logged_at", "model", "cost", "default_price")


def cost_per_call(spark: SparkSession, root: str) -> DataFrame:
    return tm.cost_per_call(_t(spark, root).component_logs)


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return tm.error_breakdown(_t(spark, root).component_logs)


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return tm.latency_histogram(_t(spark, root).component_logs)


def sustained_alerts(spark: SparkSession, root: str) -> DataFrame:
    return tm.sustained_alerts(_t(spark, root).component_logs)


def span_share(spark: SparkSession, root: str) -> DataFrame:
    return tm.span_share(_t(spark, root).component_logs)


def trace_sessions(spark: SparkSession, root: str) -> DataFrame:
    return tm.trace_sessions(_t(spark, root).component_logs)


def recent_errors(spark: SparkSession, root: str) -> DataFrame:
    return tm.recent_errors(_t(spark, root).component_logs)


def retry_dead_letter(spark: SparkSession, root: str) -> DataFrame:
    return tm.retry_dead_letter(_t(spark, root).component_logs)


def throughput_staleness(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    latest = an.latest_analyses(t.coach_analyses, ["conversation_id", "analysis_id", "analyzed_at"])
    meta = ik.metadata_latest(t.call_metadata, ["file_uri", "ended_at"])
    return tm.throughput_staleness(latest, meta)


# --- landing and intake ------------------------------------------------------------


def validate_transcriptions(spark: SparkSession, root: str) -> DataFrame:
    return ik.validate_transcriptions(_t(spark, root).call_transcripts)


def validate_call_metadata(spark: SparkSession, root: str) -> DataFrame:
    return ik.validate_call_metadata(_t(spark, root).call_metadata)


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ik.validation_summary(ik.validate_transcriptions(t.call_transcripts), ik.validate_call_metadata(t.call_metadata))


def pair_call_files(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ik.pair_call_files(t.call_transcripts, t.call_metadata)


def call_intake(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ik.call_intake(t.call_transcripts, t.call_metadata)


def drop_short_calls(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ik.drop_short_calls(t.call_metadata, t.call_transcripts)


def export_entries(spark: SparkSession, root: str) -> DataFrame:
    return ik.export_entries(_t(spark, root).call_transcripts)


def list_calls(spark: SparkSession, root: str) -> DataFrame:
    return ik.list_calls(_t(spark, root).file_landings)


def register_landings(spark: SparkSession, root: str) -> DataFrame:
    return ik.register_landings(_t(spark, root).file_landings)


def deletion_resolve(spark: SparkSession, root: str) -> DataFrame:
    meta = _t(spark, root).call_metadata
    return ik.deletion_resolve(meta, ik.smallest_customers(meta, 20))


# --- enrichment --------------------------------------------------------------------


def phrase_hits(t: Tables) -> DataFrame:
    return en.phrase_match(en.transcript_turns(t.call_transcripts), t.phrase_rules)


def phrase_calls(t: Tables) -> DataFrame:
    return ik.valid_transcripts(t.call_transcripts, ["file_uri"]).select("conversation_id")


def phrase_match(spark: SparkSession, root: str) -> DataFrame:
    return phrase_hits(_t(spark, root)).select(
        "conversation_id", "rule_id", "matcher_id", "category", "phrase", "turn_index", "speaker", "snippet"
    )


def phrase_match_rollup(spark: SparkSession, root: str) -> DataFrame:
    return en.phrase_match_rollup(phrase_hits(_t(spark, root)))


def ci_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.ci_flags(phrase_calls(t), phrase_hits(t))


def disclosure_compliance(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.disclosure_compliance(phrase_calls(t), phrase_hits(t), en.required_disclosures(t.phrase_rules))


def sentiment_journey(spark: SparkSession, root: str) -> DataFrame:
    return en.sentiment_journey(_t(spark, root).call_insights)


def negative_customer_turns(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.negative_customer_turns(t.call_insights, en.transcript_turns(t.call_transcripts))


def enrich_calls(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    clean = ik.call_intake(t.call_transcripts, t.call_metadata)
    return en.enrich_calls(clean, t.call_insights, phrase_hits(t), phrase_calls(t))


def expected_flags_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    meta = ik.metadata_latest(t.call_metadata, ["file_uri", "labels"])
    return en.expected_flags_check(meta, en.ci_flags(phrase_calls(t), phrase_hits(t)))


def org_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sc.org_rollup(t.coach_analyses, ik.metadata_latest(t.call_metadata, ["file_uri", "site"]))


def supervisor_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    meta = ik.metadata_latest(t.call_metadata, ["file_uri", "site", "portfolio_id", "campaign_id"])
    return sv.supervisor_report(t.coach_analyses, meta, en.latest_insights(t.call_insights, ["customer_sentiment_score"]))


# --- knowledge base and retrieval --------------------------------------------------


def scanned_docs(t: Tables) -> DataFrame:
    return kb.scan_documents(t.kb_files)


def kb_ingest(spark: SparkSession, root: str) -> DataFrame:
    return kb.kb_ingest(_t(spark, root).kb_files)


def validate_kb_metadata(spark: SparkSession, root: str) -> DataFrame:
    return kb.validate_kb_metadata(_t(spark, root).kb_files)


def detect_doc_changes(spark: SparkSession, root: str) -> DataFrame:
    return kb.detect_doc_changes(_t(spark, root).kb_files)


def active_docs(spark: SparkSession, root: str) -> DataFrame:
    return kb.active_docs(scanned_docs(_t(spark, root))).select("doc_id", "version", "uuid", "doc_type", "title")


def doc_history(spark: SparkSession, root: str) -> DataFrame:
    return kb.doc_history(scanned_docs(_t(spark, root)))


def kb_expired_gap(spark: SparkSession, root: str) -> DataFrame:
    return kb.kb_expired_gap(scanned_docs(_t(spark, root)), "2025-12-31")


def policy_as_of(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    calls = ik.metadata_latest(t.call_metadata, ["file_uri", "business_line", "queue", "started_at", "ended_at"])
    return kb.policy_as_of(calls, scanned_docs(t))


def knn_top_k(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rt.knn_top_k(t.retrieval_log, kb.active_docs(scanned_docs(t)), k=5, min_score=0.3)


def context_pack(spark: SparkSession, root: str) -> DataFrame:
    return rt.context_pack(_t(spark, root).retrieval_log)


def stale_docs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rt.stale_docs(t.retrieval_log, kb.active_docs(scanned_docs(t)))


def doc_retrieval_frequency(spark: SparkSession, root: str) -> DataFrame:
    return rt.doc_retrieval_frequency(_t(spark, root).retrieval_log)


def kb_health(spark: SparkSession, root: str) -> DataFrame:
    return rt.kb_health(_t(spark, root).retrieval_log)


def citation_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rt.citation_check(t.coach_analyses, scanned_docs(t))


def _outdated(t: Tables) -> DataFrame:
    latest = an.latest_analyses(t.coach_analyses, ["conversation_id", "analysis_id", "analyzed_at", "rag_docs_used"])
    return rt.analyses_outdated_doc(latest, kb.active_docs(scanned_docs(t)))


def analyses_outdated_doc(spark: SparkSession, root: str) -> DataFrame:
    return _outdated(_t(spark, root))


def analyses_using_doc(spark: SparkSession, root: str) -> DataFrame:
    return rt.analyses_using_doc(_t(spark, root).coach_analyses, "POL-001")


def reanalysis_selective(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    latest = an.latest_analyses(t.coach_analyses, ["conversation_id", "analysis_id", "analyzed_at", "compliance_score"])
    return rt.reanalysis_selective(latest, _outdated(t), "2025-12-01T00:00:00Z")


def evidence_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rt.evidence_check(t.coach_analyses, ik.valid_transcripts(t.call_transcripts, ["file_uri", "turns"]))


# --- privacy and guardrails --------------------------------------------------------


def pii_detect(spark: SparkSession, root: str) -> DataFrame:
    return pv.pii_findings(en.transcript_turns(_t(spark, root).call_transcripts))


def pii_redact(spark: SparkSession, root: str) -> DataFrame:
    return pv.pii_redact(en.transcript_turns(_t(spark, root).call_transcripts))


def guardrails(spark: SparkSession, root: str) -> DataFrame:
    return pv.guardrails(_t(spark, root).eval_outputs)


def output_check(spark: SparkSession, root: str) -> DataFrame:
    return pv.output_check(_t(spark, root).eval_outputs)


def request_policy(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pv.request_policy(t.eval_outputs, t.golden_cases)


# --- evaluation --------------------------------------------------------------------


def eval_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ev.eval_run(t.eval_outputs, t.golden_cases).select("output_id", "case_id", "status", "score")


def eval_semantic(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ev.eval_semantic(t.eval_outputs, t.golden_cases)


def eval_rules(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ev.eval_rules(t.eval_outputs, t.golden_cases)


def eval_suite_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ev.eval_suite_summary(ev.eval_run(t.eval_outputs, t.golden_cases))


def latency_sla(spark: SparkSession, root: str) -> DataFrame:
    return ev.latency_sla(_t(spark, root).eval_outputs)


def calibration_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    latest = an.latest_analyses(t.coach_analyses, ["conversation_id", "analysis_id", "analyzed_at", *sc.SCORE_COLUMNS, "issue_types"])
    return ev.calibration_report(latest, t.expert_reviews)


def flag_error_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    produced = en.ci_flags(phrase_calls(t), phrase_hits(t))
    return ev.flag_error_rates(produced, t.expert_reviews, en.FLAG_NAMES)


def feedback_summary(spark: SparkSession, root: str) -> DataFrame:
    return ev.feedback_summary(_t(spark, root).expert_reviews)


# --- coaching ----------------------------------------------------------------------


def scoring_facts(t: Tables, hits: DataFrame | None = None) -> DataFrame:
    calls = phrase_calls(t)
    hits = phrase_hits(t) if hits is None else hits
    disc = en.disclosure_compliance(calls, hits, en.required_disclosures(t.phrase_rules))
    journey = en.sentiment_journey(t.call_insights).select("conversation_id", "start_score", "end_score")
    res = en.latest_insights(t.call_insights, ["ci_summary_resolution"]).select(
        "conversation_id", F.col("ci_summary_resolution").alias("resolution")
    )
    turns = ik.valid_transcripts(t.call_transcripts, ["file_uri", "turns"]).select("conversation_id", F.size("turns").alias("turn_count"))
    return disc.join(journey, "conversation_id", "left").join(res, "conversation_id", "left").join(turns, "conversation_id", "left")


def rule_scores(spark: SparkSession, root: str) -> DataFrame:
    return co.rule_scores(scoring_facts(_t(spark, root)))


def call_topics(t: Tables, hits: DataFrame | None = None) -> DataFrame:
    hits = phrase_hits(t) if hits is None else hits
    calls = ik.valid_transcripts(t.call_transcripts, ["file_uri", "turns"])
    insights = en.latest_insights(t.call_insights, ["entities"])
    meta = ik.metadata_latest(t.call_metadata, ["file_uri", "business_line", "queue", "call_outcome"])
    rules = t.phrase_rules.select("rule_id", "display_name")
    matcher_hits = hits.filter(~F.col("negated")).join(rules, "rule_id")
    return co.topics_for_call(calls, insights, meta, matcher_hits, kb.active_docs(scanned_docs(t)))


def topics_for_call(spark: SparkSession, root: str) -> DataFrame:
    return call_topics(_t(spark, root))


def coach_calls(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    # Phrase hits feed enrichment, scoring facts and topics: match every turn once, then read the written result.
    hits = reuse(phrase_hits(t))
    clean = ik.call_intake(t.call_transcripts, t.call_metadata)
    enriched = en.enrich_calls(clean, t.call_insights, hits, phrase_calls(t))
    transcripts = ik.valid_transcripts(t.call_transcripts, ["file_uri", "turns"])
    active = kb.active_docs(scanned_docs(t))
    return co.coach_calls(enriched, t.coach_analyses, transcripts, scoring_facts(t, hits), call_topics(t, hits), active)


def chunk_by_heading(spark: SparkSession, root: str) -> DataFrame:
    return ch.chunk_by_heading(kb.active_docs(scanned_docs(_t(spark, root))))


def chunk_recursive(spark: SparkSession, root: str) -> DataFrame:
    return ch.chunk_recursive(kb.active_docs(scanned_docs(_t(spark, root))))


def topic_model(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    texts = dr.call_text(ik.valid_transcripts(t.call_transcripts, ["file_uri", "started_at", "turns"]))
    per_call, weekly, labels = dr.topic_model(texts)
    shares = weekly.select(
        "week_start",
        F.col("topic").alias("primary_topic"),
        F.col("label").alias("primary_label"),
        F.col("share").alias("week_share"),
        F.col("share_change").alias("week_share_change"),
    )
    return per_call.join(shares, ["week_start", "primary_topic"], "left")


# --- agent insights ----------------------------------------------------------------


def agent_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return ins.agent_daily_trend(_t(spark, root).coach_analyses)


def daily_score_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return ins.daily_score_breakdown(_t(spark, root).coach_analyses)


def top_evidence(spark: SparkSession, root: str) -> DataFrame:
    return ins.top_evidence(_t(spark, root).coach_analyses)


def period_evidence(spark: SparkSession, root: str) -> DataFrame:
    return ins.period_evidence(_t(spark, root).coach_analyses)


def issue_counts_by_category(spark: SparkSession, root: str) -> DataFrame:
    return ins.issue_counts_by_category(_t(spark, root).coach_analyses)


def agent_issue_totals(spark: SparkSession, root: str) -> DataFrame:
    return ins.agent_issue_totals(_t(spark, root).coach_analyses)


def agents_with_data(spark: SparkSession, root: str) -> DataFrame:
    return ins.agents_with_data(_t(spark, root).coach_analyses)


def driver_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ins.driver_distribution(_t(spark, root).coach_analyses)


def breach_rate(spark: SparkSession, root: str) -> DataFrame:
    return ins.breach_rate(_t(spark, root).coach_analyses)


def escalation_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    clean = ik.call_intake(t.call_transcripts, t.call_metadata)
    return ins.escalation_rate(en.enrich_calls(clean, t.call_insights, phrase_hits(t), phrase_calls(t)))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ins.score_distribution(_t(spark, root).coach_analyses)


def score_retrieval_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ins.score_retrieval_correlation(t.coach_analyses, t.retrieval_log)


def consistency_score(spark: SparkSession, root: str) -> DataFrame:
    return ins.consistency_score(_t(spark, root).coach_analyses)


def daily_score_variance(spark: SparkSession, root: str) -> DataFrame:
    return ins.daily_score_variance(_t(spark, root).coach_analyses)


def repeat_issues(spark: SparkSession, root: str) -> DataFrame:
    return ins.repeat_issues(_t(spark, root).coach_analyses)


def best_worst_day(spark: SparkSession, root: str) -> DataFrame:
    return ins.best_worst_day(sc.agent_daily_scorecard(_t(spark, root).coach_analyses))


def radar_export(spark: SparkSession, root: str) -> DataFrame:
    return ins.radar_export(ins.weekly_dimension_averages(_t(spark, root).coach_analyses))


def analysis_compare(spark: SparkSession, root: str) -> DataFrame:
    return ins.analysis_compare(_t(spark, root).coach_analyses)


def ci_signal_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    clean = ik.call_intake(t.call_transcripts, t.call_metadata)
    return ins.ci_signal_correlation(en.enrich_calls(clean, t.call_insights, phrase_hits(t), phrase_calls(t)), t.coach_analyses)


def deep_dive_triggers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    clean = ik.call_intake(t.call_transcripts, t.call_metadata)
    enriched = en.enrich_calls(clean, t.call_insights, phrase_hits(t), phrase_calls(t))
    return ins.deep_dive_triggers(t.coach_analyses, enriched, t.expert_reviews, t.component_logs)


def quality_rates(spark: SparkSession, root: str) -> DataFrame:
    a = _t(spark, root).coach_analyses
    return ins.quality_rates(a, an.coach_output_check(a))


# --- conversation registry -----------------------------------------------------------


def _registry(t: Tables) -> DataFrame:
    return rg.registry_state(t.file_landings, t.call_insights, t.coach_analyses)


def registry_state(spark: SparkSession, root: str) -> DataFrame:
    return _registry(_t(spark, root))


def registry_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return rg.registry_status_counts(_registry(_t(spark, root)))


def stream_backlog(spark: SparkSession, root: str) -> DataFrame:
    return rg.stream_backlog(_registry(_t(spark, root)))


def pending_ingestion(spark: SparkSession, root: str) -> DataFrame:
    return rg.pending_ingestion(_registry(_t(spark, root)))


def pending_coaching(spark: SparkSession, root: str) -> DataFrame:
    return rg.pending_coaching(_registry(_t(spark, root)))


def reanalysis_candidates(spark: SparkSession, root: str) -> DataFrame:
    return rg.reanalysis_candidates(_registry(_t(spark, root)))


def pending_with_enrichment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    clean = ik.call_intake(t.call_transcripts, t.call_metadata)
    return rg.pending_with_enrichment(_registry(t), en.enrich_calls(clean, t.call_insights, phrase_hits(t), phrase_calls(t)))


def analysis_via_pointer(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rg.analysis_via_pointer(_registry(t), t.coach_analyses)


def validate_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rg.validate_pairs(t.call_transcripts, t.call_metadata)


# --- usage, health and cost ---------------------------------------------------------


def request_counters(spark: SparkSession, root: str) -> DataFrame:
    return us.request_counters(_t(spark, root).component_logs)


def component_health(spark: SparkSession, root: str) -> DataFrame:
    return us.component_health(tm.component_metrics(_t(spark, root).component_logs))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return us.batch_summary(t.component_logs, t.coach_analyses)


def monthly_compliance_report(spark: SparkSession, root: str) -> DataFrame:
    pii = "|".join(f"(?:{p})" for _, p, _ in pv.PII_TYPES)
    return us.monthly_compliance_report(_t(spark, root).eval_outputs, pii)


def analysis_minutes_cost(spark: SparkSession, root: str) -> DataFrame:
    meta = ik.metadata_latest(_t(spark, root).call_metadata, ["file_uri", "duration_sec", "started_at", "ended_at"])
    span = F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000000).cast("bigint")
    calls = meta.select("started_at", F.coalesce(F.when(F.col("duration_sec") >= 0, F.col("duration_sec")), span, F.lit(0)).alias("duration_sec"))
    return us.analysis_minutes_cost(calls)


def kb_embedding_cost(spark: SparkSession, root: str) -> DataFrame:
    return us.kb_embedding_cost(ch.chunk_recursive(kb.active_docs(scanned_docs(_t(spark, root)))), "embed_text")


def pii_mask(spark: SparkSession, root: str) -> DataFrame:
    return pv.pii_mask(_t(spark, root).golden_cases, "prompt", ["case_id"])


def response_policy(spark: SparkSession, root: str) -> DataFrame:
    return pv.response_policy(_t(spark, root).eval_outputs, "output", ["output_id"])


def pii_audit(spark: SparkSession, root: str) -> DataFrame:
    return pv.pii_audit(pv.pii_redact(en.transcript_turns(_t(spark, root).call_transcripts)))


def masked_turns(spark: SparkSession, root: str) -> DataFrame:
    return pv.pii_mask(en.transcript_turns(_t(spark, root).call_transcripts), "text", ["conversation_id", "turn_index"])


# --- knowledge-base corpus and retrieval composition -------------------------------------


def _scan_docs(t: Tables, scan: int) -> DataFrame:
    return kb.scan_documents(t.kb_files, scan)


def _with_checksum(active: DataFrame, docs: DataFrame) -> DataFrame:
    return active.join(docs.filter("valid").select("uuid", "checksum").dropDuplicates(["uuid"]), "uuid")


def kb_stats(spark: SparkSession, root: str) -> DataFrame:
    return cp.kb_stats(scanned_docs(_t(spark, root)))


def kb_docs_by_type(spark: SparkSession, root: str) -> DataFrame:
    return cp.kb_docs_by_type(kb.active_docs(scanned_docs(_t(spark, root))))


def doc_list(spark: SparkSession, root: str) -> DataFrame:
    return cp.doc_list(scanned_docs(_t(spark, root)))


def ingest_run_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    first = kb.kb_ingest(t.kb_files, 1)
    latest = kb.kb_ingest(t.kb_files)
    return cp.ingest_run_stats(kb.ingest_actions(first, latest), kb.kb_quarantine(t.kb_files))


def sync_active_docs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    first, latest = _scan_docs(t, 1), scanned_docs(t)
    corpus = _with_checksum(kb.active_docs(first), first)
    return cp.sync_active_docs(corpus, _with_checksum(kb.active_docs(latest), latest))


def retrieval_hits_enriched(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    docs = kb.parse_documents(kb.markdown_files(t.kb_files)).filter("valid").dropDuplicates(["uuid"])
    return cp.enrich_hits(rt.retrieval_hits(t.retrieval_log), docs)


def keyword_retrieve(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cp.keyword_retrieve(t.retrieval_log, kb.active_docs(scanned_docs(t)))


def hybrid_retrieve(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cp.hybrid_retrieve(t.retrieval_log, kb.active_docs(scanned_docs(t)))


def rerank(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    active = kb.active_docs(scanned_docs(t))
    return cp.rerank(cp.hybrid_retrieve(t.retrieval_log, active, k=10), active)


def context_for_call(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cp.context_for_call(call_topics(t), kb.active_docs(scanned_docs(t)))


def policy_fallback(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    ctx = cp.context_for_call(call_topics(t), kb.active_docs(scanned_docs(t)))
    return cp.policy_fallback(phrase_calls(t), ctx)


def embed_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return cp.embed_dedupe(ch.chunk_recursive(kb.active_docs(scanned_docs(_t(spark, root)))))


def embedding_batches(spark: SparkSession, root: str) -> DataFrame:
    return cp.embedding_batches(cp.embed_dedupe(ch.chunk_recursive(kb.active_docs(scanned_docs(_t(spark, root))))))


# --- quality gates, ground truth and QA scorecards -------------------------------------


def _latest_runs(t: Tables) -> DataFrame:
    return an.latest_analyses(
        t.coach_analyses, ["conversation_id", "analysis_id", "analyzed_at", *sc.SCORE_COLUMNS, "issue_types", "assessments", "citations"]
    )


def calibration_join(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return gt.calibration_join(_latest_runs(t), t.expert_reviews)


def regression_gates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    produced = en.ci_flags(phrase_calls(t), phrase_hits(t))
    m = gt.gate_measurements(
        an.coach_output_check(t.coach_analyses),
        rt.citation_check(t.coach_analyses, scanned_docs(t)),
        _latest_runs(t),
        ev.flag_error_rates(produced, t.expert_reviews, en.FLAG_NAMES),
    )
    return gt.regression_gates(m)


def ground_truth_eval(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return gt.ground_truth_eval(_latest_runs(t), gt.truth_from_reviews(t.expert_reviews))


def qa_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return gt.qa_scorecard(scoring_facts(_t(spark, root)))


# --- call enrichment views ----------------------------------------------------------------


def labels_map(spark: SparkSession, root: str) -> DataFrame:
    meta = ik.metadata_latest(
        _t(spark, root).call_metadata, ["file_uri", *en.REQUIRED_LABELS, *[c for c in en.OPTIONAL_LABELS if c not in en.REQUIRED_LABELS]]
    )
    return en.labels_map(meta)


def entity_topic_extract(spark: SparkSession, root: str) -> DataFrame:
    return en.entity_topic_extract(_t(spark, root).call_insights)


def _enriched(t: Tables) -> DataFrame:
    clean = ik.call_intake(t.call_transcripts, t.call_metadata)
    return en.enrich_calls(clean, t.call_insights, phrase_hits(t), phrase_calls(t))


def match_drilldown(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.match_drilldown(_enriched(t), en.phrase_match_rollup(phrase_hits(t)))


def coach_input(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    transcripts = ik.valid_transcripts(t.call_transcripts, ["file_uri", "turns", "duration_sec"])
    meta = ik.metadata_latest(t.call_metadata, ["file_uri", *en.REQUIRED_LABELS, *en.OPTIONAL_LABELS])
    return en.coach_input(_enriched(t), transcripts, meta)


def category_topics(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    hits = phrase_hits(t).filter(~F.col("negated")).select("conversation_id", F.lit("category").alias("source"), F.col("category").alias("key"))
    meta = ik.metadata_latest(t.call_metadata, ["file_uri", "business_line"]).select(
        "conversation_id", F.lit("business_line").alias("source"), F.col("business_line").alias("key")
    )
    docs = scanned_docs(t)
    active = docs.join(kb.active_docs(docs).select("file_path"), "file_path", "left_semi")
    return co.topic_lookup(hits.unionByName(meta), co.topic_map(t.phrase_rules, active))


def trace_score_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return us.trace_score_summary(us.coaching_trace_scores(t.component_logs, t.coach_analyses))


def chunk_embeddings(spark: SparkSession, root: str) -> DataFrame:
    chunks = ch.chunk_recursive(kb.active_docs(scanned_docs(_t(spark, root))))
    return hk.embed(chunks, "embed_text").select("chunk_id", "doc_id", "version", "chunk_index", "embedding")


def daily_summary_prompts(spark: SparkSession, root: str) -> DataFrame:
    daily = sc.agent_daily_scorecard(_t(spark, root).coach_analyses)
    return daily.select("agent_id", "day", co.day_prompt().alias("prompt"))


def weekly_summary_prompts(spark: SparkSession, root: str) -> DataFrame:
    weekly = sc.agent_weekly_scorecard(_t(spark, root).coach_analyses)
    return weekly.select("agent_id", "week_start", co.week_prompt().alias("prompt"))


def monitoring_alerts(spark: SparkSession, root: str) -> DataFrame:
    return tm.monitoring_alerts(_t(spark, root).component_logs)


def component_window_sums(spark: SparkSession, root: str) -> DataFrame:
    logs = tm.distinct_lines(_t(spark, root).component_logs, ["request_id", "component", "logged_at", "success"])
    per_minute = logs.groupBy(F.window("logged_at", "60 seconds").start.alias("window_start"), "component").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"), F.count_if(~F.col("success")).cast("bigint").alias("errors")
    )
    return tm.component_window_sums(per_minute)
