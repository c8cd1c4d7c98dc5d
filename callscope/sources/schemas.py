"""Declared schemas of the landed tables.

Readers apply these instead of inferring, so a file with a drifted or
missing column fails loudly (or reads nulls) rather than silently changing
types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TURN = "struct<turn_index:bigint,speaker:string,text:string,ts_offset_sec:double>"

DDL = {
    "call_transcripts": (
        "file_uri string, conversation_id string, channel string, language string, "
        "started_at timestamp, ended_at timestamp, duration_sec bigint, "
        f"turns array<{TURN}>"
    ),
    "call_metadata": (
        "file_uri string, conversation_id string, direction string, business_line string, queue string, "
        "agent_id string, agent_name string, team string, site string, portfolio_id string, "
        "campaign_id string, customer_id string, call_outcome string, started_at timestamp, "
        "ended_at timestamp, duration_sec bigint, labels struct<priority:string,test_case:string,"
        "expected_risk_flags:array<string>,expected_next_actions:array<string>>"
    ),
    "file_landings": (
        "landing_id bigint, object_uri string, event_type string, size_bytes bigint, landed_at timestamp"
    ),
    "call_insights": (
        "conversation_id string, ci_conversation_name string, customer_sentiment_score double, "
        "customer_sentiment_magnitude double, "
        "per_turn_sentiments array<struct<turn_index:bigint,score:double,magnitude:double>>, "
        "entities array<struct<type:string,name:string,salience:double,speaker_tag:bigint>>, "
        "ci_summary_text string, ci_summary_resolution string, analysis_completed_at timestamp"
    ),
    "coach_analyses": (
        "analysis_id string, conversation_id string, agent_id string, business_line string, team string, "
        "queue string, analyzed_at timestamp, empathy_score bigint, compliance_score bigint, "
        "resolution_score bigint, professionalism_score bigint, de_escalation_score bigint, "
        "efficiency_score bigint, assessments array<struct<dimension:string,score:bigint,"
        "issue_types:array<string>,evidence:array<struct<turn_index:bigint,speaker:string,quote:string,"
        "issue_type:string,severity:string>>,coaching_point:string>>, issue_types array<string>, "
        "critical_issues array<string>, resolution_achieved boolean, escalation_required boolean, "
        "call_type string, call_outcome string, coaching_points array<string>, strengths array<string>, "
        "situation_summary string, key_moment struct<turn_index:bigint,quote:string,why_notable:string>, "
        "customer_sentiment_start double, customer_sentiment_end double, citations array<string>, "
        "rag_docs_used string, model_version string, prompt_version string, duration_sec bigint, "
        "turn_count bigint"
    ),
    "component_logs": (
        "logged_at timestamp, request_id string, conversation_id string, severity string, component string, "
        "success boolean, duration_ms bigint, error string, error_type string, model string, "
        "input_tokens bigint, output_tokens bigint, cost_usd double, total_cost_usd double, "
        "docs_retrieved bigint, fallback_used boolean"
    ),
    "kb_files": "scan_id bigint, file_path string, content string, modified_at timestamp",
    "phrase_rules": (
        "rule_id bigint, matcher_id string, display_name string, category string, phrase string, "
        "case_sensitive boolean, negated boolean, speaker_role string"
    ),
    "retrieval_log": (
        "retrieval_id string, conversation_id string, query_text string, "
        "retrieved_docs array<struct<uuid:string,doc_id:string,version:string,section:string,"
        "snippet:string,relevance_score:double>>, coach_model_version string, prompt_version string, "
        "business_line string, retrieved_at timestamp, latency_ms bigint"
    ),
    "golden_cases": (
        "case_id string, name string, category string, tags array<string>, prompt string, "
        "eval_method string, expected string, weight double"
    ),
    "eval_outputs": (
        "output_id bigint, run_id string, case_id string, model_version string, output string, "
        "max_tokens bigint, latency_ms bigint, produced_at timestamp"
    ),
    "expert_reviews": (
        "review_id bigint, conversation_id string, expert_id string, reviewed_at timestamp, "
        "expert_empathy_score bigint, expert_compliance_score bigint, expert_overall_score bigint, "
        "expert_issue_types array<string>, expert_flags array<string>, disagreement_notes string, "
        "helpful_rating bigint, will_apply boolean"
    ),
}


def schema(name: str) -> StructType:
    """The declared schema of table ``name`` as a StructType."""
    return StructType.fromDDL(DDL[name])
