"""Insight operators on small hand-built rows and against brute-force Python versions."""

import datetime as dt

from pyspark.sql import functions as F

from callscope.operators import insights as ins
from callscope.sources.schemas import schema
from callscope.sources.tables import Tables

D = dt.datetime


def _analyses(spark, rows):
    """Coaching runs: (analysis_id, conversation_id, agent_id, analyzed_at, scores[6], issue_types, evidence)."""
    out = []
    for aid, cid, agent, at, scores, issues, evidence in rows:
        assessment = {"dimension": "compliance", "score": scores[1], "issue_types": issues, "evidence": evidence, "coaching_point": None}
        out.append(
            {
                "analysis_id": aid,
                "conversation_id": cid,
                "agent_id": agent,
                "analyzed_at": at,
                **dict(zip(["empathy_score", "compliance_score", "resolution_score", "professionalism_score", "de_escalation_score", "efficiency_score"], scores)),
                "assessments": [assessment],
                "issue_types": issues,
                "strengths": ["CLEAR_EXPLANATION"],
                "model_version": "m1",
                "prompt_version": "p1",
            }
        )
    return spark.createDataFrame(out, schema("coach_analyses"))


def _ev(turn, quote, issue, sev):
    return {"turn_index": turn, "speaker": "AGENT", "quote": quote, "issue_type": issue, "severity": sev}


def test_top_evidence_orders_by_severity_and_keeps_k(spark):
    a = _analyses(
        spark,
        [
            ("a1", "c1", "ag", D(2025, 10, 1, 9), [5] * 6, ["RUDE_TONE"], [_ev(1, "low one", "RUDE_TONE", "low"), _ev(2, "crit", "THREAT_LEGAL", "CRITICAL")]),
            ("a2", "c2", "ag", D(2025, 10, 1, 10), [5] * 6, [], [_ev(0, "high", "X", "HIGH"), _ev(3, "  ", "X", "CRITICAL"), _ev(4, "odd", "X", "BOGUS")]),
            # An older run of c2 is ignored: only the current run counts.
            ("a0", "c2", "ag", D(2025, 9, 30, 10), [5] * 6, [], [_ev(0, "old", "X", "CRITICAL")]),
        ],
    )
    got = [(r["rank"], r.quote, r.severity) for r in ins.top_evidence(a, k=3).orderBy("rank").collect()]
    assert got == [(1, "crit", "CRITICAL"), (2, "high", "HIGH"), (3, "low one", "LOW")]


def test_repeat_violation_within_seven_days_across_day_boundaries(spark):
    a = _analyses(
        spark,
        [
            ("a1", "c1", "ag", D(2025, 10, 1, 9), [5] * 6, ["MISSING_DISCLOSURE"], []),
            ("a2", "c2", "ag", D(2025, 10, 1, 15), [5] * 6, ["MISSING_DISCLOSURE"], []),  # same day, repeat
            ("a3", "c3", "ag", D(2025, 10, 7, 14), [5] * 6, ["MISSING_DISCLOSURE"], []),  # 6 days later, repeat
            ("a4", "c4", "ag", D(2025, 10, 20, 9), [5] * 6, ["MISSING_DISCLOSURE"], []),  # 13 days later, not
            ("a5", "c5", "other", D(2025, 10, 1, 16), [5] * 6, ["MISSING_DISCLOSURE"], []),  # another agent, first
        ],
    )
    empty_e = spark.createDataFrame([], "conversation_id string, has_violations boolean")
    empty_r = spark.createDataFrame([], schema("expert_reviews"))
    empty_l = spark.createDataFrame([], schema("component_logs"))
    got = ins.deep_dive_triggers(a, empty_e, empty_r, empty_l).filter(F.col("trigger") == "repeat_violation")
    assert sorted(r.conversation_id for r in got.collect()) == ["c2", "c3"]


def test_prev_period_is_calendar_exact(spark):
    d = spark.createDataFrame(
        [("a", dt.date(2025, 10, 1), 5.0), ("a", dt.date(2025, 10, 2), 7.0), ("a", dt.date(2025, 10, 4), 6.0)], "agent_id string, day date, v double"
    )
    got = {r.day: r.prev_v for r in ins.prev_period(d, ["agent_id"], "day", 1, ["v"]).collect()}
    assert got == {dt.date(2025, 10, 1): None, dt.date(2025, 10, 2): 5.0, dt.date(2025, 10, 4): None}
    t = ins.trend_direction(ins.prev_period(d, ["agent_id"], "day", 1, ["v"]), "v", "prev_v", 0.5)
    assert {r.day: r.trend for r in t.collect()}[dt.date(2025, 10, 2)] == "improving"


def test_best_worst_day_ties_take_earliest(spark):
    d = spark.createDataFrame(
        [("a", dt.date(2025, 10, 6), 5.0), ("a", dt.date(2025, 10, 7), 5.0), ("a", dt.date(2025, 10, 8), None), ("a", dt.date(2025, 10, 9), 4.0)],
        "agent_id string, day date, avg_overall double",
    )
    r = ins.best_worst_day(d).first()
    assert (r.best_day, r.worst_day, r.best_value, r.worst_value) == (dt.date(2025, 10, 6), dt.date(2025, 10, 9), 5.0, 4.0)


def test_example_union_and_distinct_list(spark):
    df = spark.createDataFrame([(["b1", "b2"], None, ["x", None, "x", "a"])], "best array<string>, worst array<string>, l array<string>")
    r = df.select(ins.example_union(F.col("best"), F.col("worst")).alias("e"), ins.distinct_list(F.col("l")).alias("d")).first()
    assert [(x.kind, x.conversation_id) for x in r.e] == [("best", "b1"), ("best", "b2")]
    assert r.d == ["a", "x"]


def test_top_evidence_matches_brute_force(spark, sf001):
    a = Tables(spark, sf001).coach_analyses
    rows = a.collect()
    cur = {}
    for r in rows:
        k = (r.analyzed_at, r.analysis_id)
        if r.conversation_id not in cur or k > (cur[r.conversation_id].analyzed_at, cur[r.conversation_id].analysis_id):
            cur[r.conversation_id] = r
    rank = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4}
    groups = {}
    for r in cur.values():
        if r.agent_id is None:
            continue
        for a_ in r.assessments or []:
            for e in a_.evidence or []:
                if e.quote is None or e.quote.strip() == "":
                    continue
                sev = (e.severity or "").upper()
                key = (rank.get(sev, 5), r.conversation_id, e.turn_index if e.turn_index is not None else 2**62, e.quote, e.issue_type or "￿")
                groups.setdefault((r.agent_id, r.analyzed_at.date()), []).append((key, e.quote))
    want = sorted((g[0], g[1], i + 1, q) for g, items in groups.items() for i, (_, q) in enumerate(sorted(items)[:3]))
    got = sorted((r.agent_id, r.day, r["rank"], r.quote) for r in ins.top_evidence(a, 3).collect())
    assert got == want
