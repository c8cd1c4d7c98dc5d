"""The weekly review sample against a brute-force count of what each stratum offers."""

import datetime as dt

from callscope.operators import drivers, intake, scorecards
from callscope.sources.tables import Tables

SCORES = ["empathy_score", "compliance_score", "resolution_score", "professionalism_score", "de_escalation_score", "efficiency_score"]
WEIGHTS = [25, 25, 20, 10, 10, 10]


def _bucket(r):
    vals = [r[c] for c in SCORES]
    if any(v in (1, 10) for v in vals if v is not None):
        return "extreme"
    if r.critical_issues:
        return "flagged"
    clean = [v if v is not None and 1 <= v <= 10 else None for v in vals]
    if any(v is None for v in clean):
        return None
    overall = sum(v * w for v, w in zip(clean, WEIGHTS)) / 100.0
    return "low" if overall < 4 else ("mid" if overall <= 7 else "high")


def test_sample_sizes_and_strata_match_brute_force(spark, sf001):
    a = Tables(spark, sf001).coach_analyses
    rows = a.collect()
    cur = {}
    for r in rows:
        k = (r.analyzed_at, r.analysis_id)
        if r.conversation_id not in cur or k > (cur[r.conversation_id].analyzed_at, cur[r.conversation_id].analysis_id):
            cur[r.conversation_id] = r
    strata = {}
    by_id = {}
    for r in cur.values():
        b = _bucket(r)
        if b is None:
            continue
        d = r.analyzed_at.date()
        week = d - dt.timedelta(days=d.weekday())
        strata.setdefault((week, b), set()).add(r.analysis_id)
        by_id[r.analysis_id] = (week, b)
    got = scorecards.stratified_sample(a).collect()
    ids = [r.analysis_id for r in got]
    assert len(ids) == len(set(ids))
    counts = {}
    for r in got:
        assert by_id[r.analysis_id] == (r.week_start, r.bucket)
        counts[(r.week_start, r.bucket)] = counts.get((r.week_start, r.bucket), 0) + 1
    for key, members in strata.items():
        cap = 10 if key[1] in ("extreme", "flagged") else 5
        assert counts.get(key, 0) == min(cap, len(members))
    # Reruns draw the same rows.
    assert sorted(ids) == sorted(r.analysis_id for r in scorecards.stratified_sample(a).collect())


def test_approx_percentiles_are_group_values_near_their_rank(spark, sf001):
    import math

    from callscope.operators import telemetry

    logs = Tables(spark, sf001).component_logs
    got = telemetry.approx_latency_percentiles(logs).collect()
    groups = {}
    seen = set()
    for r in logs.collect():
        key = (r.component, r.request_id, r.logged_at, r.duration_ms)
        if key in seen:
            continue
        seen.add(key)
        groups.setdefault((r.logged_at.date(), r.component), []).append(r.duration_ms)
    assert {(r.day, r.component) for r in got} == set(groups)
    for r in got:
        vals = sorted(v for v in groups[(r.day, r.component)] if v is not None)
        n = len(vals)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert v in vals
            # Accuracy 10000 bounds the rank error by n / 10000; allow one position for ties and rounding.
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            target = max(0, math.ceil(q * n) - 1)
            slack = 1 + n / 10000
            assert lo - slack <= target <= hi + slack


def test_topic_model_properties(spark, sf001):
    t = Tables(spark, sf001)
    texts = drivers.call_text(intake.valid_transcripts(t.call_transcripts, ["file_uri", "started_at", "turns"]))
    per_call, weekly, labels = drivers.topic_model(texts, k=4, max_iter=5)
    calls = per_call.collect()
    assert len(calls) == texts.count() and len({r.conversation_id for r in calls}) == len(calls)
    for r in calls:
        assert r.primary_topic != r.secondary_topic
        assert 0.0 <= r.secondary_confidence <= r.primary_confidence <= 1.0
    shares = {}
    for r in weekly.collect():
        shares[r.week_start] = shares.get(r.week_start, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())
    assert {r.topic for r in labels.collect()} == set(range(4))


def test_topic_labels_name_a_shared_term_by_its_most_frequent_word(spark):
    words = spark.createDataFrame([(["loan", "loan", "card"],), (["card", "card", "fee"],), ([],)], "_words array<string>")
    topics = spark.createDataFrame([(0, [0]), (1, [0])], "topic int, termIndices array<int>")
    # all words share the only term
    assert {tuple(x) for x in drivers.topic_labels(words, topics, 1).collect()} == {(0, "card"), (1, "card")}
