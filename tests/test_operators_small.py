"""Operators on small hand-built rows, checked against brute-force Python versions."""

import math
import random
import uuid

import pytest
from pyspark.sql import functions as F

from callscope.functions.docs import uuid5
from callscope.functions.ranks import floor_rank, lower_median_rank, upper_median_rank, values_at_ranks
from callscope.operators import enrich, retrieval, telemetry

RULES = "rule_id bigint, matcher_id string, display_name string, category string, phrase string, case_sensitive boolean, negated boolean, speaker_role string"
TURNS = "conversation_id string, turn_index bigint, speaker string, text string"


def _rules(spark):
    return spark.createDataFrame(
        [
            (1, "m/compliance@1", "Compliance", "compliance", "legal action", False, False, "AGENT"),
            (2, None, "Legacy Threats", "compliance", "Legal Action", True, False, "AGENT"),
            (3, "m/disclosure@1", "Disclosure", "disclosure", "not recorded", False, True, "AGENT"),
            (4, "m/vuln@1", "Vulnerable", "vulnerability", "lost my job", False, False, None),
            (5, "m/esc@1", "Escalation", "escalation", "speak to a manager", False, False, "CUSTOMER"),
        ],
        RULES,
    )


def _turns(spark):
    # Made-up call turns for the test, including odd rows (null text, mixed case, repeats).
    return spark.createDataFrame(
        [
            ("c1", 0, "AGENT", "We may take LEGAL ACTION, legal action even."),
            ("c1", 1, "CUSTOMER", "I lost my job and want to speak to a manager"),
            ("c1", 2, "AGENT", "This call is not recorded"),
            ("c2", 0, "AGENT", "Legal Action is possible"),
            ("c2", 1, "SYSTEM", "lost my job"),
            ("c3", 0, "AGENT", None),
            ("c3", 1, "CUSTOMER", ""),
        ],
        TURNS,
    )


def _brute_hits(turns, rules):
    out = set()
    for t in turns:
        for r in rules:
            if r["speaker_role"] is not None and r["speaker_role"] != t["speaker"]:
                continue
            text = t["text"]
            if text is None:
                continue
            occurs = (r["phrase"] in text) if r["case_sensitive"] else (r["phrase"].lower() in text.lower())
            if occurs != r["negated"]:
                out.add((t["conversation_id"], r["rule_id"], t["turn_index"]))
    return out


def test_phrase_match_agrees_with_brute_force_and_gives_one_row_a_rule(spark):
    turns, rules = _turns(spark), _rules(spark)
    want = _brute_hits(turns.collect(), rules.collect())
    again = rules.union(rules).union(rules.withColumn("phrase", F.lit("never said by anyone")).where("not negated"))
    for dictionary in (rules, again):
        got = [(r.conversation_id, r.rule_id, r.turn_index) for r in enrich.phrase_match(turns, dictionary).collect()]
        assert len(got) == len(set(got))
        assert set(got) == want


def test_queries_with_the_same_letters_find_the_same_documents(spark):
    docs = spark.createDataFrame([("a", "abc"), ("b", "abcd"), ("c", "xyz")], "doc_id string, body string")
    queries = spark.createDataFrame([("cab",), ("bac",), ("bac",), ("zz",), (None,)], "query_text string")
    got = sorted((r.query_text, r["rank"], r.doc_id) for r in retrieval.knn_top_k(queries, docs).collect())
    assert got == [("bac", 1, "a"), ("bac", 2, "b"), ("cab", 1, "a"), ("cab", 2, "b"), ("zz", 1, "c")]


def test_ci_flags_and_disclosures(spark):
    turns, rules = _turns(spark), _rules(spark)
    hits = enrich.phrase_match(turns, rules)
    calls = turns.select("conversation_id").distinct()
    flags = {r.conversation_id: r.ci_flags for r in enrich.ci_flags(calls, hits).collect()}
    assert flags["c1"] == ["AGENT_COMPLIANCE_VIOLATION", "CUSTOMER_ESCALATION", "VULNERABILITY_DETECTED"]
    assert flags["c2"] == ["AGENT_COMPLIANCE_VIOLATION", "VULNERABILITY_DETECTED"]
    assert flags["c3"] == []


def test_exact_percentiles_match_sorted_list(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(6):
        n = [1, 2, 19, 20, 99, 250][g]
        rows += [(g, rnd.randint(0, 40)) for _ in range(n)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = {
        r.g: r
        for r in values_at_ranks(
            df, ["g"], "v", {"lo": lower_median_rank, "hi": upper_median_rank, "p95": floor_rank(95, 100, 20), "p99": floor_rank(99, 100, 100)}
        ).collect()
    }
    for g in range(6):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        assert got[g].lo == vals[(n - 1) // 2] and got[g].hi == vals[n // 2]
        assert got[g].p95 == (vals[-1] if n < 20 else vals[(95 * n) // 100])
        assert got[g].p99 == (vals[-1] if n < 100 else vals[(99 * n) // 100])


def _mask(t):
    t = (t or "").lower()
    return {c for c in "abcdefghijklmnopqrstuvwxyz" if c in t}


def test_knn_top_k_blocks_match_brute_force(spark):
    rnd = random.Random(5)
    words = ["alpha", "brick", "quiz", "jump", "vex", "lynx", "fog", "hymn", "crwth", "zap"]
    docs = [(f"D-{i:03d}", " ".join(rnd.sample(words, rnd.randint(1, 4)))) for i in range(40)]
    queries = [(" ".join(rnd.sample(words, rnd.randint(1, 3))),) for _ in range(15)] + [("",), (None,)]
    ddf = spark.createDataFrame(docs, "doc_id string, body string")
    qdf = spark.createDataFrame(queries, "query_text string")
    got = {}
    for r in retrieval.knn_top_k(qdf, ddf, k=5, min_score=0.3, block_size=7).collect():
        got.setdefault(r.query_text, []).append((r.rank, r.doc_id, round(r.score, 9)))
    for (q,) in set(queries):
        if q is None:
            continue
        qm = _mask(q)
        scored = []
        for d, body in docs:
            dm = _mask(body)
            s = 0.0 if not qm or not dm else len(qm & dm) / math.sqrt(len(qm) * len(dm))
            if s >= 0.3:
                scored.append((-s, d))
        scored.sort()
        want = [(i + 1, d, round(-s, 9)) for i, (s, d) in enumerate(scored[:5])]
        assert sorted(got.get(q, [])) == want


def test_uuid5_matches_python(spark):
    names = ["kb/policy/pol-001-v1.0.0.md:1.0.0", "a", "ünï:2.0.0"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    for r in df.select("n", uuid5("n").alias("u")).collect():
        assert r.u == str(uuid.uuid5(uuid.NAMESPACE_URL, r.n))


def test_context_pack_stops_at_first_hit_that_does_not_fit(spark):
    hit = "struct<uuid:string,doc_id:string,version:string,section:string,snippet:string,relevance_score:double>"
    rows = [
        ("r1", "c1", [("u1", "D", "1", "s", "x" * 5000, 0.9), ("u2", "D", "1", "s", "y" * 4000, 0.8), ("u3", "D", "1", "s", "z" * 10, 0.7)]),
        ("r2", "c1", [("u1", "D", "1", "s", "x" * 5000, 0.95), ("u4", "D", "1", "s", "w", 0.2), ("u5", "D", "1", "s", "v" * 3, None)]),
    ]
    df = spark.createDataFrame(rows, f"retrieval_id string, conversation_id string, retrieved_docs array<{hit}>")
    df = df.withColumn("retrieved_at", F.current_timestamp())
    r = retrieval.context_pack(df).collect()[0]
    assert r.docs == ["u1"] and r.chars == 5000


def test_component_metrics_counts_repeated_lines_once(spark):
    rows = [
        ("2025-10-01 00:00:01", "r1", "c", "INFO", "model_call", True, 100),
        ("2025-10-01 00:00:01", "r1", "c", "INFO", "model_call", True, 100),
        ("2025-10-01 00:00:02", "r2", "c", "ERROR", "model_call", False, 300),
    ]
    df = spark.createDataFrame(rows, "logged_at string, request_id string, conversation_id string, severity string, component string, success boolean, duration_ms bigint")
    df = df.withColumn("logged_at", F.to_timestamp("logged_at"))
    for c in telemetry.LOG_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    r = telemetry.component_metrics(df).collect()[0]
    assert (r.calls, r.success_count, r.error_count, r.p50_ms, r.p95_ms, r.p99_ms) == (2, 1, 1, 200, 300, 300)


@pytest.mark.parametrize("text", ["", "short", "a" * 1200, "para one.\n\npara two. " * 80])
def test_split_recursive_bounds_and_coverage(text):
    from callscope.functions.chunking import split_recursive

    chunks = split_recursive(text, 500, 50)
    assert all(len(c) <= 500 for c in chunks)
    joined = "".join(chunks)
    for word in set(text.split()):
        assert word in joined


def test_trace_sessions_across_buckets_match_brute_force(spark):
    import datetime as dt

    base = dt.datetime(2025, 10, 1, 22, 0)
    rnd = random.Random(7)
    rows = []
    for conv, n in (("hot", 400), ("c2", 30), ("c3", 1)):
        t = base
        for i in range(n):
            t = t + dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 45, 120, 600]), seconds=rnd.choice([0, 0, 30]))
            for comp in ("data_fetch", "e2e"):
                rows.append((t + dt.timedelta(seconds=1 if comp == "e2e" else 0), f"{conv}-r{i}", conv, comp))
    # A second request at exactly the same time as another (odd row).
    rows.append((rows[10][0], "hot-dup", "hot", "e2e"))
    logs = spark.createDataFrame(rows, "logged_at timestamp, request_id string, conversation_id string, component string")
    got = sorted((r.conversation_id, r.session_start, r.session_end, r.requests) for r in telemetry.trace_sessions(logs).collect())
    first = {}
    for t, rid, conv, _ in rows:
        first[(conv, rid)] = min(first.get((conv, rid), t), t)
    want = []
    for conv in sorted({c for c, _ in first}):
        reqs = sorted((t, rid) for (c, rid), t in first.items() if c == conv)
        cur = None
        for t, _ in reqs:
            if cur is None or (t - cur[1]) > dt.timedelta(minutes=30):
                if cur:
                    want.append((conv, cur[0], cur[1], cur[2]))
                cur = [t, t, 0]
            cur[1] = t
            cur[2] += 1
        want.append((conv, cur[0], cur[1], cur[2]))
    assert got == sorted(want)


def test_next_run_crosses_empty_days_and_breaks_ties_by_id(spark):
    import datetime as dt

    from callscope.operators.analyses import next_run

    d = dt.datetime
    rows = [
        ("a3", "c", d(2025, 10, 1, 9)),
        ("a1", "c", d(2025, 10, 1, 9)),  # same time: a1 before a3
        ("a2", "c", d(2025, 10, 1, 23, 59)),
        ("a4", "c", d(2025, 10, 5, 0, 1)),  # three empty days later
        ("b1", "x", d(2025, 10, 2)),
    ]
    df = spark.createDataFrame(rows, "analysis_id string, conversation_id string, analyzed_at timestamp")
    got = {r.analysis_id: r.next_id for r in next_run(df).collect()}
    assert got == {"a1": "a3", "a3": "a2", "a2": "a4", "a4": None, "b1": None}


def test_monitoring_alerts_runs_and_cost(spark):
    import datetime as dt

    base = dt.datetime(2025, 10, 1, 10, 0)
    rows = []
    # Made-up request log for the test: minutes 0-5 all fail (system down for 6 minutes),
    # minutes 6-7 have no requests (break), minute 8 fails once, then healthy; one costly day.
    for minute in range(0, 12):
        if minute in (6, 7):
            continue
        ok = minute >= 9
        for i in range(4):
            rows.append((base + dt.timedelta(minutes=minute, seconds=i), f"r{minute}-{i}", "c", "INFO", "e2e", ok, 1000, 20.0))
    logs = spark.createDataFrame(
        rows, "logged_at timestamp, request_id string, conversation_id string, severity string, component string, success boolean, duration_ms bigint, total_cost_usd double"
    )
    got = {(r.rule, r.start, r.minutes, r.worst_value) for r in telemetry.monitoring_alerts(logs).collect()}
    assert ("system_down", base, 6, 0.0) in got
    assert ("error_spike", base, 6, 1.0) in got
    assert not any(r[0] == "degraded" for r in got)  # 6 minutes is below the 10-minute duration
    assert ("daily_cost", dt.datetime(2025, 10, 1), 1440, 40 * 20.0) in got


def test_component_window_sums_add_up(spark):
    import datetime as dt

    base = dt.datetime(2025, 10, 6, 0, 0)
    pm = spark.createDataFrame(
        [(base + dt.timedelta(minutes=m), "e2e", 2, m % 2) for m in range(0, 180, 7)], "window_start timestamp, component string, calls bigint, errors bigint"
    )
    out = telemetry.component_window_sums(pm).collect()
    for w in (5, 60, 1440, 10080):
        assert sum(r.calls for r in out if r.window_minutes == w) == sum(r.calls for r in pm.collect())
    assert {r.window_start for r in out if r.window_minutes == 60} == {base, base + dt.timedelta(hours=1), base + dt.timedelta(hours=2)}


def test_heading_chunks_keep_every_line_in_order(spark):
    from callscope.functions.chunking import HEADING, split_by_heading

    rnd = random.Random(11)
    words = ["payment", "hardship", "plan", "notice", "consent", "privacy", "record", "offer"]
    body_lines = []
    for s in range(6):
        body_lines.append("#" * rnd.randint(1, 3) + f" Section {s}")
        for p in range(rnd.randint(0, 6)):
            body_lines.append(" ".join(rnd.choice(words) for _ in range(rnd.randint(5, 400))))
            body_lines.append("")
    body = "Preamble line\n\n" + "\n".join(body_lines)
    chunks = split_by_heading(body, max_tokens=300, min_tokens=60)
    content = [ln.strip() for ln in body.split("\n") if ln.strip() and not HEADING.match(ln)]
    joined = "\n".join(text for _, text in chunks)
    pos = 0
    for ln in content:
        pos = joined.find(ln, pos)
        assert pos >= 0, ln[:40]
        pos += len(ln)
    assert chunks[0][0] == "Introduction"
    assert all(" > " in p or p.startswith("Section") or p == "Introduction" for p, _ in chunks)
