"""The supervisor report against a plain loop over all calls of the small tables."""

import datetime as dt
import os
from collections import Counter, defaultdict

from callscope.operators import enrich, intake, scorecards, supervision
from callscope.plans import jobs
from callscope.sources.tables import Tables


def mean(values):
    known = [v for v in values if v is not None]
    return round(sum(known) / len(known), 9) if known else None


def test_every_group_equals_a_plain_loop(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    t = Tables(spark, root)
    meta = {r.conversation_id: r for r in intake.metadata_latest(t.call_metadata).collect()}
    mood = {r.conversation_id: r.customer_sentiment_score for r in enrich.latest_insights(t.call_insights, ["customer_sentiment_score"]).collect()}
    groups = defaultdict(list)
    for c in scorecards.call_scores(t.coach_analyses, True, supervision._FACTS).collect():
        m = meta.get(c.conversation_id)
        values = {"agent": c.agent_id, "team": c.team, "business_line": c.business_line, "queue": c.queue, "all": "all"}
        values |= {n: m and m[f] for n, f in (("site", "site"), ("portfolio", "portfolio_id"), ("campaign", "campaign_id"))}
        for grain, start in (("week", c.day - dt.timedelta(c.day.weekday())), ("month", c.day.replace(day=1))):
            for level, value in values.items():
                groups[grain, start, level, value].append(c)
    got = {tuple(r)[:4]: r for r in jobs.supervisor_report(spark, root).collect()}
    assert got.keys() == groups.keys()
    rounded = lambda x: None if x is None else round(x, 9)
    listed = lambda counts: sorted(((k, n) for k, n in counts.items() if k is not None), key=lambda x: (-x[1], x[0]))
    for g, calls in groups.items():
        r = got[g]
        assert (r.calls, rounded(r.avg_overall)) == (len(calls), mean([c.overall for c in calls]))
        assert [tuple(d) for d in r.drivers] == listed(Counter(c.call_type for c in calls))
        issues = listed(Counter(i for c in calls for i in set(c.issue_types or []) if i and (i.startswith(("THREAT_", "MISSING_")) or i == "HARASSMENT")))
        worst = lambda i: min((c for c in calls if i in (c.issue_types or [])), key=lambda c: (c.compliance_score is None, c.compliance_score or 0, c.conversation_id)).conversation_id
        assert [tuple(m) for m in r.misses] == [(i, n, worst(i)) for i, n in issues]
        assert r.actions == [p for p, _ in listed(Counter(p for c in calls for p in set(c.coaching_points or [])))[:5]]
        feeling = mean([mood.get(c.conversation_id) for c in calls])
        assert rounded(r.avg_sentiment) == feeling
        before = g[1] - dt.timedelta(7) if g[0] == "week" else (g[1] - dt.timedelta(1)).replace(day=1)
        earlier = mean([mood.get(c.conversation_id) for c in groups.get((g[0], before, *g[2:]), [])])
        change = None if feeling is None or earlier is None else feeling - earlier
        assert (r.sentiment_change is None) == (change is None) and (change is None or abs(r.sentiment_change - change) < 1e-6)
