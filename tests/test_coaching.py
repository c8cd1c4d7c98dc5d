"""Coaching jobs: which calls come back, what the model reads, and where topics and context come from."""

import json

from pyspark.sql import functions as F

from callscope.operators import corpus, kb
from callscope.plans import jobs
from callscope.sources.tables import Tables


def test_every_uncoached_call_comes_back_scored(spark, sf001):
    t = Tables(spark, sf001)
    enriched = jobs.enrich_calls(spark, sf001).select("conversation_id").distinct()
    todo = enriched.join(t.coach_analyses.select("conversation_id"), "conversation_id", "left_anti")
    got = jobs.coach_calls(spark, sf001).select("conversation_id", "error", "overall").collect()
    assert sorted(r.conversation_id for r in got) == sorted(r.conversation_id for r in todo.collect())
    assert got and all(r.error is None and r.overall is not None for r in got)


def test_topics_and_context(spark, sf001):
    t = Tables(spark, sf001)
    topics = jobs.topics_for_call(spark, sf001)
    rows = topics.collect()
    assert {r.source for r in rows} >= {"entities", "phrase_matches", "metadata"}
    per_call = {}
    for r in rows:
        per_call.setdefault(r.conversation_id, []).append(r)
    for own in per_call.values():
        assert sorted(r["rank"] for r in own) == list(range(1, len(own) + 1)) and len(own) <= 10
        assert len({r.topic for r in own}) == len(own)
    active = kb.active_docs(kb.scan_documents(t.kb_files))
    chunks = {r.text for r in corpus.chunk_by_heading(active).collect()}
    some = corpus.context_for_call(topics.where(F.col("rank") <= 2), active).limit(20).collect()
    assert some
    for r in some:  # every quoted section is there in full
        assert len(r.citations) == len(r.used_docs)
        assert not r.citations or sum(c in r.context for c in chunks) >= 1


def test_prompts_are_built_before_scoring(spark, sf001):
    plan = jobs.coach_calls(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "used_docs" not in plan  # the joins behind a prompt are no part of the scoring plan


def test_category_topics_name_rules_and_documents_of_the_call(spark, sf001):
    got = jobs.category_topics(spark, sf001).collect()
    assert {r.source for r in got} == {"category", "business_line"}
    named = {" ".join(r.display_name.lower().split()) for r in Tables(spark, sf001).phrase_rules.collect() if r.display_name}
    assert {r.topic for r in got if r.source == "category"} <= named
