"""Jobs that keep tables: whole results on the small tables, repeated runs, and steps that fail."""

import json
import os

import pytest
from pyspark.sql import functions as F

from callscope.operators import intake, summaries
from callscope.plans import runs
from callscope.sources.tables import Tables, table_path


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def files(path):
    """Rows in every table below ``path``, by its name."""
    return {n: os.path.join(path, n) for n in os.listdir(path)}


def sizes(spark, path):
    return {n: spark.read.parquet(p).count() for n, p in files(path).items()}


def key(text):
    return (text or "").strip(" ").lower() or None


def test_a_model_that_fails_for_one_agent_changes_no_other_row(spark, root, tmp_path):
    out = str(tmp_path / "out")
    whole = {tuple(r)[:3]: r for r in runs.period_summaries(spark, root, str(tmp_path / "whole")).collect()}
    assert all(r.status == "success" and r.summary.strip() and r.focus_area in summaries.FOCUS_AREAS for r in whole.values())
    agent = min(k[1] for k in whole)

    def model(prompts):  # made up for the test: refuses every batch with that agent in it
        if any(agent in p for p in prompts):
            raise ValueError("refused")
        return [json.dumps({"summary": p[:20], "focus_area": "empathy"}) for p in prompts]

    def report():
        last = spark.read.parquet(os.path.join(out, "runs")).orderBy(F.desc("_written")).first()
        return last.success, last.failed, last.skipped

    got = {tuple(r)[:3]: r for r in runs.period_summaries(spark, root, out, summaries.model_writer(model, max_retries=0)).collect()}
    assert got.keys() == whole.keys()
    failed = {k for k, r in got.items() if r.status == "failed"}
    assert failed == {k for k in whole if k[1] == agent} and all(got[k].summary is None and got[k].focus_area is None for k in failed)
    assert report() == (len(whole) - len(failed), len(failed), 0)
    again = {tuple(r)[:3]: r for r in runs.period_summaries(spark, root, out).collect()}
    assert all(again[k] == (whole[k] if k in failed else got[k]) for k in whole)
    assert report() == (len(failed), 0, len(whole) - len(failed))


def test_purged_customers_leave_no_row_but_those_on_hold(spark, tmp_path):
    names = ["call_metadata", "call_transcripts", "call_insights", "coach_analyses"]
    meta = [("k1", " A ", None), ("k1", "b", None), ("k2", "B", "DISPUTE_LOGGED"), ("k1", None, None), ("k2", "c", None), ("k3", "a", None), ("k3", " ", None), (None, "d", None)]
    others = [("a",), ("A",), ("b",), ("c",), (None,), ("d",)]
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    t = Tables(spark, source)
    for name in names:
        rows = spark.createDataFrame(meta, "customer_id string, conversation_id string, call_outcome string") if name == names[0] else spark.createDataFrame(others, "conversation_id string")
        rows.write.parquet(table_path(source, name))
    asked = spark.createDataFrame([("k1",), ("k2",), ("k9",)], "customer_id string")
    report = lambda folder, to: {tuple(r) for r in runs.purge_customers(spark, folder, asked, to).collect()}
    # a is k1's alone to delete, though a row of it names k3; b is disputed; k1 also has a row without an id
    assert report(source, out) == {("k1", 1, 1, 2 + 3 * 2 + 1), ("k2", 1, 1, 1 + 3), ("k9", 0, 0, 0)}
    left = Tables(spark, out)
    assert {(r.customer_id, r.conversation_id) for r in left.call_metadata.collect()} == {("k1", "b"), ("k2", "B"), ("k3", " "), (None, "d")}
    assert sorted(str(r.conversation_id) for r in left.call_insights.collect()) == ["None", "b", "d"]
    assert left.call_metadata.columns == t.call_metadata.columns
    assert report(out, str(tmp_path / "again")) == {("k1", 0, 1, 0), ("k2", 0, 1, 0), ("k9", 0, 0, 0)}


def test_release_gate(spark):
    from callscope.operators import evals

    day = lambda d: f"2025-10-{d:02d} 00:00:00"
    outputs = [(1, "a", "v1", day(1)), (2, "a", "v3", day(9)), (3, "b", "v3", day(9)), (4, "c", "v3", day(9)), (5, "a", "v2", day(5)), (6, "b", "v2", day(5)), (7, "d", "v2", day(5)), (8, "x", "v3", day(9)), (9, "a", "v2", day(6))]
    passed = {1: "PASS", 2: "PASS", 3: "ERROR", 4: "PASS", 5: "PASS", 6: "PASS", 7: "FAIL", 8: "PASS", 9: "FAIL"}
    rows = spark.createDataFrame(outputs, "output_id int, case_id string, model_version string, produced_at string").withColumn("produced_at", F.to_timestamp("produced_at"))
    results = spark.createDataFrame([(i, c, v, passed[i]) for i, c, v, _ in outputs], "output_id int, case_id string, model_version string, status string")
    cases = spark.createDataFrame([(c,) for c in "abcd"], "case_id string")
    check = evals.release_check(results, rows, cases)
    assert {tuple(r) for r in check.collect()} == {("a", 0.5, 1.0, "improved"), ("b", 1.0, 0.0, "regressed"), ("c", None, 1.0, "new"), ("d", 0.0, None, "untested")}
    with pytest.raises(runs.ReleaseRejected, match="b"):
        runs.release_gate(check)
    runs.release_gate(check.where("case_id <> 'b'"))
    only = evals.release_check(results.where("model_version = 'v1'"), rows.where("model_version = 'v1'"), cases)
    assert [r.verdict for r in only.collect()] == ["new"]


def test_label_order_and_unknown_labels_change_nothing(spark):
    schema = "conversationName string, clientSentimentScore double, turnCount long, durationNanos long, languageCode string, medium string, labels array<struct<key:string,value:string>>"
    name = "projects/p/locations/l/conversations/Call 1"
    labels = [("team", "T"), ("agent_id", "A"), ("queue", "Q")]
    view = lambda found, nanos: [tuple(r) for r in intake.conversation_analytics(spark.createDataFrame([(name, 0.5, 3, nanos, "en", "VOICE", found)], schema)).collect()]
    want = [("Call 1", "A", 0.5, 3, 61, "en", "VOICE", "T", "Q", None, None)]
    assert view(labels, 61_999_999_999) == want
    assert view([("region", "R"), *labels[::-1]], 61_000_000_000) == want
    assert view(None, None)[0][1:5] == (None, 0.5, 3, None)
