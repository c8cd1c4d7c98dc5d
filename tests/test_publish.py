"""Writers: registry merges, status advance, scorecard merges, knowledge-base upserts and the evaluation gate."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.plans import publish

D = dt.datetime
LANDINGS = "landing_id bigint, object_uri string, event_type string, size_bytes bigint, landed_at timestamp"


def test_register_files_is_idempotent_and_keeps_status(spark, tmp_path):
    path = str(tmp_path / "registry")
    ev = spark.createDataFrame(
        [
            (1, "store://b/2025-10-01/a/transcription.json", "OBJECT_FINALIZE", 5, D(2025, 10, 1, 9)),
            (2, "store://b/2025-10-01/a/metadata.json", "OBJECT_FINALIZE", 5, D(2025, 10, 1, 10)),
            (3, "store://b/2025-10-01/b/metadata.json", "OBJECT_FINALIZE", 5, D(2025, 10, 1, 11)),
        ],
        LANDINGS,
    )
    publish.register_files(spark, ev, path)
    first = {r.conversation_id: r for r in publish.registry(spark, path).collect()}
    assert first["a"].ready_for_ci and not first["b"].ready_for_ci and first["a"].status == "NEW"
    # The pipeline moves a forward; a rerun of the same events must not move it back or change created_at.
    publish.advance_status(spark, path, spark.createDataFrame([("a", "ENRICHED", None, None)], publish.RESULTS))
    publish.register_files(spark, ev, path)
    again = {r.conversation_id: r for r in publish.registry(spark, path).collect()}
    assert again["a"].status == "ENRICHED"
    assert again["a"].created_at == first["a"].created_at and again["b"].created_at == first["b"].created_at
    assert sorted(again) == ["a", "b"]


def test_advance_status_failure_counts_retries(spark, tmp_path):
    path = str(tmp_path / "registry")
    ev = spark.createDataFrame([(i, f"store://b/2025-10-01/{c}/metadata.json", "OBJECT_FINALIZE", 5, D(2025, 10, 1)) for i, c in enumerate("ab")], LANDINGS)
    publish.register_files(spark, ev, path)
    result = lambda *rows: publish.advance_status(spark, path, spark.createDataFrame(rows, publish.RESULTS))
    result(("a", None, None, "timeout"), ("b", "ENRICHED", None, None))
    result(("a", None, None, "timeout"))  # the same failure again
    result(("a", None, None, "no answer"), ("b", "INGESTED", None, None))
    got = {r.conversation_id: r for r in publish.registry(spark, path).collect()}
    assert (got["a"].status, got["a"].retry_count, got["a"].last_error) == ("FAILED", 2, "no answer")
    assert (got["b"].status, got["b"].retry_count, got["b"].last_error) == ("ENRICHED", 0, None) and got["b"].enriched_at is not None
    result(("a", "COACHED", "x", None))
    got = {r.conversation_id: r for r in publish.registry(spark, path).collect()}
    assert (got["a"].status, got["a"].latest_analysis_id, got["a"].last_error) == ("COACHED", "x", None)


def test_kb_upsert_counts_and_gate(spark, tmp_path):
    cols = "uuid string, file_path string, doc_id string, version string, doc_type string, status string, title string, checksum string"
    q = spark.createDataFrame([("x.md", ["missing_title"])], "file_path string, errors array<string>")
    v1 = spark.createDataFrame([("u1", "a.md", "P-1", "1.0.0", "policy", "active", "A", "c1"), ("u2", "b.md", "P-2", "1.0.0", "policy", "active", "B", "c2")], cols)
    r = publish.kb_ingest_publish(spark, v1, q, str(tmp_path / "kb"))
    assert (r.inserted, r.updated, r.skipped, r.errors) == (2, 0, 0, 1)
    v2 = spark.createDataFrame([("u1", "a.md", "P-1", "1.0.0", "policy", "active", "A", "c1"), ("u2", "b.md", "P-2", "1.0.0", "policy", "active", "B", "c9")], cols)
    r = publish.kb_ingest_publish(spark, v2, q.limit(0), str(tmp_path / "kb"))
    assert (r.inserted, r.updated, r.skipped, r.errors) == (0, 1, 1, 0)
    results = spark.createDataFrame([("PASS",), ("PASS",), ("FAIL",)], "status string")
    with pytest.raises(publish.EvalGateFailed):
        publish.eval_publish(results, str(tmp_path / "ev"), gate=0.8)
    assert publish.eval_publish(results.filter(F.col("status") == "PASS"), str(tmp_path / "ev2"), gate=0.8) == 1.0
