"""Landing-format readers: exact round trips of the tables through their raw file formats."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from callscope.sources import catalog, readers
from callscope.sources.tables import Tables


def _iso(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=dt.timezone.utc).isoformat()
    return v


def _plain(v):
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return _iso(v)


def test_call_files_round_trip(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    rows = t.call_transcripts.dropDuplicates(["file_uri"]).limit(40).collect()
    root = tmp_path / "landing"
    written = {}
    for i, r in enumerate(rows):
        folder = root / "2025-10-01" / f"conv{i:03d}"
        folder.mkdir(parents=True)
        d = {k: _plain(v) for k, v in r.asDict().items() if k != "file_uri"}
        (folder / "transcription.json").write_text(json.dumps(d, indent=2))
        written[str(folder / "transcription.json")] = r
    # A file that is not valid JSON is kept aside, not fatal.
    bad = root / "2025-10-01" / "broken"
    bad.mkdir()
    (bad / "transcription.json").write_text("{ not json")
    tr, meta, corrupt = readers.read_calls(spark, str(root), "2025-10-01")
    got = {r.file_uri.replace("file:", ""): r for r in tr.collect()}
    assert set(got) == set(written)
    for path, want in written.items():
        g = got[path]
        for c in ("conversation_id", "channel", "language", "started_at", "ended_at", "duration_sec", "turns"):
            assert g[c] == want[c], c
    assert corrupt.count() == 1 and meta.count() == 0


def test_kb_tree_and_logs_round_trip(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    files = t.kb_files.filter(F.col("scan_id") == 1).dropDuplicates(["file_path"]).collect()
    root = tmp_path / "kb"
    for r in files:
        p = root / r.file_path
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(r.content)
    got = {r.file_path: r.content for r in readers.read_kb_docs(spark, str(root)).collect()}
    assert got == {r.file_path: r.content for r in files}

    logs = t.component_logs
    path = str(tmp_path / "logs")
    logs.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = readers.read_component_logs(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, logs.collect()))
    day = logs.select(F.to_date("logged_at")).first()[0]
    one = readers.read_component_logs(spark, path, str(day), "e2e").collect()
    assert one and all(r.component == "e2e" and r.logged_at.date() == day for r in one)


def test_golden_cases_defaults(spark, tmp_path):
    # Made-up evaluation cases for the test, one with every optional field missing.
    doc = {
        "name": "set",
        "test_cases": [
            {"id": "a", "name": "n", "category": "c", "tags": ["x"], "prompt": "p", "eval_method": "contains", "expected": {"any": ["k"]}, "weight": 2.0},
            {"id": "b", "name": "m", "prompt": "q", "eval_method": "semantic", "expected": "plain text"},
            {"id": "c", "name": "o", "prompt": "r", "eval_method": "contains", "expected": ["u", "v"]},
        ],
    }
    p = tmp_path / "golden.json"
    p.write_text(json.dumps(doc))
    got = {r.case_id: r for r in readers.read_golden_cases(spark, str(p)).collect()}
    assert got["a"].weight == 2.0 and json.loads(got["a"].expected) == {"any": ["k"]}
    assert got["b"].category == "general" and got["b"].tags == [] and got["b"].weight == 1.0 and got["b"].expected == "plain text"
    assert json.loads(got["c"].expected) == ["u", "v"]


def test_schema_from_spec_and_diff():
    spec = [
        {"name": "id", "type": "STRING", "mode": "REQUIRED"},
        {"name": "n", "type": "INTEGER"},
        {"name": "tags", "type": "STRING", "mode": "REPEATED"},
        {"name": "ev", "type": "RECORD", "mode": "REPEATED", "fields": [{"name": "q", "type": "STRING"}, {"name": "s", "type": "FLOAT"}]},
    ]
    s = catalog.schema_from_spec(spec)
    assert not s["id"].nullable and s["n"].dataType == LongType()
    assert s["tags"].dataType == ArrayType(StringType(), True)
    spec2 = spec[:1] + [{"name": "n", "type": "STRING"}, spec[3], {"name": "extra", "type": "DATE"}]
    d = catalog.schema_diff(s, catalog.schema_from_spec(spec2))
    assert d.added == ["extra"] and d.removed == ["tags"] and d.type_changes == [("n", "bigint", "string")]
    assert not d.compatible
    assert catalog.schema_diff(s, s).compatible


def test_migration_refuses_row_loss(spark, tmp_path):
    t = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    catalog.migrate_table(t, {"id": "CAST(id AS BIGINT)", "v": "coalesce(v, '')"}, str(tmp_path / "new"))
    assert sorted(r.v for r in spark.read.parquet(str(tmp_path / "new")).collect()) == ["", "a"]
    with pytest.raises(catalog.MigrationRefused):
        catalog.migrate_table(t, {"id": "explode(array(id, id))"}, str(tmp_path / "refused"))
    assert not (tmp_path / "refused").exists()


def test_schema_versions(spark, tmp_path):
    path = str(tmp_path / "versions")
    for table, version in (("calls", "1"), ("registry", "1"), ("calls", "2")):
        catalog.record_schema_version(spark, path, table, version, "tester")
    latest = catalog.latest_schema_versions(catalog.schema_versions(spark, path))
    assert {(r.table_name, r.version) for r in latest.collect()} == {("calls", "2"), ("registry", "1")}
