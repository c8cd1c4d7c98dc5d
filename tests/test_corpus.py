"""Corpus lifecycle, citation helpers, keyword retrieval and embedding batches."""

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from callscope.operators import corpus as cp
from callscope.operators import kb
from callscope.sources.tables import Tables

D = dt.datetime


def test_lifecycle_keeps_one_active_version(spark):
    ev = spark.createDataFrame(
        [
            ("P-1", "1.0.0", "add", D(2025, 1, 1)),
            ("P-1", "1.1.0", "add", D(2025, 2, 1)),
            ("P-1", "1.0.0", "rollback", D(2025, 3, 1)),
            ("P-2", "2.0.0", "add", D(2025, 1, 1)),
            ("P-2", "2.0.0", "RETIRE", D(2025, 4, 1)),
            ("P-3", "1.0.0", "add", D(2025, 1, 1)),
            ("P-3", "1.0.0", "retire", D(2024, 12, 1)),
        ],
        "doc_id string, version string, action string, at timestamp",
    )
    got = {(r.doc_id, r.version): r.status for r in cp.doc_lifecycle(ev).collect()}
    assert got == {
        ("P-1", "1.0.0"): "active",
        ("P-1", "1.1.0"): "superseded",
        ("P-2", "2.0.0"): "retired",
        ("P-3", "1.0.0"): "active",
    }


def test_uri_section_and_citation_helpers(spark):
    rows = [
        ("store://b/2025-10-01/abc/transcription.json", "kb/x/0f8d8101-035f-4b40-9238-d64310000051.md", "# T\n\n## Scope\ntext", "POL-1", "1.0", "Title"),
        ("store://b/abc", "kb/notes.final.txt", "no headings", "POL-2", None, " "),
        (None, None, None, "POL-3", "2.0", None),
    ]
    df = spark.createDataFrame(rows, "u string, p string, body string, doc_id string, version string, title string")
    got = df.select(
        cp.call_id_from_uri(F.col("u")).alias("cid"),
        cp.uuid_from_uri(F.col("p")).alias("uuid"),
        cp.section_of(F.col("body")).alias("sec"),
        cp.citation_text(F.col("doc_id"), F.col("version"), F.col("title"), cp.section_of(F.col("body"))).alias("cite"),
    ).collect()
    assert [r.cid for r in got] == ["abc", None, None]
    assert [r.uuid for r in got] == ["0f8d8101-035f-4b40-9238-d64310000051", "notes.final", None]
    assert [r.sec for r in got] == ["Scope", "General", "General"]
    assert [r.cite for r in got] == ["POL-1 v1.0 (Title) Section: Scope", "POL-2", "POL-3 v2.0"]


def test_keyword_retrieve_matches_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    active = kb.active_docs(kb.scan_documents(t.kb_files))
    queries = t.retrieval_log.select("query_text").distinct()
    got = {(r.query_text, r["rank"]): (r.doc_id, r.score) for r in cp.keyword_retrieve(queries, active, k=5).collect()}

    def terms(s):
        return {w for w in re.sub(r"[^A-Za-z0-9]+", " ", s).lower().split(" ") if len(w) >= 3}

    docs = {r.doc_id: terms(r.body or "") for r in active.collect()}
    n = len(docs)
    dfreq = {}
    for ts in docs.values():
        for w in ts:
            dfreq[w] = dfreq.get(w, 0) + 1
    idf = {w: math.log((n + 1.0) / (c + 1.0)) for w, c in dfreq.items() if math.log((n + 1.0) / (c + 1.0)) > 0}
    want = {}
    for (q,) in queries.collect():
        if q is None:
            continue
        qt = [w for w in terms(q) if w in idf]
        tot = sum(idf[w] for w in qt)
        scored = [(-(sum(idf[w] for w in qt if w in ts) / tot), d) for d, ts in docs.items() if any(w in ts for w in qt)]
        for i, (s, d) in enumerate(sorted(scored)[:5]):
            want[(q, i + 1)] = (d, -s)
    assert got.keys() == want.keys()
    for key, (d, s) in want.items():
        assert got[key][0] == d and abs(got[key][1] - s) < 1e-9


def test_embedding_batches_cover_every_text_once(spark):
    texts = spark.range(1000).select((F.col("id") % 700).cast("string").alias("embed_text"))
    uniq = cp.embed_dedupe(texts)
    b = cp.embedding_batches(uniq, size=50)
    rows = b.collect()
    assert len(rows) == 700 and len({r.content_hash for r in rows}) == 700
    sizes = {}
    for r in rows:
        sizes[r.batch_id] = sizes.get(r.batch_id, 0) + 1
    assert max(sizes.values()) <= 50
    assert sum(r.chunks for r in rows) == 1000
