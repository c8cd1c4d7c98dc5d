"""Knowledge-base ingest, metadata validation and the active corpus against a plain Python reading of the same rules."""

import hashlib
import re
import uuid

from callscope.operators import kb
from callscope.plans import jobs
from callscope.sources.tables import Tables

FRONT = re.compile(r"^---[ \t]*\r?\n(.*?)\r?\n---[ \t]*(?:\r?\n(.*))?$", re.S)
TYPES = {"policy", "coaching", "example", "external"}
STATUSES = {"active", "superseded", "retired", "deleted", "draft"}


def _parse(content):
    m = FRONT.search(content)
    if not m:
        return None
    fields = {}
    for line in re.split(r"\r?\n", m.group(1)):
        if ":" not in line:
            continue
        k, v = line.split(":", 1)
        k, v = k.strip(" "), v.strip(" ")
        if k and k not in fields:
            fields[k] = v
    return fields


def _errors(f):
    if f is None:
        return ["no_front_matter"]
    e = set()
    missing = lambda k: not f.get(k)
    if missing("doc_id"):
        e.add("missing_doc_id")
    elif not re.fullmatch(r"[A-Z]+-\d+", f["doc_id"], re.ASCII):
        e.add("bad_doc_id")
    if missing("title"):
        e.add("missing_title")
    if missing("version"):
        e.add("missing_version")
    elif not re.fullmatch(r"\d+\.\d+\.\d+", f["version"], re.ASCII):
        e.add("bad_version")
    if f.get("doc_type") not in TYPES:
        e.add("bad_doc_type")
    if f.get("status") not in STATUSES:
        e.add("bad_status")
    if f.get("status") == "superseded" and missing("superseded_by"):
        e.add("superseded_without_successor")
    return sorted(e)


def _markdown(rows):
    seen = {}
    for r in rows:
        base = r.file_path.split("/")[-1].lower()
        if r.file_path.endswith(".md") and base not in ("readme.md", "changelog.md", "license.md"):
            seen[(r.scan_id, r.file_path)] = r
    return seen


def test_kb_jobs_match_python(spark, sf001):
    files = Tables(spark, sf001).kb_files.collect()
    md = _markdown(files)
    want_errors = {(s, p): _errors(_parse(r.content)) for (s, p), r in md.items()}
    got_errors = {(r.scan_id, r.file_path): list(r.errors) for r in jobs.validate_kb_metadata(spark, sf001).collect()}
    assert got_errors == want_errors

    latest = max(r.scan_id for r in files)
    ingest = {}
    for (s, p), r in md.items():
        f = _parse(r.content)
        if s == latest and not set(_errors(f)) - {"superseded_without_successor"}:
            u = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{p}:{f['version']}"))
            ingest[u] = (p, f["doc_id"], f["version"], f["doc_type"], f["status"], f["title"], hashlib.sha256(r.content.encode("utf-8")).hexdigest())
    got = {r.uuid: (r.file_path, r.doc_id, r.version, r.doc_type, r.status, r.title, r.checksum) for r in jobs.kb_ingest(spark, sf001).collect()}
    assert got == ingest

    best = {}
    for u, (p, doc, ver, typ, status, title, _) in ingest.items():
        if status != "active":
            continue
        key = (tuple(-int(x) for x in ver.split(".")), p)
        if doc not in best or key < best[doc][0]:
            best[doc] = (key, (ver, u, typ, title))
    got_active = {r.doc_id: (r.version, r.uuid, r.doc_type, r.title) for r in jobs.active_docs(spark, sf001).collect()}
    assert got_active == {d: v for d, (_, v) in best.items()}


def _latest_valid(files):
    md = _markdown(files)
    latest = max(r.scan_id for r in files)
    out = []
    for (s, p), r in md.items():
        f = _parse(r.content)
        if s == latest and not set(_errors(f)) - {"superseded_without_successor"}:
            out.append((p, f))
    return out


def _vk(v):
    return tuple(int(x) for x in v.split("."))


def test_history_expiry_stale_and_citations_match_python(spark, sf001):
    import datetime as dt

    t = Tables(spark, sf001)
    files = t.kb_files.collect()
    docs = _latest_valid(files)

    per_version = {}
    for p, f in sorted(docs):
        per_version.setdefault((f["doc_id"], f["version"]), (f["status"], str(uuid.uuid5(uuid.NAMESPACE_URL, f"{p}:{f['version']}"))))
    want_hist = {}
    for doc in {d for d, _ in per_version}:
        vs = sorted((v for d, v in per_version if d == doc), key=lambda v: (tuple(-x for x in _vk(v)), v))
        for i, v in enumerate(vs):
            want_hist[(doc, v)] = (i + 1, *per_version[(doc, v)])
    got_hist = {(r.doc_id, r.version): (r["rank"], r.status, r.uuid) for r in jobs.doc_history(spark, sf001).collect()}
    assert got_hist == want_hist

    def expiry(f):
        try:
            return dt.date.fromisoformat(f.get("expiry_date", ""))
        except ValueError:
            return None

    active = {r.doc_id: r for r in jobs.active_docs(spark, sf001).collect()}
    as_of = dt.date(2025, 12, 31)
    want_gap = {}
    for p, f in docs:
        if f["doc_id"] in active and f["version"] == active[f["doc_id"]].version and p == next(
            q for q, g in sorted(docs) if g["doc_id"] == f["doc_id"] and g["version"] == f["version"] and g["status"] == "active"
        ):
            e = expiry(f)
            if e is not None and e < as_of:
                others = [g for q, g in docs if g["doc_id"] == f["doc_id"] and g["status"] == "active" and q != p and (expiry(g) is None or expiry(g) >= as_of)]
                if not others:
                    want_gap[f["doc_id"]] = e
    got_gap = {r.doc_id: r.expiry_date for r in jobs.kb_expired_gap(spark, sf001).collect()}
    assert got_gap == want_gap

    active_uuids = {r.uuid for r in active.values()}
    stale = {}
    for r in t.retrieval_log.collect():
        for d in r.retrieved_docs or []:
            if d.uuid is not None and d.uuid not in active_uuids:
                n, last = stale.get(d.uuid, (0, None))
                stale[d.uuid] = (n + 1, r.retrieved_at if last is None or r.retrieved_at > last else last)
    got_stale = {r.uuid: (r.hits, r.last_retrieved_at) for r in jobs.stale_docs(spark, sf001).collect()}
    assert got_stale == stale

    known = {(f["doc_id"], f["version"]) for _, f in docs}
    want_cit = {}
    for r in t.coach_analyses.collect():
        cits = [c for c in (r.citations or [])]
        if not cits:
            continue
        bad = []
        for c in cits:
            parts = (c or "").split(" ")
            ok = len(parts) >= 2 and (parts[0], parts[1][1:] if parts[1].startswith("v") else parts[1]) in known
            if not ok:
                bad.append(c)
        want_cit[r.analysis_id] = (len(cits), sorted(set(x for x in bad if x is not None)), (len(cits) - len(bad)) / len(cits))
    got_cit = {r.analysis_id: (r.citations, list(r.unresolved), r.accuracy) for r in jobs.citation_check(spark, sf001).collect()}
    assert got_cit.keys() == want_cit.keys()
    for k, v in want_cit.items():
        assert got_cit[k][0] == v[0] and got_cit[k][1] == v[1] and abs(got_cit[k][2] - v[2]) < 1e-12, (k, got_cit[k], v)


def test_document_use_queries_match_python(spark, sf001):
    import datetime as dt
    import json

    t = Tables(spark, sf001)
    rows = t.coach_analyses.collect()

    def used(r):
        try:
            arr = json.loads(r.rag_docs_used) if r.rag_docs_used is not None else []
        except ValueError:
            return []
        if not isinstance(arr, list):
            return []
        return [(d.get("doc_id"), d.get("version")) for d in arr if isinstance(d, dict) and d.get("doc_id") is not None]

    want_using = {}
    for r in rows:
        vs = sorted({v for d, v in used(r) if d == "POL-001" and v is not None})
        if any(d == "POL-001" for d, _ in used(r)):
            want_using[r.analysis_id] = vs
    got_using = {r.analysis_id: [v for v in r.versions] for r in jobs.analyses_using_doc(spark, sf001).collect()}
    assert got_using == want_using

    cur = {}
    for r in rows:
        k = (r.analyzed_at, r.analysis_id)
        if r.conversation_id not in cur or k > (cur[r.conversation_id].analyzed_at, cur[r.conversation_id].analysis_id):
            cur[r.conversation_id] = r
    active = {r.doc_id: r.version for r in jobs.active_docs(spark, sf001).collect()}

    def vkey(v):
        parts = v.split(".") if v else []
        num = tuple(int(x) for x in parts) if len(parts) == 3 and all(x.isdigit() for x in parts) else None
        return (num is not None, num or (), v or "")

    want_out = {}
    for r in cur.values():
        for d, v in used(r):
            a = active.get(d)
            if v != a:
                key = (r.analysis_id, d)
                if key not in want_out or vkey(v) > vkey(want_out[key][0]):
                    want_out[key] = (v, a)
    got_out = {(r.analysis_id, r.doc_id): (r.used_version, r.active_version) for r in jobs.analyses_outdated_doc(spark, sf001).collect()}
    assert got_out == want_out

    cut = dt.datetime(2025, 12, 1)
    outdated_ids = {a for a, _ in want_out}
    want_re = {
        r.conversation_id: r.analysis_id
        for r in cur.values()
        if r.compliance_score is not None and r.compliance_score < 5 and r.analyzed_at < cut and r.analysis_id in outdated_ids
    }
    got_re = {r.conversation_id: r.analysis_id for r in jobs.reanalysis_selective(spark, sf001).collect()}
    assert got_re == want_re


def test_policy_as_of_matches_python(spark, sf001):
    import datetime as dt

    t = Tables(spark, sf001)
    docs = _latest_valid(t.kb_files.collect())

    def lst(v):
        if v is None:
            return []
        inner = re.sub(r"\]\s*$", "", re.sub(r"^\s*\[", "", v))
        return [x.strip(" ") for x in inner.split(",") if x.strip(" ") != ""]

    pols = []
    for _, f in docs:
        if f["doc_type"] != "policy" or f["status"] not in ("active", "superseded"):
            continue
        try:
            eff = dt.date.fromisoformat(f.get("effective_date", ""))
        except ValueError:
            continue
        pols.append((f["doc_id"], f["version"], eff, set(lst(f.get("business_lines"))), set(lst(f.get("queues")))))

    latest = {}
    for r in t.call_metadata.collect():
        key = (r.conversation_id or "").strip(" ").lower()
        if key and (key not in latest or r.file_uri > latest[key].file_uri):
            latest[key] = r
    want = {}
    for k, r in latest.items():
        when = r.ended_at or r.started_at
        best = None
        if when is not None:
            d = when.date()
            for doc, ver, eff, bls, qs in pols:
                if eff <= d and r.business_line in bls and r.queue in qs:
                    cand = ((-eff.toordinal(), tuple(-int(x) for x in ver.split(".")), doc), doc, ver)
                    if best is None or cand[0] < best[0]:
                        best = cand
        want[k] = (best[1], best[2], True) if best else ("DEFAULT", None, False)
    got = {r.conversation_id: (r.doc_id, r.version, r.matched) for r in jobs.policy_as_of(spark, sf001).collect()}
    assert got == want


def test_knn_top_k_matches_python_on_the_tables(spark, sf001):
    import math

    t = Tables(spark, sf001)
    kb_active = jobs.active_docs(spark, sf001)
    bodies = {r.doc_id: r.body for r in kb.active_docs(kb.scan_documents(t.kb_files)).collect()}
    assert set(bodies) == {r.doc_id for r in kb_active.collect()}

    def letters(s):
        low = (s or "").lower()
        return {c for c in "abcdefghijklmnopqrstuvwxyz" if c in low}

    want = {}
    for (q,) in t.retrieval_log.select("query_text").distinct().collect():
        if q is None:
            continue
        ql = letters(q)
        scored = []
        for d, body in bodies.items():
            dl = letters(body)
            s = 0.0 if not ql or not dl else len(ql & dl) / math.sqrt(len(ql) * len(dl))
            if s >= 0.3:
                scored.append((-s, d))
        for i, (s, d) in enumerate(sorted(scored)[:5]):
            want[(q, i + 1)] = (d, -s)
    got = {(r.query_text, r["rank"]): (r.doc_id, r.score) for r in jobs.knn_top_k(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, (d, s) in want.items():
        assert got[k][0] == d and abs(got[k][1] - s) < 1e-12
