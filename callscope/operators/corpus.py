"""Knowledge-base corpus management and retrieval composition.

Lifecycle of document versions, ingest-run statistics, corpus sync,
citations, keyword and hybrid retrieval, reranking, per-call context with a
policy fallback, and de-duplicated embedding batches. Everything joins on
keys (uuid, doc_id, term, query) instead of looking documents up one at a
time; the knowledge base is small next to the call tables, and the query
side grows with calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.docs import version_key
from callscope.operators.chunks import chunk_by_heading
from callscope.operators.kb import STATUSES
from callscope.functions.vectors import letter_mask
from callscope.operators.retrieval import knn_top_k, nearest
from callscope.session import reuse

# Section name used when a document body has no second- or third-level heading.
DEFAULT_SECTION = "General"
# Characters of the body used as snippet when a retrieval hit carries none.
SNIPPET_CHARS = 500
# Policy text used when no document is retrieved for a call.
DEFAULT_POLICY = "No specific policy retrieved. Apply the general conduct and disclosure standards."
# Most texts per embedding request.
EMBED_BATCH = 250
# Words shorter than this are not indexed for keyword retrieval.
MIN_TERM_CHARS = 3

_UUID36 = r"([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})"


def section_of(body: Column) -> Column:
    """Text of the first ``##`` or ``###`` heading of a body, else the default section."""
    h = F.regexp_extract(body, r"(?m)^#{2,3}[ \t]+(.+?)[ \t]*$", 1)
    return F.when(body.isNotNull() & (h != ""), h).otherwise(F.lit(DEFAULT_SECTION))


def uuid_from_uri(uri: Column) -> Column:
    """The 36-character uuid right before ``.txt``/``.md`` at the end of a path, else the file name without extension."""
    u = F.regexp_extract(uri, _UUID36 + r"\.(?:txt|md)$", 1)
    stem = F.regexp_extract(uri, r"([^/]+?)(?:\.[^./]*)?$", 1)
    return F.when(u != "", u).otherwise(stem)


def call_id_from_uri(uri: Column) -> Column:
    """Conversation id of an object path ``scheme://BUCKET/DATE/ID/FILE``: its second-to-last segment."""
    rest = F.regexp_extract(uri, r"^[A-Za-z][A-Za-z0-9+.-]*://(.*)$", 1)
    parts = F.split(rest, "/")
    return F.when((rest != "") & (F.size(parts) >= 4), F.element_at(parts, -2))


def citation_text(doc_id: Column, version: Column, title: Column, section: Column) -> Column:
    """``ID vX (Title) Section: S``; blank parts and the default section are left out."""
    present = lambda c: c.isNotNull() & (F.trim(c) != "")
    return F.concat_ws(
        " ",
        doc_id,
        F.when(present(version), F.concat(F.lit("v"), version)),
        F.when(present(title), F.concat(F.lit("("), title, F.lit(")"))),
        F.when(present(section) & (section != DEFAULT_SECTION), F.concat(F.lit("Section: "), section)),
    )


def kb_stats(docs: DataFrame) -> DataFrame:
    """One row: documents parsed, valid, invalid and valid documents per status."""
    valid = F.col("valid")
    aggs = [F.count(F.lit(1)).alias("documents"), F.count_if(valid).alias("valid"), F.count_if(~valid).alias("invalid")]
    aggs += [F.count_if(valid & (F.col("status") == s)).alias(s) for s in STATUSES]
    aggs.append(F.count_if(valid & ~F.col("status").isin(*STATUSES)).alias("other_status"))
    return docs.agg(*aggs).select(*[F.col(c).cast("bigint") for c in ["documents", "valid", "invalid", *STATUSES, "other_status"]])


def kb_docs_by_type(active: DataFrame) -> DataFrame:
    """Active documents per doc_type."""
    return active.groupBy("doc_type").agg(F.count(F.lit(1)).cast("bigint").alias("documents"))


def doc_list(docs: DataFrame, statuses: list[str] | None = None, doc_types: list[str] | None = None) -> DataFrame:
    """Valid documents filtered by status and type, ordered by doc_type, doc_id and version newest first."""
    d = docs.filter("valid")
    if statuses:
        d = d.filter(F.col("status").isin(*statuses))
    if doc_types:
        d = d.filter(F.col("doc_type").isin(*doc_types))
    k = version_key("version")
    return d.select("doc_type", "doc_id", "version", "status", "title", "uuid", "file_path").orderBy(
        F.col("doc_type").asc_nulls_last(), F.col("doc_id").asc(), k.getField("major").desc(), k.getField("minor").desc(), k.getField("patch").desc(), F.col("file_path").asc()
    )


def ingest_run_stats(actions: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row for an ingest run: files, inserted, updated, skipped, errors and valid documents per status.

    ``actions`` is the output of ``ingest_actions``; ``quarantine`` the invalid files.
    """
    a = actions.agg(
        F.count(F.lit(1)).alias("valid_files"),
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "update").alias("updated"),
        F.count_if(F.col("action") == "skip").alias("skipped"),
        *[F.count_if(F.col("status") == s).alias("status_" + s) for s in STATUSES],
    )
    q = quarantine.agg(F.count(F.lit(1)).alias("errors"))
    j = a.crossJoin(q)
    return j.select(
        (F.col("valid_files") + F.col("errors")).cast("bigint").alias("files"),
        *[F.col(c).cast("bigint") for c in ["inserted", "updated", "skipped", "errors", *["status_" + s for s in STATUSES]]],
    )


def sync_active_docs(corpus: DataFrame, active: DataFrame) -> DataFrame:
    """Changes that make a retrieval corpus (uuid, checksum) equal to the active documents.

    add: active uuid missing from the corpus; replace: present with another
    checksum; remove: corpus uuid no longer active.
    """
    a = active.select("uuid", F.col("checksum").alias("_new"))
    c = corpus.select("uuid", F.col("checksum").alias("_old"))
    j = a.join(c, "uuid", "full")
    action = (
        F.when(F.col("_old").isNull() & F.col("_new").isNotNull(), F.lit("add"))
        .when(F.col("_new").isNull(), F.lit("remove"))
        .when(F.col("_old") != F.col("_new"), F.lit("replace"))
    )
    return j.select("uuid", action.alias("action")).filter(F.col("action").isNotNull())


def full_refresh(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Document table after a full refresh: every stored row superseded, then every parsed valid document inserted as read."""
    old = stored.join(parsed.select("uuid"), "uuid", "left_anti").withColumn("status", F.lit("superseded"))
    return old.unionByName(parsed.select(*stored.columns))


def doc_lifecycle(events: DataFrame) -> DataFrame:
    """Status of every (doc_id, version) after applying lifecycle events in time order.

    ``events`` has doc_id, version, action (add / rollback / retire) and at.
    The active version is the one of the latest add or rollback, unless a
    later retire names it; other versions that were added become superseded,
    retired ones retired. Exactly one version per document is active at most.
    """
    e = events.select("doc_id", "version", F.lower("action").alias("action"), "at")
    order = F.struct("at", "version")
    activating = e.filter(F.col("action").isin("add", "rollback")).groupBy("doc_id").agg(
        F.max_by("version", order).alias("_cand"), F.max("at").alias("_cand_at")
    )
    retired = e.filter(F.col("action") == "retire").groupBy("doc_id", "version").agg(F.max("at").alias("_ret_at"))
    cand = activating.join(retired.withColumnRenamed("version", "_cand"), ["doc_id", "_cand"], "left").select(
        "doc_id", F.when(F.col("_ret_at").isNull() | (F.col("_ret_at") < F.col("_cand_at")), F.col("_cand")).alias("active_version")
    )
    versions = e.groupBy("doc_id", "version").agg(F.max(F.col("action") == "retire").alias("_r"), F.max("at").alias("last_event_at"))
    j = versions.join(cand, "doc_id", "left").join(retired.select("doc_id", "version", "_ret_at"), ["doc_id", "version"], "left")
    status = (
        F.when(F.col("version") == F.col("active_version"), F.lit("active"))
        .when(F.col("_ret_at").isNotNull(), F.lit("retired"))
        .otherwise(F.lit("superseded"))
    )
    return j.select("doc_id", "version", status.alias("status"), "last_event_at")


def enrich_hits(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Retrieval hits joined with their document version by uuid: id, version, title, type and a snippet.

    A hit without a snippet gets the first characters of the document body;
    hits of unknown uuids keep their own fields and ``known`` is false.
    """
    d = docs.select(
        "uuid", F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), "title", "doc_type", F.substring("body", 1, SNIPPET_CHARS).alias("_body_snip")
    )
    j = hits.join(d, "uuid", "left")
    blank = F.col("snippet").isNull() | (F.trim("snippet") == "")
    return j.select(
        *[c for c in hits.columns if c not in ("doc_id", "version", "snippet")],
        F.coalesce("_doc_id", "doc_id").alias("doc_id"),
        F.coalesce("_version", "version").alias("version"),
        "title",
        "doc_type",
        F.when(blank, F.col("_body_snip")).otherwise(F.col("snippet")).alias("snippet"),
        F.col("_doc_id").isNotNull().alias("known"),
    )


def hydrate_chunks(ids: DataFrame, chunks: DataFrame) -> DataFrame:
    """Chunk rows for a set of chunk ids (a semi-join; unknown ids drop out)."""
    return chunks.join(ids.select("chunk_id").distinct(), "chunk_id", "left_semi")


def _terms(text: Column) -> Column:
    words = F.split(F.lower(F.regexp_replace(text, r"[^A-Za-z0-9]+", " ")), " ")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= MIN_TERM_CHARS))


def keyword_retrieve(queries: DataFrame, docs: DataFrame, k: int = 5) -> DataFrame:
    """Top-k documents per query_text by IDF-weighted share of the query's terms found in the document.

    Terms found in every document carry no weight and are not joined, so the
    term join only pairs queries with documents that share informative terms.
    """
    n = docs.agg(F.count(F.lit(1)).cast("double").alias("_n"))
    dt = docs.select("doc_id", F.explode(_terms(F.col("body"))).alias("term")).distinct()
    df = dt.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    idf = df.crossJoin(F.broadcast(n)).select("term", F.log((F.col("_n") + 1.0) / (F.col("_df") + 1.0)).alias("idf")).filter(F.col("idf") > 0)
    q = queries.select("query_text").filter(F.col("query_text").isNotNull()).distinct()
    qt = q.select("query_text", F.explode(_terms(F.col("query_text"))).alias("term")).join(idf, "term")
    total = qt.groupBy("query_text").agg(F.sum("idf").alias("_tot"))
    m = qt.join(dt, "term").groupBy("query_text", "doc_id").agg(F.sum("idf").alias("_hit"))
    s = m.join(total, "query_text").select("query_text", "doc_id", (F.col("_hit") / F.col("_tot")).alias("score"))
    w = Window.partitionBy("query_text").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return s.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k).select("query_text", "rank", "doc_id", "score")


def hybrid_retrieve(queries: DataFrame, docs: DataFrame, k: int = 5, min_score: float = 0.3) -> DataFrame:
    """Keyword and vector results merged: per (query, document) the better score, then the top k (ties: doc_id)."""
    v = knn_top_k(queries, docs, k=k, min_score=min_score).withColumn("source", F.lit("vector"))
    kw = keyword_retrieve(queries, docs, k=k).withColumn("source", F.lit("keyword"))
    u = v.unionByName(kw)
    best = u.groupBy("query_text", "doc_id").agg(
        F.max("score").alias("score"), F.array_sort(F.collect_set("source")).alias("sources")
    )
    w = Window.partitionBy("query_text").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return best.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k).select("query_text", "rank", "doc_id", "score", "sources")


def rerank(hits: DataFrame, docs: DataFrame, k_in: int = 10, k_out: int = 3, weight: float = 0.5) -> DataFrame:
    """Re-score each query's first ``k_in`` hits and keep ``k_out``.

    New score = (1 - weight) x first-stage score + weight x share of the
    query's terms found in the document's title and first section heading.
    """
    top = hits.filter(F.col("rank") <= k_in)
    d = docs.select("doc_id", _terms(F.concat_ws(" ", F.col("title"), section_of(F.col("body")))).alias("_dt"))
    j = top.join(d, "doc_id", "left").withColumn("_qt", _terms(F.col("query_text")))
    overlap = F.when(F.size("_qt") > 0, F.size(F.array_intersect("_qt", F.coalesce("_dt", F.array().cast("array<string>")))) / F.size("_qt")).otherwise(F.lit(0.0))
    s = j.withColumn("rerank_score", (1 - weight) * F.col("score") + weight * overlap)
    w = Window.partitionBy("query_text").orderBy(F.col("rerank_score").desc(), F.col("doc_id").asc())
    return s.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k_out).select(
        "query_text", "rank", "doc_id", "score", "rerank_score"
    )


def retrieved_sections(topics: DataFrame, active: DataFrame, k: int = 3, min_score: float = 0.3) -> DataFrame:
    """The best sections of active documents for every (conversation_id, topic), with their score and where they come from."""
    chunks = reuse(chunk_by_heading(active).join(active.select("doc_id", "title"), "doc_id"))
    units = chunks.select(F.col("chunk_id").alias("doc_id"), F.col("text").alias("body"))
    hits = knn_top_k(topics.select(F.col("topic").alias("query_text")).distinct(), units, k=k, min_score=min_score)
    found = hits.select(F.col("query_text").alias("topic"), F.col("doc_id").alias("chunk_id"), "score").join(chunks, "chunk_id")
    return topics.select("conversation_id", "topic").join(found, "topic")


def context_for_call(topics: DataFrame, active: DataFrame, k: int = 3, min_score: float = 0.3, max_chars: int = 8000) -> DataFrame:
    """Per call: retrieve sections for each topic and pack them."""
    return pack_sections(retrieved_sections(topics, active, k, min_score), max_chars)


def pack_sections(sections: DataFrame, max_chars: int = 8000) -> DataFrame:
    """Per call of ``retrieved_sections``: keep each document's best section, pack them in full and cite them.

    Hits are ordered by score desc, doc_id asc; packing keeps the longest
    prefix that fits ``max_chars`` (stopping at the first hit that does not).
    """
    best = F.struct("score", "chunk_id")
    per = (
        sections.groupBy("conversation_id", "doc_id")
        .agg(F.max("score").alias("score"), F.max_by(F.struct("version", "title", "heading_path", "text"), best).alias("_c"))
        .select("conversation_id", "doc_id", "score", "_c.*")
    )
    cite = citation_text(F.col("doc_id"), F.col("version"), F.col("title"), F.col("heading_path"))
    item = F.struct(
        (-F.col("score")).alias("s"), F.col("doc_id").alias("doc_id"), F.col("version").alias("version"), F.col("text").alias("snippet"), cite.alias("citation")
    )
    g = per.groupBy("conversation_id").agg(F.array_sort(F.collect_list(item)).alias("_h"))
    init = F.struct(F.array().cast("array<string>").alias("cites"), F.array().cast("array<struct<doc_id:string,version:string>>").alias("used"), F.lit("").alias("text"), F.lit(False).alias("stop"))

    def step(acc, x):
        piece = F.concat(F.lit("["), x.getField("citation"), F.lit("] "), F.coalesce(x.getField("snippet"), F.lit("")), F.lit("\n"))
        fits = ~acc.getField("stop") & ((F.length(acc.getField("text")) + F.length(piece)) <= max_chars)
        return F.struct(
            F.when(fits, F.concat(acc.getField("cites"), F.array(x.getField("citation")))).otherwise(acc.getField("cites")).alias("cites"),
            F.when(fits, F.concat(acc.getField("used"), F.array(F.struct(x.getField("doc_id").alias("doc_id"), x.getField("version").alias("version")))))
            .otherwise(acc.getField("used"))
            .alias("used"),
            F.when(fits, F.concat(acc.getField("text"), piece)).otherwise(acc.getField("text")).alias("text"),
            (acc.getField("stop") | ~fits).alias("stop"),
        )

    packed = g.select("conversation_id", F.aggregate("_h", init, step).alias("_p"))
    return packed.select("conversation_id", F.col("_p.text").alias("context"), F.col("_p.cites").alias("citations"), F.col("_p.used").alias("used_docs"))


def audit_hit(score: Column, snippet: Column, section: Column) -> Column:
    """One retrieved document of a retrieval audit row."""
    parts = {"uuid": F.col("uuid"), "doc_id": F.col("doc_id"), "version": F.col("version"), "section": section}
    return F.struct(*(c.alias(n) for n, c in parts.items()), F.substring(snippet, 1, SNIPPET_CHARS).alias("snippet"), score.alias("relevance_score"))


def context_audit(sections: DataFrame, active: DataFrame) -> DataFrame:
    """The rows of ``retrieved_sections`` as audit rows: per call and topic what was found, best first."""
    hit = audit_hit(F.col("score"), F.col("text"), F.col("heading_path"))
    found = sections.join(active.select("doc_id", "uuid"), "doc_id").groupBy("conversation_id", F.col("topic").alias("query_text"))
    found = found.agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "chunk_id", hit.alias("h")))).alias("hits"))
    return found.select("conversation_id", "query_text", F.transform("hits", lambda x: x["h"]).alias("retrieved_docs"))


def retrieval_audit(
    topics: DataFrame, active: DataFrame, k: int = 5, min_score: float = 0.3, doc_types: list[str] | None = None
) -> DataFrame:
    """What a search for every topic finds in the documents it may use: one row per topic with a hit.

    ``topics`` has distinct (conversation_id, query_text, business_line). A
    topic searches the documents that list its business line, or all if it has
    none, and of these only the ``doc_types``, if given. The k best of the
    permitted documents are kept, best first.
    """
    docs = active if doc_types is None else active.where(F.col("doc_type").isin(*doc_types))
    # a document is searched once under each of its lines and once under none; a prefix keeps these apart from any line's name
    lines = F.transform(F.array_distinct(F.coalesce("business_lines", F.array().cast("array<string>"))), lambda x: F.concat(F.lit("line "), x))
    scopes = F.explode(F.array_append(F.array_compact(lines), "all")).alias("scope")
    asked = topics.select(
        "conversation_id",
        "query_text",
        "business_line",
        F.coalesce(F.concat(F.lit("line "), "business_line"), F.lit("all")).alias("scope"),
        letter_mask("query_text").alias("qm"),
    )
    units = docs.select("doc_id", letter_mask("body").alias("m"), scopes)
    about = docs.select("doc_id", "uuid", "version", F.substring("body", 1, SNIPPET_CHARS).alias("snippet"), section_of(F.col("body")).alias("section"))
    found = nearest(asked.select("scope", "qm").distinct(), units, k, min_score).join(about, "doc_id")
    hits = found.groupBy("scope", "qm").agg(
        F.sort_array(F.collect_list(F.struct("rank", audit_hit(F.col("score"), F.col("snippet"), F.col("section")).alias("h")))).alias("hits")
    )
    docs_found = F.transform("hits", lambda x: x["h"]).alias("retrieved_docs")
    return asked.join(hits, ["scope", "qm"]).select("conversation_id", "query_text", "business_line", docs_found)


def policy_fallback(calls: DataFrame, context: DataFrame, use_fallback: bool = True, default_text: str = DEFAULT_POLICY) -> DataFrame:
    """Every call with its context; a call without retrieved context gets the default policy text
    (``fallback_used``) or, with fallback off, status NEEDS_REVIEW."""
    j = calls.select("conversation_id").distinct().join(context, "conversation_id", "left")
    missing = F.col("context").isNull() | (F.col("context") == "")
    if use_fallback:
        ctx = F.when(missing, F.lit(default_text)).otherwise(F.col("context"))
        status = F.lit("READY")
    else:
        ctx = F.when(~missing, F.col("context"))
        status = F.when(missing, F.lit("NEEDS_REVIEW")).otherwise(F.lit("READY"))
    return j.select(
        "conversation_id",
        ctx.alias("context"),
        F.coalesce("citations", F.array().cast("array<string>")).alias("citations"),
        (missing & F.lit(use_fallback)).alias("fallback_used"),
        status.alias("status"),
    )


def embed_dedupe(chunks: DataFrame, text_col: str = "embed_text") -> DataFrame:
    """Distinct texts to embed (by content hash) with how many chunks reuse each embedding."""
    h = chunks.select(F.sha2(F.col(text_col), 256).alias("content_hash"), F.col(text_col).alias("text"))
    return h.groupBy("content_hash").agg(F.first("text").alias("text"), F.count(F.lit(1)).cast("bigint").alias("chunks"))


def embedding_batches(unique: DataFrame, size: int = EMBED_BATCH) -> DataFrame:
    """Assign each distinct text to a request batch of at most ``size`` texts.

    Texts are spread over hash buckets (about half a batch each on average)
    and numbered within their bucket, so batches form in parallel without a
    global ordering.
    """
    nb = unique.agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) * 2.0 / F.lit(size))).cast("bigint").alias("_buckets"))
    b = unique.crossJoin(F.broadcast(nb)).withColumn("_bucket", F.pmod(F.xxhash64("content_hash"), F.col("_buckets"))).drop("_buckets")
    w = Window.partitionBy("_bucket").orderBy("content_hash")
    r = b.withColumn("_rn", F.row_number().over(w) - 1)
    return r.select(
        "content_hash", "text", "chunks", F.concat_ws("-", F.col("_bucket").cast("string"), F.floor(F.col("_rn") / size).cast("string")).alias("batch_id")
    )


def doc_get(docs: DataFrame, doc_id: str, version: str | None = None) -> DataFrame:
    """Valid versions of one document, or one (doc_id, version)."""
    d = docs.filter(F.col("valid") & (F.col("doc_id") == doc_id))
    return d if version is None else d.filter(F.col("version") == version)
