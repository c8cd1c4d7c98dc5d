"""Retrieval over the active corpus: exact top-k search, context packing and retrieval audits.

A score depends only on the letters of the query and of the document, so both
sides are searched by distinct letter set: of documents with the same letters,
the first k by id are enough. The sets of one size lie in blocks of bounded
length; sizes whose best possible score is too low are never looked at, and
each query keeps only its best sets of a block, so no table of (query,
document) pairs arises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.ranks import floor_rank, values_at_ranks
from callscope.functions.docs import version_key
from callscope.functions.text import collapse_ws_lower
from callscope.functions.vectors import letter_mask, mask_cosine
from callscope.session import reuse

# Letter sets per search block; blocks are the unit a query is scored against.
BLOCK_SIZE = 2048


def nearest(queries: DataFrame, docs: DataFrame, k: int, min_score: float, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The k best documents of every query among those of its ``scope``: scope, qm, rank, doc_id, score.

    ``queries`` has distinct (scope, qm) and ``docs`` has scope, doc_id and m,
    where qm and m are letter masks. Scores that differ by less than 1e-9 tie,
    and ties go by doc_id.
    """
    first = F.row_number().over(Window.partitionBy("scope", "m").orderBy("doc_id"))
    sets = docs.withColumn("_n", first).where((F.col("_n") <= k) & (F.col("m") != 0)).groupBy("scope", "m").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    sets = reuse(sets.withColumn("size", F.bit_count("m")))
    sizes = sets.groupBy("scope", "size").agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("m"), "blocks").cast("int").alias("block")
    blocks = sets.join(sizes, ["scope", "size"]).groupBy("scope", "size", block).agg(F.collect_list(F.struct("m", "ids")).alias("sets"))
    own = F.bit_count("qm")
    # sets of n and q letters share the smaller number at most, so their cosine is at most sqrt(min / max)
    reach = F.least("size", own) / F.greatest("size", own) >= min_score**2 - 1e-9
    asked = queries.where("qm <> 0").join(sizes, "scope").where(reach)
    asked = asked.select("scope", "qm", "size", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def scored(x):
        score = mask_cosine(F.col("qm"), x["m"])
        return F.struct((-F.round(score, 10)).alias("order"), F.get(x["ids"], F.lit(0)).alias("id"), x["ids"].alias("ids"), score.alias("score"))

    best = F.slice(F.array_sort(F.filter(F.transform("sets", scored), lambda x: x["score"] >= min_score)), 1, k)
    met = asked.join(blocks, ["scope", "size", "block"]).select("scope", "qm", best.alias("top"))
    met = met.groupBy("scope", "qm").agg(F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
    each = F.flatten(F.transform("top", lambda x: F.transform(x["ids"], lambda i: F.struct(x["order"].alias("order"), i.alias("id"), x["score"].alias("score")))))
    hits = met.select("scope", "qm", F.posexplode(F.slice(F.array_sort(each), 1, k)).alias("at", "h"))
    return hits.select("scope", "qm", (F.col("at") + 1).cast("bigint").alias("rank"), F.col("h.id").alias("doc_id"), "h.score")


def knn_top_k(queries: DataFrame, docs: DataFrame, k: int = 5, min_score: float = 0.3, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Exact top-k documents per query_text by cosine of letter-presence vectors.

    ``queries`` has query_text; ``docs`` has doc_id and body. Ties in score
    are broken by doc_id ascending; documents under ``min_score`` are not
    returned.
    """
    texts = queries.select("query_text").filter(F.col("query_text").isNotNull()).distinct().withColumn("qm", letter_mask("query_text"))
    every = F.lit("").alias("scope")
    found = nearest(texts.select(every, "qm").distinct(), docs.select(every, "doc_id", letter_mask("body").alias("m")), k, min_score, block_size)
    return texts.join(found, "qm").select("query_text", "rank", "doc_id", "score")


def retrieval_hits(log: DataFrame) -> DataFrame:
    """One row per retrieved document element of the retrieval log."""
    return log.select(
        "retrieval_id", "conversation_id", "retrieved_at", F.explode("retrieved_docs").alias("h")
    ).select("retrieval_id", "conversation_id", "retrieved_at", "h.*")


def context_pack(log: DataFrame, max_chars: int = 8000, min_relevance: float = 0.5) -> DataFrame:
    """Per conversation: ordered hits packed into at most ``max_chars`` characters of snippets.

    Hits below ``min_relevance`` are dropped (a missing score is kept); each
    uuid keeps its best-scored hit; hits are ordered by score desc (missing
    last), uuid asc, and the longest prefix that fits is kept, stopping at
    the first hit that does not fit.
    """
    h = retrieval_hits(log).filter(F.col("relevance_score").isNull() | (F.col("relevance_score") >= min_relevance))
    best = h.groupBy("conversation_id", "uuid").agg(
        F.max_by(F.struct("relevance_score", "snippet"), F.struct(F.col("relevance_score").isNotNull(), F.col("relevance_score"))).alias("_b")
    )
    item = F.struct(
        F.col("_b.relevance_score").isNull().alias("a"),
        (-F.col("_b.relevance_score")).alias("b"),
        F.col("uuid").alias("uuid"),
        F.coalesce(F.length("_b.snippet"), F.lit(0)).cast("bigint").alias("len"),
    )
    per = best.groupBy("conversation_id").agg(F.array_sort(F.collect_list(item)).alias("_hits"))
    init = F.struct(
        F.array().cast("array<string>").alias("docs"), F.lit(0).cast("bigint").alias("chars"), F.lit(False).alias("stop")
    )

    def step(acc, x):
        fits = ~acc.getField("stop") & ((acc.getField("chars") + x.getField("len")) <= max_chars)
        return F.struct(
            F.when(fits, F.concat(acc.getField("docs"), F.array(x.getField("uuid")))).otherwise(acc.getField("docs")).alias("docs"),
            F.when(fits, acc.getField("chars") + x.getField("len")).otherwise(acc.getField("chars")).alias("chars"),
            (acc.getField("stop") | ~fits).alias("stop"),
        )

    packed = per.select("conversation_id", F.aggregate("_hits", init, step).alias("_p"))
    return packed.select("conversation_id", F.col("_p.docs").alias("docs"), F.col("_p.chars").alias("chars"))


def stale_docs(log: DataFrame, active: DataFrame) -> DataFrame:
    """Retrieved uuids that are not in the active corpus, with hit count and last retrieval."""
    h = retrieval_hits(log).filter(F.col("uuid").isNotNull())
    g = h.groupBy("uuid").agg(F.count(F.lit(1)).cast("bigint").alias("hits"), F.max("retrieved_at").alias("last_retrieved_at"))
    return g.join(active.select("uuid"), "uuid", "left_anti")


def doc_retrieval_frequency(log: DataFrame, days: int = 30, k: int = 20) -> DataFrame:
    """Top k documents by retrieval count over the last ``days`` days of the log."""
    last = log.agg(F.max("retrieved_at")).first()[0]
    if last is None:
        return log.sparkSession.createDataFrame([], "rank bigint, doc_id string, retrievals bigint, avg_relevance double")
    lo = F.lit(last) - F.expr(f"INTERVAL {days} DAYS")
    w = log.filter((F.col("retrieved_at") >= lo) & (F.col("retrieved_at") <= F.lit(last)))
    h = retrieval_hits(w).filter(F.col("doc_id").isNotNull())
    g = h.groupBy("doc_id").agg(F.count(F.lit(1)).cast("bigint").alias("retrievals"), F.avg("relevance_score").alias("avg_relevance"))
    top = g.orderBy(F.col("retrievals").desc(), F.col("doc_id").asc()).limit(k)
    r = Window.orderBy(F.col("retrievals").desc(), F.col("doc_id").asc())
    return top.select(F.row_number().over(r).cast("bigint").alias("rank"), "doc_id", "retrievals", "avg_relevance")


def kb_health(log: DataFrame, min_relevance: float = 0.7, max_p95_ms: int = 500) -> DataFrame:
    """Per UTC day: retrievals, empty share, mean relevance and p95 latency, with alerts."""
    d = log.withColumn("day", F.to_date("retrieved_at"))
    base = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("retrievals"),
        F.count_if(F.coalesce(F.size("retrieved_docs"), F.lit(0)) == 0).alias("_empty"),
    )
    rel = retrieval_hits(d).withColumn("day", F.to_date("retrieved_at")).groupBy("day").agg(
        F.avg("relevance_score").alias("avg_relevance")
    )
    p95 = values_at_ranks(d, ["day"], "latency_ms", {"p95_latency_ms": floor_rank(95, 100, 20)}).select("day", "p95_latency_ms")
    j = base.join(rel, "day", "left").join(p95, "day", "left")
    return j.select(
        "day",
        F.col("retrievals").cast("bigint"),
        (F.col("_empty") / F.col("retrievals")).alias("empty_share"),
        "avg_relevance",
        F.col("p95_latency_ms").cast("bigint"),
        (F.col("avg_relevance") < min_relevance).alias("relevance_alert"),
        (F.col("p95_latency_ms") > max_p95_ms).alias("latency_alert"),
    )


def citation_check(analyses: DataFrame, docs: DataFrame) -> DataFrame:
    """Per analysis with citations: count, unresolved citation strings and accuracy.

    A citation reads 'DOC_ID vVERSION ...'; it resolves when (DOC_ID,
    VERSION) is a valid document version of the knowledge base.
    """
    known = docs.filter("valid").select(F.col("doc_id").alias("_d"), F.col("version").alias("_v")).distinct().withColumn("_known", F.lit(True))
    c = analyses.select("analysis_id", F.explode("citations").alias("citation"))
    tok = F.split(F.col("citation"), " ")
    c = c.withColumn("_d", F.when(F.size(tok) >= 2, tok[0])).withColumn("_v", F.when(F.size(tok) >= 2, F.regexp_replace(tok[1], "^v", "")))
    j = c.join(known, ["_d", "_v"], "left")
    bad = F.col("_known").isNull()
    g = j.groupBy("analysis_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("citations"),
        F.count_if(bad).alias("_bad"),
        F.array_sort(F.collect_set(F.when(bad, F.col("citation")))).alias("unresolved"),
    )
    return g.select("analysis_id", "citations", "unresolved", ((F.col("citations") - F.col("_bad")) / F.col("citations")).alias("accuracy"))


USED_DOCS_SCHEMA = "array<struct<doc_id:string,version:string>>"


def used_docs(analyses: DataFrame) -> DataFrame:
    """(analysis_id, conversation_id, doc_id, version) per entry of rag_docs_used; bad JSON = none."""
    parsed = F.coalesce(F.from_json(F.col("rag_docs_used"), USED_DOCS_SCHEMA), F.array().cast(USED_DOCS_SCHEMA))
    return analyses.select("analysis_id", "conversation_id", F.explode(parsed).alias("u")).select(
        "analysis_id", "conversation_id", F.col("u.doc_id").alias("doc_id"), F.col("u.version").alias("version")
    ).filter(F.col("doc_id").isNotNull())


def analyses_outdated_doc(latest: DataFrame, active: DataFrame) -> DataFrame:
    """Current analyses that used a document version other than the active one (or an inactive doc)."""
    u = used_docs(latest)
    a = active.select("doc_id", F.col("version").alias("active_version"))
    j = u.join(a, "doc_id", "left").filter(~F.col("version").eqNullSafe(F.col("active_version")))
    vk = version_key("version")
    return j.groupBy("analysis_id", "doc_id").agg(
        F.max_by("version", F.struct(vk.alias("k"), F.col("version"))).alias("used_version"),
        F.first("active_version").alias("active_version"),
    )


def analyses_using_doc(analyses: DataFrame, doc: str = "POL-001") -> DataFrame:
    """Analyses whose retrieved context used ``doc``, with the sorted distinct versions used."""
    u = used_docs(analyses).filter(F.col("doc_id") == doc)
    return u.groupBy("analysis_id").agg(F.array_sort(F.collect_set("version")).alias("versions"))


def reanalysis_selective(latest: DataFrame, outdated: DataFrame, cut: str = "2025-12-01T00:00:00Z", max_compliance: int = 5) -> DataFrame:
    """Calls to re-analyse: current analysis with low compliance, an outdated policy, run before ``cut``."""
    cut_ts = F.to_timestamp(F.lit(cut))
    cand = latest.filter((F.col("compliance_score") < max_compliance) & (F.col("analyzed_at") < cut_ts))
    return cand.join(outdated.select("analysis_id").distinct(), "analysis_id", "left_semi").select("conversation_id", "analysis_id")


def evidence_check(analyses: DataFrame, transcripts_latest: DataFrame, max_quote: int = 150) -> DataFrame:
    """Status of every evidence quote: no_transcript, bad_turn, too_long, not_found or ok."""
    a = analyses.select("analysis_id", "conversation_id", F.posexplode("assessments").alias("assessment_pos", "a"))
    e = a.select("analysis_id", "conversation_id", "assessment_pos", F.posexplode("a.evidence").alias("evidence_pos", "e")).select(
        "analysis_id",
        "conversation_id",
        "assessment_pos",
        "evidence_pos",
        F.col("e.turn_index").alias("turn_index"),
        F.col("e.quote").alias("quote"),
    )
    t = transcripts_latest.select("conversation_id", F.lit(True).alias("_has"), "turns")
    turns = t.select("conversation_id", F.explode("turns").alias("x")).select(
        "conversation_id", F.col("x.turn_index").alias("turn_index"), F.col("x.text").alias("text")
    ).dropDuplicates(["conversation_id", "turn_index"])
    j = e.join(t.select("conversation_id", "_has"), "conversation_id", "left").join(
        turns.withColumn("_turn", F.lit(True)), ["conversation_id", "turn_index"], "left"
    )
    found = F.contains(collapse_ws_lower("text"), collapse_ws_lower("quote"))
    status = (
        F.when(F.col("_has").isNull(), F.lit("no_transcript"))
        .when(F.col("_turn").isNull(), F.lit("bad_turn"))
        .when(F.length("quote") > max_quote, F.lit("too_long"))
        .when(~F.coalesce(found, F.lit(False)), F.lit("not_found"))
        .otherwise(F.lit("ok"))
    )
    return j.select("analysis_id", F.col("assessment_pos").cast("bigint"), F.col("evidence_pos").cast("bigint"), status.alias("status"))
