"""Policy knowledge base: ingest, validation, versions, change detection and the active corpus.

``kb_files`` holds the markdown files of the knowledge-base folder as seen
by successive scans. Parsing is column expressions (``callscope.functions.docs``);
every per-document decision (latest version, one active version per
document) is a grouped ``max_by``/``min_by`` or a window over one document's
versions, which stays small however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.docs import checksum, front_matter, header_list, header_pairs, header_value, uuid5, version_key

# Base names that are folder notes, not documents (compared case-insensitively).
EXCLUDED_NAMES = ("readme.md", "changelog.md", "license.md")
DOC_TYPES = ("policy", "coaching", "example", "external")
STATUSES = ("active", "superseded", "retired", "deleted", "draft")
DOC_ID_PATTERN = r"^[A-Z]+-\d+$"
VERSION_PATTERN = r"^\d+\.\d+\.\d+$"
HEADER_FIELDS = [
    "doc_id",
    "doc_type",
    "title",
    "version",
    "status",
    "business_lines",
    "queues",
    "regions",
    "author",
    "approved_by",
    "effective_date",
    "expiry_date",
    "last_reviewed",
    "superseded_by",
]


def markdown_files(files: DataFrame) -> DataFrame:
    """Markdown documents only: ``*.md`` paths other than README/CHANGELOG/LICENSE; copies once."""
    base = F.lower(F.element_at(F.split("file_path", "/"), -1))
    return files.filter(F.col("file_path").endswith(".md") & ~base.isin(*EXCLUDED_NAMES)).dropDuplicates(["scan_id", "file_path"])


def parse_documents(files: DataFrame) -> DataFrame:
    """Split each markdown file into header fields and body, with uuid, checksum and error codes."""
    fm = front_matter("content")
    df = files.withColumn("_fm", fm).withColumn("_pairs", header_pairs(F.col("_fm.header")))
    fields = {f: F.when(F.col("_fm.has"), header_value(F.col("_pairs"), f)) for f in HEADER_FIELDS}
    df = df.withColumns(fields)
    df = df.withColumns(
        {
            "has_front_matter": F.col("_fm.has"),
            "body": F.col("_fm.body"),
            "business_lines": header_list(F.col("business_lines")),
            "queues": header_list(F.col("queues")),
            "regions": header_list(F.col("regions")),
            "effective_date": F.try_to_date(F.col("effective_date"), "yyyy-MM-dd"),
            "expiry_date": F.try_to_date(F.col("expiry_date"), "yyyy-MM-dd"),
            "uuid": uuid5(F.concat_ws(":", F.col("file_path"), F.col("version"))),
            "checksum": checksum("content"),
        }
    )
    df = df.withColumn("errors", document_errors())
    # a missing successor is reported but keeps no document out
    return df.withColumn("valid", F.size(F.array_remove("errors", "superseded_without_successor")) == 0).drop("_fm", "_pairs")


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def document_errors() -> Column:
    """Sorted distinct front-matter error codes (only no_front_matter when the header is absent)."""
    has = F.col("has_front_matter")
    items = [
        (~has, "no_front_matter"),
        (has & _missing("doc_id"), "missing_doc_id"),
        (has & ~_missing("doc_id") & ~F.col("doc_id").rlike(DOC_ID_PATTERN), "bad_doc_id"),
        (has & _missing("title"), "missing_title"),
        (has & _missing("version"), "missing_version"),
        (has & ~_missing("version") & ~F.col("version").rlike(VERSION_PATTERN), "bad_version"),
        (has & ~F.coalesce(F.col("doc_type").isin(*DOC_TYPES), F.lit(False)), "bad_doc_type"),
        (has & ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), "bad_status"),
        (has & (F.col("status") == "superseded") & _missing("superseded_by"), "superseded_without_successor"),
    ]
    arr = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(code)) for c, code in items])
    return F.array_sort(F.array_distinct(F.array_compact(arr)))


def latest_scan_id(files: DataFrame) -> int:
    """The largest scan id (a single aggregate value)."""
    return files.agg(F.max("scan_id")).first()[0]


def scan_documents(files: DataFrame, scan: int | None = None) -> DataFrame:
    """Parsed markdown documents of one scan (default: the latest)."""
    scan = latest_scan_id(files) if scan is None else scan
    return parse_documents(markdown_files(files.filter(F.col("scan_id") == F.lit(scan))))


def validate_kb_metadata(files: DataFrame) -> DataFrame:
    """Front-matter error codes of every markdown file of every scan."""
    return parse_documents(markdown_files(files)).select("scan_id", "file_path", "errors")


INGEST_COLUMNS = ["uuid", "file_path", "doc_id", "version", "doc_type", "status", "title", "checksum"]


def kb_ingest(files: DataFrame, scan: int | None = None) -> DataFrame:
    """Valid documents of a scan with uuid and checksum: the rows to upsert into the document table."""
    return scan_documents(files, scan).filter("valid").select(*INGEST_COLUMNS)


def kb_quarantine(files: DataFrame, scan: int | None = None) -> DataFrame:
    """Invalid documents of a scan with their error codes (the ingest run continues without them)."""
    return scan_documents(files, scan).filter(~F.col("valid")).select("scan_id", "file_path", "errors")


def ingest_actions(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert decision per uuid: insert (new), update (checksum changed) or skip (unchanged)."""
    s = stored.select("uuid", F.col("checksum").alias("_stored_checksum"))
    j = parsed.join(s, "uuid", "left")
    action = (
        F.when(F.col("_stored_checksum").isNull(), F.lit("insert"))
        .when(F.col("_stored_checksum") != F.col("checksum"), F.lit("update"))
        .otherwise(F.lit("skip"))
    )
    return j.withColumn("action", action).drop("_stored_checksum")


def detect_doc_changes(files: DataFrame, old_scan: int = 1, new_scan: int = 2) -> DataFrame:
    """new / deleted / updated / unchanged per markdown path between two scans."""
    md = markdown_files(files)

    def side(scan, name):
        s = md.filter(F.col("scan_id") == scan)
        return s.groupBy("file_path").agg(F.max_by(checksum("content"), F.col("modified_at")).alias(name))

    j = side(old_scan, "_old").join(side(new_scan, "_new"), "file_path", "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_new").isNull(), F.lit("deleted"))
        .when(F.col("_old") != F.col("_new"), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select("file_path", change.alias("change"))


def _version_order() -> list[Column]:
    return [F.col("_vk.major").desc(), F.col("_vk.minor").desc(), F.col("_vk.patch").desc(), F.col("file_path").asc()]


def active_docs(docs: DataFrame) -> DataFrame:
    """The retrieval corpus: per doc_id the greatest active version (ties: smallest path)."""
    act = docs.filter(F.col("valid") & (F.col("status") == "active")).withColumn("_vk", version_key("version"))
    rec = F.struct("doc_id", "version", "uuid", "doc_type", "title", "file_path", "body", "expiry_date", "business_lines")
    order = F.struct(
        (-F.col("_vk.major")).alias("a"), (-F.col("_vk.minor")).alias("b"), (-F.col("_vk.patch")).alias("c"), F.col("file_path")
    )
    return act.groupBy("doc_id").agg(F.min_by(rec, order).alias("_r")).select("_r.*")


def doc_history(docs: DataFrame) -> DataFrame:
    """All versions per document, newest first, with status and uuid of each version."""
    v = docs.filter("valid").withColumn("_vk", version_key("version"))
    one = v.groupBy("doc_id", "version").agg(
        F.min_by(F.struct("status", "uuid", "_vk"), F.col("file_path")).alias("_r")
    ).select("doc_id", "version", "_r.status", "_r.uuid", "_r._vk")
    w = Window.partitionBy("doc_id").orderBy(F.col("_vk.major").desc(), F.col("_vk.minor").desc(), F.col("_vk.patch").desc(), F.col("version"))
    return one.select("doc_id", "version", F.row_number().over(w).cast("bigint").alias("rank"), "status", "uuid")


def kb_expired_gap(docs: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Active documents past expiry with no other active, unexpired version to replace them."""
    cur = active_docs(docs)
    d = F.to_date(F.lit(as_of))
    expired = cur.filter(F.col("expiry_date") < d)
    replacements = docs.filter(
        F.col("valid") & (F.col("status") == "active") & (F.col("expiry_date").isNull() | (F.col("expiry_date") >= d))
    ).select("doc_id", F.col("uuid").alias("_ru"))
    j = expired.join(replacements, (expired["doc_id"] == replacements["doc_id"]) & (expired["uuid"] != replacements["_ru"]), "left_anti")
    return j.select("doc_id", "expiry_date")


def policy_as_of(calls: DataFrame, docs: DataFrame) -> DataFrame:
    """Policy version in effect at each call's end for its business line and queue, else DEFAULT.

    Policies are exploded to (business_line, queue) scope rows and equi-joined
    on those keys with a residual date condition; adaptive execution broadcasts
    the scope rows while they are small and splits hot scopes when they are not.
    """
    pol = docs.filter(F.col("valid") & (F.col("doc_type") == "policy") & F.col("status").isin("active", "superseded"))
    pol = pol.filter(F.col("effective_date").isNotNull()).withColumn("_vk", version_key("version"))
    scopes = pol.select(
        "doc_id",
        "version",
        "effective_date",
        "_vk",
        F.explode(F.coalesce(F.col("business_lines"), F.array().cast("array<string>"))).alias("_bl"),
        "queues",
    ).select("doc_id", "version", "effective_date", "_vk", "_bl", F.explode(F.coalesce(F.col("queues"), F.array().cast("array<string>"))).alias("_q"))
    c = calls.select("conversation_id", "business_line", "queue", F.to_date(F.coalesce("ended_at", "started_at")).alias("_d"))
    j = c.join(scopes, (c["business_line"] == scopes["_bl"]) & (c["queue"] == scopes["_q"]) & (scopes["effective_date"] <= c["_d"]))
    order = F.struct(
        (-F.datediff("effective_date", F.lit("1970-01-01"))).alias("e"),
        (-F.col("_vk.major")).alias("a"),
        (-F.col("_vk.minor")).alias("b"),
        (-F.col("_vk.patch")).alias("p"),
        F.col("doc_id"),
    )
    best = j.groupBy("conversation_id").agg(F.min_by(F.struct("doc_id", "version"), order).alias("_p"))
    out = c.select("conversation_id").join(best, "conversation_id", "left")
    return out.select(
        "conversation_id",
        F.coalesce(F.col("_p.doc_id"), F.lit("DEFAULT")).alias("doc_id"),
        F.col("_p.version").alias("version"),
        F.col("_p").isNotNull().alias("matched"),
    )
