"""Landing and intake of call files: validation, pairing, registry and clean calls.

A call lands as two files under ``store://BUCKET/DATE/ID/``: a transcript
(``transcription.json``) and its metadata (``metadata.json``). Files can land
twice, out of order, or be deleted; ids may be upper-cased or padded. The
conversation key is the trimmed, lower-cased id throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import blank, codes, conversation_key, landing_date, uri_parts
from callscope.session import reuse

CHANNELS = ("VOICE", "CHAT", "EMAIL")
SPEAKERS = ("AGENT", "CUSTOMER", "SYSTEM", "IVR")
DIRECTIONS = ("INBOUND", "OUTBOUND")
BUSINESS_LINES = ("COLLECTIONS", "LOANS")
QUEUES = ("STANDARD", "HARDSHIP", "DISPUTE", "SUPPORT", "ESCALATION")
# The eleven call outcome codes of the metadata contract.
OUTCOMES = (
    "PAYMENT_ARRANGED",
    "PROMISE_TO_PAY",
    "PAID_IN_FULL",
    "HARDSHIP_REFERRAL",
    "DISPUTE_LOGGED",
    "CALLBACK_SCHEDULED",
    "NO_RESOLUTION",
    "ESCALATED",
    "WRONG_PARTY",
    "INFORMATION_PROVIDED",
    "COMPLAINT_LOGGED",
)
# Conversation ids are lower-case UUID text.
CONVERSATION_ID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def _in(col: Column, values) -> Column:
    return F.coalesce(col.isin(*values), F.lit(False))


def _ws_blank(col: Column) -> Column:
    """Null, or nothing but white space (Unicode-aware)."""
    return col.isNull() | (F.regexp_replace(col, r"(?U)^\s+|\s+$", "") == "")


def _turns(col: str = "turns") -> Column:
    return F.coalesce(F.col(col), F.array().cast("array<struct<turn_index:bigint,speaker:string,text:string,ts_offset_sec:double>>"))


def transcript_errors() -> Column:
    """Sorted distinct error codes of one transcript row against the transcription contract."""
    cid = F.col("conversation_id")
    turns = _turns()
    idx = F.transform(turns, lambda t: t.getField("turn_index"))
    missing_id = blank(cid)
    return codes(
        (missing_id, "missing_conversation_id"),
        (~missing_id & ~cid.rlike(CONVERSATION_ID_PATTERN), "bad_conversation_id"),
        (~_in(F.col("channel"), CHANNELS), "bad_channel"),
        (blank("language"), "missing_language"),
        (F.col("turns").isNull() | (F.size(turns) == 0), "no_turns"),
        (
            F.exists(turns, lambda t: t.getField("turn_index") < 0)
            | (F.size(F.array_distinct(F.filter(idx, lambda x: x.isNotNull()))) < F.size(F.filter(idx, lambda x: x.isNotNull()))),
            "bad_turn_index",
        ),
        (F.exists(turns, lambda t: ~_in(t.getField("speaker"), SPEAKERS)), "bad_speaker"),
        (F.exists(turns, lambda t: _ws_blank(t.getField("text"))), "empty_text"),
        (F.exists(turns, lambda t: t.getField("ts_offset_sec") < 0), "bad_offset"),
        (F.col("ended_at") < F.col("started_at"), "end_before_start"),
    )


def _per_uri(df: DataFrame, errors: Column) -> DataFrame:
    """Errors unioned over the (possibly repeated or differing) rows of each file_uri."""
    return (
        df.select("file_uri", errors.alias("errors"))
        .groupBy("file_uri")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("errors")))).alias("errors"))
        .withColumn("valid", F.size("errors") == 0)
    )


def validate_transcriptions(transcripts: DataFrame) -> DataFrame:
    """One row per transcript file: sorted error codes and a valid flag."""
    return _per_uri(transcripts, transcript_errors())


def metadata_errors() -> Column:
    """Sorted distinct error codes of one metadata row against the metadata contract."""

    def present(c):
        return ~blank(c)

    return codes(
        (blank("conversation_id"), "missing_conversation_id"),
        (blank("direction"), "missing_direction"),
        (present("direction") & ~_in(F.col("direction"), DIRECTIONS), "bad_direction"),
        (blank("business_line"), "missing_business_line"),
        (present("business_line") & ~_in(F.col("business_line"), BUSINESS_LINES), "bad_business_line"),
        (blank("queue"), "missing_queue"),
        (present("queue") & ~_in(F.col("queue"), QUEUES), "bad_queue"),
        (blank("agent_id"), "missing_agent_id"),
        (F.col("call_outcome").isNotNull() & ~_in(F.col("call_outcome"), OUTCOMES), "bad_outcome"),
        (F.col("duration_sec") < 0, "bad_duration"),
    )


def validate_call_metadata(metadata: DataFrame) -> DataFrame:
    """One row per metadata file: sorted error codes and a valid flag."""
    return _per_uri(metadata, metadata_errors())


def validation_summary(transcript_verdicts: DataFrame, metadata_verdicts: DataFrame) -> DataFrame:
    """Per (landing date, file kind): total, valid and invalid files and the valid share."""
    both = transcript_verdicts.select("file_uri", "valid", F.lit("transcription").alias("kind")).unionByName(
        metadata_verdicts.select("file_uri", "valid", F.lit("metadata").alias("kind"))
    )
    g = both.withColumn("landing_date", landing_date("file_uri")).groupBy("landing_date", "kind").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("valid")).alias("valid_count")
    )
    return g.select(
        "landing_date",
        "kind",
        F.col("total").cast("bigint"),
        F.col("valid_count").cast("bigint"),
        (F.col("total") - F.col("valid_count")).cast("bigint").alias("invalid_count"),
        (F.col("valid_count") / F.col("total")).cast("double").alias("valid_rate"),
    )


def pair_call_files(transcripts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per conversation key: which file kinds are present and how many distinct files of each."""
    t = (
        transcripts.select(conversation_key().alias("conversation_id"), "file_uri")
        .filter(F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(F.count_distinct("file_uri").alias("transcript_files"))
    )
    m = (
        metadata.select(conversation_key().alias("conversation_id"), "file_uri")
        .filter(F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(F.count_distinct("file_uri").alias("metadata_files"))
    )
    j = t.join(m, "conversation_id", "full_outer")
    return j.select(
        "conversation_id",
        F.col("transcript_files").isNotNull().alias("has_transcript"),
        F.col("metadata_files").isNotNull().alias("has_metadata"),
        (F.col("transcript_files").isNotNull() & F.col("metadata_files").isNotNull()).alias("paired"),
        F.coalesce(F.col("transcript_files"), F.lit(0)).cast("bigint").alias("transcript_files"),
        F.coalesce(F.col("metadata_files"), F.lit(0)).cast("bigint").alias("metadata_files"),
    )


def intake_transcript_valid() -> Column:
    """Intake rule for a usable transcript (structure only; id format is not required)."""
    turns = _turns()
    return (
        _in(F.col("channel"), CHANNELS)
        & ~blank("language")
        & (F.size(turns) >= 1)
        & F.coalesce(
            F.forall(
                turns,
                lambda t: (t.getField("turn_index") >= 0)
                & _in(t.getField("speaker"), SPEAKERS)
                & ~_ws_blank(t.getField("text"))
                & (t.getField("ts_offset_sec") >= 0),
            ),
            F.lit(False),
        )
    )


def intake_metadata_valid() -> Column:
    """Intake rule for usable metadata."""
    return (
        ~blank("direction")
        & ~blank("business_line")
        & ~blank("queue")
        & ~blank("agent_id")
        & _in(F.col("business_line"), BUSINESS_LINES)
        & _in(F.col("call_outcome"), OUTCOMES)
        & F.coalesce(F.col("duration_sec").isNull() | (F.col("duration_sec") >= 0), F.lit(False))
    )


def latest_per_key(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per conversation key, the row with the greatest file_uri (keyed rows only).

    ``max_by`` over (file_uri) combines map-side, so a key with many landed
    copies does not gather into one task.
    """
    cols = [c for c in columns if c not in ("conversation_id",)]
    keyed = df.withColumn("_key", conversation_key()).filter(F.col("_key").isNotNull())
    return (
        keyed.groupBy("_key")
        .agg(F.max_by(F.struct(*cols), F.col("file_uri")).alias("_r"))
        .select(F.col("_key").alias("conversation_id"), "_r.*")
    )


def valid_transcripts(transcripts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One transcript per conversation key: among files passing the transcription contract, the greatest file_uri."""
    verdicts = validate_transcriptions(transcripts).filter("valid").select("file_uri")
    cols = columns or ["file_uri", "channel", "language", "started_at", "ended_at", "duration_sec", "turns"]
    if "file_uri" not in cols:
        cols = ["file_uri", *cols]
    ok = transcripts.join(verdicts, "file_uri", "left_semi")
    return latest_per_key(ok, cols)


def metadata_latest(metadata: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One metadata row per conversation key: the greatest file_uri (any validity)."""
    cols = columns or [c for c in metadata.columns if c != "conversation_id"]
    if "file_uri" not in cols:
        cols = ["file_uri", *cols]
    return latest_per_key(metadata, cols)


def call_intake(transcripts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Clean call rows: conversations with a usable transcript and usable metadata.

    Per key the greatest usable file_uri of each kind is used.
    """
    t = latest_per_key(transcripts.filter(intake_transcript_valid()), ["file_uri", "turns"]).select(
        "conversation_id", F.size("turns").cast("bigint").alias("turn_count")
    )
    m = latest_per_key(metadata.filter(intake_metadata_valid()), ["file_uri", "agent_id", "business_line", "queue", "started_at"])
    return m.join(t, "conversation_id").select("conversation_id", "agent_id", "business_line", "queue", "started_at", "turn_count")


def intake_quarantine(transcripts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Files rejected at intake with their contract errors (kind, file_uri, errors)."""
    t = validate_transcriptions(transcripts).filter(~F.col("valid")).select(F.lit("transcription").alias("kind"), "file_uri", "errors")
    m = validate_call_metadata(metadata).filter(~F.col("valid")).select(F.lit("metadata").alias("kind"), "file_uri", "errors")
    return t.unionByName(m)


def drop_short_calls(metadata: DataFrame, transcripts: DataFrame, min_seconds: int = 30) -> DataFrame:
    """Calls shorter than ``min_seconds`` (excluded before paid analysis steps)."""
    m = metadata_latest(metadata, ["file_uri", "duration_sec", "started_at", "ended_at"])
    t = latest_per_key(transcripts, ["file_uri", "duration_sec"]).select("conversation_id", F.col("duration_sec").alias("_t_dur"))
    span = F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000000).cast("bigint")
    dur = F.coalesce(F.when(F.col("duration_sec") >= 0, F.col("duration_sec")), span, F.col("_t_dur"))
    j = m.join(t, "conversation_id", "left").select("conversation_id", dur.alias("duration_sec"))
    return j.filter(F.col("duration_sec").isNotNull() & (F.col("duration_sec") < min_seconds))


# Speaker -> (role, user id) of the analysis service's entry format; anything else is automated.
ROLE_MAP = {"AGENT": ("HUMAN_AGENT", 2), "CUSTOMER": ("END_USER", 1)}
AUTOMATED = ("AUTOMATED", 3)


def export_entries(transcripts: DataFrame) -> DataFrame:
    """Each valid transcript as ordered entries: role, user id, absolute start time in µs, text."""
    verdicts = validate_transcriptions(transcripts).filter("valid").select("file_uri")
    ok = transcripts.join(verdicts, "file_uri", "left_semi").dropDuplicates(["file_uri"])
    ordered = F.array_sort(
        F.transform(F.col("turns"), lambda t, i: F.struct(t.getField("turn_index").alias("k"), i.alias("p"), t.alias("t")))
    )
    ex = ok.select("file_uri", "started_at", F.posexplode(ordered).alias("position", "e"))
    sp = F.col("e.t.speaker")
    role = F.when(sp == "AGENT", F.lit(ROLE_MAP["AGENT"][0])).when(sp == "CUSTOMER", F.lit(ROLE_MAP["CUSTOMER"][0])).otherwise(F.lit(AUTOMATED[0]))
    uid = F.when(sp == "AGENT", F.lit(ROLE_MAP["AGENT"][1])).when(sp == "CUSTOMER", F.lit(ROLE_MAP["CUSTOMER"][1])).otherwise(F.lit(AUTOMATED[1]))
    start = F.unix_micros("started_at") + F.round(F.col("e.t.ts_offset_sec") * 1e6).cast("bigint")
    return ex.select(
        "file_uri",
        F.col("position").cast("bigint"),
        role.alias("role"),
        uid.cast("bigint").alias("user_id"),
        start.alias("start_usec"),
        F.col("e.t.text").alias("text"),
    )


def _landing_parts(landings: DataFrame) -> DataFrame:
    parts = uri_parts("object_uri")
    return landings.withColumn("_parts", parts).filter(F.col("_parts").isNotNull() & (F.size("_parts") >= 4))


def list_calls(landings: DataFrame) -> DataFrame:
    """Distinct (landing date, conversation id) pairs from object paths, with distinct file names seen."""
    p = landings.withColumn("_parts", uri_parts("object_uri")).filter(F.size("_parts") == 4)
    d = p.select(
        F.try_to_timestamp(F.col("_parts")[1], F.lit("yyyy-MM-dd")).cast("date").alias("landing_date"),
        F.col("_parts")[2].alias("conversation_id"),
        F.col("_parts")[3].alias("file"),
    ).filter(F.col("landing_date").isNotNull())
    return d.groupBy("landing_date", "conversation_id").agg(F.count_distinct("file").cast("bigint").alias("file_count"))


# File names that mark a conversation's parts in the landing folder.
TRANSCRIPT_FILE = "transcription.json"
METADATA_FILE = "metadata.json"
AUDIO_FILE = "audio.wav"


def register_landings(landings: DataFrame) -> DataFrame:
    """Fold landing events into one registry row per conversation.

    The last event per (id, file) by (landed_at, landing_id) decides whether
    the file is present; repeated events change nothing, so reruns are
    idempotent.
    """
    p = _landing_parts(landings).select(
        F.element_at("_parts", -2).alias("conversation_id"),
        F.element_at("_parts", -1).alias("file"),
        "event_type",
        "landed_at",
        "landing_id",
    )
    last = p.groupBy("conversation_id", "file").agg(
        F.max_by("event_type", F.struct("landed_at", "landing_id")).alias("last_event"),
        F.min("landed_at").alias("first_at"),
    )

    def present(name):
        return F.max((F.col("file") == name) & (F.col("last_event") == "OBJECT_FINALIZE"))

    reg = last.groupBy("conversation_id").agg(
        F.coalesce(present(TRANSCRIPT_FILE), F.lit(False)).alias("has_transcript"),
        F.coalesce(present(METADATA_FILE), F.lit(False)).alias("has_metadata"),
        F.coalesce(present(AUDIO_FILE), F.lit(False)).alias("has_audio"),
        F.min("first_at").alias("first_seen_at"),
    )
    return reg.select(
        "conversation_id",
        "has_transcript",
        "has_metadata",
        "has_audio",
        (F.col("has_transcript") & F.col("has_metadata")).alias("ready_for_ci"),
        "first_seen_at",
        F.lit("NEW").alias("status"),
    )


def deletion_resolve(metadata: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Resolve deletion requests (distinct customer ids) to the calls and files to purge."""
    m = metadata.select("customer_id", conversation_key().alias("_key"), "file_uri").join(
        customer_ids.select("customer_id"), "customer_id"
    )
    agg = m.groupBy("customer_id").agg(
        F.count_distinct("_key").cast("bigint").alias("calls"), F.count_distinct("file_uri").cast("bigint").alias("files")
    )
    return customer_ids.select("customer_id").join(agg, "customer_id", "left").select(
        "customer_id", F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"), F.coalesce("files", F.lit(0)).cast("bigint").alias("files")
    )


def smallest_customers(metadata: DataFrame, n: int = 20) -> DataFrame:
    """The n smallest distinct non-null customer ids (a bounded request list)."""
    return metadata.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct().orderBy("customer_id").limit(n)


# Labels of an analysed conversation that the reporting view shows as columns.
VIEW_LABELS = ("agent_id", "team", "queue", "site", "call_outcome")


def conversation_analytics(export: DataFrame) -> DataFrame:
    """The analysis service's nested export, one flat row per conversation.

    The id is the last part of ``projects/P/locations/L/conversations/ID``.
    ``labels`` is a list of key/value pairs in any order; keys that are not
    shown are ignored, missing ones give null, and of a repeated key the
    greatest value counts.
    """
    label = lambda key: F.array_max(F.transform(F.filter("labels", lambda x: x["key"] == key), lambda x: x["value"]))
    return export.select(
        F.get(F.split("conversationName", "/"), F.lit(5)).alias("conversation_id"),
        label("agent_id").alias("agent_id"),
        F.col("clientSentimentScore").alias("customer_sentiment_score"),
        F.col("turnCount").alias("turn_count"),
        F.expr("durationNanos div 1000000000").alias("duration_sec"),
        F.col("languageCode").alias("language"),
        "medium",
        *(label(k).alias(k) for k in VIEW_LABELS[1:]),
    )


def purge_plan(tables: dict[str, DataFrame], requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """What deletion ``requests`` (distinct ``customer_id``) remove from the call ``tables``.

    Gives a row per request (calls deleted and retained, rows deleted) and every
    table without the deleted rows. A customer's calls are those of its rows in
    ``call_metadata``. A disputed call is under legal hold and keeps all its
    rows; any other one loses its rows in all tables. Metadata rows of the
    customer without a conversation id go too.
    """
    meta = tables["call_metadata"].select("customer_id", "call_outcome", conversation_key().alias("key")).join(requests, "customer_id", "left_semi")
    held = tables["call_metadata"].where("call_outcome = 'DISPUTE_LOGGED'").select(conversation_key().alias("key"), F.lit(True).alias("held")).distinct()
    calls = reuse(meta.where("key is not null").select("customer_id", "key").distinct().join(held, "key", "left"))
    gone = calls.where("held is null").select("key").distinct()
    rows = None
    for table in tables.values():
        own = table.select(conversation_key().alias("key")).join(gone, "key", "left_semi").groupBy("key").agg(F.count("*").alias("n"))
        rows = own if rows is None else rows.union(own)
    per_call = rows.groupBy("key").agg(F.sum("n").alias("n"))
    per_customer = calls.join(per_call, "key", "left").groupBy("customer_id")
    per_customer = per_customer.agg(F.count_if(F.col("held").isNull()).alias("deleted_calls"), F.count_if("held").alias("retained_calls"), F.sum("n").alias("_rows"))
    nameless = meta.where("key is null").groupBy("customer_id").agg(F.count("*").alias("_nameless"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    report = requests.join(per_customer, "customer_id", "left").join(nameless, "customer_id", "left").select(
        "customer_id",
        zero("deleted_calls").alias("deleted_calls"),
        zero("retained_calls").alias("retained_calls"),
        (zero("_rows") + zero("_nameless")).alias("deleted_rows"),
    )
    kept = {name: table.withColumn("_key", conversation_key()).join(gone.withColumnRenamed("key", "_key"), "_key", "left_anti") for name, table in tables.items()}
    asked = requests.select("customer_id", F.lit(True).alias("_asked"))
    kept["call_metadata"] = kept["call_metadata"].join(asked, "customer_id", "left").where("_key is not null or _asked is null")
    return report, {name: kept[name].select(table.columns) for name, table in tables.items()}
