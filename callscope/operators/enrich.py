"""Conversation enrichment: phrase hits, risk flags, disclosures, sentiment and topics.

Turns come from the valid transcript of each conversation. Phrases occur
anywhere in a turn, inside words too. An automaton of the whole dictionary reads
each turn once and names the rules to look at, so the time grows with the text
and the hits, not with turns times phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from callscope.functions.phrases import rules_in
from callscope.operators.intake import valid_transcripts

TURN_COLUMNS = ["conversation_id", "turn_index", "speaker", "text"]

#: Rules in one automaton; a larger dictionary is searched in several passes.
RULES_PER_PASS = 100_000


def transcript_turns(transcripts: DataFrame) -> DataFrame:
    """Turns of the valid transcript of every conversation (one transcript per key)."""
    t = valid_transcripts(transcripts, ["file_uri", "turns"])
    return t.select("conversation_id", F.explode("turns").alias("t")).select(
        "conversation_id",
        F.col("t.turn_index").alias("turn_index"),
        F.col("t.speaker").alias("speaker"),
        F.col("t.text").alias("text"),
    )


def matcher_slug(matcher_id: Column, display_name: Column) -> Column:
    """Matcher id, else the display name lower-cased with spaces as underscores."""
    return F.coalesce(matcher_id, F.regexp_replace(F.lower(display_name), " ", "_"))


def _rule_columns(rules: DataFrame) -> DataFrame:
    return rules.select(
        "rule_id",
        matcher_slug(F.col("matcher_id"), F.col("display_name")).alias("matcher_id"),
        "display_name",
        "category",
        "phrase",
        F.coalesce(F.col("case_sensitive"), F.lit(False)).alias("case_sensitive"),
        F.coalesce(F.col("negated"), F.lit(False)).alias("negated"),
        "speaker_role",
    )


def _role_ok(speaker: Column, role: Column) -> Column:
    return role.isNull() | (role == speaker)


def _passes(rules: DataFrame) -> Iterator[list[Row]]:
    """The rules in blocks of bounded size; one empty block if there are none."""
    block: list[Row] = []
    for rule in rules.toLocalIterator():
        if len(block) == RULES_PER_PASS:
            yield block
            block = []
        block.append(rule)
    yield block


def _with_rules(turns: DataFrame, block: list[Row]) -> DataFrame:
    """A row per turn and rule of ``block`` (as ``_rule``) that may hit it: its phrase occurs, or it is negated."""
    entries = [(e.fold, r.rule_id, e.case_sensitive) for r in block for e in r.entries if e.fold]
    always = [r.rule_id for r in block if any(e.negated or e.fold == "" for e in r.entries)]
    found = rules_in([e[:2] for e in entries if e[2]], [e[:2] for e in entries if not e[2]], always)("text", "_low")
    return turns.withColumn("_rule", F.explode(found))


def phrase_match(turns: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (conversation, rule, turn) where the rule hits the turn.

    A rule hits when its speaker role is null or equals the turn's speaker
    and its phrase occurs in the text (exact case for case-sensitive rules,
    lower-cased both sides otherwise); a negated rule hits when the phrase
    does not occur. Where a rule id has several entries, the first that hits
    gives the row.
    """
    r = _rule_columns(rules)
    fold = F.when(F.col("case_sensitive"), F.col("phrase")).otherwise(F.lower("phrase"))
    entry = F.struct("matcher_id", "category", "phrase", "negated", "case_sensitive", "speaker_role", fold.alias("fold"))
    r = r.groupBy("rule_id").agg(F.array_sort(F.collect_set(entry)).alias("entries"))
    t = turns.select(*TURN_COLUMNS, F.lower("text").alias("_low"))

    def hit(e: Column) -> Column:
        found = F.when(e["case_sensitive"], F.contains("text", e["fold"])).otherwise(F.contains("_low", e["fold"]))
        return _role_ok(F.col("speaker"), e["speaker_role"]) & (found != e["negated"])

    near = reduce(DataFrame.union, (_with_rules(t, block) for block in _passes(r)))
    hits = near.join(r, F.col("_rule").eqNullSafe(F.col("rule_id"))).where(F.exists("entries", hit)).withColumn("_e", F.get(F.filter("entries", hit), F.lit(0)))
    return hits.select(
        "conversation_id",
        "rule_id",
        *(F.col("_e")[c].alias(c) for c in ("matcher_id", "category", "phrase", "negated")),
        "turn_index",
        "speaker",
        F.substring("text", 1, 200).alias("snippet"),
    )


def phrase_match_rollup(hits: DataFrame) -> DataFrame:
    """Per (conversation, matcher): distinct matched turns, (rule, turn) hits and the ordered matches."""
    m = F.struct("turn_index", "phrase", "speaker", "snippet")
    g = hits.groupBy("conversation_id", "matcher_id").agg(
        F.count_distinct("turn_index").cast("bigint").alias("match_count"),
        F.count(F.lit(1)).cast("bigint").alias("hit_count"),
        F.array_sort(F.collect_list(m)).alias("_m"),
    )
    return g.select(
        "conversation_id",
        "matcher_id",
        "match_count",
        "hit_count",
        F.transform(
            "_m",
            lambda x: F.struct(
                x.getField("phrase").alias("phrase"),
                x.getField("turn_index").alias("turn_index"),
                x.getField("speaker").alias("speaker"),
                x.getField("snippet").alias("snippet"),
            ),
        ).alias("matches"),
    )


# Call-level risk flags raised from (category, speaker) of phrase hits; None = any speaker.
FLAG_RULES = [
    ("AGENT_COMPLIANCE_VIOLATION", "compliance", "AGENT"),
    ("CUSTOMER_ESCALATION", "escalation", "CUSTOMER"),
    ("VULNERABILITY_DETECTED", "vulnerability", None),
]
FLAG_NAMES = [f for f, _, _ in FLAG_RULES]


def _flag_cond(category: str, speaker: str | None) -> Column:
    c = F.col("category") == category
    if speaker:
        c = c & (F.col("speaker") == speaker)
    return c


def call_flags(hits: DataFrame) -> DataFrame:
    """Per conversation with hits: flag booleans and counts from non-negated hits."""
    pos = hits.filter(~F.col("negated"))
    aggs = [F.max(_flag_cond(cat, sp)).alias(name) for name, cat, sp in FLAG_RULES]
    return pos.groupBy("conversation_id").agg(*aggs)


def ci_flags(calls: DataFrame, hits: DataFrame) -> DataFrame:
    """Per call of ``calls`` (conversation_id): sorted distinct risk flags and their count."""
    f = call_flags(hits)
    arr = F.array_compact(F.array(*[F.when(F.coalesce(F.col(n), F.lit(False)), F.lit(n)) for n in FLAG_NAMES]))
    j = calls.select("conversation_id").join(f, "conversation_id", "left")
    return j.select("conversation_id", F.array_sort(arr).alias("ci_flags")).withColumn("ci_flag_count", F.size("ci_flags").cast("bigint"))


def required_disclosures(rules: DataFrame) -> DataFrame:
    """One row whose ``required`` lists the distinct disclosure phrases of the dictionary (non-negated, category disclosure)."""
    d = rules.filter((F.col("category") == "disclosure") & ~F.coalesce(F.col("negated"), F.lit(False)))
    return d.agg(F.array_sort(F.collect_set("phrase")).alias("required"))


def disclosure_compliance(calls: DataFrame, hits: DataFrame, required: DataFrame) -> DataFrame:
    """Per call: required disclosures said by the agent and missing ones, plus four coaching flags."""
    pos = hits.filter(~F.col("negated"))
    agent = F.col("speaker") == "AGENT"
    req = F.col("required")
    g = pos.groupBy("conversation_id").agg(
        F.collect_set(F.when((F.col("category") == "disclosure") & agent, F.col("phrase"))).alias("_said"),
        F.max((F.col("category") == "compliance") & agent).alias("_viol"),
        F.max((F.col("category") == "empathy") & agent).alias("_emp"),
        F.max((F.col("category") == "escalation") & (F.col("speaker") == "CUSTOMER")).alias("_esc"),
    )
    j = calls.select("conversation_id").join(g, "conversation_id", "left").crossJoin(required)
    said = F.coalesce(F.col("_said"), F.array().cast("array<string>"))
    present = F.array_sort(F.array_intersect(req, said))
    missing = F.array_sort(F.array_except(req, said))
    return j.select(
        "conversation_id",
        present.alias("present"),
        missing.alias("missing"),
        F.coalesce(F.col("_viol"), F.lit(False)).alias("has_violation"),
        (F.size(missing) > 0).alias("disclosures_missing"),
        (~F.coalesce(F.col("_emp"), F.lit(False))).alias("no_empathy"),
        F.coalesce(F.col("_esc"), F.lit(False)).alias("customer_escalated"),
    )


def latest_insights(insights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per conversation, the insight row with the greatest analysis_completed_at (ties: smallest name)."""
    cols = columns or [c for c in insights.columns if c != "conversation_id"]
    for c in ("analysis_completed_at", "ci_conversation_name"):
        if c not in cols:
            cols.append(c)
    order = F.struct((-F.unix_micros("analysis_completed_at")).alias("t"), F.col("ci_conversation_name").alias("n"))
    return insights.groupBy("conversation_id").agg(F.min_by(F.struct(*cols), order).alias("_r")).select("conversation_id", "_r.*")


def sentiment_journey(insights: DataFrame) -> DataFrame:
    """Per call: first and last non-zero customer sentiment, journey text, first turn turning positive."""
    li = latest_insights(insights, ["per_turn_sentiments"])
    s = F.array_sort(
        F.transform(
            F.filter(F.coalesce(F.col("per_turn_sentiments"), F.array()), lambda x: x.getField("score") != 0),
            lambda x: F.struct(x.getField("turn_index").alias("turn_index"), x.getField("score").alias("score")),
        )
    )
    d = li.select("conversation_id", s.alias("s"))
    start = F.get(F.col("s"), 0).getField("score")
    end = F.get(F.col("s"), F.size("s") - 1).getField("score")
    # Fold over the ordered turns: remember whether a negative turn was seen and the first positive after it.
    init = F.struct(F.lit(False).alias("neg"), F.lit(None).cast("bigint").alias("turn"))
    fold = F.aggregate(
        F.col("s"),
        init,
        lambda acc, x: F.struct(
            (acc.getField("neg") | (x.getField("score") < 0)).alias("neg"),
            F.when(
                acc.getField("turn").isNull() & acc.getField("neg") & (x.getField("score") > 0), x.getField("turn_index")
            )
            .otherwise(acc.getField("turn"))
            .alias("turn"),
        ),
    )
    has = F.size("s") > 0
    return d.select(
        "conversation_id",
        F.when(has, start).alias("start_score"),
        F.when(has, end).alias("end_score"),
        F.when(has, F.format_string("%.1f -> %.1f", start, end)).alias("journey"),
        F.when(has, fold.getField("turn")).alias("first_positive_turn"),
    )


def negative_customer_turns(insights: DataFrame, turns: DataFrame, cut: float = -0.5) -> DataFrame:
    """Strongly negative customer turns (score < cut) with their text, for review."""
    li = latest_insights(insights, ["per_turn_sentiments"])
    ex = li.select("conversation_id", F.explode("per_turn_sentiments").alias("x")).select(
        "conversation_id", F.col("x.turn_index").alias("turn_index"), F.col("x.score").alias("score")
    ).filter(F.col("score") < cut)
    t = turns.filter(F.col("speaker") == "CUSTOMER").select("conversation_id", "turn_index", "text").dropDuplicates(
        ["conversation_id", "turn_index"]
    )
    return ex.join(t, ["conversation_id", "turn_index"]).dropDuplicates(["conversation_id", "turn_index"]).select(
        "conversation_id", "turn_index", "score", "text"
    )


def enrich_calls(clean_calls: DataFrame, insights: DataFrame, hits: DataFrame, phrase_calls: DataFrame) -> DataFrame:
    """One enrichment row per clean call that has an insight result.

    ``phrase_calls`` lists the conversations whose transcripts were matched
    (flags default to empty for the rest).
    """
    li = latest_insights(insights, ["customer_sentiment_score"])
    flags = ci_flags(phrase_calls, hits)
    totals = hits.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("total_matches"))
    j = (
        clean_calls.join(li, "conversation_id")
        .join(flags, "conversation_id", "left")
        .join(totals, "conversation_id", "left")
    )
    fl = F.coalesce(F.col("ci_flags"), F.array().cast("array<string>"))
    return j.select(
        "conversation_id",
        "agent_id",
        "business_line",
        "turn_count",
        "customer_sentiment_score",
        fl.alias("ci_flags"),
        F.size(fl).cast("bigint").alias("ci_flag_count"),
        F.coalesce(F.col("total_matches"), F.lit(0)).cast("bigint").alias("total_matches"),
        F.array_contains(fl, "AGENT_COMPLIANCE_VIOLATION").alias("has_violations"),
        F.array_contains(fl, "CUSTOMER_ESCALATION").alias("has_escalation"),
        F.array_contains(fl, "VULNERABILITY_DETECTED").alias("has_vulnerability"),
    )


def expected_flags_check(metadata_latest: DataFrame, flags: DataFrame) -> DataFrame:
    """For labelled test calls: expected flags vs produced flags (missing and unexpected)."""
    m = metadata_latest.filter(F.col("labels.test_case").isNotNull()).select(
        "conversation_id",
        F.array_sort(F.array_distinct(F.filter(F.coalesce(F.col("labels.expected_risk_flags"), F.array().cast("array<string>")), lambda x: x.isNotNull()))).alias(
            "expected"
        ),
    )
    j = m.join(flags.select("conversation_id", "ci_flags"), "conversation_id", "left")
    produced = F.coalesce(F.col("ci_flags"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except("expected", produced))
    unexpected = F.array_sort(F.array_except(produced, "expected"))
    return j.select(
        "conversation_id",
        "expected",
        missing.alias("missing"),
        unexpected.alias("unexpected"),
        ((F.size(missing) == 0) & (F.size(unexpected) == 0)).alias("match"),
    )


# Labels every call carries, then labels added only when the metadata has a non-empty value.
REQUIRED_LABELS = ["direction", "business_line", "queue", "agent_id"]
OPTIONAL_LABELS = ["team", "site", "portfolio_id", "campaign_id", "call_outcome"]


def labels_map(metadata: DataFrame) -> DataFrame:
    """Per call: the string label map sent with a conversation (required keys always, optional ones when non-empty)."""
    entries = [F.struct(F.lit(k).alias("k"), F.coalesce(F.col(k), F.lit("")).alias("v")) for k in REQUIRED_LABELS]
    entries += [F.when(F.trim(F.col(k)) != "", F.struct(F.lit(k).alias("k"), F.col(k).alias("v"))) for k in OPTIONAL_LABELS]
    return metadata.select("conversation_id", F.map_from_entries(F.array_compact(F.array(*entries))).alias("labels"))


def summary_resolution(section: Column, text: Column) -> Column:
    """Resolution Y/N of an analysis summary: the resolution section when present, else ``resolution: y|n`` in the text."""
    low = F.lower(F.coalesce(text, F.lit("")))
    from_text = (
        F.when(low.contains("resolution: y") | low.contains("resolution\ny"), F.lit("Y"))
        .when(low.contains("resolution: n") | low.contains("resolution\nn"), F.lit("N"))
    )
    return F.when(section.isNotNull() & (F.trim(section) != ""), section).otherwise(from_text)


def entity_topic_extract(insights: DataFrame) -> DataFrame:
    """Per call (latest insight): distinct entity names grouped by type, most salient first (ties: name)."""
    li = latest_insights(insights, ["entities"])
    e = li.select("conversation_id", F.explode("entities").alias("e")).select(
        "conversation_id", F.coalesce(F.col("e.type"), F.lit("UNKNOWN")).alias("type"), F.col("e.name").alias("name"), F.col("e.salience").alias("salience")
    ).filter(F.col("name").isNotNull())
    e = e.groupBy("conversation_id", "type", "name").agg(F.max("salience").alias("salience"))
    g = e.groupBy("conversation_id", "type").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.coalesce(-F.col("salience"), F.lit(0.0)).alias("s"), F.col("name").alias("name")))),
            lambda x: x.getField("name"),
        ).alias("names")
    )
    return g.groupBy("conversation_id").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("type", "names")))).alias("entities_by_type"))


def match_drilldown(enriched: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row per phrase match of flagged calls: flags, matcher, its match count, turn, speaker, snippet."""
    flagged = enriched.filter(F.col("ci_flag_count") > 0).select("conversation_id", "ci_flags")
    r = rollup.join(flagged, "conversation_id").select("conversation_id", "ci_flags", "matcher_id", "match_count", F.explode("matches").alias("m"))
    return r.select("conversation_id", "ci_flags", "matcher_id", "match_count", "m.turn_index", "m.speaker", "m.phrase", "m.snippet")


def coach_input(enriched: DataFrame, transcripts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Fields the coaching step needs, for flagged calls only: turns, counts, sentiment, flags and labels."""
    flagged = enriched.filter(F.col("ci_flag_count") > 0)
    return (
        flagged.select("conversation_id", "turn_count", "customer_sentiment_score", "ci_flags")
        .join(transcripts.select("conversation_id", "turns", "duration_sec"), "conversation_id", "left")
        .join(labels_map(metadata), "conversation_id", "left")
    )
