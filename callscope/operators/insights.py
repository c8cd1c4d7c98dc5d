"""Agent-performance insights beyond the scorecards.

Evidence views (most severe quotes, key moments, issues and strengths with
examples), category counts, period comparisons, rates over time, score
spread and agreement with phrase-match signals. Every roll-up starts from
the current run of each call (see ``latest_analyses``) unless it is about
repeated runs themselves, groups on (agent, period) keys with algebraic
aggregates, and keeps per-group lists bounded by ``row_number`` filters or
by the (small) set of distinct issue and strength names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.scores import SCORE_COLUMNS, breach_count, trend, week_start
from callscope.operators.analyses import latest_analyses, next_run, scored

# Evidence severities, most severe first.
SEVERITY_RANK = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4}

# Coaching-point categories: the first word found (lower-cased substring) names the category, else "other".
POINT_CATEGORIES = ("compliance", "empathy", "efficiency", "resolution")

_EVIDENCE = "array<struct<turn_index:bigint,speaker:string,quote:string,issue_type:string,severity:string>>"


def _severity_rank(col: Column) -> Column:
    out = F.lit(len(SEVERITY_RANK) + 1)
    for name, rank in sorted(SEVERITY_RANK.items(), key=lambda kv: -kv[1]):
        out = F.when(F.upper(col) == name, F.lit(rank)).otherwise(out)
    return out


def current_calls(analyses: DataFrame, columns: list[str]) -> DataFrame:
    """Current run of every call with an agent: cleaned scores, overall, day and week_start."""
    cols = [c for c in dict.fromkeys(["analysis_id", "conversation_id", "agent_id", "analyzed_at", *columns]) if c in analyses.columns]
    s = scored(latest_analyses(analyses, cols)).filter(F.col("agent_id").isNotNull())
    return s.withColumn("week_start", week_start("day"))


def prev_period(agg: DataFrame, keys: list[str], period: str, days: int, columns: list[str], prefix: str = "prev_") -> DataFrame:
    """Attach ``columns`` of the period ``days`` earlier (calendar-exact equi-join; null when that period is absent)."""
    prev = agg.select(
        *keys, F.date_add(period, days).alias(period), *[F.col(c).alias(prefix + c) for c in columns]
    )
    return agg.join(prev, [*keys, period], "left")


def trend_direction(df: DataFrame, value: str, prev: str, threshold: float = 0.5, n: str | None = None, prev_n: str | None = None) -> DataFrame:
    """``delta`` = value - prev and ``trend`` improving / declining / stable by a strict threshold.

    With ``n``/``prev_n`` the sample sizes of both periods are carried as
    ``sample_size``/``prev_sample_size`` so a reader can discount small ones.
    """
    delta = F.col(value) - F.col(prev)
    out = df.withColumn("delta", delta).withColumn("trend", trend("delta", threshold))
    if n is not None:
        out = out.withColumn("sample_size", F.col(n))
    if prev_n is not None:
        out = out.withColumn("prev_sample_size", F.col(prev_n))
    return out


def agent_daily_trend(analyses: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per (agent, day): average overall, previous calendar day's average, delta, trend and both call counts."""
    calls = current_calls(analyses, SCORE_COLUMNS)
    daily = calls.groupBy("agent_id", "day").agg(F.count(F.lit(1)).alias("call_count"), F.avg("overall").alias("avg_overall"))
    j = prev_period(daily, ["agent_id"], "day", 1, ["avg_overall", "call_count"])
    out = trend_direction(j, "avg_overall", "prev_avg_overall", threshold, "call_count", "prev_call_count")
    return out.select(
        "agent_id",
        "day",
        F.col("call_count").cast("bigint"),
        "avg_overall",
        "prev_avg_overall",
        F.col("prev_call_count").cast("bigint"),
        "delta",
        "trend",
    )


def daily_score_breakdown(analyses: DataFrame) -> DataFrame:
    """Per (agent, Monday week): the week's days in order, each with call count and the seven averages."""
    calls = current_calls(analyses, SCORE_COLUMNS)
    avgs = [F.avg(c).alias("avg_" + c.replace("_score", "")) for c in SCORE_COLUMNS]
    per_day = calls.groupBy("agent_id", "week_start", "day").agg(
        F.count(F.lit(1)).alias("call_count"), *avgs, F.avg("overall").alias("avg_overall")
    )
    fields = ["day", "call_count", *["avg_" + c.replace("_score", "") for c in SCORE_COLUMNS], "avg_overall"]
    return per_day.groupBy("agent_id", "week_start").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("days"))


def attach_daily_breakdown(weekly: DataFrame, analyses: DataFrame) -> DataFrame:
    """Weekly rows with their ``days`` breakdown attached by (agent_id, week_start); empty list when none."""
    b = daily_score_breakdown(analyses)
    return weekly.join(b, ["agent_id", "week_start"], "left")


def _evidence_rows(analyses: DataFrame) -> DataFrame:
    calls = current_calls(analyses, ["assessments"])
    a = calls.select("agent_id", "day", "conversation_id", F.explode(F.coalesce("assessments", F.array())).alias("a"))
    e = a.select(
        "agent_id",
        "day",
        "conversation_id",
        F.col("a.dimension").alias("dimension"),
        F.explode(F.coalesce(F.col("a.evidence"), F.array().cast(_EVIDENCE))).alias("e"),
    )
    return e.select(
        "agent_id",
        "day",
        "conversation_id",
        "dimension",
        F.col("e.turn_index").alias("turn_index"),
        F.col("e.speaker").alias("speaker"),
        F.col("e.quote").alias("quote"),
        F.col("e.issue_type").alias("issue_type"),
        F.upper(F.col("e.severity")).alias("severity"),
    ).filter(F.col("quote").isNotNull() & (F.trim("quote") != ""))


def top_evidence(analyses: DataFrame, k: int = 3) -> DataFrame:
    """Per (agent, day): the k most severe evidence quotes of the current runs.

    Order: severity (CRITICAL first, unknown last), then conversation_id,
    turn_index, quote; ``rank`` is 1-based.
    """
    e = _evidence_rows(analyses).withColumn("_sev", _severity_rank(F.col("severity")))
    w = Window.partitionBy("agent_id", "day").orderBy(
        F.col("_sev").asc(), F.col("conversation_id").asc(), F.col("turn_index").asc_nulls_last(), F.col("quote").asc(), F.col("issue_type").asc_nulls_last()
    )
    ranked = e.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "agent_id", "day", F.col("rank").cast("bigint"), "conversation_id", "turn_index", "dimension", "issue_type", "severity", "quote"
    )


def period_evidence(analyses: DataFrame, k: int = 5) -> DataFrame:
    """Per (agent, day): key moments, issues with their most severe example, strengths with occurrences and best call.

    * key_moments: the key moments (conversation_id, turn_index, quote,
      why_notable) of the k lowest-scoring calls (ties: conversation_id),
      lowest first;
    * issues: per evidence issue type, occurrences and the most severe quote
      (ties: conversation_id, turn_index);
    * strengths: per strength, the calls naming it and the one with the highest
      overall score (ties: conversation_id).
    """
    calls = current_calls(analyses, [*SCORE_COLUMNS, "key_moment", "strengths"])
    keys = ["agent_id", "day"]
    moments = calls.filter(F.col("key_moment").isNotNull() & F.col("key_moment.quote").isNotNull())
    wk = Window.partitionBy(*keys).orderBy(F.col("overall").asc_nulls_last(), F.col("conversation_id").asc())
    moments = moments.withColumn("_rk", F.row_number().over(wk)).filter(F.col("_rk") <= k)
    km = moments.groupBy(*keys).agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "_rk",
                        "conversation_id",
                        F.col("key_moment.turn_index").alias("turn_index"),
                        F.col("key_moment.quote").alias("quote"),
                        F.col("key_moment.why_notable").alias("why_notable"),
                    )
                )
            ),
            lambda x: F.struct(
                x.getField("conversation_id").alias("conversation_id"),
                x.getField("turn_index").alias("turn_index"),
                x.getField("quote").alias("quote"),
                x.getField("why_notable").alias("why_notable"),
            ),
        ).alias("key_moments")
    )
    ev = _evidence_rows(analyses).filter(F.col("issue_type").isNotNull()).withColumn("_sev", _severity_rank(F.col("severity")))
    order = F.struct(F.col("_sev"), F.col("conversation_id"), F.coalesce(F.col("turn_index"), F.lit(2**62)), F.col("quote"))
    per_issue = ev.groupBy(*keys, "issue_type").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min_by(F.struct("conversation_id", "turn_index", "severity", "quote"), order).alias("example"),
    )
    issues = per_issue.groupBy(*keys).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "issue_type",
                    F.col("occurrences").cast("bigint").alias("occurrences"),
                    F.col("example.conversation_id").alias("conversation_id"),
                    F.col("example.turn_index").alias("turn_index"),
                    F.col("example.severity").alias("severity"),
                    F.col("example.quote").alias("quote"),
                )
            )
        ).alias("issues")
    )
    st = calls.select(*keys, "conversation_id", "overall", F.explode(F.array_distinct(F.coalesce("strengths", F.array()))).alias("strength"))
    per_strength = st.filter(F.col("strength").isNotNull()).groupBy(*keys, "strength").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min_by("conversation_id", F.struct(F.coalesce(-F.col("overall"), F.lit(1e9)), F.col("conversation_id"))).alias("best_example_call"),
    )
    strengths = per_strength.groupBy(*keys).agg(
        F.array_sort(
            F.collect_list(F.struct("strength", F.col("occurrences").cast("bigint").alias("occurrences"), "best_example_call"))
        ).alias("strengths")
    )
    days = calls.select(*keys).distinct()
    return days.join(km, keys, "left").join(issues, keys, "left").join(strengths, keys, "left")


def point_category(col: Column) -> Column:
    """Category of a coaching point: the first of compliance, empathy, efficiency, resolution it mentions, else other."""
    low = F.lower(col)
    out = F.lit("other")
    for name in reversed(POINT_CATEGORIES):
        out = F.when(low.contains(name), F.lit(name)).otherwise(out)
    return out


def issue_counts_by_category(analyses: DataFrame) -> DataFrame:
    """Per (agent, day, category): how many coaching points of the current runs fall in the category."""
    calls = current_calls(analyses, ["coaching_points"])
    p = calls.select("agent_id", "day", F.explode("coaching_points").alias("point")).filter(F.col("point").isNotNull())
    return p.groupBy("agent_id", "day", point_category(F.col("point")).alias("category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("point_count")
    )


def agent_issue_totals(analyses: DataFrame) -> DataFrame:
    """Per agent over all current runs: calls, mean empathy/compliance/overall, breaches, distinct issues and issue mentions.

    ``issue_mentions`` counts (call, issue) pairs, the figure a query that
    explodes issues before counting would report as calls.
    """
    calls = current_calls(analyses, [*SCORE_COLUMNS, "issue_types"])
    totals = calls.groupBy("agent_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.avg("empathy_score").alias("avg_empathy"),
        F.avg("compliance_score").alias("avg_compliance"),
        F.avg("overall").alias("avg_overall"),
        F.sum(breach_count("issue_types")).cast("bigint").alias("breaches"),
        F.sum(F.size(F.filter(F.coalesce("issue_types", F.array()), lambda x: x.isNotNull()))).cast("bigint").alias("issue_mentions"),
    )
    # Distinct (agent, issue) pairs first, so the per-agent list is bounded by the issue taxonomy, not by the agent's calls.
    issues = (
        calls.select("agent_id", F.explode("issue_types").alias("issue"))
        .filter(F.col("issue").isNotNull())
        .distinct()
        .groupBy("agent_id")
        .agg(F.array_sort(F.collect_list("issue")).alias("issue_types"))
    )
    j = totals.join(issues, "agent_id", "left")
    return j.select(
        "agent_id", "calls", "avg_empathy", "avg_compliance", "avg_overall", "breaches",
        F.coalesce("issue_types", F.array().cast("array<string>")).alias("issue_types"), "issue_mentions",
    )


def agents_with_data(analyses: DataFrame, period: str = "day", start=None, end=None) -> DataFrame:
    """Distinct (period, agent_id) having at least one analysis; optional [start, end) date bounds on the period."""
    a = analyses.select("agent_id", "analyzed_at").filter(F.col("agent_id").isNotNull())
    day = F.to_date("analyzed_at")
    p = day if period == "day" else week_start(day)
    a = a.select(p.alias(period if period == "day" else "week_start"), "agent_id")
    name = a.columns[0]
    if start is not None:
        a = a.filter(F.col(name) >= F.lit(start).cast("date"))
    if end is not None:
        a = a.filter(F.col(name) < F.lit(end).cast("date"))
    return a.distinct()


def driver_distribution(analyses: DataFrame) -> DataFrame:
    """Per (agent, week, call_type): calls and their share of the agent's week (call_type null counted as 'unknown')."""
    calls = current_calls(analyses, ["call_type"])
    c = calls.groupBy("agent_id", "week_start", F.coalesce("call_type", F.lit("unknown")).alias("call_type")).agg(
        F.count(F.lit(1)).alias("calls")
    )
    w = Window.partitionBy("agent_id", "week_start")
    return c.select("agent_id", "week_start", "call_type", F.col("calls").cast("bigint"), (F.col("calls") / F.sum("calls").over(w)).alias("share"))


def breach_rate(analyses: DataFrame) -> DataFrame:
    """Per day: calls, breaching issues and breaches per 1000 calls over the current runs."""
    calls = current_calls(analyses, ["issue_types"])
    d = calls.groupBy("day").agg(F.count(F.lit(1)).alias("calls"), F.sum(breach_count("issue_types")).alias("breaches"))
    return d.select("day", F.col("calls").cast("bigint"), F.col("breaches").cast("bigint"), (F.col("breaches") * 1000.0 / F.col("calls")).alias("per_1000_calls"))


def escalation_rate(enriched: DataFrame) -> DataFrame:
    """Per agent over enriched calls: calls, share flagged CUSTOMER_ESCALATION and mean customer sentiment."""
    e = enriched.filter(F.col("agent_id").isNotNull())
    return e.groupBy("agent_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.avg(F.array_contains(F.coalesce("ci_flags", F.array().cast("array<string>")), "CUSTOMER_ESCALATION").cast("double")).alias("escalation_rate"),
        F.avg("customer_sentiment_score").alias("avg_customer_sentiment"),
    )


def score_distribution(analyses: DataFrame) -> DataFrame:
    """Per score dimension and value 1..10: calls and share of that dimension's scored calls."""
    calls = current_calls(analyses, SCORE_COLUMNS)
    stacked = calls.select(
        F.explode(F.array(*[F.struct(F.lit(c.replace("_score", "")).alias("dimension"), F.col(c).alias("score")) for c in SCORE_COLUMNS])).alias("s")
    ).select("s.*").filter(F.col("score").isNotNull())
    c = stacked.groupBy("dimension", "score").agg(F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("dimension")
    return c.select("dimension", F.col("score").cast("bigint"), F.col("calls").cast("bigint"), (F.col("calls") / F.sum("calls").over(w)).alias("share"))


def score_retrieval_correlation(analyses: DataFrame, retrievals: DataFrame) -> DataFrame:
    """One row: Pearson correlation between a call's overall score and the mean relevance of its retrieved documents."""
    calls = current_calls(analyses, SCORE_COLUMNS).select("conversation_id", "overall")
    rel = retrievals.select("conversation_id", F.explode("retrieved_docs").alias("d")).groupBy("conversation_id").agg(
        F.avg("d.relevance_score").alias("mean_relevance")
    )
    j = calls.join(rel, "conversation_id").filter(F.col("overall").isNotNull() & F.col("mean_relevance").isNotNull())
    return j.agg(F.count(F.lit(1)).cast("bigint").alias("calls"), F.corr("overall", "mean_relevance").alias("correlation"))


def consistency_score(analyses: DataFrame, max_cv: float = 0.05) -> DataFrame:
    """Calls analysed more than once: runs, mean and population spread of overall, coefficient of variation and verdict."""
    s = scored(analyses.select("conversation_id", *SCORE_COLUMNS, "analyzed_at"))
    g = s.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("overall").alias("scored_runs"),
        F.avg("overall").alias("mean_overall"),
        F.stddev_pop("overall").alias("stddev_overall"),
    )
    g = g.filter(F.col("runs") > 1)
    cv = F.when(F.col("mean_overall") > 0, F.col("stddev_overall") / F.col("mean_overall"))
    return g.select(
        "conversation_id",
        F.col("runs").cast("bigint"),
        F.col("scored_runs").cast("bigint"),
        "mean_overall",
        "stddev_overall",
        cv.alias("cv"),
        F.when(F.col("scored_runs") >= 2, cv < max_cv).alias("consistent"),
    )


def daily_score_variance(analyses: DataFrame, min_variance: float = 0.5) -> DataFrame:
    """Per (agent, day) with at least two calls: population variance of overall; flags days varying less than ``min_variance``."""
    calls = current_calls(analyses, SCORE_COLUMNS)
    g = calls.groupBy("agent_id", "day").agg(F.count("overall").alias("n"), F.var_pop("overall").alias("variance")).filter(F.col("n") >= 2)
    return g.select("agent_id", "day", F.col("n").cast("bigint").alias("scored_calls"), "variance", (F.col("variance") < min_variance).alias("suspiciously_flat"))


def repeat_issues(analyses: DataFrame) -> DataFrame:
    """Per (agent, week): distinct issues, those also present in the previous calendar week, and the repeat rate."""
    calls = current_calls(analyses, ["issue_types"])
    wi = calls.select("agent_id", "week_start", F.explode("issue_types").alias("issue")).filter(F.col("issue").isNotNull()).distinct()
    prev = wi.select("agent_id", F.date_add("week_start", 7).alias("week_start"), "issue", F.lit(True).alias("_seen"))
    j = wi.join(prev, ["agent_id", "week_start", "issue"], "left")
    g = j.groupBy("agent_id", "week_start").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count("_seen").alias("repeated"),
        F.array_sort(F.collect_list(F.when(F.col("_seen"), F.col("issue")))).alias("repeated_issues"),
    )
    return g.select(
        "agent_id", "week_start", F.col("issues").cast("bigint"), F.col("repeated").cast("bigint"), "repeated_issues", (F.col("repeated") / F.col("issues")).alias("repeat_rate")
    )


def best_worst_day(daily: DataFrame, value: str = "avg_overall") -> DataFrame:
    """Per (agent, Monday week) of daily rows: the day with the highest and the lowest ``value`` (ties: earliest day)."""
    d = daily.filter(F.col(value).isNotNull()).withColumn("week_start", week_start("day"))
    return d.groupBy("agent_id", "week_start").agg(
        F.min_by("day", F.struct(-F.col(value), F.col("day"))).alias("best_day"),
        F.max(value).alias("best_value"),
        F.min_by("day", F.struct(F.col(value), F.col("day"))).alias("worst_day"),
        F.min(value).alias("worst_value"),
    )


def radar_export(weekly: DataFrame) -> DataFrame:
    """Six weekly score averages unpivoted to one (agent_id, week_start, axis, value) row each."""
    cols = ["avg_" + c.replace("_score", "") for c in SCORE_COLUMNS]
    return weekly.unpivot(["agent_id", "week_start"], cols, "axis", "value").withColumn("axis", F.regexp_replace("axis", "^avg_", ""))


def weekly_dimension_averages(analyses: DataFrame) -> DataFrame:
    """Per (agent, Monday week): call count and the six score averages of the current runs."""
    calls = current_calls(analyses, SCORE_COLUMNS)
    return calls.groupBy("agent_id", "week_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"), *[F.avg(c).alias("avg_" + c.replace("_score", "")) for c in SCORE_COLUMNS]
    )


def example_union(best: Column, worst: Column) -> Column:
    """One examples list: the best examples tagged 'best' followed by the worst tagged 'worst'."""
    tag = lambda arr, kind: F.transform(F.coalesce(arr, F.array().cast("array<string>")), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("conversation_id")))
    return F.concat(tag(best, "best"), tag(worst, "worst"))


def distinct_list(col: Column) -> Column:
    """De-duplicated, sorted list without nulls."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(col, F.array().cast("array<string>")), lambda x: x.isNotNull())))


def agent_history(analyses: DataFrame, agent_id: str, start=None, end=None) -> DataFrame:
    """Every analysis run of one agent, newest first, optionally within [start, end) of analyzed_at."""
    a = analyses.filter(F.col("agent_id") == agent_id)
    if start is not None:
        a = a.filter(F.col("analyzed_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        a = a.filter(F.col("analyzed_at") < F.lit(end).cast("timestamp"))
    return a.orderBy(F.col("analyzed_at").desc(), F.col("analysis_id").desc())


def analysis_compare(analyses: DataFrame) -> DataFrame:
    """Each run next to the run of the same call that superseded it: both overall scores, the change and a reason.

    The next run is the following one in (analyzed_at, analysis_id) order.
    reason: model_change / prompt_change when those versions differ, else rerun.
    """
    s = scored(analyses.select("analysis_id", "conversation_id", "analyzed_at", "model_version", "prompt_version", *SCORE_COLUMNS))
    links = next_run(analyses).filter(F.col("next_id").isNotNull()).select("analysis_id", F.col("next_id").alias("_next"))
    nxt = s.join(links, "analysis_id")
    old = nxt.select(
        "conversation_id",
        F.col("analysis_id").alias("old_analysis_id"),
        F.col("_next").alias("new_analysis_id"),
        F.col("overall").alias("old_overall"),
        F.col("model_version").alias("old_model"),
        F.col("prompt_version").alias("old_prompt"),
    )
    new = s.select(
        F.col("analysis_id").alias("new_analysis_id"),
        F.col("overall").alias("new_overall"),
        F.col("model_version").alias("new_model"),
        F.col("prompt_version").alias("new_prompt"),
    )
    j = old.join(new, "new_analysis_id")
    reason = (
        F.when(~F.col("old_model").eqNullSafe(F.col("new_model")), F.lit("model_change"))
        .when(~F.col("old_prompt").eqNullSafe(F.col("new_prompt")), F.lit("prompt_change"))
        .otherwise(F.lit("rerun"))
    )
    return j.select(
        "conversation_id", "old_analysis_id", "new_analysis_id", "old_overall", "new_overall", (F.col("new_overall") - F.col("old_overall")).alias("change"), reason.alias("reason")
    )


def ci_signal_correlation(enriched: DataFrame, analyses: DataFrame) -> DataFrame:
    """2x2 agreement between the phrase-match violation flag and a breach in the call's current analysis.

    One row: counts of (flag, breach) = (T,T), (T,F), (F,T), (F,F) over calls
    having both, and agreement = share of the diagonal.
    """
    calls = current_calls(analyses, ["issue_types"]).select("conversation_id", (breach_count("issue_types") > 0).alias("breach"))
    e = enriched.select("conversation_id", F.coalesce("has_violations", F.lit(False)).alias("flag"))
    j = e.join(calls, "conversation_id")
    both = F.count_if(F.col("flag") & F.col("breach"))
    flag_only = F.count_if(F.col("flag") & ~F.col("breach"))
    breach_only = F.count_if(~F.col("flag") & F.col("breach"))
    neither = F.count_if(~F.col("flag") & ~F.col("breach"))
    g = j.agg(both.alias("flag_and_breach"), flag_only.alias("flag_only"), breach_only.alias("breach_only"), neither.alias("neither"))
    total = F.col("flag_and_breach") + F.col("flag_only") + F.col("breach_only") + F.col("neither")
    return g.select(
        *[F.col(c).cast("bigint") for c in ("flag_and_breach", "flag_only", "breach_only", "neither")],
        F.when(total > 0, (F.col("flag_and_breach") + F.col("neither")) / total).alias("agreement"),
    )


def deep_dive_triggers(
    analyses: DataFrame, enriched: DataFrame, reviews: DataFrame, logs: DataFrame, dispute_gap: int = 3, repeat_days: int = 7
) -> DataFrame:
    """Calls to examine by hand, one row per (conversation_id, trigger) with a detail text.

    * score_vs_signal: compliance score >= 8 with a violation flag, or <= 3 without one;
    * repeat_violation: a breach by an agent who already had the same breach
      issue in an earlier call within ``repeat_days``;
    * dispute: an expert compliance or empathy score ``dispute_gap`` or more away
      from the model's, or disagreement notes written;
    * error: a failed end-to-end request for the call.
    """
    calls = current_calls(analyses, [*SCORE_COLUMNS, "issue_types"])
    sig = calls.select("conversation_id", "compliance_score").join(enriched.select("conversation_id", "has_violations"), "conversation_id")
    t1 = sig.filter(
        (F.col("has_violations") & (F.col("compliance_score") >= 8)) | (~F.col("has_violations") & (F.col("compliance_score") <= 3))
    ).select(
        "conversation_id",
        F.lit("score_vs_signal").alias("trigger"),
        F.concat(F.lit("compliance "), F.col("compliance_score").cast("string"), F.lit(" with violation flag "), F.col("has_violations").cast("string")).alias("detail"),
    )
    br = calls.select("agent_id", "conversation_id", "analyzed_at", F.explode("issue_types").alias("issue")).filter(
        F.col("issue").startswith("THREAT_") | F.col("issue").startswith("MISSING_") | (F.col("issue") == "HARASSMENT")
    )
    # Previous breach of the same (agent, issue): earlier the same day (window over one agent-issue-day),
    # else the latest of the seven days before (a bounded fan-out of per-day maxima), so a hot agent
    # never puts all its calls into one window partition.
    br = br.withColumn("day", F.to_date("analyzed_at"))
    w = Window.partitionBy("agent_id", "issue", "day").orderBy("analyzed_at", "conversation_id")
    same_day = br.withColumn("_prev_same_day", F.lag("analyzed_at").over(w))
    last_per_day = br.groupBy("agent_id", "issue", "day").agg(F.max("analyzed_at").alias("_last"))
    earlier_days = (
        last_per_day.select("agent_id", "issue", F.explode(F.sequence(F.lit(1), F.lit(repeat_days))).alias("_k"), "day", "_last")
        .select("agent_id", "issue", F.date_add("day", F.col("_k")).alias("day"), "_last")
        .groupBy("agent_id", "issue", "day")
        .agg(F.max("_last").alias("_prev_day"))
    )
    prev = F.coalesce(F.col("_prev_same_day"), F.col("_prev_day"))
    t2 = (
        same_day.join(earlier_days, ["agent_id", "issue", "day"], "left")
        .withColumn("_prev", prev)
        .filter(F.col("_prev").isNotNull() & (F.col("analyzed_at") <= F.col("_prev") + F.expr(f"INTERVAL {repeat_days} DAYS")))
        .groupBy("conversation_id")
        .agg(F.array_join(F.array_sort(F.collect_set("issue")), ",").alias("_i"))
        .select("conversation_id", F.lit("repeat_violation").alias("trigger"), F.concat(F.lit("repeated "), F.col("_i")).alias("detail"))
    )
    rv = reviews.join(calls.select("conversation_id", "compliance_score", "empathy_score"), "conversation_id")
    gap = (F.abs(F.col("expert_compliance_score") - F.col("compliance_score")) >= dispute_gap) | (
        F.abs(F.col("expert_empathy_score") - F.col("empathy_score")) >= dispute_gap
    )
    notes = F.col("disagreement_notes").isNotNull() & (F.trim("disagreement_notes") != "")
    t3 = (
        rv.filter(F.coalesce(gap, F.lit(False)) | notes)
        .groupBy("conversation_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("conversation_id", F.lit("dispute").alias("trigger"), F.concat(F.col("_n").cast("string"), F.lit(" disputing review(s)")).alias("detail"))
    )
    t4 = (
        logs.filter((F.col("component") == "e2e") & ~F.col("success"))
        .groupBy("conversation_id")
        .agg(F.count_distinct("request_id").alias("_n"))
        .select("conversation_id", F.lit("error").alias("trigger"), F.concat(F.col("_n").cast("string"), F.lit(" failed request(s)")).alias("detail"))
    )
    return t1.unionByName(t2).unionByName(t3).unionByName(t4)


def quality_rates(analyses: DataFrame, checks: DataFrame) -> DataFrame:
    """Per day of the current runs: share passing the output contract, share citing a policy, share lacking retrieved context.

    ``checks`` is the output of ``coach_output_check`` (analysis_id, valid).
    """
    calls = current_calls(analyses, ["citations", "rag_docs_used"])
    j = calls.join(checks.select("analysis_id", "valid"), "analysis_id", "left")
    no_ctx = F.col("rag_docs_used").isNull() | F.col("rag_docs_used").isin("", "[]")
    return j.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.avg(F.coalesce(F.col("valid"), F.lit(False)).cast("double")).alias("schema_valid_rate"),
        F.avg((F.size(F.coalesce("citations", F.array())) > 0).cast("double")).alias("citation_coverage"),
        F.avg(no_ctx.cast("double")).alias("needs_review_rate"),
    )


def summary_get(daily: DataFrame, agent_id: str, day) -> DataFrame:
    """The daily summary row of one agent and day (empty when absent)."""
    return daily.filter((F.col("agent_id") == agent_id) & (F.col("day") == F.lit(day).cast("date")))


def sentiment_by_agent(enriched: DataFrame) -> DataFrame:
    """Per agent, mean customer sentiment of enriched calls (with the escalation share)."""
    return escalation_rate(enriched)


def distinct_topics(col: Column) -> Column:
    """De-duplicated, sorted topic list without nulls."""
    return distinct_list(col)
