"""Agent scorecards: daily, weekly and monthly roll-ups of coaching runs.

All roll-ups start from the current run of each call (``latest_only=True``;
pass ``False`` to count every run). Grouping keys are (agent_id, period);
every aggregate is algebraic (count / sum / avg / min_by / max_by) so Spark
combines map-side before the shuffle and a hot agent does not make a hot
task. Per-group top-k lists use a ``row_number`` filter, which Spark plans
as a WindowGroupLimit and applies before the exchange as well.

The previous period is looked up calendar-exactly (day - 1, week - 7 days,
previous month) by an equi-join on the shifted key, so a gap yields null
instead of the last seen period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.scores import SCORE_COLUMNS, breach_count, month_start, trend, week_start
from callscope.operators.analyses import latest_analyses, scored
from callscope.session import reuse

_BASE_COLUMNS = [
    "analysis_id",
    "conversation_id",
    "agent_id",
    "business_line",
    "team",
    "analyzed_at",
    *SCORE_COLUMNS,
    "issue_types",
    "strengths",
    "critical_issues",
    "resolution_achieved",
    "call_type",
    "situation_summary",
    "key_moment",
]


_SCORING = ["analysis_id", "conversation_id", "agent_id", "analyzed_at", *SCORE_COLUMNS]


def call_scores(analyses: DataFrame, latest_only: bool = True, columns: list[str] | None = None) -> DataFrame:
    """One row per call (or per run): cleaned scores, overall, day, week_start, month.

    Only ``columns`` are read and carried through the shuffle that picks
    each call's current run.
    """
    cols = [c for c in (columns or _BASE_COLUMNS) if c in analyses.columns]
    base = latest_analyses(analyses, cols) if latest_only else analyses.select(*cols)
    s = scored(base)
    return s.withColumn("week_start", week_start("day")).withColumn("month", month_start("day"))


def _top_k(exploded: DataFrame, keys: list[str], item: str, k: int, out: str) -> DataFrame:
    """Per group of ``keys``: up to k values of ``item`` by count desc, then value asc."""
    counts = exploded.filter(F.col(item).isNotNull()).groupBy(*keys, item).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col(item).asc())
    ranked = counts.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k)
    return ranked.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rk", item))), lambda x: x.getField(item)).alias(out)
    )


def _best(col_id: str = "conversation_id") -> F.Column:
    """Call with the highest overall (ties: smallest id), overall nulls ignored."""
    return F.min_by(F.col(col_id), F.when(F.col("overall").isNotNull(), F.struct(-F.col("overall"), F.col(col_id))))


def _worst(col_id: str = "conversation_id") -> F.Column:
    return F.min_by(F.col(col_id), F.when(F.col("overall").isNotNull(), F.struct(F.col("overall"), F.col(col_id))))


def agent_daily_averages(analyses: DataFrame, latest_only: bool = True) -> DataFrame:
    """Per (agent_id, day): call count and the mean of each of the six scores."""
    calls = call_scores(analyses, latest_only, [*_SCORING, "business_line"]).filter(F.col("agent_id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("call_count")]
    aggs += [F.avg(c).alias("avg_" + c.replace("_score", "")) for c in SCORE_COLUMNS]
    aggs.append(F.max_by("business_line", F.struct("analyzed_at", "analysis_id")).alias("business_line"))
    out = calls.groupBy("agent_id", "day").agg(*aggs)
    return out.select(
        "agent_id",
        "day",
        "business_line",
        "call_count",
        *["avg_" + c.replace("_score", "") for c in SCORE_COLUMNS],
    )


def agent_daily_scorecard(analyses: DataFrame, latest_only: bool = True, trend_threshold: float = 0.5, k: int = 5) -> DataFrame:
    """Flagship daily scorecard per (agent_id, day).

    call_count, avg_empathy, avg_compliance, avg_overall, resolution_rate,
    breach_count, prev_avg_overall (calendar day before), delta, trend,
    top_issues (k by count desc, name asc), best_call and worst_call.
    """
    cols = [*_SCORING, "issue_types", "resolution_achieved"]
    calls = call_scores(analyses, latest_only, cols).filter(F.col("agent_id").isNotNull())
    calls = reuse(calls.withColumn("_breaches", breach_count("issue_types")))
    keys = ["agent_id", "day"]
    base = calls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("call_count"),
        F.avg("empathy_score").alias("avg_empathy"),
        F.avg("compliance_score").alias("avg_compliance"),
        F.avg("overall").alias("avg_overall"),
        F.count_if(F.col("resolution_achieved")).alias("_resolved"),
        F.sum("_breaches").alias("breach_count"),
        _best().alias("best_call"),
        _worst().alias("worst_call"),
    )
    issues = calls.select(*keys, F.explode("issue_types").alias("issue"))
    top = _top_k(issues, keys, "issue", k, "top_issues")
    prev = base.select(
        "agent_id",
        F.date_add("day", 1).alias("day"),
        F.col("avg_overall").alias("prev_avg_overall"),
    )
    out = base.join(top, keys, "left").join(prev, keys, "left")
    delta = F.col("avg_overall") - F.col("prev_avg_overall")
    return out.select(
        "agent_id",
        "day",
        F.col("call_count").cast("bigint"),
        "avg_empathy",
        "avg_compliance",
        "avg_overall",
        (F.col("_resolved") / F.col("call_count")).alias("resolution_rate"),
        F.coalesce(F.col("breach_count"), F.lit(0)).cast("bigint").alias("breach_count"),
        "prev_avg_overall",
        delta.alias("delta"),
        trend(delta, trend_threshold).alias("trend"),
        F.coalesce(F.col("top_issues"), F.array().cast("array<string>")).alias("top_issues"),
        "best_call",
        "worst_call",
    )


def _k_ids(calls: DataFrame, keys: list[str], k: int, best: bool, out: str) -> DataFrame:
    order = [F.col("overall").desc() if best else F.col("overall").asc(), F.col("conversation_id").asc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = (
        calls.filter(F.col("overall").isNotNull())
        .select(*keys, "conversation_id", "overall")
        .withColumn("_rk", F.row_number().over(w))
        .filter(F.col("_rk") <= k)
    )
    return ranked.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rk", "conversation_id"))), lambda x: x.getField("conversation_id")).alias(out)
    )


def agent_weekly_scorecard(analyses: DataFrame, latest_only: bool = True, k: int = 2) -> DataFrame:
    """Weekly scorecard per (agent_id, Monday week_start) with daily breakdown and k best/worst calls."""
    cols = [*_SCORING, "issue_types", "resolution_achieved"]
    calls = call_scores(analyses, latest_only, cols).filter(F.col("agent_id").isNotNull())
    calls = reuse(calls.withColumn("_breaches", breach_count("issue_types")))
    keys = ["agent_id", "week_start"]
    base = calls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_distinct("day").alias("days_with_calls"),
        F.avg("empathy_score").alias("avg_empathy"),
        F.avg("compliance_score").alias("avg_compliance"),
        F.avg("resolution_score").alias("avg_resolution"),
        F.avg("overall").alias("avg_overall"),
        F.sum("_breaches").alias("breach_count"),
        F.count_if(F.col("resolution_achieved")).alias("_resolved"),
    )
    daily = (
        calls.groupBy("agent_id", "week_start", "day")
        .agg(F.count(F.lit(1)).alias("call_count"), F.avg("overall").alias("avg_overall"))
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("day", "call_count", "avg_overall"))).alias("daily"))
    )
    best = _k_ids(calls, keys, k, True, "best_calls")
    worst = _k_ids(calls, keys, k, False, "worst_calls")
    prev = base.select("agent_id", F.date_add("week_start", 7).alias("week_start"), F.col("avg_overall").alias("prev_week_avg_overall"))
    out = base.join(daily, keys, "left").join(best, keys, "left").join(worst, keys, "left").join(prev, keys, "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "agent_id",
        "week_start",
        F.col("total_calls").cast("bigint"),
        F.col("days_with_calls").cast("bigint"),
        "avg_empathy",
        "avg_compliance",
        "avg_resolution",
        "avg_overall",
        F.coalesce(F.col("breach_count"), F.lit(0)).cast("bigint").alias("breach_count"),
        (F.col("_resolved") / F.col("total_calls")).alias("resolution_rate"),
        "prev_week_avg_overall",
        (F.col("avg_overall") - F.col("prev_week_avg_overall")).alias("overall_delta"),
        F.col("daily").cast("array<struct<day:date,call_count:bigint,avg_overall:double>>").alias("daily"),
        F.coalesce(F.col("best_calls"), empty).alias("best_calls"),
        F.coalesce(F.col("worst_calls"), empty).alias("worst_calls"),
    )


def agent_weekly_from_daily(daily: DataFrame) -> DataFrame:
    """Roll daily averages up to weeks, weighting each day's average by its call count."""
    d = daily.withColumn("week_start", week_start("day"))

    def weighted(col: str):
        num = F.sum(F.when(F.col(col).isNotNull(), F.col(col) * F.col("call_count")))
        den = F.sum(F.when(F.col(col).isNotNull(), F.col("call_count")))
        return F.try_divide(num, den.cast("double")).alias(col)

    return d.groupBy("agent_id", "week_start").agg(
        F.sum("call_count").cast("bigint").alias("total_calls"),
        weighted("avg_empathy"),
        weighted("avg_compliance"),
    )


def issue_distribution(analyses: DataFrame, latest_only: bool = True) -> DataFrame:
    """Per (agent_id, day, issue_type): evidence count and counts by severity."""
    calls = call_scores(analyses, latest_only, ["analysis_id", "conversation_id", "agent_id", "analyzed_at", "assessments"])
    ev = (
        calls.select("agent_id", "day", F.explode("assessments").alias("a"))
        .select("agent_id", "day", F.explode(F.col("a.evidence")).alias("e"))
        .select("agent_id", "day", F.col("e.issue_type").alias("issue_type"), F.col("e.severity").alias("severity"))
        .filter(F.col("issue_type").isNotNull())
    )
    return ev.groupBy("agent_id", "day", "issue_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        *[F.count_if(F.col("severity") == s).cast("bigint").alias(s.lower()) for s in ("CRITICAL", "HIGH", "MEDIUM", "LOW")],
    )


def top_strengths(analyses: DataFrame, latest_only: bool = True, k: int = 5) -> DataFrame:
    """Per (agent_id, week_start): the k most frequent strengths (count desc, name asc)."""
    calls = call_scores(analyses, latest_only, ["analysis_id", "conversation_id", "agent_id", "analyzed_at", "strengths"])
    ex = calls.select("agent_id", "week_start", F.explode("strengths").alias("strength"))
    return _top_k(ex, ["agent_id", "week_start"], "strength", k, "top_strengths")


def best_worst_calls(analyses: DataFrame, latest_only: bool = True) -> DataFrame:
    """Per (agent_id, day): the best and the worst call as example records."""
    calls = call_scores(analyses, latest_only, [*_SCORING, "situation_summary", "call_type", "key_moment"]).filter(
        F.col("overall").isNotNull()
    )

    def nonblank(c):
        return F.when(F.trim(F.col(c)) != "", F.col(c))

    rec = F.struct(
        F.col("conversation_id"),
        F.col("overall"),
        F.coalesce(nonblank("situation_summary"), nonblank("call_type"), F.lit("Call")).alias("headline"),
        F.col("key_moment.quote").alias("key_quote"),
    )
    per = calls.groupBy("agent_id", "day").agg(
        F.min_by(rec, F.struct(-F.col("overall"), F.col("conversation_id"))).alias("best"),
        F.min_by(rec, F.struct(F.col("overall"), F.col("conversation_id"))).alias("worst"),
    )
    ex = per.select(
        "agent_id",
        "day",
        F.explode(F.array(F.struct(F.lit("best").alias("t"), F.col("best").alias("r")), F.struct(F.lit("worst").alias("t"), F.col("worst").alias("r")))).alias("x"),
    )
    return ex.select(
        "agent_id",
        "day",
        F.col("x.t").alias("example_type"),
        F.col("x.r.conversation_id").alias("conversation_id"),
        F.col("x.r.overall").alias("overall"),
        F.col("x.r.headline").alias("headline"),
        F.col("x.r.key_quote").alias("key_quote"),
    )


def agent_month_trend(analyses: DataFrame, latest_only: bool = True) -> DataFrame:
    """Monthly calls and average overall per agent, with the previous calendar month's average."""
    calls = call_scores(analyses, latest_only, _SCORING)
    base = calls.groupBy("agent_id", "month").agg(F.count(F.lit(1)).cast("bigint").alias("calls"), F.avg("overall").alias("avg_overall"))
    prev = base.select("agent_id", F.add_months("month", 1).alias("month"), F.col("avg_overall").alias("prev_avg_overall"))
    return base.join(prev, ["agent_id", "month"], "left").select("agent_id", "month", "calls", "avg_overall", "prev_avg_overall")


def org_rollup(analyses: DataFrame, metadata_latest: DataFrame, latest_only: bool = True) -> DataFrame:
    """Daily calls and average overall at team, site, business line and grand-total level.

    ``metadata_latest`` carries (conversation_id, site), one row per call.
    All four levels come out of one ``GROUPING SETS`` aggregation (one
    shuffle); a null grouping value stays its own group.
    """
    calls = call_scores(analyses, latest_only, [*_SCORING, "team", "business_line"]).join(
        metadata_latest.select("conversation_id", "site"), "conversation_id", "left"
    )
    agg = (
        calls.groupingSets(
            [["day", "team"], ["day", "site"], ["day", "business_line"], ["day"]],
            "day",
            "team",
            "site",
            "business_line",
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("calls"),
            F.avg("overall").alias("avg_overall"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 3, F.lit("team"))
        .when(F.col("_gid") == 5, F.lit("site"))
        .when(F.col("_gid") == 6, F.lit("business_line"))
        .otherwise(F.lit("all"))
    )
    value = (
        F.when(F.col("_gid") == 3, F.col("team"))
        .when(F.col("_gid") == 5, F.col("site"))
        .when(F.col("_gid") == 6, F.col("business_line"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), value.alias("value"), "day", "calls", "avg_overall")


def recurring_patterns(analyses: DataFrame, min_days: int = 3, latest_only: bool = True) -> DataFrame:
    """Issues present on at least ``min_days`` distinct days of an agent's week."""
    calls = reuse(call_scores(analyses, latest_only, ["analysis_id", "conversation_id", "agent_id", "analyzed_at", "issue_types"]))
    active = calls.groupBy("agent_id", "week_start").agg(F.count_distinct("day").alias("active_days"))
    present = (
        calls.select("agent_id", "week_start", "day", F.explode("issue_types").alias("issue"))
        .filter(F.col("issue").isNotNull())
        .groupBy("agent_id", "week_start", "issue")
        .agg(F.count_distinct("day").alias("days_present"))
        .filter(F.col("days_present") >= min_days)
    )
    return present.join(active, ["agent_id", "week_start"]).select(
        "agent_id", "week_start", "issue", F.col("days_present").cast("bigint"), F.col("active_days").cast("bigint")
    )


def trend_streaks(weekly: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Longest run of consecutive calendar weeks whose overall_delta < -threshold, per agent.

    Gaps-and-islands: declining weeks are numbered per agent; week index minus
    that number is constant along a run of consecutive weeks.
    """
    w = weekly.select("agent_id", "week_start", "overall_delta")
    agents = w.select("agent_id").distinct()
    dec = w.filter(F.col("overall_delta") < -threshold).withColumn(
        "_wk", F.floor(F.datediff("week_start", F.lit("1970-01-05")) / 7)
    )
    win = Window.partitionBy("agent_id").orderBy("week_start")
    runs = (
        dec.withColumn("_grp", F.col("_wk") - F.row_number().over(win))
        .groupBy("agent_id", "_grp")
        .agg(F.count(F.lit(1)).alias("len"), F.max("week_start").alias("end"), F.min("week_start").alias("start"))
    )
    best = runs.groupBy("agent_id").agg(F.min_by(F.struct("len", "end"), F.struct(-F.col("len"), F.col("start"))).alias("b"))
    return agents.join(best, "agent_id", "left").select(
        "agent_id",
        F.coalesce(F.col("b.len"), F.lit(0)).cast("bigint").alias("longest_decline"),
        F.col("b.end").alias("ends_week"),
    )


def distribution_drift(analyses: DataFrame, threshold: float = 0.1, latest_only: bool = True) -> DataFrame:
    """Week-over-week total-variation distance of call-type shares; drift when above threshold."""
    calls = call_scores(analyses, latest_only, ["analysis_id", "conversation_id", "analyzed_at", "call_type"])
    calls = calls.withColumn("call_type", F.coalesce(F.col("call_type"), F.lit("unknown")))
    counts = calls.groupBy("week_start", "call_type").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("week_start").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "week_start").select("week_start", "call_type", (F.col("n") / F.col("total")).alias("share"))
    cur = shares.alias("c")
    prev = shares.select(F.date_add("week_start", 7).alias("week_start"), "call_type", F.col("share").alias("prev_share"))
    weeks = totals.select("week_start").join(
        totals.select(F.date_add("week_start", 7).alias("week_start")), "week_start"
    )
    both = cur.join(prev, ["week_start", "call_type"], "full_outer").join(weeks, "week_start")
    tv = both.groupBy("week_start").agg(
        (F.sum(F.abs(F.coalesce(F.col("share"), F.lit(0.0)) - F.coalesce(F.col("prev_share"), F.lit(0.0)))) / 2).alias("tv")
    )
    return tv.select("week_start", "tv", (F.col("tv") > threshold).alias("drift"))


def stratified_sample(analyses: DataFrame, per_bucket: int = 5, per_special: int = 10, seed: int = 7, latest_only: bool = True) -> DataFrame:
    """Weekly review sample stratified by score bucket.

    Buckets: flagged (critical issues present) and extreme (a score of 1 or
    10) take precedence; otherwise low (< 4), mid (4..7), high (> 7). Per week
    at most ``per_bucket`` rows of low/mid/high and ``per_special`` of
    extreme/flagged, chosen by a seeded hash so reruns pick the same rows.
    """
    calls = call_scores(analyses, latest_only, ["analysis_id", "conversation_id", "analyzed_at", *SCORE_COLUMNS, "critical_issues"])
    extreme = None
    for c in SCORE_COLUMNS:
        e = F.col(c).isin(1, 10)
        extreme = e if extreme is None else extreme | e
    bucket = (
        F.when(F.coalesce(extreme, F.lit(False)), F.lit("extreme"))
        .when(F.coalesce(F.size("critical_issues") > 0, F.lit(False)), F.lit("flagged"))
        .when(F.col("overall") < 4, F.lit("low"))
        .when(F.col("overall") <= 7, F.lit("mid"))
        .when(F.col("overall") > 7, F.lit("high"))
    )
    b = calls.withColumn("bucket", bucket).filter(F.col("bucket").isNotNull())
    w = Window.partitionBy("week_start", "bucket").orderBy(F.xxhash64(F.col("analysis_id"), F.lit(seed)), F.col("analysis_id"))
    cap = F.when(F.col("bucket").isin("extreme", "flagged"), F.lit(per_special)).otherwise(F.lit(per_bucket))
    # the constant bound lets every task drop rows before the shuffle
    top = b.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= max(per_bucket, per_special))
    return top.filter(F.col("_rk") <= cap).select("week_start", "bucket", "analysis_id")
