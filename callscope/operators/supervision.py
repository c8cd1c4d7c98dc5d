"""Weekly and monthly report for supervisors at every level of the organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.scores import SCORE_COLUMNS
from callscope.operators.scorecards import call_scores
from callscope.session import reuse

#: Levels of the report and the call columns that name their groups.
LEVELS = {
    "agent": "agent_id",
    "team": "team",
    "business_line": "business_line",
    "queue": "queue",
    "site": "site",
    "portfolio": "portfolio_id",
    "campaign": "campaign_id",
}
GROUP = ["grain", "period_start", "level", "value"]
_FACTS = ["analysis_id", "conversation_id", "agent_id", "analyzed_at", *SCORE_COLUMNS, "team", "business_line", "queue", "call_type", "issue_types", "coaching_points"]


def is_miss(issue) -> F.Column:
    """Whether an issue type is a compliance miss."""
    return issue.startswith("THREAT_") | issue.startswith("MISSING_") | (issue == "HARASSMENT")


def _members(calls: DataFrame, *columns) -> DataFrame:
    """Every row of ``calls`` under each of its groups: two periods by eight levels."""
    periods = F.explode(F.array(*(F.struct(F.lit(g).alias("grain"), F.col(c).alias("period_start")) for g, c in (("week", "week_start"), ("month", "month")))))
    levels = [F.struct(F.lit(n).alias("level"), F.col(c).alias("value")) for n, c in LEVELS.items()]
    levels.append(F.struct(F.lit("all").alias("level"), F.lit("all").alias("value")))
    both = calls.withColumn("_p", periods).withColumn("_l", F.explode(F.array(*levels)))
    return both.select("_p.*", "_l.*", *columns)


def supervisor_report(analyses: DataFrame, metadata_latest: DataFrame, insights_latest: DataFrame, actions: int = 5) -> DataFrame:
    """Per period, level and group: calls, scores, call drivers, compliance misses with an example, actions and sentiment.

    Call types, misses and coaching points are counted in one pass as entries of
    a call, once each; only counts per group and entry are ranked. A null value
    is a group of its own.
    """
    calls = call_scores(analyses, True, _FACTS)
    calls = calls.join(metadata_latest.select("conversation_id", "site", "portfolio_id", "campaign_id"), "conversation_id", "left")
    calls = reuse(calls.join(insights_latest.select("conversation_id", "customer_sentiment_score"), "conversation_id", "left"))
    totals = _members(calls, "overall", "customer_sentiment_score").groupBy(*GROUP)
    totals = totals.agg(F.count("*").alias("calls"), F.avg("overall").alias("avg_overall"), F.avg("customer_sentiment_score").alias("avg_sentiment"))

    entry = lambda kind, name: F.struct(F.lit(kind).alias("kind"), name.alias("name"))
    listed = lambda column, kind, keep: F.transform(F.filter(F.coalesce(column, F.array().cast("array<string>")), keep), lambda x: entry(kind, x))
    entries = F.concat(
        F.array(entry("driver", F.col("call_type"))),
        listed(F.col("issue_types"), "miss", is_miss),
        listed(F.col("coaching_points"), "action", lambda x: x.isNotNull()),
    )
    found = calls.withColumn("e", F.explode(F.array_distinct(entries))).where("e.name is not null")
    lowest = F.struct(F.col("compliance_score").isNull(), "compliance_score", "conversation_id")
    counts = _members(found, "e.kind", "e.name", "compliance_score", "conversation_id").groupBy(*GROUP, "kind", "name")
    counts = counts.agg(F.count("*").alias("n"), F.min_by("conversation_id", lowest).alias("example"))
    rank = F.row_number().over(Window.partitionBy(*GROUP, "kind").orderBy(F.col("n").desc(), "name"))
    counts = counts.withColumn("rank", rank).where((F.col("kind") != "action") | (F.col("rank") <= actions))

    # one grouping of both parts instead of a join, since group values may be null
    item = F.struct("kind", "rank", "name", "n", "example")
    parts = totals.withColumn("item", F.lit(None)).unionByName(counts.select(*GROUP, item.alias("item")), allowMissingColumns=True)
    out = parts.groupBy(*GROUP).agg(*(F.max(c).alias(c) for c in ("calls", "avg_overall", "avg_sentiment")), F.sort_array(F.collect_list("item")).alias("items"))
    of = lambda kind, shape: F.transform(F.filter("items", lambda x: x["kind"] == kind), shape)
    before = Window.partitionBy("grain", "level", "value").orderBy("period_start")
    last = F.lag(F.struct("period_start", "avg_sentiment")).over(before)
    expected = F.when(F.col("grain") == "week", F.date_sub("period_start", 7)).otherwise(F.add_months("period_start", -1))
    return out.withColumn("_last", last).select(
        *GROUP,
        "calls",
        "avg_overall",
        of("driver", lambda x: F.struct(x["name"].alias("call_type"), x["n"].alias("calls"))).alias("drivers"),
        of("miss", lambda x: F.struct(x["name"].alias("issue"), x["n"].alias("calls"), x["example"].alias("example"))).alias("misses"),
        of("action", lambda x: x["name"]).alias("actions"),
        "avg_sentiment",
        F.when(F.col("_last.period_start") == expected, F.col("avg_sentiment") - F.col("_last.avg_sentiment")).alias("sentiment_change"),
    )
