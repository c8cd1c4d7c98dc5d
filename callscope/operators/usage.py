"""Usage counters, health bands, batch summaries and cost models over the pipeline's own logs and tables.

Counters are the figures a metrics exporter would emit (requests, tokens,
micro-USD cost, errors, retrievals), computed per day from the component
log in one pass of grouped sums. Cost helpers are column expressions so they
apply to any usage table: token prices, tiered analysis minutes, embedding
characters and warehouse bytes scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.operators.analyses import scored
from callscope.operators.telemetry import distinct_lines

# Component health bands by success rate: green from 0.95, yellow from 0.80, else red.
HEALTH_BANDS = (("green", 0.95), ("yellow", 0.80))

# Analysis-minute tiers per month: the first 20 000 minutes at 0.024 USD, the rest at 0.018 USD.
MINUTE_TIERS = ((20_000, 0.024), (None, 0.018))

# Embedding price in USD per 1000 characters.
EMBEDDING_PRICE_PER_1K_CHARS = 0.00002

# Warehouse scan price in USD per TiB, the size assumed per query when bytes are unknown, and the price per vector search.
SCAN_PRICE_PER_TIB = 5.0
ASSUMED_QUERY_BYTES = 10 * 1024
SEARCH_PRICE = 0.002


def score_band(rate: Column) -> Column:
    """green / yellow / red for a success rate; null stays null."""
    out = F.lit("red")
    for name, floor in reversed(HEALTH_BANDS):
        out = F.when(rate >= floor, F.lit(name)).otherwise(out)
    return F.when(rate.isNotNull(), out)


def token_cost(tokens: Column, price_per_million: Column | float) -> Column:
    """Cost of ``tokens`` at a price per million tokens."""
    p = price_per_million if isinstance(price_per_million, Column) else F.lit(price_per_million)
    return F.coalesce(tokens, F.lit(0)).cast("double") / 1e6 * p


def query_cost(bytes_scanned: Column | None = None, queries: Column | None = None) -> Column:
    """Warehouse cost: bytes / 1024^4 x price, or ``queries`` x the assumed bytes when bytes are unknown."""
    tib = float(1024**4)
    if bytes_scanned is not None:
        return bytes_scanned.cast("double") / tib * SCAN_PRICE_PER_TIB
    return queries.cast("double") * ASSUMED_QUERY_BYTES / tib * SCAN_PRICE_PER_TIB


def search_cost(searches: Column) -> Column:
    return searches.cast("double") * SEARCH_PRICE


def tiered_price(minutes: Column) -> Column:
    """Monthly analysis cost of ``minutes`` under the volume tiers."""
    (first_cap, first_price), (_, rest_price) = MINUTE_TIERS
    m = F.greatest(F.coalesce(minutes.cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.least(m, F.lit(float(first_cap))) * first_price + F.greatest(m - first_cap, F.lit(0.0)) * rest_price


def embedding_cost(chars: Column) -> Column:
    return chars.cast("double") / 1000.0 * EMBEDDING_PRICE_PER_1K_CHARS


def request_counters(logs: DataFrame) -> DataFrame:
    """Per day, one row per (metric, labels) counter with its integer value.

    * requests{success}: end-to-end requests;
    * tokens{type, model}: model-call input and output tokens;
    * cost_micro_usd{model}: model-call cost, each line truncated to whole micro-USD;
    * errors{error_type, component}: failed component calls (end-to-end lines excluded);
    * rag_requests{success, fallback_used, docs}: retrievals, documents capped at 10.
    Repeated log lines count once.
    """
    cols = ["logged_at", "request_id", "component", "success", "error_type", "model", "input_tokens", "output_tokens", "cost_usd", "docs_retrieved", "fallback_used"]
    lines = distinct_lines(logs, cols).withColumn("day", F.to_date("logged_at"))
    b = lambda c: F.coalesce(F.lower(F.col(c).cast("string")), F.lit("unknown"))
    model = F.coalesce(F.col("model"), F.lit("unknown"))
    is_model = F.col("component") == "model_call"

    def entry(cond, metric, labels, value):
        return F.when(cond, F.struct(F.lit(metric).alias("metric"), labels.cast("string").alias("labels"), value.cast("bigint").alias("value")))

    one = F.lit(1)
    entries = F.array(
        entry(F.col("component") == "e2e", "requests", F.concat(F.lit("success="), b("success")), one),
        entry(is_model, "tokens", F.concat(F.lit("type=input,model="), model), F.coalesce(F.col("input_tokens"), F.lit(0))),
        entry(is_model, "tokens", F.concat(F.lit("type=output,model="), model), F.coalesce(F.col("output_tokens"), F.lit(0))),
        entry(is_model, "cost_micro_usd", F.concat(F.lit("model="), model), F.floor(F.coalesce(F.col("cost_usd"), F.lit(0.0)) * 1_000_000)),
        entry(
            (F.col("component") != "e2e") & ~F.col("success"),
            "errors",
            F.concat(F.lit("error_type="), F.coalesce(F.col("error_type"), F.lit("unknown")), F.lit(",component="), F.col("component")),
            one,
        ),
        entry(
            F.col("component") == "rag_retrieval",
            "rag_requests",
            F.concat(
                F.lit("success="), b("success"), F.lit(",fallback_used="), b("fallback_used"), F.lit(",docs="),
                F.least(F.coalesce(F.col("docs_retrieved"), F.lit(0)), F.lit(10)).cast("string"),
            ),
            one,
        ),
    )
    e = lines.select("day", F.explode(F.array_compact(entries)).alias("e")).select("day", "e.*")
    return e.groupBy("day", "metric", "labels").agg(F.sum("value").cast("bigint").alias("value"))


def component_health(metrics: DataFrame) -> DataFrame:
    """Component metrics with their health band by success rate."""
    return metrics.withColumn("band", score_band(F.col("success_rate")))


def batch_summary(logs: DataFrame, analyses: DataFrame) -> DataFrame:
    """Per day of coaching: requests ok and failed, mean overall of that day's runs, total cost and retrieval fallback rate."""
    e2e = distinct_lines(logs.filter(F.col("component") == "e2e"), ["logged_at", "request_id", "success", "total_cost_usd"]).withColumn(
        "day", F.to_date("logged_at")
    )
    req = e2e.groupBy("day").agg(
        F.count_if(F.col("success")).cast("bigint").alias("succeeded"),
        F.count_if(~F.col("success")).cast("bigint").alias("failed"),
        F.sum("total_cost_usd").alias("total_cost_usd"),
    )
    rag = distinct_lines(logs.filter(F.col("component") == "rag_retrieval"), ["logged_at", "request_id", "fallback_used"])
    fb = rag.groupBy(F.to_date("logged_at").alias("day")).agg(F.avg(F.coalesce(F.col("fallback_used"), F.lit(False)).cast("double")).alias("fallback_rate"))
    sc = scored(analyses.select("analysis_id", "analyzed_at", "empathy_score", "compliance_score", "resolution_score", "professionalism_score", "de_escalation_score", "efficiency_score"))
    avg = sc.groupBy("day").agg(F.avg("overall").alias("avg_overall"), F.count(F.lit(1)).cast("bigint").alias("analyses"))
    return req.join(fb, "day", "full").join(avg, "day", "full")


def monthly_compliance_report(outputs: DataFrame, pii_pattern: str, sla_ms: int = 2000, days: int | None = None, as_of=None) -> DataFrame:
    """Per month of model outputs: requests, outputs carrying personal data, responses over the SLA and mean latency.

    With ``days`` only the last ``days`` days before ``as_of`` (default: the
    latest output) count, as a rolling report.
    """
    o = outputs
    if days is not None:
        end = F.lit(as_of).cast("timestamp") if as_of is not None else None
        if end is None:
            last = outputs.agg(F.max("produced_at").alias("_end"))
            o = o.crossJoin(F.broadcast(last)).filter(F.col("produced_at") >= F.col("_end") - F.expr(f"INTERVAL {days} DAYS")).drop("_end")
        else:
            o = o.filter(F.col("produced_at") >= end - F.expr(f"INTERVAL {days} DAYS"))
    return o.groupBy(F.trunc(F.to_date("produced_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_requests"),
        F.count_if(F.coalesce(F.col("output").rlike(pii_pattern), F.lit(False))).cast("bigint").alias("pii_violations"),
        F.count_if(F.col("latency_ms") > sla_ms).cast("bigint").alias("sla_breaches"),
        F.avg("latency_ms").alias("avg_latency"),
    )


def analysis_minutes_cost(calls: DataFrame) -> DataFrame:
    """Per month of call start: calls, analysed minutes and their tiered analysis cost."""
    m = calls.filter(F.col("started_at").isNotNull()).groupBy(F.trunc(F.to_date("started_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"), (F.sum(F.greatest(F.coalesce(F.col("duration_sec"), F.lit(0)), F.lit(0))) / 60.0).alias("minutes")
    )
    return m.withColumn("cost_usd", tiered_price(F.col("minutes")))


def kb_embedding_cost(chunks: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for an embedding run over ``chunks``: chunks, characters and their embedding cost."""
    return chunks.agg(F.count(F.lit(1)).cast("bigint").alias("chunks"), F.sum(F.length(text_col)).cast("bigint").alias("chars")).withColumn(
        "cost_usd", embedding_cost(F.col("chars"))
    )


def trace_score_summary(scores: DataFrame) -> DataFrame:
    """Scores attached to traces (trace_id, session_id, name, value): count and mean per (session, name) and per name overall.

    ``session_id`` is null on the per-name overall rows.
    """
    per_session = scores.groupBy("session_id", "name").agg(F.count("value").cast("bigint").alias("scores"), F.avg("value").alias("mean_value"))
    overall = scores.groupBy("name").agg(F.count("value").cast("bigint").alias("scores"), F.avg("value").alias("mean_value")).select(
        F.lit(None).cast("string").alias("session_id"), "name", "scores", "mean_value"
    )
    return per_session.unionByName(overall)


def coaching_trace_scores(logs: DataFrame, analyses: DataFrame) -> DataFrame:
    """Scores of each coaching request: the six scores and overall of the analysis run made for the request's call.

    A request carries the scores of every run of its call made on the
    request's UTC day; its trace id is the request id and its session the
    conversation.
    """
    e2e = distinct_lines(logs.filter(F.col("component") == "e2e"), ["request_id", "conversation_id", "logged_at"]).withColumn("day", F.to_date("logged_at"))
    cols = ["conversation_id", "analyzed_at", "empathy_score", "compliance_score", "resolution_score", "professionalism_score", "de_escalation_score", "efficiency_score"]
    runs = scored(analyses.select(*cols))
    j = e2e.join(runs, ["conversation_id", "day"])
    names = [c for c in cols[2:]] + ["overall"]
    return j.select(
        F.col("request_id").alias("trace_id"),
        F.col("conversation_id").alias("session_id"),
        F.explode(F.array(*[F.struct(F.lit(n.replace("_score", "")).alias("name"), F.col(n).cast("double").alias("value")) for n in names])).alias("s"),
    ).select("trace_id", "session_id", "s.name", "s.value")


def total_cost(*costs: Column) -> Column:
    """Sum of cost columns, a missing part counting as zero."""
    out = F.lit(0.0)
    for c in costs:
        out = out + F.coalesce(c.cast("double"), F.lit(0.0))
    return out
