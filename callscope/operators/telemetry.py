"""Pipeline telemetry: component metrics, costs, histograms, alerts and traces.

Input is the component log: one line per component call and one ``e2e``
line per request. Lines may repeat; exact repeats count once. Every
metric is a grouped aggregation on (day, component) or finer keys, so logs
of any size reduce map-side before shuffling. Percentiles are exact and
computed from value histograms (``callscope.functions.ranks``), or
approximate with ``percentile_approx`` for very large logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.ranks import floor_rank, lower_median_rank, upper_median_rank, values_at_ranks
from callscope.functions.text import first_line

LOG_COLUMNS = [
    "logged_at",
    "request_id",
    "conversation_id",
    "severity",
    "component",
    "success",
    "duration_ms",
    "error",
    "error_type",
    "model",
    "input_tokens",
    "output_tokens",
    "cost_usd",
    "total_cost_usd",
    "docs_retrieved",
    "fallback_used",
]


def distinct_lines(logs: DataFrame, columns: list[str]) -> DataFrame:
    """Log lines with exact repeats removed, projected to ``columns``.

    Rows are identified by the projected columns plus a 64-bit hash of the
    whole line, so only the needed columns (not long tracebacks) travel
    through the de-duplicating shuffle.
    """
    all_cols = [c for c in LOG_COLUMNS if c in logs.columns]
    h = F.xxhash64(*[F.col(c) for c in all_cols]).alias("_line")
    return logs.select(*columns, h).dropDuplicates([*columns, "_line"]).drop("_line")


def component_metrics(logs: DataFrame) -> DataFrame:
    """Per (day, component): calls, successes, errors, success rate and exact p50/p95/p99 latency.

    p50 is the floor of the median (mean of the two middle values for even
    n); p95 is the maximum when n < 20, else the value at floor(95n/100);
    p99 the maximum when n < 100, else the value at floor(99n/100).
    """
    lines = distinct_lines(logs, ["logged_at", "request_id", "component", "success", "duration_ms"]).withColumn(
        "day", F.to_date("logged_at")
    )
    keys = ["day", "component"]
    counts = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("success")).alias("success_count"),
    )
    pct = values_at_ranks(
        lines,
        keys,
        "duration_ms",
        {
            "_lo_mid": lower_median_rank,
            "_hi_mid": upper_median_rank,
            "p95_ms": floor_rank(95, 100, 20),
            "p99_ms": floor_rank(99, 100, 100),
        },
    )
    out = counts.join(pct, keys, "left")
    return out.select(
        "day",
        "component",
        F.col("calls").cast("bigint"),
        F.col("success_count").cast("bigint"),
        (F.col("calls") - F.col("success_count")).cast("bigint").alias("error_count"),
        (F.col("success_count") / F.col("calls")).alias("success_rate"),
        F.floor((F.col("_lo_mid") + F.col("_hi_mid")) / 2).cast("bigint").alias("p50_ms"),
        F.col("p95_ms").cast("bigint"),
        F.col("p99_ms").cast("bigint"),
    )


def empty_metrics(spark: SparkSession) -> DataFrame:
    """The zero-row metrics result for days without logs (same schema)."""
    return spark.createDataFrame(
        [],
        "day date, component string, calls bigint, success_count bigint, error_count bigint, "
        "success_rate double, p50_ms bigint, p95_ms bigint, p99_ms bigint",
    )


def approx_latency_percentiles(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 per (day, component) for logs too large for exact ranks."""
    lines = distinct_lines(logs, ["logged_at", "request_id", "component", "duration_ms"]).withColumn("day", F.to_date("logged_at"))
    # the hair above each share makes a rank that falls between two rows round up, as the exact ranks do
    p = F.percentile_approx("duration_ms", [q + 1e-9 for q in (0.5, 0.95, 0.99)], accuracy)
    return lines.groupBy("day", "component").agg(p.alias("_p")).select(
        "day",
        "component",
        F.col("_p")[0].cast("bigint").alias("p50_ms"),
        F.col("_p")[1].cast("bigint").alias("p95_ms"),
        F.col("_p")[2].cast("bigint").alias("p99_ms"),
    )


def cost_summary(logs: DataFrame) -> DataFrame:
    """Per day: requests, token totals and model cost; e2e totals kept apart, never re-added."""
    lines = distinct_lines(
        logs, ["logged_at", "request_id", "component", "input_tokens", "output_tokens", "cost_usd", "total_cost_usd"]
    ).withColumn("day", F.to_date("logged_at"))
    comp = F.col("component") != "e2e"
    return lines.groupBy("day").agg(
        F.count_distinct("request_id").cast("bigint").alias("requests"),
        F.coalesce(F.sum(F.when(comp, F.coalesce(F.col("input_tokens"), F.lit(0)))), F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce(F.sum(F.when(comp, F.coalesce(F.col("output_tokens"), F.lit(0)))), F.lit(0)).cast("bigint").alias("output_tokens"),
        F.sum(F.when(comp, F.col("cost_usd"))).alias("model_cost_usd"),
        F.sum(F.when(~comp, F.col("total_cost_usd"))).alias("e2e_cost_usd"),
    )


# Model prices in USD per million tokens: (model, input price, output price).
MODEL_PRICES = [
    ("flash", 0.075, 0.30),
    ("pro", 1.25, 5.00),
    ("flash-lite", 0.04, 0.15),
]
# Price used for a model missing from the table (input, output).
DEFAULT_PRICE = (0.10, 0.40)


def price_table(spark: SparkSession, prices=MODEL_PRICES) -> DataFrame:
    return spark.createDataFrame(prices, "model string, in_price double, out_price double")


def price_lookup(logs: DataFrame, prices: DataFrame | None = None, default=DEFAULT_PRICE) -> DataFrame:
    """Recompute each model call's cost from its tokens and the price table.

    The price table is a small dictionary of models and is broadcast; any
    model not in it (or null) gets the default price.
    """
    spark = logs.sparkSession
    prices = prices if prices is not None else price_table(spark)
    calls = distinct_lines(
        logs.filter(F.col("component") == "model_call"),
        ["request_id", "logged_at", "conversation_id", "model", "input_tokens", "output_tokens"],
    )
    j = calls.join(F.broadcast(prices), "model", "left")
    inp = F.coalesce(F.col("in_price"), F.lit(default[0]))
    outp = F.coalesce(F.col("out_price"), F.lit(default[1]))
    cost = (
        F.coalesce(F.col("input_tokens"), F.lit(0)) * inp + F.coalesce(F.col("output_tokens"), F.lit(0)) * outp
    ) / F.lit(1e6)
    return j.select(
        "request_id",
        "logged_at",
        "conversation_id",
        "model",
        cost.alias("cost"),
        F.col("in_price").isNull().alias("default_price"),
    )


def cost_per_call(logs: DataFrame, budget_per_request: float = 0.10) -> DataFrame:
    """Model cost per (conversation_id, day) against a per-request budget."""
    lines = distinct_lines(logs, ["logged_at", "request_id", "conversation_id", "component"]).withColumn("day", F.to_date("logged_at"))
    reqs = lines.groupBy("conversation_id", "day").agg(F.count_distinct("request_id").alias("requests"))
    costs = (
        price_lookup(logs)
        .withColumn("day", F.to_date("logged_at"))
        .groupBy("conversation_id", "day")
        .agg(F.sum("cost").alias("cost"))
    )
    out = reqs.join(costs, ["conversation_id", "day"], "left").withColumn("cost", F.coalesce(F.col("cost"), F.lit(0.0)))
    return out.select(
        "conversation_id",
        "day",
        F.col("requests").cast("bigint"),
        "cost",
        (F.col("cost") > F.lit(budget_per_request) * F.col("requests")).alias("over_budget"),
    )


def error_breakdown(logs: DataFrame) -> DataFrame:
    """Failed component calls per (day, error_type, component) and their share of the day's errors."""
    lines = distinct_lines(logs.filter((~F.col("success")) & (F.col("component") != "e2e")), ["logged_at", "request_id", "component", "error_type"])
    g = lines.withColumn("day", F.to_date("logged_at")).groupBy("day", "error_type", "component").agg(F.count(F.lit(1)).alias("errors"))
    return g.select(
        "day",
        "error_type",
        "component",
        F.col("errors").cast("bigint"),
        (F.col("errors") / F.sum("errors").over(Window.partitionBy("day"))).alias("share"),
    )


# Histogram upper bounds in ms for end-to-end requests and for components.
E2E_BOUNDS_MS = [1000, 5000, 10000, 15000, 20000, 30000, 45000, 60000, 90000, 120000]
COMPONENT_BOUNDS_MS = [100, 250, 500, 1000, 2500, 5000, 10000, 30000]


def _bucket(value, bounds):
    expr = None
    for b in bounds:
        cond = value <= b
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    return expr.otherwise(F.lit(None)).cast("bigint")


def latency_histogram(logs: DataFrame, e2e_bounds=E2E_BOUNDS_MS, component_bounds=COMPONENT_BOUNDS_MS) -> DataFrame:
    """Fixed-bound latency histograms; null upper bound is the overflow bucket."""
    lines = distinct_lines(logs, ["logged_at", "request_id", "component", "duration_ms"]).filter(F.col("duration_ms").isNotNull())
    d = F.col("duration_ms")
    upper = F.when(F.col("component") == "e2e", _bucket(d, e2e_bounds)).otherwise(_bucket(d, component_bounds))
    return lines.groupBy("component", upper.alias("upper_ms")).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def sustained_alerts(logs: DataFrame, threshold: float = 0.9, min_minutes: int = 10) -> DataFrame:
    """Maximal runs of consecutive bad minutes (e2e success share < threshold) lasting >= min_minutes.

    Minutes are bucketed first, so the ordered step runs over at most one row
    per minute of the logged period regardless of log volume.
    """
    e2e = distinct_lines(logs.filter(F.col("component") == "e2e"), ["logged_at", "request_id", "success"])
    minutes = e2e.groupBy(F.date_trunc("minute", "logged_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("success")).alias("ok")
    )
    bad = minutes.filter((F.col("n") >= 1) & ((F.col("ok") / F.col("n")) < threshold)).withColumn(
        "_idx", (F.unix_seconds("minute") / 60).cast("bigint")
    )
    runs = bad.withColumn("_grp", F.col("_idx") - F.row_number().over(Window.orderBy("_idx"))).groupBy("_grp").agg(
        F.min("minute").alias("start_minute"), F.max("minute").alias("end_minute"), F.count(F.lit(1)).alias("minutes")
    )
    return runs.filter(F.col("minutes") >= min_minutes).select("start_minute", "end_minute", F.col("minutes").cast("bigint"))


def span_share(logs: DataFrame) -> DataFrame:
    """Each component's share of its request's e2e duration, and the bottleneck component."""
    lines = distinct_lines(logs, ["logged_at", "request_id", "component", "duration_ms"])
    e2e = (
        lines.filter(F.col("component") == "e2e")
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("duration_ms").alias("_total"))
        .filter((F.col("_n") == 1) & (F.col("_total") > 0))
    )
    comps = lines.filter(F.col("component") != "e2e").groupBy("request_id", "component").agg(F.sum("duration_ms").alias("duration_ms"))
    j = comps.join(e2e, "request_id")
    w = Window.partitionBy("request_id").orderBy(F.col("duration_ms").desc_nulls_last(), F.col("component").asc())
    return j.select(
        "request_id",
        "component",
        F.col("duration_ms").cast("bigint"),
        (F.col("duration_ms") / F.col("_total")).alias("share"),
        (F.row_number().over(w) == 1).alias("bottleneck"),
    )


def trace_sessions(logs: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Per conversation, requests grouped into sessions split by more than ``gap_minutes`` idle.

    A conversation retried over and over may hold a large share of all
    requests, so no window spans a whole conversation. Requests are ordered
    within (conversation, hour bucket); the first request of a bucket takes
    the last request time of the conversation's previous non-empty bucket
    from a per-bucket table (one row per bucket). A request whose gap exceeds
    the limit starts a session, and every request takes the latest start at
    or before it, carried across buckets the same way. Sessions are keyed by
    their start, so the final grouping is an algebraic aggregate.
    """
    gap = gap_minutes * 60 * 1_000_000
    reqs = logs.groupBy("conversation_id", "request_id").agg(F.min("logged_at").alias("t"))
    reqs = reqs.withColumn("_us", F.unix_micros("t")).withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_minutes * 60 * 1_000_000)))
    by_bucket = Window.partitionBy("conversation_id").orderBy("_b")
    last_before = reqs.groupBy("conversation_id", "_b").agg(F.max("_us").alias("_last")).select(
        "conversation_id", "_b", F.lag("_last").over(by_bucket).alias("_carry_last")
    )
    w = Window.partitionBy("conversation_id", "_b").orderBy("_us", "request_id")
    r = reqs.join(last_before, ["conversation_id", "_b"])
    prev = F.coalesce(F.lag("_us").over(w), F.col("_carry_last"))
    r = r.withColumn("_start", F.when(prev.isNull() | ((F.col("_us") - prev) > gap), F.col("_us")))
    r = r.withColumn("_in", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    carried = r.groupBy("conversation_id", "_b").agg(F.max("_start").alias("_bs")).select(
        "conversation_id", "_b", F.max("_bs").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_start")
    )
    r = r.join(carried, ["conversation_id", "_b"]).withColumn("_sid", F.coalesce("_in", "_carry_start"))
    return r.groupBy("conversation_id", "_sid").agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"), F.count(F.lit(1)).cast("bigint").alias("requests")
    ).drop("_sid")


def recent_errors(logs: DataFrame, k: int = 10) -> DataFrame:
    """The last k ERROR lines of each UTC day, newest first."""
    lines = distinct_lines(
        logs.filter(F.col("severity") == "ERROR"), ["logged_at", "request_id", "component", "error_type", "error"]
    ).withColumn("day", F.to_date("logged_at"))
    w = Window.partitionBy("day").orderBy(F.col("logged_at").desc(), F.col("request_id").asc(), F.col("component").asc())
    r = lines.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return r.select(
        "day", F.col("rank").cast("bigint"), "request_id", "component", "error_type", first_line("error").alias("error_first_line")
    )


def retry_dead_letter(logs: DataFrame, max_failures: int = 3) -> DataFrame:
    """Failed requests per conversation: recovered after retries, dead-lettered, or pending.

    Built from per-conversation aggregates (first success, last success,
    first failure) and one join back for the failure count, so a
    conversation retried without end is split across tasks.
    """
    e2e = distinct_lines(logs.filter(F.col("component") == "e2e"), ["logged_at", "request_id", "conversation_id", "success"])
    key = F.struct("logged_at", "request_id")
    stats = e2e.groupBy("conversation_id").agg(
        F.min(F.when(F.col("success"), key)).alias("_first_ok"),
        F.max(F.when(F.col("success"), key)).alias("_last_ok"),
        F.min(F.when(~F.col("success"), key)).alias("_first_fail"),
    ).filter(F.col("_first_fail").isNotNull())
    fails = e2e.filter(~F.col("success")).select("conversation_id", key.alias("_k"))
    counted = (
        fails.join(stats.select("conversation_id", "_first_ok"), "conversation_id")
        .filter(F.col("_first_ok").isNull() | (F.col("_k") < F.col("_first_ok")))
        .groupBy("conversation_id")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    out = stats.join(counted, "conversation_id", "left").withColumn("failures", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint"))
    outcome = (
        F.when(F.col("_last_ok").isNotNull() & (F.col("_first_fail") < F.col("_last_ok")), F.lit("recovered"))
        .when(F.col("_last_ok").isNull() & (F.col("failures") >= max_failures), F.lit("dead_letter"))
        .otherwise(F.lit("pending"))
    )
    return out.select("conversation_id", "failures", outcome.alias("outcome"))


def throughput_staleness(latest: DataFrame, metadata_latest: DataFrame, fresh_seconds: int = 86400) -> DataFrame:
    """Per UTC day of analysis: analyses, per-hour rate, lower-median delay from call end, fresh share."""
    j = latest.select("conversation_id", "analyzed_at").join(
        metadata_latest.filter(F.col("ended_at").isNotNull()).select("conversation_id", "ended_at"), "conversation_id"
    )
    j = j.withColumn("day", F.to_date("analyzed_at")).withColumn(
        "delay_s", F.floor((F.unix_micros("analyzed_at") - F.unix_micros("ended_at")) / 1000000).cast("bigint")
    )
    agg = j.groupBy("day").agg(
        F.count(F.lit(1)).alias("analyses"),
        F.count_if(F.col("delay_s") < fresh_seconds).alias("_fresh"),
    )
    med = values_at_ranks(j, ["day"], "delay_s", {"median_delay_s": lower_median_rank}).select("day", "median_delay_s")
    return agg.join(med, "day", "left").select(
        "day",
        F.col("analyses").cast("bigint"),
        (F.col("analyses") / 24.0).alias("per_hour"),
        F.col("median_delay_s").cast("bigint"),
        (F.col("_fresh") / F.col("analyses")).alias("fresh_share"),
    )


# Minute-level alert rules: (name, severity, metric, comparison, threshold, minutes the condition must hold).
ALERT_RULES = [
    ("system_down", "P1", "success_rate", "<", 0.5, 5),
    ("degraded", "P2", "success_rate", "<", 0.9, 10),
    ("high_latency", "P2", "p95_ms", ">", 30000.0, 10),
    ("error_spike", "P2", "error_rate", ">", 0.01, 2),
]
# Daily cost alert: total end-to-end cost of a UTC day above this many USD.
DAILY_COST_LIMIT = 50.0


def minute_health(logs: DataFrame) -> DataFrame:
    """Per minute with end-to-end requests: requests, success rate, error rate and approximate p95 latency."""
    e2e = distinct_lines(logs.filter(F.col("component") == "e2e"), ["logged_at", "request_id", "success", "duration_ms"])
    m = e2e.groupBy(F.date_trunc("minute", "logged_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("success")).alias("_ok"),
        F.percentile_approx("duration_ms", 0.95, 10000).alias("p95_ms"),
    )
    return m.select(
        "minute",
        F.col("requests").cast("bigint"),
        (F.col("_ok") / F.col("requests")).alias("success_rate"),
        (1 - F.col("_ok") / F.col("requests")).alias("error_rate"),
        F.col("p95_ms").cast("double"),
    )


def monitoring_alerts(logs: DataFrame, rules=ALERT_RULES, daily_cost_limit: float = DAILY_COST_LIMIT) -> DataFrame:
    """Alert windows of every minute rule (condition held on consecutive minutes for the rule's duration) and daily cost alerts.

    A minute without requests breaks a run. Runs are found per rule over
    one row per bad minute (bounded by the time range, not by log volume).
    """
    health = minute_health(logs)
    parts = []
    for name, severity, metric, op, threshold, minutes in rules:
        cond = F.col(metric) < threshold if op == "<" else F.col(metric) > threshold
        parts.append(
            health.filter(cond).select(
                F.lit(name).alias("rule"),
                F.lit(severity).alias("severity"),
                F.lit(minutes).alias("_need"),
                F.lit(1.0 if op == ">" else -1.0).alias("_sign"),
                "minute",
                # Signed so that the largest value is the worst for either comparison.
                (F.col(metric).cast("double") * (1.0 if op == ">" else -1.0)).alias("_v"),
            )
        )
    bad = parts[0]
    for p in parts[1:]:
        bad = bad.unionByName(p)
    bad = bad.withColumn("_idx", (F.unix_seconds("minute") / 60).cast("bigint"))
    w = Window.partitionBy("rule").orderBy("_idx")
    runs = (
        bad.withColumn("_grp", F.col("_idx") - F.row_number().over(w))
        .groupBy("rule", "severity", "_need", "_sign", "_grp")
        .agg(F.min("minute").alias("start"), F.max("minute").alias("end"), F.count(F.lit(1)).alias("minutes"), (F.max("_v") * F.first("_sign")).alias("worst_value"))
        .filter(F.col("minutes") >= F.col("_need"))
        .select("rule", "severity", "start", "end", F.col("minutes").cast("bigint"), "worst_value")
    )
    e2e = distinct_lines(logs.filter(F.col("component") == "e2e"), ["logged_at", "request_id", "total_cost_usd"])
    cost = (
        e2e.groupBy(F.to_date("logged_at").alias("day"))
        .agg(F.sum("total_cost_usd").alias("cost"))
        .filter(F.col("cost") > daily_cost_limit)
        .select(
            F.lit("daily_cost").alias("rule"),
            F.lit("P4").alias("severity"),
            F.col("day").cast("timestamp").alias("start"),
            F.col("day").cast("timestamp").alias("end"),
            F.lit(1440).cast("bigint").alias("minutes"),
            F.col("cost").alias("worst_value"),
        )
    )
    return runs.unionByName(cost)


# Window lengths summed from per-minute counts, in minutes.
ROLLUP_MINUTES = [5, 60, 1440, 10080]


def component_window_sums(per_minute: DataFrame, windows: list[int] = ROLLUP_MINUTES) -> DataFrame:
    """Per component, tumbling 5-minute, hourly, daily and 7-day sums of per-minute calls and errors.

    ``per_minute`` has window_start, component, calls, errors (the streaming
    per-minute sink or its batch twin); windows start at whole multiples of
    their length since the epoch.
    """
    parts = []
    for m in windows:
        start = F.timestamp_seconds(F.floor(F.unix_seconds("window_start") / (m * 60)) * (m * 60))
        parts.append(
            per_minute.groupBy(F.lit(m).cast("bigint").alias("window_minutes"), start.alias("window_start"), "component").agg(
                F.sum("calls").cast("bigint").alias("calls"), F.sum("errors").cast("bigint").alias("errors")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
