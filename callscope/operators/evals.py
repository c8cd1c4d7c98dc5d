"""Evaluation of model outputs against golden cases, expert calibration and feedback.

Outputs are joined to their golden case once; every evaluation method is a
column expression chosen by ``eval_method`` in a single pass, so a run of
any size is one scan and one (broadcastable-by-size) join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.scores import SCORE_COLUMNS, overall_score, valid_score
from callscope.functions.vectors import letter_mask, mask_cosine

RULES_SCHEMA = "struct<must_match:array<string>,must_not_match:array<string>,min_length:bigint,max_length:bigint>"
CONTAINS_SCHEMA = "struct<keywords:array<string>,match:string>"


def _expected_list(col: str = "expected") -> Column:
    """A JSON list of strings, or null when ``expected`` is not a JSON list."""
    return F.when(F.trim(F.col(col)).startswith("["), F.from_json(F.col(col), "array<string>"))


def contains_score() -> tuple[Column, Column]:
    """(score, passed) of the contains method."""
    obj = F.when(F.trim(F.col("expected")).startswith("{"), F.from_json(F.col("expected"), CONTAINS_SCHEMA))
    keywords = F.coalesce(_expected_list(), obj.getField("keywords"), F.array().cast("array<string>"))
    mode = F.coalesce(F.lower(obj.getField("match")), F.lit("all"))
    low = F.lower(F.col("output"))
    found = F.size(F.filter(keywords, lambda k: F.contains(low, F.lower(k))))
    total = F.size(keywords)
    score = F.when(total == 0, F.lit(1.0)).when(mode == "any", F.when(found > 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(found / total)
    return score, score == 1.0


def not_contains_score() -> tuple[Column, Column]:
    forbidden = F.coalesce(_expected_list(), F.when(F.col("expected").isNotNull(), F.array(F.col("expected"))), F.array().cast("array<string>"))
    low = F.lower(F.col("output"))
    hit = F.exists(forbidden, lambda k: F.contains(low, F.lower(k)))
    passed = ~hit
    return F.when(passed, F.lit(1.0)).otherwise(F.lit(0.0)), passed


def semantic_score(threshold: float = 0.8) -> tuple[Column, Column]:
    score = mask_cosine(letter_mask("output"), letter_mask("expected"))
    return score, score >= threshold


def judge_fallback_score(min_len: int = 50, pass_at: float = 0.6) -> tuple[Column, Column]:
    score = F.when(F.length("output") > min_len, F.lit(0.8)).otherwise(F.lit(0.5))
    return score, score >= pass_at


def rule_checks() -> Column:
    """array<struct<desc, ok>>: one entry per pattern and length limit of a rule_based case."""
    r = F.from_json(F.col("expected"), RULES_SCHEMA)
    out = F.col("output")
    must = F.transform(
        F.coalesce(r.getField("must_match"), F.array().cast("array<string>")),
        lambda p: F.struct(F.concat(F.lit("must_match:"), p).alias("desc"), F.regexp_like(out, F.concat(F.lit("(?i)"), p)).alias("ok")),
    )
    must_not = F.transform(
        F.coalesce(r.getField("must_not_match"), F.array().cast("array<string>")),
        lambda p: F.struct(F.concat(F.lit("must_not_match:"), p).alias("desc"), ~F.regexp_like(out, F.concat(F.lit("(?i)"), p)).alias("ok")),
    )
    lim = F.array_compact(
        F.array(
            F.when(
                r.getField("min_length").isNotNull(),
                F.struct(F.concat(F.lit("min_length:"), r.getField("min_length").cast("string")).alias("desc"), (F.length(out) >= r.getField("min_length")).alias("ok")),
            ),
            F.when(
                r.getField("max_length").isNotNull(),
                F.struct(F.concat(F.lit("max_length:"), r.getField("max_length").cast("string")).alias("desc"), (F.length(out) <= r.getField("max_length")).alias("ok")),
            ),
        )
    )
    t = "array<struct<desc:string,ok:boolean>>"
    return F.concat(must.cast(t), must_not.cast(t), lim.cast(t))


def _with_cases(outputs: DataFrame, cases: DataFrame) -> DataFrame:
    c = cases.select("case_id", "eval_method", "expected", "weight", "category", F.lit(True).alias("_known"))
    return outputs.join(c, "case_id", "left")


def eval_rules(outputs: DataFrame, cases: DataFrame) -> DataFrame:
    """Rule-based check: share of required/forbidden patterns and length limits passed, with violations."""
    j = _with_cases(outputs, cases).filter((F.col("eval_method") == "rule_based") & F.col("output").isNotNull())
    j = j.withColumn("_r", rule_checks())
    rules = F.size("_r")
    passed = F.size(F.filter("_r", lambda x: F.coalesce(x.getField("ok"), F.lit(False))))
    return j.select(
        "output_id",
        rules.cast("bigint").alias("rules"),
        passed.cast("bigint").alias("passed_rules"),
        F.when(rules == 0, F.lit(1.0)).otherwise(passed / rules).alias("score"),
        F.array_sort(F.transform(F.filter("_r", lambda x: ~F.coalesce(x.getField("ok"), F.lit(False))), lambda x: x.getField("desc"))).alias("violations"),
    )


def eval_semantic(outputs: DataFrame, cases: DataFrame, threshold: float = 0.8) -> DataFrame:
    j = _with_cases(outputs, cases).filter((F.col("eval_method") == "semantic") & F.col("output").isNotNull())
    score, passed = semantic_score(threshold)
    return j.select("output_id", score.alias("score"), passed.alias("passed"))


def eval_run(outputs: DataFrame, cases: DataFrame, custom: dict | None = None) -> DataFrame:
    """Score every output by its case's method: PASS, FAIL, SKIP or ERROR, with a 0..1 score.

    Unknown case, null output or an 'ERROR:' output give ERROR (score 0);
    ``custom`` cases have no registered evaluator here and give ERROR;
    unknown methods give SKIP (score 0).
    """
    j = _with_cases(outputs, cases)
    m = F.col("eval_method")
    cs, cp = contains_score()
    ns, np_ = not_contains_score()
    ss, sp = semantic_score()
    js, jp = judge_fallback_score()
    rc = rule_checks()
    rs = F.when(F.size(rc) == 0, F.lit(1.0)).otherwise(F.size(F.filter(rc, lambda x: F.coalesce(x.getField("ok"), F.lit(False)))) / F.size(rc))
    rp = rs == 1.0
    score = (
        F.when(m == "contains", cs).when(m == "not_contains", ns).when(m == "semantic", ss).when(m == "llm_judge", js).when(m == "rule_based", rs)
    )
    passed = (
        F.when(m == "contains", cp).when(m == "not_contains", np_).when(m == "semantic", sp).when(m == "llm_judge", jp).when(m == "rule_based", rp)
    )
    known_method = m.isin("contains", "not_contains", "semantic", "llm_judge", "rule_based")
    error = F.col("_known").isNull() | F.col("output").isNull() | F.col("output").startswith("ERROR:") | (m == "custom")
    status = (
        F.when(error, F.lit("ERROR"))
        .when(~F.coalesce(known_method, F.lit(False)), F.lit("SKIP"))
        .when(F.coalesce(passed, F.lit(False)), F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
    )
    final_score = F.when(status.isin("ERROR", "SKIP"), F.lit(0.0)).otherwise(F.coalesce(score, F.lit(0.0)))
    return j.select(
        "output_id",
        "run_id",
        "case_id",
        "model_version",
        "latency_ms",
        F.coalesce(F.col("weight"), F.lit(1.0)).alias("weight"),
        "category",
        status.alias("status"),
        final_score.cast("double").alias("score"),
    )


def eval_suite_summary(results: DataFrame, gate: float = 0.8) -> DataFrame:
    """Per run: totals by status, plain and weighted pass rate, mean latency, gate verdict."""
    is_pass = F.col("status") == "PASS"
    g = results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_pass).alias("passed"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.count_if(F.col("status") == "SKIP").alias("skipped"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.sum(F.when(is_pass, F.col("weight")).otherwise(F.lit(0.0))).alias("_wp"),
        F.sum("weight").alias("_w"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )
    return g.select(
        "run_id",
        *[F.col(c).cast("bigint") for c in ("total", "passed", "failed", "skipped", "errors")],
        (F.col("passed") / F.col("total")).alias("pass_rate"),
        F.try_divide(F.col("_wp"), F.col("_w")).alias("weighted_pass_rate"),
        F.col("avg_latency_ms").cast("double"),
        ((F.col("passed") / F.col("total")) >= gate).alias("gate_passed"),
    )


def latency_sla(outputs: DataFrame, limit_ms: int = 2000) -> DataFrame:
    """Per (run, model version): max and mean latency, breaches and whether both stayed under the limit."""
    g = outputs.groupBy("run_id", "model_version").agg(
        F.max("latency_ms").alias("max_ms"), F.avg("latency_ms").alias("mean_ms"), F.count_if(F.col("latency_ms") >= limit_ms).alias("breaches")
    )
    return g.select(
        "run_id",
        "model_version",
        F.col("max_ms").cast("bigint"),
        F.col("mean_ms").cast("double"),
        F.col("breaches").cast("bigint"),
        ((F.col("max_ms") < limit_ms) & (F.col("mean_ms") < limit_ms)).alias("sla_met"),
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per conversation the latest expert review (greatest reviewed_at, then review_id)."""
    cols = [c for c in reviews.columns if c != "conversation_id"]
    return reviews.groupBy("conversation_id").agg(F.max_by(F.struct(*cols), F.struct("reviewed_at", "review_id")).alias("_r")).select(
        "conversation_id", "_r.*"
    )


def calibration_report(latest: DataFrame, reviews: DataFrame, target: float = 0.8) -> DataFrame:
    """Agreement of model and expert per dimension (exact, within one) and issue-set Jaccard."""
    a = latest.select("conversation_id", *[valid_score(c).alias(c) for c in SCORE_COLUMNS], "issue_types")
    a = a.withColumn("_overall_r", F.round(overall_score(), 0).cast("bigint"))
    j = reviews.join(a, "conversation_id")
    empty = F.array().cast("array<string>")
    e = F.array_distinct(F.coalesce(F.col("expert_issue_types"), empty))
    m = F.array_distinct(F.coalesce(F.col("issue_types"), empty))
    union = F.size(F.array_union(e, m))
    jac = F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(e, m)) / union)
    dims = [("empathy", "expert_empathy_score", "empathy_score"), ("compliance", "expert_compliance_score", "compliance_score"), ("overall", "expert_overall_score", "_overall_r")]
    aggs = []
    for name, ex, mo in dims:
        both = F.col(ex).isNotNull() & F.col(mo).isNotNull()
        diff = F.abs(F.col(ex) - F.col(mo))
        aggs += [
            F.count_if(both).alias(f"{name}_n"),
            F.count_if(both & (diff == 0)).alias(f"{name}_exact"),
            F.count_if(both & (diff <= 1)).alias(f"{name}_w1"),
        ]
    aggs += [F.count(F.lit(1)).alias("issues_n"), F.avg(jac).alias("issues_j")]
    g = j.agg(*aggs)
    rows = []
    for name, _, _ in dims:
        n = F.col(f"{name}_n")
        w1 = F.try_divide(F.col(f"{name}_w1"), n.cast("double"))
        rows.append(
            F.struct(
                F.lit(name).alias("dimension"),
                n.cast("bigint").alias("pairs"),
                F.try_divide(F.col(f"{name}_exact"), n.cast("double")).alias("exact_rate"),
                w1.alias("within1_rate"),
                (w1 > target).alias("target_met"),
            )
        )
    rows.append(
        F.struct(
            F.lit("issues").alias("dimension"),
            F.col("issues_n").cast("bigint").alias("pairs"),
            F.col("issues_j").alias("exact_rate"),
            F.lit(None).cast("double").alias("within1_rate"),
            (F.col("issues_j") > target).alias("target_met"),
        )
    )
    return g.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def flag_error_rates(produced: DataFrame, reviews: DataFrame, flags: list[str]) -> DataFrame:
    """Per flag: confusion counts and precision, recall, false-positive and false-negative rates.

    ``produced`` has (conversation_id, ci_flags); the truth is the expert
    flags of the latest review of each reviewed conversation.
    """
    truth = latest_reviews(reviews).select("conversation_id", F.coalesce(F.col("expert_flags"), F.array().cast("array<string>")).alias("_t"))
    j = truth.join(produced.select("conversation_id", "ci_flags"), "conversation_id", "left").withColumn(
        "_p", F.coalesce(F.col("ci_flags"), F.array().cast("array<string>"))
    )
    aggs = []
    for f in flags:
        p = F.array_contains("_p", f)
        t = F.array_contains("_t", f)
        aggs.append(
            F.struct(
                F.lit(f).alias("flag"),
                F.count_if(p & t).alias("tp"),
                F.count_if(p & ~t).alias("fp"),
                F.count_if(~p & t).alias("fn"),
                F.count_if(~p & ~t).alias("tn"),
            ).alias(f)
        )
    g = j.agg(*aggs)
    ex = g.select(F.explode(F.array(*[F.col(f) for f in flags])).alias("r")).select("r.*")

    def rate(a, b):
        return F.try_divide(F.col(a).cast("double"), (F.col(a) + F.col(b)).cast("double"))

    return ex.select(
        "flag",
        *[F.col(c).cast("bigint") for c in ("tp", "fp", "fn", "tn")],
        rate("tp", "fp").alias("precision"),
        rate("tp", "fn").alias("recall"),
        rate("fp", "tn").alias("fp_rate"),
        rate("fn", "tp").alias("fn_rate"),
    )


def feedback_summary(reviews: DataFrame) -> DataFrame:
    """Per expert: reviews, mean helpfulness and adoption rate of coaching feedback."""
    g = reviews.groupBy("expert_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("helpful_rating").alias("avg_helpful"),
        F.count_if(F.col("will_apply")).alias("_yes"),
        F.count("will_apply").alias("_n"),
    )
    return g.select("expert_id", "reviews", "avg_helpful", F.try_divide(F.col("_yes").cast("double"), F.col("_n").cast("double")).alias("adoption_rate"))


def release_check(results: DataFrame, outputs: DataFrame, cases: DataFrame) -> DataFrame:
    """The newest model version against the one before it, per case: pass rates and a verdict.

    ``results`` are the statuses of ``eval_run`` for ``outputs``. Versions are
    ordered by their first output. Skipped outputs and unknown cases do not
    count. A case is new without results of the version before, untested
    without any of the newest, else regressed, improved or same.
    """
    versions = outputs.where("model_version is not null").groupBy("model_version").agg(F.min("produced_at").alias("since"))
    newest = Window.orderBy(F.col("since").desc(), F.col("model_version").desc())  # a row per version
    compared = versions.select("model_version", F.row_number().over(newest).alias("age")).where("age <= 2")
    counted = results.where("status <> 'SKIP'").join(cases.select("case_id").distinct(), "case_id", "left_semi").join(compared, "model_version")
    rate = lambda age: F.avg(F.when(F.col("age") == age, (F.col("status") == "PASS").cast("double")))
    rates = counted.groupBy("case_id").agg(rate(2).alias("previous_pass_rate"), rate(1).alias("candidate_pass_rate"))
    old, new = F.col("previous_pass_rate"), F.col("candidate_pass_rate")
    verdict = F.when(old.isNull(), "new").when(new.isNull(), "untested").when(new < old, "regressed").when(new > old, "improved").otherwise("same")
    return rates.withColumn("verdict", verdict)
