"""Quality gates over coaching output, ground-truth evaluation and rule-answered QA scorecards.

Gates turn whole-run measurements into pass/fail rows: hard gates
(schema-valid output, citations that resolve, evidence behind every issue)
and soft, threshold-based ones (flag recall and precision, citation
coverage). Ground-truth evaluation compares each call's current coaching run
with expert labels within per-dimension tolerances. A QA scorecard answers a
configurable question list per call from the call's facts and scores tags
and the whole card.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.scores import valid_score
from callscope.operators.evals import latest_reviews

# Default gates: (name, kind, threshold); a gate passes when its value is at least the threshold.
DEFAULT_GATES = [
    ("schema_valid_rate", "hard", 0.995),
    ("citation_resolution_rate", "hard", 1.0),
    ("evidence_backed_rate", "hard", 1.0),
    ("citation_coverage", "soft", 0.90),
    ("recall:VULNERABILITY_DETECTED", "soft", 0.85),
    ("precision:AGENT_COMPLIANCE_VIOLATION", "soft", 0.95),
]

_EV = "array<struct<turn_index:bigint,speaker:string,quote:string,issue_type:string,severity:string>>"


def agreement(model: Column, expert: Column) -> Column:
    """exact / within_one / disagree between two integer scores; null when either is missing."""
    d = F.abs(model - expert)
    return F.when(d.isNull(), F.lit(None).cast("string")).when(d == 0, F.lit("exact")).when(d <= 1, F.lit("within_one")).otherwise(F.lit("disagree"))


def direction(model: Column, expert: Column) -> Column:
    """Directional band: model_higher / model_lower / same."""
    return F.when(model.isNull() | expert.isNull(), F.lit(None).cast("string")).when(model > expert, F.lit("model_higher")).when(
        model < expert, F.lit("model_lower")
    ).otherwise(F.lit("same"))


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of two string sets (two empty sets agree fully)."""
    empty = F.array().cast("array<string>")
    x, y = F.array_distinct(F.coalesce(a, empty)), F.array_distinct(F.coalesce(b, empty))
    u = F.size(F.array_union(x, y))
    return F.when(u == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(x, y)) / u)


def calibration_join(latest: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each latest expert review beside the call's current run: both scores, agreement, direction and issue Jaccard."""
    a = latest.select("conversation_id", *[valid_score(c).alias(c) for c in ("empathy_score", "compliance_score")], "issue_types")
    r = latest_reviews(reviews)
    j = r.join(a, "conversation_id")
    return j.select(
        "conversation_id",
        "expert_id",
        "empathy_score",
        "expert_empathy_score",
        agreement(F.col("empathy_score"), F.col("expert_empathy_score")).alias("empathy_agreement"),
        "compliance_score",
        "expert_compliance_score",
        agreement(F.col("compliance_score"), F.col("expert_compliance_score")).alias("compliance_agreement"),
        direction(F.col("compliance_score"), F.col("expert_compliance_score")).alias("compliance_direction"),
        jaccard(F.col("issue_types"), F.col("expert_issue_types")).alias("issue_jaccard"),
    )


def gate_measurements(checks: DataFrame, citations: DataFrame, latest: DataFrame, flag_rates: DataFrame) -> DataFrame:
    """Name/value rows of every measurement a gate can use.

    ``checks``: coach_output_check (analysis_id, valid); ``citations``:
    citation_check (citations, unresolved); ``latest``: current runs with
    issue_types, assessments, citations; ``flag_rates``: flag_error_rates.
    """
    schema = checks.agg(F.avg(F.col("valid").cast("double")).alias("v")).select(F.lit("schema_valid_rate").alias("name"), F.col("v").alias("value"))
    cit = citations.agg(
        F.try_divide(F.sum(F.col("citations") - F.size("unresolved")).cast("double"), F.sum("citations").cast("double")).alias("v")
    ).select(F.lit("citation_resolution_rate").alias("name"), F.col("v").alias("value"))
    quotes = F.flatten(F.transform(F.coalesce("assessments", F.array()), lambda a: F.coalesce(a.getField("evidence"), F.array().cast(_EV))))
    has_issue = F.size(F.coalesce("issue_types", F.array().cast("array<string>"))) > 0
    ev = latest.filter(has_issue).agg(F.avg((F.size(quotes) > 0).cast("double")).alias("v")).select(
        F.lit("evidence_backed_rate").alias("name"), F.col("v").alias("value")
    )
    cov = latest.agg(F.avg((F.size(F.coalesce("citations", F.array())) > 0).cast("double")).alias("v")).select(
        F.lit("citation_coverage").alias("name"), F.col("v").alias("value")
    )
    rates = flag_rates.select(
        F.explode(
            F.array(
                F.struct(F.concat(F.lit("recall:"), F.col("flag")).alias("name"), F.col("recall").alias("value")),
                F.struct(F.concat(F.lit("precision:"), F.col("flag")).alias("name"), F.col("precision").alias("value")),
            )
        ).alias("m")
    ).select("m.*")
    return schema.unionByName(cit).unionByName(ev).unionByName(cov).unionByName(rates)


def regression_gates(measurements: DataFrame, gates: list[tuple[str, str, float]] = DEFAULT_GATES) -> DataFrame:
    """One row per gate: kind, measured value, threshold and verdict (a missing measurement fails)."""
    spark = measurements.sparkSession
    g = spark.createDataFrame(gates, "name string, kind string, threshold double")
    j = g.join(measurements, "name", "left")
    return j.select("name", "kind", "value", "threshold", F.coalesce(F.col("value") >= F.col("threshold"), F.lit(False)).alias("passed"))


def ground_truth_eval(latest: DataFrame, truth: DataFrame) -> DataFrame:
    """Per labelled call: scores within tolerance, issues that had to be found, flags that must not appear, verdict.

    ``truth`` has conversation_id, empathy_score, compliance_score,
    empathy_tolerance, compliance_tolerance, must_detect_issues and
    must_not_flag; ``latest`` the current run with its scores and issue_types.
    """
    m = latest.select(
        "conversation_id",
        valid_score("empathy_score").alias("m_empathy"),
        valid_score("compliance_score").alias("m_compliance"),
        F.coalesce("issue_types", F.array().cast("array<string>")).alias("m_issues"),
    )
    j = truth.join(m, "conversation_id", "left")
    empty = F.array().cast("array<string>")
    emp_ok = F.abs(F.col("m_empathy") - F.col("empathy_score")) <= F.col("empathy_tolerance")
    comp_ok = F.abs(F.col("m_compliance") - F.col("compliance_score")) <= F.col("compliance_tolerance")
    missed = F.array_sort(F.array_except(F.coalesce("must_detect_issues", empty), F.coalesce("m_issues", empty)))
    wrong = F.array_sort(F.array_intersect(F.coalesce("must_not_flag", empty), F.coalesce("m_issues", empty)))
    scored = F.col("m_empathy").isNotNull() | F.col("m_compliance").isNotNull()
    return j.select(
        "conversation_id",
        F.col("m_issues").isNotNull().alias("analysed"),
        F.coalesce(emp_ok, F.lit(False)).alias("empathy_ok"),
        F.coalesce(comp_ok, F.lit(False)).alias("compliance_ok"),
        missed.alias("missed_issues"),
        wrong.alias("forbidden_issues"),
        (scored & F.coalesce(emp_ok, F.lit(False)) & F.coalesce(comp_ok, F.lit(False)) & (F.size(missed) == 0) & (F.size(wrong) == 0)).alias("passed"),
    )


def truth_from_reviews(reviews: DataFrame, tolerance: int = 1) -> DataFrame:
    """Ground truth from the latest expert review of each call: scores, tolerance and the expert's issues to detect."""
    r = latest_reviews(reviews)
    return r.select(
        "conversation_id",
        F.col("expert_empathy_score").alias("empathy_score"),
        F.col("expert_compliance_score").alias("compliance_score"),
        F.lit(tolerance).alias("empathy_tolerance"),
        F.lit(tolerance).alias("compliance_tolerance"),
        F.array_distinct(F.filter(F.coalesce("expert_issue_types", F.array().cast("array<string>")), lambda x: x.isNotNull())).alias("must_detect_issues"),
        F.array().cast("array<string>").alias("must_not_flag"),
    )


@dataclass(frozen=True)
class Question:
    """A scorecard question answered by a SQL expression over the call's facts.

    ``kind`` yes_no (boolean rule; ``good_answer`` says which answer earns
    full marks), scale_1_5 (numeric rule clamped to 1..5) or choice (string
    rule, scored by ``choice_points``).
    """

    qid: str
    text: str
    kind: str
    tag: str
    rule: str
    good_answer: bool = True
    choice_points: tuple[tuple[str, float], ...] = ()


# A collections-compliance scorecard answered from phrase matches, disclosures, sentiment and outcome.
DEFAULT_SCORECARD = (
    Question("Q1", "Did agent give the required disclosures?", "yes_no", "Compliance", "size(missing) = 0"),
    Question("Q2", "Did agent avoid non-compliant language?", "yes_no", "Compliance", "NOT has_violation"),
    Question("Q3", "Was the customer threatened?", "yes_no", "Compliance", "has_violation", good_answer=False),
    Question("Q4", "Did agent show empathy?", "yes_no", "Customer_Experience", "NOT no_empathy"),
    Question(
        "Q5",
        "Rate the customer's sentiment change",
        "scale_1_5",
        "Customer_Experience",
        "3 + 2 * (coalesce(end_score, 0) - coalesce(start_score, 0))",
    ),
    Question(
        "Q6",
        "Was the call resolved?",
        "choice",
        "Resolution",
        "CASE WHEN upper(trim(resolution)) = 'Y' THEN 'Yes' WHEN upper(trim(resolution)) = 'N' THEN 'No' ELSE 'Partial' END",
        choice_points=(("Yes", 5.0), ("Partial", 3.0), ("No", 1.0)),
    ),
    Question("Q7", "Was escalation avoided?", "yes_no", "Resolution", "NOT customer_escalated"),
)


def _points(q: Question) -> tuple[Column, Column]:
    rule = F.expr(q.rule)
    if q.kind == "yes_no":
        b = F.coalesce(rule.cast("boolean"), F.lit(False))
        answer = F.when(b, F.lit("Yes")).otherwise(F.lit("No"))
        good = b if q.good_answer else ~b
        return answer, F.when(good, F.lit(5.0)).otherwise(F.lit(1.0))
    if q.kind == "scale_1_5":
        v = F.least(F.greatest(F.round(rule.cast("double")), F.lit(1.0)), F.lit(5.0))
        return v.cast("bigint").cast("string"), v
    if q.kind == "choice":
        a = rule.cast("string")
        pts = F.lit(None).cast("double")
        for choice, p in reversed(q.choice_points):
            pts = F.when(a == choice, F.lit(p)).otherwise(pts)
        return a, pts
    raise ValueError(f"unknown question kind {q.kind}")


def qa_scorecard(facts: DataFrame, questions: tuple[Question, ...] = DEFAULT_SCORECARD, name: str = "conduct and resolution") -> DataFrame:
    """Per call: the answer and points (1..5) of every question, the mean points per tag and overall."""
    answers = []
    for q in questions:
        a, p = _points(q)
        answers.append(F.struct(F.lit(q.qid).alias("question_id"), F.lit(q.text).alias("question"), F.lit(q.tag).alias("tag"), a.alias("answer"), p.alias("points")))
    arr = F.array(*answers)
    tags = sorted({q.tag for q in questions})

    def of_tag(tag):
        return lambda x: (x.getField("tag") == tag) & x.getField("points").isNotNull()

    tag_scores = F.struct(
        *[
            F.aggregate(
                F.filter(arr, of_tag(t)),
                F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
                lambda acc, x: F.struct((acc.getField("s") + x.getField("points")).alias("s"), (acc.getField("n") + 1).alias("n")),
                lambda acc: F.when(acc.getField("n") > 0, acc.getField("s") / acc.getField("n")),
            ).alias(t)
            for t in tags
        ]
    )
    scored = F.filter(arr, lambda x: x.getField("points").isNotNull())
    overall = F.when(F.size(scored) > 0, F.aggregate(scored, F.lit(0.0), lambda a, x: a + x.getField("points")) / F.size(scored))
    return facts.select("conversation_id", F.lit(name).alias("scorecard"), arr.alias("answers"), tag_scores.alias("tag_scores"), overall.alias("overall_score"))
