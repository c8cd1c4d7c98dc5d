"""Gates, ground-truth evaluation and QA scorecards on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from callscope.operators import gates as gt


def test_agreement_direction_jaccard(spark):
    df = spark.createDataFrame(
        [(5, 5, ["a"], ["a"]), (5, 6, ["a", "b"], ["b", "c"]), (2, 9, None, None), (None, 3, [], ["x"])],
        "m bigint, e bigint, a array<string>, b array<string>",
    )
    got = df.select(gt.agreement(F.col("m"), F.col("e")).alias("g"), gt.direction(F.col("m"), F.col("e")).alias("d"), gt.jaccard(F.col("a"), F.col("b")).alias("j")).collect()
    assert [r.g for r in got] == ["exact", "within_one", "disagree", None]
    assert [r.d for r in got] == ["same", "model_lower", "model_lower", None]
    assert [r.j for r in got] == [1.0, pytest.approx(1 / 3), 1.0, 0.0]


def test_gates_fail_on_missing_or_low_values(spark):
    m = spark.createDataFrame([("schema_valid_rate", 0.999), ("citation_coverage", 0.5)], "name string, value double")
    got = {r.name: r.passed for r in gt.regression_gates(m, [("schema_valid_rate", "hard", 0.995), ("citation_coverage", "soft", 0.9), ("other", "soft", 0.1)]).collect()}
    assert got == {"schema_valid_rate": True, "citation_coverage": False, "other": False}


def test_ground_truth_eval(spark):
    latest = spark.createDataFrame(
        [("c1", 7, 8, ["A"]), ("c2", 3, 9, ["B", "FORBID"]), ("c3", 0, 11, None)],
        "conversation_id string, empathy_score bigint, compliance_score bigint, issue_types array<string>",
    )
    truth = spark.createDataFrame(
        [("c1", 8, 8, 1, 1, ["A"], []), ("c2", 3, 9, 1, 1, [], ["FORBID"]), ("c3", 5, 5, 1, 1, [], []), ("c4", 5, 5, 1, 1, ["A"], [])],
        "conversation_id string, empathy_score bigint, compliance_score bigint, empathy_tolerance int, compliance_tolerance int, must_detect_issues array<string>, must_not_flag array<string>",
    )
    got = {r.conversation_id: r for r in gt.ground_truth_eval(latest, truth).collect()}
    assert got["c1"].passed
    assert not got["c2"].passed and got["c2"].forbidden_issues == ["FORBID"]
    assert not got["c3"].passed and not got["c3"].empathy_ok  # out-of-range scores count as missing
    assert not got["c4"].analysed and got["c4"].missed_issues == ["A"]


def test_qa_scorecard(spark):
    facts = spark.createDataFrame(
        [("c1", [], False, False, False, -0.5, 0.5, "Y"), ("c2", ["d"], True, True, True, None, None, None)],
        "conversation_id string, missing array<string>, has_violation boolean, no_empathy boolean, customer_escalated boolean, start_score double, end_score double, resolution string",
    )
    got = {r.conversation_id: r for r in gt.qa_scorecard(facts).collect()}
    a1 = {a.question_id: (a.answer, a.points) for a in got["c1"].answers}
    assert a1 == {"Q1": ("Yes", 5.0), "Q2": ("Yes", 5.0), "Q3": ("No", 5.0), "Q4": ("Yes", 5.0), "Q5": ("5", 5.0), "Q6": ("Yes", 5.0), "Q7": ("Yes", 5.0)}
    assert got["c1"].overall_score == 5.0
    a2 = {a.question_id: (a.answer, a.points) for a in got["c2"].answers}
    assert a2["Q3"] == ("Yes", 1.0) and a2["Q5"] == ("3", 3.0) and a2["Q6"] == ("Partial", 3.0)
    assert got["c2"].tag_scores.Compliance == 1.0
    assert got["c2"].tag_scores.Resolution == pytest.approx(2.0)
