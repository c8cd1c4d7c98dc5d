"""Column expressions over coaching scores.

Scores are integers 1..10; anything else (0, 11, null) is treated as
missing. The overall score weights the six dimensions
.25/.25/.2/.1/.1/.1 and is computed in integer hundredths so that sums and
averages are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_COLUMNS = [
    "empathy_score",
    "compliance_score",
    "resolution_score",
    "professionalism_score",
    "de_escalation_score",
    "efficiency_score",
]

# Weights of the six dimensions in the overall score, in hundredths.
OVERALL_WEIGHTS = {
    "empathy_score": 25,
    "compliance_score": 25,
    "resolution_score": 20,
    "professionalism_score": 10,
    "de_escalation_score": 10,
    "efficiency_score": 10,
}

# Issue types that count as a breach: prefixes THREAT_ and MISSING_, and HARASSMENT.
BREACH_PREFIXES = ("THREAT_", "MISSING_")
BREACH_EXACT = ("HARASSMENT",)


def valid_score(col: str | Column) -> Column:
    """The score when it lies in 1..10, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when((c >= 1) & (c <= 10), c)


def with_valid_scores(df, columns=SCORE_COLUMNS):
    """Replace each score column by its in-range value (out-of-range -> null)."""
    return df.withColumns({c: valid_score(c) for c in columns})


def overall_score(prefix: str = "") -> Column:
    """Weighted overall score of already-cleaned score columns; null if any is null."""
    total = None
    for name, weight in OVERALL_WEIGHTS.items():
        term = F.col(prefix + name) * F.lit(weight)
        total = term if total is None else total + term
    return (total / F.lit(100.0)).cast("double")


def breach_count(col: str = "issue_types") -> Column:
    """Number of elements of an issue array that count as breaches."""
    arr = F.coalesce(F.col(col), F.array().cast("array<string>"))

    def is_breach(x):
        cond = None
        for p in BREACH_PREFIXES:
            c = x.startswith(p)
            cond = c if cond is None else cond | c
        for e in BREACH_EXACT:
            cond = cond | (x == F.lit(e))
        return F.coalesce(cond, F.lit(False))

    return F.size(F.filter(arr, is_breach)).cast("bigint")


def utc_day(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def week_start(day: str | Column) -> Column:
    """Monday on or before the given date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.to_date(F.date_trunc("week", c))


def month_start(day: str | Column) -> Column:
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def trend(delta: str | Column, threshold: float = 0.5) -> Column:
    """improving / declining / stable by a strict threshold; null without a delta."""
    d = F.col(delta) if isinstance(delta, str) else delta
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d > threshold, F.lit("improving"))
        .when(d < -threshold, F.lit("declining"))
        .otherwise(F.lit("stable"))
    )
