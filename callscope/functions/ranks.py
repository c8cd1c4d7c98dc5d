"""Exact order statistics without gathering a group into one task.

A group's sorted values are described by a value histogram: one row per
(group, value) with its multiplicity, built with a map-side-combined
``groupBy``. A running sum over the distinct values of a group gives every
value's 0-based rank range, so the value at any rank is found with one more
aggregation. Window sorting touches distinct values only, which stay bounded
(latencies in ms, seconds of delay) however many rows a group holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(
    df: DataFrame,
    keys: list[str],
    value: str,
    ranks: dict[str, Callable[[Column], Column]],
) -> DataFrame:
    """Per group: ``n`` and, for each name, the value at 0-based rank ``ranks[name](n)``.

    Rank functions receive the group size column and return a 0-based rank
    column (clamped to [0, n-1]). Null values are ignored.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_m"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy(*keys)
    h = hist.withColumn("_hi", F.sum("_m").over(w)).withColumn("_n", F.sum("_m").over(wall))
    h = h.withColumn("_lo", F.col("_hi") - F.col("_m"))
    aggs = [F.first("_n").alias("n")]
    for name, fn in ranks.items():
        r = F.greatest(F.lit(0), F.least(fn(F.col("_n")), F.col("_n") - 1))
        aggs.append(F.max(F.when((F.col("_lo") <= r) & (r < F.col("_hi")), F.col(value))).alias(name))
    return h.groupBy(*keys).agg(*aggs)


def floor_rank(q_num: int, q_den: int, small_n: int | None = None) -> Callable[[Column], Column]:
    """Rank floor(q_num * n / q_den); the maximum when n < small_n."""

    def f(n: Column) -> Column:
        r = F.floor(n * q_num / q_den).cast("bigint")
        if small_n is not None:
            r = F.when(n < small_n, n - 1).otherwise(r)
        return r

    return f


def lower_median_rank(n: Column) -> Column:
    return F.floor((n - 1) / 2).cast("bigint")


def upper_median_rank(n: Column) -> Column:
    return F.floor(n / 2).cast("bigint")
