"""Daily cost per service and SKU from a cloud billing export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def billing_daily_cost(export: DataFrame, days: int | None = 30, service_like: str = "%", as_of=None) -> DataFrame:
    """Per (day, service, sku): usage and cost summed, over the last ``days`` days before ``as_of``.

    ``export`` has usage_start_time, service, sku, usage_amount, cost (one
    row per usage line). ``days=None`` keeps the whole export; ``as_of``
    defaults to the export's latest usage time.
    """
    e = export.filter(F.col("service").like(service_like))
    if days is not None:
        last = as_of if as_of is not None else e.agg(F.max("usage_start_time")).first()[0]
        if last is not None:
            e = e.filter(F.col("usage_start_time") >= F.lit(last) - F.expr(f"INTERVAL {days} DAYS"))
    return e.groupBy(F.to_date("usage_start_time").alias("day"), "service", "sku").agg(
        F.sum("usage_amount").alias("usage_amount"), F.sum("cost").alias("cost"), F.count(F.lit(1)).cast("bigint").alias("lines")
    )
