"""Cost and health helpers on small hand-built values."""

import pytest
from pyspark.sql import functions as F

from callscope.operators import usage as us


def test_tiered_price_and_bands(spark):
    df = spark.createDataFrame([(0.0, 0.96), (20000.0, 0.95), (75000.0, 0.8), (None, 0.79), (-5.0, None)], "m double, r double")
    got = df.select(us.tiered_price(F.col("m")).alias("c"), us.score_band(F.col("r")).alias("b")).collect()
    assert [round(r.c, 6) for r in got] == [0.0, 480.0, 480.0 + 55000 * 0.018, 0.0, 0.0]
    assert [r.b for r in got] == ["green", "green", "yellow", "red", None]


def test_cost_helpers(spark):
    r = spark.range(1).select(
        us.embedding_cost(F.lit(5000)).alias("e"),
        us.token_cost(F.lit(2_000_000), 0.075).alias("t"),
        us.query_cost(bytes_scanned=F.lit(1024**4)).alias("q"),
        us.search_cost(F.lit(10)).alias("s"),
    ).first()
    assert r.e == pytest.approx(0.0001)
    assert r.t == pytest.approx(0.15)
    assert r.q == pytest.approx(5.0)
    assert r.s == pytest.approx(0.02)
