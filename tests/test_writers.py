"""Clustered day-partitioned writes, per-day metrics documents, stream de-duplication and trace score summaries."""

import datetime as dt
import os

from pyspark.sql import functions as F

from callscope.operators import usage
from callscope.plans import publish


def test_write_partitioned_replaces_only_rerun_days(spark, tmp_path):
    path = str(tmp_path / "t")
    d1, d2 = dt.date(2025, 10, 1), dt.date(2025, 10, 2)
    rows = [(d1, "b", "LOANS", 1), (d1, "a", "LOANS", 2), (d2, "a", "COLLECTIONS", 3)]
    df = spark.createDataFrame(rows, "day date, agent_id string, business_line string, v int")
    publish.write_partitioned(df, path)
    publish.write_partitioned(spark.createDataFrame([(d2, "z", "LOANS", 9)], df.schema), path)
    got = sorted((r.day, r.agent_id, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(d1, "a", 2), (d1, "b", 1), (d2, "z", 9)]
    one = spark.read.parquet(os.path.join(path, "day=2025-10-01"))
    assert [r.agent_id for r in one.collect()] == ["a", "b"]


def test_metrics_sink_one_document_per_day(spark, tmp_path):
    path = str(tmp_path / "m")
    m = spark.createDataFrame([(dt.date(2025, 10, 1), "e2e", 0.9), (dt.date(2025, 10, 2), "e2e", 1.0)], "day date, component string, success_rate double")
    publish.metrics_sink(m, path)
    assert sorted(p for p in os.listdir(path) if p.startswith("day=")) == ["day=2025-10-01", "day=2025-10-02"]
    got = publish.read_metrics(spark, path, "2025-10-02").collect()
    assert len(got) == 1 and got[0].success_rate == 1.0


def test_trace_score_summary(spark):
    s = spark.createDataFrame([("t1", "s1", "q", 1.0), ("t2", "s1", "q", 3.0), ("t3", "s2", "q", None), ("t3", "s2", "h", 5.0)], "trace_id string, session_id string, name string, value double")
    got = {(r.session_id, r.name): (r.scores, r.mean_value) for r in usage.trace_score_summary(s).collect()}
    assert got == {("s1", "q"): (2, 2.0), ("s2", "q"): (0, None), ("s2", "h"): (1, 5.0), (None, "q"): (2, 2.0), (None, "h"): (1, 5.0)}
