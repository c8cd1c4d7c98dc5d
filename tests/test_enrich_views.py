"""Label maps, summary resolution, entity grouping and topic lookup on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from callscope.operators import enrich


def test_labels_map_keeps_optional_labels_only_when_set(spark):
    cols = ["conversation_id", *enrich.REQUIRED_LABELS, *enrich.OPTIONAL_LABELS]
    df = spark.createDataFrame(
        [("c1", "INBOUND", "LOANS", "Q", "A1", "T", "", None, "CMP", "PAID")], ", ".join(f"{c} string" for c in cols)
    )
    got = enrich.labels_map(df).first().labels
    assert got == {"direction": "INBOUND", "business_line": "LOANS", "queue": "Q", "agent_id": "A1", "team": "T", "campaign_id": "CMP", "call_outcome": "PAID"}


def test_summary_resolution(spark):
    df = spark.createDataFrame(
        [("Y", "x"), (None, "Outcome.\nResolution: N"), ("", "resolution\ny"), (None, "nothing"), (None, None)], "sec string, txt string"
    )
    got = [r.r for r in df.select(enrich.summary_resolution(F.col("sec"), F.col("txt")).alias("r")).collect()]
    assert got == ["Y", "N", "Y", None, None]


def test_entity_grouping_dedupes_and_orders(spark):
    schema = "conversation_id string, ci_conversation_name string, analysis_completed_at timestamp, entities array<struct<type:string,name:string,salience:double,speaker_tag:bigint>>"
    t = dt.datetime(2025, 10, 1)
    rows = [
        ("c1", "n1", t, [("OTHER", "card", 0.2, 1), ("OTHER", "card", 0.9, 1), ("OTHER", "bank", 0.5, 1), (None, "x", None, 1), ("EVENT", None, 0.3, 1)]),
        ("c1", "n0", t - dt.timedelta(days=1), [("OTHER", "old", 1.0, 1)]),
    ]
    got = enrich.entity_topic_extract(spark.createDataFrame(rows, schema)).first().entities_by_type
    assert got == {"OTHER": ["card", "bank"], "UNKNOWN": ["x"]}
