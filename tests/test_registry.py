"""Registry queues, backlog and retention on small hand-built rows."""

import datetime as dt

from callscope.operators import registry as rg

D = dt.datetime
SCHEMA = (
    "conversation_id string, status string, has_transcript boolean, has_metadata boolean, ready_for_ci boolean, created_at timestamp, "
    "enriched_at timestamp, coached_at timestamp, latest_analysis_id string, updated_at timestamp"
)


def _reg(spark):
    return spark.createDataFrame(
        [
            ("a", "NEW", True, True, True, D(2025, 10, 2), None, None, None, D(2025, 10, 2)),
            ("b", "NEW", True, False, False, D(2025, 10, 1), None, None, None, D(2025, 10, 1)),
            ("c", "NEW", True, True, True, D(2025, 10, 1), None, None, None, D(2025, 10, 1)),
            ("d", "ENRICHED", True, True, True, D(2025, 10, 1), D(2025, 10, 3), None, None, D(2025, 10, 3)),
            ("e", "COACHED", True, True, True, D(2025, 10, 1), D(2025, 10, 2), D(2025, 10, 4), "x", D(2025, 10, 4)),
            ("f", "FAILED", True, True, True, D(2025, 10, 1), None, None, None, D(2025, 10, 4)),
        ],
        SCHEMA,
    )


def test_pending_ingestion_oldest_first_with_batch_limit(spark):
    r = _reg(spark)
    assert sorted(x.conversation_id for x in rg.pending_ingestion(r).collect()) == ["a", "c"]
    assert [x.conversation_id for x in rg.pending_ingestion(r, limit=1).collect()] == ["c"]


def test_backlog_age_at_latest_update(spark):
    got = {x.status: (x.backlog, x.oldest_age_hours, x.alert) for x in rg.stream_backlog(_reg(spark)).collect()}
    assert got == {"NEW": (3, 72.0, True), "ENRICHED": (1, 72.0, True), "FAILED": (1, 72.0, True)}
    got = {x.status: x.alert for x in rg.stream_backlog(_reg(spark), as_of=D(2025, 10, 1, 12), max_age_hours=24).collect()}
    assert got == {"NEW": False, "ENRICHED": False, "FAILED": False}


def test_reanalysis_candidates_need_prior_ingestion(spark):
    # f failed before the analysis service ran: not a candidate.
    assert [x.conversation_id for x in rg.reanalysis_candidates(_reg(spark)).collect()] == ["e"]


def test_retention_split_by_class(spark):
    df = spark.createDataFrame([(1, D(2018, 1, 1)), (2, D(2023, 5, 31)), (3, D(2025, 1, 1)), (4, None)], "id int, ts timestamp")
    kept, expired = rg.retention_split(df, "ts", "coaching", D(2025, 6, 1))
    assert sorted(r.id for r in expired.collect()) == [1, 2]
    assert sorted(r.id for r in kept.collect()) == [3, 4]
    kept, expired = rg.retention_split(df, "ts", "raw", D(2025, 6, 1))
    assert sorted(r.id for r in expired.collect()) == [1]
