"""Filtered search against a plain loop over all permitted documents, on documents made up for the test."""

import math
import random

import pytest

from callscope.operators import corpus, retrieval


def cosine(a, b):
    x, y = ({c for c in t.lower() if "a" <= c <= "z"} for t in (a or "", b or ""))
    return len(x & y) / math.sqrt(len(x) * len(y)) if x and y else 0.0


@pytest.mark.parametrize("seed,types", [(1, None), (2, ["policy"])])
def test_every_topic_finds_its_best_permitted_documents(spark, seed, types):
    draw = random.Random(seed)
    text = lambda n: "".join(draw.choices("abcdefgh XYZ", k=n))
    lines = [None, [], ["LOANS"], ["COLLECTIONS", "LOANS"], ["LOANS", "LOANS"], ["all"]]
    docs = [(f"D-{i:03d}", "1.0.0", f"u{i}", draw.choice(("policy", "external")), draw.choice((text(draw.randint(0, 9)), None)), draw.choice(lines)) for i in range(90)]
    active = spark.createDataFrame(docs, "doc_id string, version string, uuid string, doc_type string, body string, business_lines array<string>")
    topics = {(f"c{i}", draw.choice((text(draw.randint(1, 6)), None, "12")), draw.choice(("LOANS", "COLLECTIONS", "all", "none", None))) for i in range(60)}
    got = corpus.retrieval_audit(spark.createDataFrame(list(topics), "conversation_id string, query_text string, business_line string"), active, doc_types=types)
    got = {tuple(r)[:3]: [(h.doc_id, h.uuid, round(h.relevance_score, 9)) for h in r.retrieved_docs] for r in got.collect()}
    want = {}
    for topic in topics:
        allowed = [d for d in docs if (topic[2] is None or topic[2] in (d[5] or [])) and (types is None or d[3] in types)]
        hits = sorted((-round(cosine(topic[1], d[4]), 9), d[0], d[2]) for d in allowed if cosine(topic[1], d[4]) >= 0.3)
        if hits:
            want[topic] = [(d, u, -s) for s, d, u in hits[:5]]
    assert got == want


def test_small_blocks_change_nothing(spark):
    draw = random.Random(3)
    docs = spark.createDataFrame([(f"d{i}", "".join(draw.choices("abcdefghij", k=draw.randint(1, 8)))) for i in range(200)], "doc_id string, body string")
    queries = spark.createDataFrame([("".join(draw.choices("abcdefghij", k=4)),) for _ in range(30)], "query_text string")
    found = lambda **options: sorted(map(tuple, retrieval.knn_top_k(queries, docs, **options).collect()))
    assert found(block_size=3) == found()
