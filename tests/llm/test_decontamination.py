"""Winnowed benchmark passages against a search of every window in every text."""

import random
import re

from callscope.llm.decontamination import contamination


def brute_force(text, items):
    cut = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    words, hit, found = cut(text), set(), set()
    for item, body in items:
        w = cut(body)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == w[i : i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_contamination_equals_brute_force(spark):
    r = random.Random(3)
    some = lambda n, of="abcdef": " ".join(r.choice(of) + r.choice("xyÉ") for _ in range(n))
    items = [(i, some(r.choice([3, 9, 10, 11, 25, 60]))) for i in range(12)] + [(20, None), (21, " ,. "), (22, "a a a a a a a a a a a a"), (7, some(12))]
    docs = []
    for i in range(60):
        passage = r.choice(items)[1] or ""
        at = r.randint(0, 20)
        docs.append((i, f"{some(r.randint(0, 200), 'ghij')}, {passage[at:].upper() if i % 3 else passage}! {some(r.randint(0, 90), 'ghij')}"))
    docs += [(60, None), (61, ""), (62, "a " * 300), (62, "a " * 300), (None, items[0][1]), (63, some(4))]
    got = contamination(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    want = sorted(((d, *brute_force(t, items)) for d, t in docs), key=str)
    assert sorted(((x.doc_id, x.n_words, x.n_hit, x.items) for x in got), key=str) == want
    assert all(sum(s.end - s.start for s in x.spans) == x.n_hit for x in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [x.n_hit for x in contamination(docs, items).collect()] == [0]
    assert contamination(docs.limit(0), docs.selectExpr("doc_id item_id", "text")).count() == 0
