"""Language and quality classifiers: accuracy on texts they have not seen, and odd rows. All texts are made up for the test."""

import random

from callscope.llm import language, quality

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["stra", "xen", "ou"], "cc": ["é", "ñu", "ço"]}


def sentence(r, lang, n):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_language_on_unseen_texts(spark):
    r = random.Random(1)
    rows = [(i, sentence(r, lang, r.randint(5, 40)), lang) for i in range(100) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 70"), 150)
    got = language.identify(docs.where("doc_id >= 70"), model).collect()
    assert sum(x.lang_pred == x.lang for x in got) >= 0.97 * len(got)
    assert sum(x.rejected for x in got) <= 0.03 * len(got)
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 !?", "x"), (sentence(r, "aa", 30_000), "x")], "text string, score string")
    got = language.identify(odd, model).collect()
    assert [(x.lang_pred, x.score, x.rejected) for x in got[:3]] == [("und", 0.0, True)] * 3
    assert got[3].lang_pred == "aa" and not got[3].rejected
    assert language.identify(odd.limit(0), language.train(docs.limit(0))).count() == 0


def test_quality_on_unseen_texts(spark):
    r = random.Random(2)
    good = lambda: " ".join(sentence(r, "aa", r.randint(4, 12)) for _ in range(r.randint(2, 9)))
    bad = lambda: r.choice([lambda: "BUY NOW!! " * r.randint(5, 30), lambda: " | ".join(good().split()), lambda: "$$ %% ".join(good().split())])()
    rows = [(i, bad() if i % 4 == 0 else good(), int(i % 4 != 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs, docs.where("doc_id < 300"), 200)
    got = quality.quality_scores(docs.where("doc_id >= 300"), model).collect()
    assert sum(x.predicted == x.quality for x in got) >= 0.97 * len(got)
    odd = quality.quality_scores(spark.createDataFrame([(None, 1), ("", 2), ("a", 3)], "text string, score int"), model).collect()
    assert len(odd) == 3 and all(0 <= x.score <= 1 for x in odd)
    assert quality.quality_scores(docs.limit(0), quality.train(docs, docs.limit(0))).count() == 0
