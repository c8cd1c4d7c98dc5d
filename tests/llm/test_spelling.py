"""Spelling variants against a comparison of all pairs by edit distance."""

import random

import pytest

from callscope.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, times):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= times * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("seed,block", [(1, 512), (2, 3)])
def test_all_pairs(spark, seed, block):
    draw = random.Random(seed)
    # few letters and repeated ones, so that many words are near and one edit fits several places
    words = {"".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(250)}
    words |= {"a" * k for k in range(1, 12)} | {"x", "xy", "yx", "aaaaab", "baaaaa"}
    counts = {w: int(5 ** draw.uniform(1, 6)) for w in words}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"), block=block)
    assert set(map(tuple, got.collect())) == expected(counts, 5)


def test_words_of_texts(spark):
    texts = [("Spelling, spelling spelling-SPELLING\nspelling1spelling", 1), (None, 2), ("", 3), ("Éclair éclair " * 5, 4), ("short " * 9, 5)]
    got = spelling.word_counts(spark.createDataFrame(texts, "text string, word int"))
    assert {tuple(r) for r in got.collect()} == {("spelling", 6), ("Éclair", 5), ("éclair", 5)}


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
