"""Groups the spelling variants of frequent words: words a single edit apart, led by a much more frequent one.

A single edit lies within one quarter of the longer word, so two near words
agree on its other three. Words are grouped by each three quarters, and the
groups are compared in tiles: two padded code-point matrices give the common
prefix and suffix of every pair at once, and a pair is near if these reach the
longer length minus one. A group of more words than a tile holds is dealt to
several tiles, each comparing two blocks of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.session import reuse

#: A word: Latin letters of one byte in ISO 8859-1.
RUN = "[A-Za-zÀ-ÿ]+"
#: Words in a block; a tile compares two blocks at most.
BLOCK = 512
#: Code points compared at once, so that long words need no more memory.
CELLS = 1 << 24


def word_counts(texts: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of the frequent words of all ``text``; only A-Z are lower-cased, a null text has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.regexp_extract_all("text", F.lit(RUN), F.lit(0))
    words = texts.select(F.explode(found).alias("word")).where(F.length("word") >= least_length)
    counts = words.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _keys(size: Column) -> Column:
    """What is left of ``word`` without each quarter of the longer word, which has ``size`` letters."""
    cut = lambda q: F.floor(size * q / 4).cast("int")
    left = lambda q: F.substring(F.col("word"), F.lit(1), cut(q))
    right = lambda q: F.when(cut(q) < size, F.right(F.col("word"), size - cut(q))).otherwise("")
    return F.array(*(F.struct(size.alias("size"), F.lit(q).alias("quarter"), left(q).alias("left"), right(q + 1).alias("right")) for q in range(4)))


def tiles(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """Groups of words that agree on three quarters, as rows of at most two blocks of ``words``.

    Blocks ``i`` and ``j`` of a group meet in the tile ``i``, ``j``.
    """
    length = F.length("word")
    keyed = words.select("word", "n", F.explode(F.concat(_keys(length), _keys(length + 1))).alias("key"))
    groups = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    dealt = keyed.join(groups, "key").withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = (F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return dealt.groupBy("key", *tile).agg(F.collect_list(F.struct("word", "n", "block")).alias("words"))


def _matrix(words: list[str], width: int, pad: int, right: bool) -> np.ndarray:
    """Code points of ``words``, one row each, filled up with ``pad`` on the left if ``right``-aligned, else on the right."""
    fill = chr(pad)
    rows = "".join(w.rjust(width, fill) if right else w.ljust(width, fill) for w in words)
    return np.frombuffer(rows.encode("utf-32-le"), "<u4").reshape(len(words), width)


def near(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every word of ``a`` against every one of ``b``: whether a single edit parts them, and their common prefix's length."""
    la, lb = np.array([len(w) for w in a]), np.array([len(w) for w in b])
    width = int(max(la.max(), lb.max())) + 1
    rows = max(1, CELLS // (len(b) * width))
    # the pads differ, so every row pair has an unequal column
    first = lambda x, y: np.concatenate([(x[i : i + rows, None] != y).argmax(2) for i in range(0, len(x), rows)])
    prefix = first(_matrix(a, width, 0, False), _matrix(b, width, 1, False))
    suffix = first(_matrix(a, width, 0, True)[:, ::-1], _matrix(b, width, 1, True)[:, ::-1])
    longer = np.maximum.outer(la, lb)
    same = (prefix == la[:, None]) & (prefix == lb)
    return (prefix + suffix >= longer - 1) & (np.abs(np.subtract.outer(la, lb)) <= 1) & ~same, prefix


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every word of a tile the number of near words found there and the most frequent of them."""
    for batch in batches:
        out = []
        for key, i, j, words in zip(batch["key"], batch["i"], batch["j"], batch["words"]):
            a = [w for w in words if w["block"] == i]
            b = a if i == j else [w for w in words if w["block"] == j]
            if not a or not b:
                continue
            hit, prefix = near([w["word"] for w in a], [w["word"] for w in b])
            size, quarter = key["size"], key["quarter"]
            # every pair counts in one tile only: that of its longer word and the quarter its first difference lies in
            longer = np.maximum.outer([len(w["word"]) for w in a], [len(w["word"]) for w in b])
            hit &= (longer == size) & (prefix >= size * quarter // 4) & (prefix < size * (quarter + 1) // 4)
            sides = [(a, b, hit)] if i == j else [(a, b, hit), (b, a, hit.T)]
            for own, others, found in sides:
                for at in np.flatnonzero(found.any(1)):
                    close = [others[k] for k in np.flatnonzero(found[at])]
                    best = min(close, key=lambda w: (-w["n"], w["word"]))
                    out.append((own[at]["word"], len(close), best["word"], best["n"]))
        yield pd.DataFrame(out, columns=["word", "n_near", "best", "best_n"])


def variants(words: DataFrame, times: int = 5, block: int = BLOCK) -> DataFrame:
    """``form``, ``root``, ``n_near`` and ``form_n`` of every row of ``words`` (distinct ``word``, and ``n``).

    The form is the most frequent near word, ties to the smallest, if it occurs
    at least ``times`` as often as the word; else it is null. The root is where
    following the forms ends: the word itself if it has none. Null words are left out.
    """
    words = reuse(words.where("word is not null").select("word", "n"))
    found = tiles(words, block).mapInPandas(_compare, "word string, n_near long, best string, best_n long")
    # negated counts, so that the least struct is the most frequent and then the smallest word
    first = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word")))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
    led = -F.col("first.less") >= times * F.col("n")
    out = words.join(found, "word", "left").select(
        "word",
        F.when(led, F.col("first.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(led, -F.col("first.less")).alias("form_n"),
    )
    out = reuse(out)
    return out.join(_roots(out.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follows ``root`` until it has none of its own; each round doubles the steps, and a form is always more frequent, so it ends."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = reuse(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if forms.where("next is not null").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")
