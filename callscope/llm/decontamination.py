"""Benchmark passages inside training documents, found by winnowing.

A window is ten consecutive words of a benchmark item. Of the eight hashed
runs of three words in each window the smallest is its fingerprint. Documents
keep the smallest run of every eight in a row, so whatever window a document
shares, both sides have chosen the same run of it: no shared window can be
missed. Every meeting of fingerprints is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.session import reuse

WINDOW = 10
#: Words per block of a document; each block also holds the words that complete windows begun in it.
BLOCK = 1 << 16
#: Low bits of a fingerprint that hold the position, so that of equal runs the first is chosen.
PLACE = 30
#: Benchmark fingerprints (16 bytes each) up to which every task gets a copy.
SMALL = 1_000_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NO_LETTER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased; none for null."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)  # the faster function agrees on ASCII texts
    small = F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.filter(F.split(small, NOT_WORD), lambda w: w != "")


def _hashed(rows: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``words``, a 64-bit hash for each of its words."""
    return rows.withColumn("words", F.transform(words(F.col("text")), lambda w: F.xxhash64(w))).drop("text")


def _with_minima(df: DataFrame) -> DataFrame:
    """Adds ``minima``: for every position of ``words`` the smallest coded run of three words among the next eight."""
    run = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    coded = lambda w, i: run(w, i).bitwiseAND(F.lit(-1 << PLACE)).bitwiseOR(i.cast("long"))
    n = F.greatest(F.size("words") - 2, F.lit(0))
    later = lambda c, by: F.slice(c, by + 1, 1 << 30)
    less = lambda a, b: F.least(a, b)
    # one column at a time: a column used twice is then computed once
    return (
        df.withColumn("one", F.transform(F.slice("words", F.lit(1), n), coded))
        .withColumn("two", F.zip_with("one", later("one", 1), less))
        .withColumn("four", F.zip_with("two", later("two", 2), less))
        .withColumn("minima", F.zip_with("four", later("four", 4), less))
        .drop("one", "two", "four")
    )


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Every window of ``items`` (``item_id``, ``text``): its words' hashes, their number and where its fingerprint lies.

    An item of fewer than ten words, but not none, is one window, marked by
    the word with the smallest hash instead of a run.
    """
    items = _hashed(items.select("item_id", "text"))
    long = _with_minima(items.where(F.size("words") >= WINDOW)).select(
        "item_id", "words", F.posexplode("minima").alias("start", "code")
    )
    long = long.where(F.col("start") <= F.size("words") - WINDOW).select(
        "item_id",
        F.slice("words", F.col("start") + 1, WINDOW).alias("window"),
        F.lit(WINDOW).alias("n"),
        F.shiftright("code", PLACE).alias("key"),
        (F.col("code").bitwiseAND((1 << PLACE) - 1) - F.col("start")).cast("int").alias("within"),
    )
    mark = F.array_min("words")
    short = items.where(F.size("words").between(1, WINDOW - 1))
    return long.union(
        short.select("item_id", "words", F.size("words"), F.shiftright(mark, PLACE), (F.array_position("words", mark) - 1).cast("int"))
    ).distinct()


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents cut into blocks of ``BLOCK`` window starts: rows stay small however long a text is."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK))
    block = lambda i: F.struct(i.alias("at"), F.slice("words", i + 1, BLOCK + WINDOW - 1).alias("words"))
    # explode_outer: for explode the optimizer adds a filter that computes the whole array a second time
    cut = docs.select("doc_id", "digest", F.explode_outer(F.transform(starts, block)).alias("b"))
    return cut.select("doc_id", "digest", "b.at", "b.words")


def _exploded(blocks: DataFrame, codes: Column) -> DataFrame:
    """A row for each code of a block: its ``key``, its ``place`` and ``near``, the words from ``base`` on that a window over it can hold."""
    place = lambda c: c.bitwiseAND((1 << PLACE) - 1).cast("int")
    base = lambda c: F.greatest(place(c) - WINDOW + 1, F.lit(0))
    row = lambda c: F.struct(
        F.shiftright(c, PLACE).alias("key"),
        place(c).alias("place"),
        base(c).alias("base"),
        F.slice("words", base(c) + 1, 2 * WINDOW - 1).alias("near"),
    )
    rows = blocks.select("doc_id", "digest", "at", F.explode_outer(F.transform(codes, row)).alias("f"))
    return rows.where("f is not null").select("doc_id", "digest", "at", "f.*")


def _meetings(blocks: DataFrame, marks: DataFrame, coded: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Windows of blocks at which a fingerprint of ``marks`` (``key``, ``within``, ``n``) occurs."""
    if marks.count() <= SMALL:
        marks = F.broadcast(marks)
    else:  # find the blocks that share a fingerprint by slim rows before any words are moved
        slim = coded(blocks).select("doc_id", "digest", "at", "key").join(marks.select("key").distinct(), "key", "left_semi")
        slim = slim.select(F.col("doc_id").alias("d"), F.col("digest").alias("g"), F.col("at").alias("a")).distinct()
        blocks = blocks.join(slim, blocks.doc_id.eqNullSafe(slim.d) & (blocks.digest == slim.g) & (blocks.at == slim.a), "left_semi")
    met = coded(blocks).join(marks, "key").withColumn("start", F.col("place") - F.col("within"))
    window = F.expr("slice(near, greatest(start - base, 0) + 1, n)")
    met = met.where("start >= 0").select("doc_id", "digest", (F.col("at") + F.col("start")).alias("start"), "n", window.alias("window"))
    return met.where(F.size("window") == F.col("n"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What each document shares with the benchmark, one row per row of ``docs``.

    ``n_words``; ``n_hit``, the words inside any occurrence of a window;
    ``n_items`` and ``items``, the ids of the items with such windows, sorted
    as text; ``spans``, the [start, end) word ranges hit, merged. Null and
    wordless texts share nothing. Repeated rows stay, null ids too; items with
    a null id hit words but are not listed.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    windows = reuse(benchmark_windows(items))
    marks = lambda kind: windows.where(kind).select("key", "within", "n").distinct()

    runs = lambda b: _exploded(_with_minima(b), F.array_distinct("minima"))
    high = lambda w: w.bitwiseAND(F.lit(-1 << PLACE))
    single = lambda b: _exploded(b, F.transform("words", lambda w, i: high(w).bitwiseOR(i.cast("long"))))

    blocks = _blocks(_hashed(docs))
    met = _meetings(blocks, marks(F.col("n") == WINDOW), runs)
    short = marks(F.col("n") < WINDOW)
    if not short.isEmpty():
        met = met.union(_meetings(blocks, short, single))
    hits = met.join(windows.select("window", "item_id").distinct(), "window")
    found = hits.groupBy("doc_id", "digest").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end")))).alias("ranges"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    # one pass over the sorted ranges: extend the last span, or close it and open the next
    none = F.expr("struct(cast(array() as array<struct<start:int,end:int>>) as done, -1 as start, -1 as end)")
    closed = lambda s: F.when(s["start"] < 0, s["done"]).otherwise(F.concat(s["done"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end")))))
    step = lambda s, r: F.when(
        r["start"] <= s["end"], F.struct(s["done"].alias("done"), s["start"].alias("start"), F.greatest(s["end"], r["end"]).alias("end"))
    ).otherwise(F.struct(closed(s).alias("done"), r["start"].alias("start"), r["end"].alias("end")))
    found = found.select(F.col("doc_id").alias("d"), F.col("digest").alias("g"), "items", F.aggregate("ranges", none, step, closed).alias("spans"))
    # to count words, capitals need not become small first
    counted = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), NO_LETTER), lambda w: w != "")).cast("long")
    out = docs.select("doc_id", "digest", counted.alias("n_words")).join(
        found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("digest") == F.col("g")), "left"
    )
    return out.select(
        "doc_id",
        "digest",
        "n_words",
        F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
    )
