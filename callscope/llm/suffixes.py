"""Removes every byte covered by a long string that occurs more than once, with suffix arrays of bounded size.

Each string of ``LENGTH`` bytes is assigned to its anchor, the smallest hash of
32 bytes within it, so equal strings have equal anchors wherever they lie. Runs
of neighbouring strings with one anchor form a segment. Equal segments are
counted; only where an anchor has several different segments are these
compared, by the suffix array of the bytes around the anchor that any two of
them share. A text without repeats thus costs one pass, and no suffix array
spans more than the segments of a few anchors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import reuse

LENGTH = 200
GRAM = 32
#: Bytes that are hashed at once.
PIECE = 1 << 16
#: Different segments of an anchor up to which a suffix array compares them; beyond it their strings are counted by hash.
CROWD = 1000
#: Segments in one suffix array, unless one anchor has more.
TOGETHER = 25
#: Neighbouring strings of a crowded anchor's segment that are counted as one, as long as they can be.
STRETCH = 13


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes in lexicographic order, by linear grouping.

    A suffix's longest Lyndon prefix is its first symbol followed by the
    Lyndon prefixes of those suffixes whose previous smaller suffix it is. Groups of
    suffixes with equal prefixes are therefore completed from the greatest down:
    a finished group moves the previous smaller suffixes of its members
    behind their own group's other members. Within a group suffixes are in the
    order of what follows the prefix, which the second pass emits directly.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, stop = [0] * n, [0] * n, [0] * (n + 1)
    first = 0
    for at, s in enumerate(order):
        if text[s] != text[order[first]]:
            first = at
        place[s], group[s], stop[first] = at, first, at + 1
    before: list[int | None] = [None] * n  # the previous smaller suffix of every finished one
    high = n
    while high:
        low = group[order[high - 1]]
        members = order[low:high] if high - low == 1 else sorted(order[low:high])
        times: dict[int, int] = {}
        for s in members:
            p = s - 1
            while p >= 0 and before[p] is not None:
                p = before[p]
            before[s] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        raised, least = list(times), 1
        while raised:  # more repetitions of the same prefix make a suffix greater
            cut: dict[int, int] = {}
            for s in raised:
                g = group[s]
                to = cut.get(g, stop[g]) - 1
                other, was = order[to], place[s]
                order[was], place[other] = other, was
                order[to], place[s] = s, to
                cut[g] = to
            for g, to in cut.items():
                if to > g:
                    stop[to], stop[g] = stop[g], to
                    for at in range(to, stop[to]):
                        group[order[at]] = to
            least += 1
            raised = [s for s in raised if times[s] >= least]
        high = low
    free = list(range(n))
    out = [0] * n
    s = n - 1
    while s >= 0:
        out[free[group[s]]] = s
        free[group[s]] += 1
        s = before[s]
    for at in range(n):
        k = out[at]
        s, end = k - 1, before[k]
        while s > end:
            g = group[s]
            out[free[g]] = s
            free[g] += 1
            s = before[s]
    return out


def repeated_starts(segments: list[bytes]) -> list[np.ndarray]:
    """For each segment the starts of its strings of ``LENGTH`` bytes that occur in any of them once more."""
    text, ends = [], []
    for i, s in enumerate(segments):
        text += s
        text.append(256 + i)  # a mark of its own, so that no match crosses it
        ends.append(len(text))
    joined = b"\0".join(segments) + b"\0"
    owner = np.searchsorted(ends, np.arange(len(text)), side="right")
    room = np.array(ends)[owner] - 1 - np.arange(len(text)) >= LENGTH
    found = np.zeros(len(text), bool)
    sorted_ = np.array(suffix_array(text))
    sorted_ = sorted_[room[sorted_]].tolist()
    for a, b in zip(sorted_, sorted_[1:]):
        if joined[a : a + LENGTH] == joined[b : b + LENGTH]:
            found[a] = found[b] = True
    return [np.flatnonzero(found[e - len(s) - 1 : e]) for s, e in zip(segments, ends)]


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start, place of the anchor and anchor of every run of strings in ``raw`` with the same anchor."""
    firsts, places, keys, before = [], [], [], -1
    for base in range(0, len(raw) - LENGTH + 1, PIECE - LENGTH + 1):
        h = np.frombuffer(raw, np.uint8, min(PIECE, len(raw) - base), base).astype(np.uint64) + np.uint64(1)
        for n in (1, 2, 4, 8, 16):
            h = h[:-n] * np.uint64(0x9E3779B97F4A7C15 + 2 * n) + (h[n:] ^ (h[n:] >> np.uint64(29)))
        place = np.uint64(PIECE - 1)
        m = (h * np.uint64(0xBF58476D1CE4E5B9) & ~place) | np.arange(len(h), dtype=np.uint64)
        width, want = 1, LENGTH - GRAM + 1
        while width < want:
            by = min(width, want - width)
            m = np.minimum(m[:-by], m[by:])
            width += by
        at = (m & place).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=before - base))
        firsts.append(first + base)
        places.append(at[first] + base)
        keys.append(h[at[first]].view(np.int64))
        before = int(at[-1]) + base
    if not firsts:
        return (np.zeros(0, np.int64),) * 4
    first = np.concatenate(firsts)
    return first, np.append(first[1:] - 1, len(raw) - LENGTH), np.concatenate(places), np.concatenate(keys)


def segments_of(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, start, size, anchor's offset, anchor and hash of the bytes of every segment of ``texts``.

    The texts are hashed as one, as most are short; a run of strings that
    reach over the end of a text is cut to those that do not. It never has
    strings of two texts, since all of them cover the same anchor.
    """
    some = np.array([i for i, t in enumerate(texts) if len(t) >= LENGTH], np.int64)
    raw = b"".join(texts[i] for i in some)
    ends = np.cumsum([len(texts[i]) for i in some], dtype=np.int64)
    first, last, place, key = anchors(raw)
    owner = np.searchsorted(ends, first, side="right")
    over = first > ends[owner] - LENGTH if len(ends) else np.zeros(0, bool)
    first = np.where(over, ends[owner] if len(ends) else 0, first)
    owner = owner + over
    inside = owner < len(ends)
    first, last, place, key, owner = (x[inside] for x in (first, last, place, key, owner))
    last = np.minimum(last, ends[owner] - LENGTH) if len(ends) else last
    first, last, place, key, owner = (x[first <= last] for x in (first, last, place, key, owner))
    stops = last + LENGTH
    body = np.fromiter((xxhash.xxh3_64_intdigest(raw[i:j]) for i, j in zip(first.tolist(), stops.tolist())), np.uint64, len(first))
    begins = np.append(0, ends)[owner]
    return some[owner], first - begins, stops - first, place - first, key, body.view(np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _segments(docs: DataFrame) -> DataFrame:
    """Every segment of every document: its place and size, its anchor and where that lies in it, and the hash of its bytes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [_bytes(t) for t in b["text"]]
            low = size = 0
            for high, t in enumerate(texts, 1):
                size += len(t)
                if size >= 1 << 20 or high == len(texts):
                    row, *columns = segments_of(texts[low:high])
                    names = b[["doc_id", "digest"]].iloc[low + row].reset_index(drop=True)
                    yield names.assign(**dict(zip(("start", "size", "mid", "anchor", "body"), columns)))
                    low, size = high, 0

    return docs.mapInPandas(cut, "doc_id long, digest long, start long, size int, mid int, anchor long, body long")


def _contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of one example of every wanted segment."""
    places = wanted.groupBy(F.col("one.doc_id").alias("d"), F.col("one.digest").alias("g")).agg(
        F.collect_list(F.struct("one.start", "one.size", "one.mid", "anchor", "body", "crowded")).alias("places")
    )
    columns = [F.col("places")[c].alias(c) for c in ("start", "size", "mid", "anchor", "body", "crowded")]
    rows = docs.join(places, docs.doc_id.eqNullSafe(F.col("d")) & (docs.digest == F.col("g"))).select("text", *columns)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["mid", "anchor", "body", "crowded"]
        for b in batches:
            held: list[list[np.ndarray]] = []
            parts: list[bytes] = []
            for text, start, size, *values in b.itertuples(index=False, name=None):
                raw = _bytes(text)
                parts += [raw[i : i + n] for i, n in zip(start.tolist(), size.tolist())]
                held.append(values)
                if len(parts) >= 10000:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))) | {"bytes": parts})
                    held, parts = [], []
            if parts:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))) | {"bytes": parts})

    return rows.mapInPandas(read, "mid int, anchor long, body long, crowded boolean, bytes binary")


def _runs(anchor: int, body: int, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    for part in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
        if len(part):
            yield anchor, body, int(part[0]), int(part[-1]) + LENGTH


def common_parts(segments: list[tuple[int, bytes]]) -> list[tuple[int, int]]:
    """For each (anchor's offset, bytes) the range around the anchor that may be in another one too.

    Equal strings have their anchor at the same place, so a string that occurs
    twice reaches no further to either side than the longest agreement there,
    which sorting brings next to each other.
    """
    reach = []
    for side in ([s[:m][::-1] for m, s in segments], [s[m:] for m, s in segments]):
        most = [0] * len(side)
        order = sorted(range(len(side)), key=side.__getitem__)
        for i, j in zip(order, order[1:]):
            n = len(commonprefix((side[i], side[j])))
            most[i], most[j] = max(most[i], n), max(most[j], n)
        reach.append(most)
    return [(m - a, m + b) for (m, _), a, b in zip(segments, *reach)]


def _compared(contents: DataFrame) -> DataFrame:
    """The byte ranges of segments that other segments of their anchor hold too."""
    columns = ["anchor", "body", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int, int, int, bytes]] = []  # of one suffix array: anchor, body, offset and the part to compare
        rows = (r for b in batches for r in b[["anchor", "body", "mid", "bytes"]].itertuples(index=False, name=None))
        for anchor, same in groupby(rows, lambda r: r[0]):
            group = list(same)
            for (_, body, _, raw), (low, high) in zip(group, common_parts([r[2:] for r in group])):
                if high - low >= LENGTH:
                    held.append((anchor, body, low, raw[low:high]))
            if len(held) >= TOGETHER:
                yield found(held)
                held = []
        if held:
            yield found(held)

    def found(held: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
        times = Counter(part for *_, part in held)
        parts = [p for p, n in times.items() for _ in range(min(n, 2))]  # two copies tell as much as many
        starts = dict(zip(parts, repeated_starts(parts)))
        return pd.DataFrame([r for a, b, low, part in held for r in _runs(a, b, starts[part] + low)], columns=columns)

    near = contents.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
    return near.mapInPandas(compare, "anchor long, body long, low int, high int").union(_counted(contents.where("crowded")))


def _counted(contents: DataFrame) -> DataFrame:
    """The same ranges for anchors with any number of segments, by counting hashes.

    Neighbouring strings are counted as one stretch first. Only stretches whose
    common bytes occur in a different stretch too are split into their strings.
    """
    key = xxhash.xxh3_128_digest

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for a, body, mid, raw in b[["anchor", "body", "mid", "bytes"]].itertuples(index=False, name=None):
                low, end = 0, len(raw) - LENGTH + 1
                while low < end:  # stretches end at the same distances from the anchor in all segments
                    last = mid - (mid - low) // STRETCH * STRETCH
                    high = min(last + 1, end)
                    core = raw[last : last - STRETCH + 1 + LENGTH]
                    rows.append((a, body, low, high - 1 + LENGTH, key(core), key(raw[low : high - 1 + LENGTH])))
                    low = high
            yield pd.DataFrame(rows, columns=["anchor", "body", "low", "high", "core", "whole"])

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = b[["anchor", "body", "low", "high", "bytes"]].itertuples(index=False, name=None)
            each = [(a, body, i, key(raw[i : i + LENGTH])) for a, body, low, high, raw in rows for i in range(low, high - LENGTH + 1)]
            yield pd.DataFrame(each, columns=["anchor", "body", "low", "string"])

    place = ["anchor", "body", "low", "high"]
    each = contents.mapInPandas(stretches, "anchor long, body long, low int, high int, core binary, whole binary")
    kinds = reuse(each.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("one")))
    full = each.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi").select(place)
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = kinds.join(mixed, "core", "left_semi").select("one.*")
    single = contents.join(open_, ["anchor", "body"]).mapInPandas(strings, "anchor long, body long, low int, string binary")
    often = single.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return full.union(single.join(often, "string").select("anchor", "body", "low", (F.col("low") + LENGTH).alias("high")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document's bytes once all repeated strings of ``LENGTH`` bytes are gone.

    Strings are judged on the input: every occurrence goes, the first one too,
    and overlapping ones count, also within one document; none crosses from
    one document into another. Per row of ``docs``: ``doc_id`` (long),
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (binary, as a cut may fall within a character). A null text is empty;
    repeated rows are documents of their own and remove each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text")
    segments = _segments(docs)
    kinds = segments.groupBy("anchor", "body").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "digest", "start", "size", "mid")).alias("one"))
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all"), F.min("n").alias("least"))
    groups = groups.where("all > 1")
    kinds = reuse(kinds.join(groups, "anchor").select("anchor", "body", "n", "one", ((F.col("kinds") > 1) & (F.col("least") == 1)).alias("open"), (F.col("kinds") > CROWD).alias("crowded")))
    whole = kinds.where("n > 1").select("anchor", "body", F.lit(0).alias("low"), F.col("one.size").alias("high"))
    part = _compared(reuse(_contents(docs, kinds.where("open")))).join(whole, ["anchor", "body"], "left_anti")
    # written first, so that the join can split a segment that very many documents hold
    marks = reuse(whole.union(part).groupBy("anchor", "body").agg(F.collect_list(F.struct("low", "high")).alias("marks")))
    hits = segments.select("doc_id", "digest", "start", "anchor", "body").join(marks, ["anchor", "body"])
    ranges = hits.groupBy(F.col("doc_id").alias("d"), F.col("digest").alias("g")).agg(F.collect_list(F.struct("start", "marks")).alias("ranges"))
    rows = docs.join(ranges, docs.doc_id.eqNullSafe(F.col("d")) & (F.col("digest") == F.col("g")), "left").select("doc_id", "text", "ranges")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc, text, found in zip(b["doc_id"], b["text"], b["ranges"]):
                raw = _bytes(text)
                spans = sorted((r["start"] + m["low"], r["start"] + m["high"]) for r in (found if found is not None else ()) for m in r["marks"])
                kept, end, runs = [], 0, 0
                for low, high in spans:
                    if low > end or not runs:
                        kept.append(raw[end:low])
                        runs += 1
                    end = max(end, high)
                kept.append(raw[end:])
                left = b"".join(kept)
                out.append((doc, len(raw), len(raw) - len(left), runs, left))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInPandas(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
