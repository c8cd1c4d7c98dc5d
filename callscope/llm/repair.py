"""Repairs the turn structure of conversations by the cheapest edits.

A conversation should be an optional system turn and then user and assistant
turns in pairs. Every turn is kept, given another role or deleted, and empty
turns may be inserted. Each turn is one symbol for its role and fault. The
edits that lead from one state of the expected order to another are a matrix of
least costs, each with its audit, a rope of edit letters; matrices multiply over
the (min, +) semiring. Each task compresses the symbol sequences of all its
conversations by one Re-Pair grammar and evaluates one matrix per rule, bottom-up.

A conversation may be of any length: its turns are cut into blocks, which are
evaluated apart, and only the blocks' matrices meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import reuse

#: Costs of the edits; a truncated turn that is not deleted adds TRUNCATED.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
#: Turns in a block, as a power of two.
BLOCK_BITS = 12
#: Rules of one grammar, and the symbols it is learnt from and applied to at once.
RULES, LOT = 256, 1 << 20

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The states a role may follow, and the one it leads to.
ORDER = {"s": ((START,), SYSTEM), "u": ((START, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
LEGAL = {"su", "ua", "au"}

#: A rope is a string of edit letters or a pair of ropes.
Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def audit(rope: Rope) -> str:
    """A rope's letters."""
    out, stack = [], [rope]
    while stack:
        r = stack.pop()
        if isinstance(r, str):
            out.append(r)
        else:
            stack.extend((r[1], r[0]))
    return "".join(out)


def _less(a: tuple[int, Rope], b: tuple[int, Rope]) -> bool:
    return a[0] < b[0] or (a[0] == b[0] and audit(a[1]) < audit(b[1]))


def times(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest way from state to state through ``a`` and then ``b``; of equal costs the least audit.

    The audits of one cell cover the same turns, so none is the beginning of
    another of the same cost, and the least whole is made of least parts.
    """
    out: Matrix = {}
    for (i, k), (cost, rope) in a.items():
        for j in range(4):
            if (k, j) in b:
                more, rest = b[k, j]
                new = (cost + more, (rope, rest) if rope and rest else rope or rest)
                if (i, j) not in out or _less(new, out[i, j]):
                    out[i, j] = new
    return out


def _inserts() -> Matrix:
    one: Matrix = {(i, i): (0, "") for i in range(4)}
    for role in "ua":
        before, to = ORDER[role]
        one |= {(i, to): (INSERT, "I") for i in before}
    return times(one, one)


INSERTS = _inserts()


def turn(symbol: str) -> Matrix:
    """The matrix of one turn and of inserts before it.

    ``symbol`` is a role's initial, ``o`` for any other role, in upper case if
    the turn is truncated, or ``x`` for a turn that has to go.
    """
    out: Matrix = {(i, i): (DELETE, "D") for i in range(4)}
    if symbol != "x":
        extra = TRUNCATED if symbol.isupper() else 0
        for role, cost, letter in (("u", REROLE, "R"), ("a", REROLE, "R"), (symbol.lower(), 0, "K")):
            before, to = ORDER.get(role, ((), START))
            out |= {(i, to): (cost + extra, letter) for i in before}
    return times(INSERTS, out)


def compress(sequences: list[str], rules: int = RULES) -> tuple[list[str], dict[str, tuple[str, str]]]:
    """``sequences`` over a grammar: the most frequent pair of neighbours becomes a symbol as long as one occurs twice."""
    text, grammar = "\n".join(sequences), {}
    for new in map(chr, range(128, 128 + rules)):
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        inner = (codes[:-1] != 10) & (codes[1:] != 10)
        found = np.bincount((codes[:-1] * 512 + codes[1:])[inner], minlength=1)
        best = int(found.argmax())
        if found[best] < 2:
            break
        grammar[new] = (chr(best // 512), chr(best % 512))
        text = text.replace("".join(grammar[new]), new)
    return text.split("\n"), grammar


def matrices(sequences: list[str]) -> dict[str, Matrix]:
    """The matrix of every distinct sequence of turn symbols."""
    distinct = sorted(set(sequences))
    short, grammar = compress(distinct)
    known = {c: turn(c) for c in "xsuaoSUAO"}
    for new, (a, b) in grammar.items():
        known[new] = times(known[a], known[b])
    out = {}
    for whole, symbols in zip(distinct, short):
        parts = [known[c] for c in symbols]
        while len(parts) > 1:  # in pairs, so that ropes stay shallow and equal costs are settled on short audits
            parts = [times(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        out[whole] = parts[0]
    return out


def placed(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` with its place ``at`` in the order of conversations and turns, and its ``fault``.

    Null turns come first; rows of the same turn are ordered by role and a hash of
    their text. ``at`` grows with that order over all partitions, with gaps.
    A fault is ``blank``, ``duplicate`` (role and text were there before) or
    ``truncated`` (ends without a full stop, exclamation or question mark).
    """
    own = F.xxhash64("text")
    order = ["conv_id", "turn", "role", own]
    rows = turns.select("conv_id", "turn", "role", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumn("at", F.monotonically_increasing_id())
    rows = reuse(rows.withColumn("same", F.unhex(F.md5(F.to_json(F.struct("conv_id", "role", "text"))))))
    firsts = rows.groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select("same", "first")
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(F.coalesce(end, F.lit("")) == "", "blank").when(F.col("at") > F.col("first"), "duplicate")
    fault = fault.when(~end.isin(".", "!", "?"), "truncated")
    return rows.join(firsts, "same", "left").select("conv_id", "turn", "role", "text", "at", fault.alias("fault"))


def _evaluate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block's matrix, as parallel lists, and its number of illegal neighbours."""
    for batch in batches:
        for _, b in batch.groupby(batch["symbols"].str.len().cumsum() // LOT):
            known = matrices(list(b["symbols"]))
            flat = {s: (list(m), [c for c, _ in m.values()], [audit(r) for _, r in m.values()]) for s, m in known.items()}
            yield pd.DataFrame(
                {
                    "conv": b["conv"],
                    "first": b["first"],
                    "initials": b["initials"],
                    "cells": [[4 * i + j for i, j in flat[s][0]] for s in b["symbols"]],
                    "costs": [flat[s][1] for s in b["symbols"]],
                    "audits": [flat[s][2] for s in b["symbols"]],
                }
            )


def _conclude(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cheapest edits of every conversation, from its blocks in order."""
    conv, whole = None, None

    def result() -> list:
        ends = times(whole["matrix"], INSERTS)
        best = None
        for state in (START, ASSISTANT):
            if (START, state) in ends and (best is None or _less(ends[START, state], best)):
                best = ends[START, state]
        return [conv, best[0], audit(best[1]), whole["illegal"], whole["firsts"], whole["sizes"]]

    columns = ["conv", "cost", "audit", "illegal", "firsts", "sizes"]
    for batch in batches:
        out = []
        for b in batch.itertuples(index=False):
            if whole is None or b.conv != conv:
                if whole is not None:
                    out.append(result())
                conv, whole = b.conv, {"matrix": {(START, START): (0, "")}, "illegal": 0, "firsts": [], "sizes": [], "last": ""}
            cells = {divmod(int(c), 4): (int(n), a) for c, n, a in zip(b.cells, b.costs, b.audits)}
            whole["matrix"] = times(whole["matrix"], cells)
            line = whole["last"] + b.initials
            whole["illegal"] += sum(x + y not in LEGAL for x, y in zip(line, line[1:]))
            whole["last"] = line[-1]
            whole["firsts"].append(b.first)
            whole["sizes"].append(len(b.initials))
        yield pd.DataFrame(out, columns=columns)
    if whole is not None:
        yield pd.DataFrame([result()], columns=columns)


def edits(rows: DataFrame) -> DataFrame:
    """The ``cost`` and ``audit`` of the cheapest repair of every conversation in ``rows`` (of ``placed``).

    The audit has a letter per edit in order: K keeps a turn, R gives it the role
    user or assistant, D deletes it, I inserts an empty turn. ``illegal`` counts
    neighbours whose roles may not follow each other. ``firsts`` and ``sizes`` are the places its turns lie at.
    """
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNull(), initial).otherwise("x")
    block = rows.groupBy(F.col("conv_id").cast("string").alias("conv"), F.shiftright("at", BLOCK_BITS).alias("block"))
    block = block.agg(F.sort_array(F.collect_list(F.struct("at", initial.alias("initial"), symbol.alias("symbol")))).alias("t"))
    join = lambda field: F.array_join(F.col(f"t.{field}"), "").alias(field + "s")
    block = block.select("conv", F.get("t.at", F.lit(0)).alias("first"), join("initial"), join("symbol"))
    cells = "conv string, first long, initials string, cells array<int>, costs array<long>, audits array<string>"
    found = block.mapInPandas(_evaluate, cells).repartition("conv").sortWithinPartitions("conv", "first")
    return found.mapInPandas(_conclude, "conv string, cost long, audit string, illegal long, firsts array<long>, sizes array<int>")


def _positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every turn that a repaired conversation has: its number, where it was, and its role if that is new."""
    for batch in batches:
        parts = [np.zeros((4, 0), np.int64)]
        for i, c in enumerate(batch.itertuples(index=False)):
            letters = np.frombuffer(c.audit.encode(), np.uint8)
            at = np.full(len(letters), -1)
            at[letters != ord("I")] = np.concatenate([np.arange(f, f + n) for f, n in zip(c.firsts, c.sizes)])
            left = letters != ord("D")
            number = np.arange(left.sum())
            parts.append(np.stack([np.full(len(number), i), number, at[left], letters[left]]))
        conv, number, at, letters = np.concatenate(parts, 1)
        size = np.bincount(conv, minlength=len(batch))[conv]
        role = np.where((number - size) % 2 == 0, "user", "assistant")  # the last one is the assistant's
        new = np.where(letters == ord("K"), None, role)
        yield pd.DataFrame({"conv": batch["conv"].to_numpy()[conv], "number": number, "at": at, "new": new})


def repaired(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``conv_id``, ``number`` (from 0), ``role`` and ``text`` of all turns of the repaired conversations.

    ``rows`` is of ``placed`` and ``found`` of ``edits`` for the same rows.
    """
    id_type = rows.schema["conv_id"].dataType
    left = found.select("conv", "audit", "firsts", "sizes").mapInPandas(_positions, "conv string, number long, at long, new string")
    own = left.join(rows.select("at", "role", "text"), "at", "left")
    return own.select(F.col("conv").cast(id_type).alias("conv_id"), "number", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def fault_counts(rows: DataFrame) -> DataFrame:
    """Per conversation the turns with each fault, and ``gaps``: numbers missing between the first and the last turn."""
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = (F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated"))
    return rows.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *faults)
