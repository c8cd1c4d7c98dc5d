"""Conversation repair against a search over all edits, on dialogues made up for the test."""

import itertools
import random
import re

import pytest

from callscope.llm import repair

GOOD = re.compile("(s?(ua)+)?")


def cheapest(symbols, delete):
    """Least (cost, audit) by a search over every prefix, state and choice of edits, inserts included."""
    best = {}

    def walk(i, roles, cost, audit, inserted):
        if cost > best["top"][0]:
            return
        if i == len(symbols):
            if GOOD.fullmatch(roles):
                best["top"] = min(best["top"], (cost, audit))
        else:
            c = symbols[i]
            walk(i + 1, roles, cost + delete, audit + "D", 0)
            if c != "x":
                more = 5 * c.isupper()
                walk(i + 1, roles + c.lower(), cost + more, audit + "K", 0)
                for r in "ua":
                    walk(i + 1, roles + r, cost + more + 1, audit + "R", 0)
        if inserted < 2:
            for r in "ua":
                walk(i, roles + r, cost + 5, audit + "I", inserted + 1)

    best["top"] = (delete * len(symbols), "D" * len(symbols))
    walk(0, "", 0, "", 0)
    return best["top"]


def by_matrix(m):
    ends = repair.times(m, repair.INSERTS)
    return min((ends[0, j][0], repair.audit(ends[0, j][1])) for j in (0, 3) if (0, j) in ends)


@pytest.mark.parametrize("delete", [repair.DELETE, 11])  # with dear deletions, empty turns are inserted instead
def test_matrices_find_the_cheapest_edits(monkeypatch, delete):
    monkeypatch.setattr(repair, "DELETE", delete)
    draw = random.Random(3)
    sequences = ["".join(draw.choices("xsuaoSUAO", (1, 2, 5, 5, 1, 1, 2, 2, 1), k=draw.randint(1, 5))) for _ in range(120)]
    found = repair.matrices(sequences)
    audits = [by_matrix(found[s]) for s in sequences]
    assert audits == [cheapest(s, delete) for s in sequences]
    assert any("I" in a for _, a in audits) == (delete == 11)


def test_grammar_restores_its_sequences():
    draw = random.Random(4)
    sequences = ["".join(draw.choices("uaxs", k=draw.randint(1, 300))) for _ in range(80)]
    short, grammar = repair.compress(sequences)
    assert len(grammar) > 10 and sum(map(len, short)) < sum(map(len, sequences)) / 2

    def expand(c):
        return "".join(map(expand, grammar[c])) if c in grammar else c

    assert ["".join(map(expand, s)) for s in short] == sequences


def tables(spark, rows):
    placed = repair.placed(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int"))
    found = repair.edits(placed)
    report = {r.conv: (r.cost, r.audit, r.illegal) for r in found.collect()}
    turns = sorted(repair.repaired(placed, found).collect(), key=lambda r: (str(r.conv_id), r.number))
    left = {k: [(r.role, r.text) for r in v] for k, v in itertools.groupby(turns, key=lambda r: r.conv_id)}
    return report, left, {r.conv_id: tuple(r)[1:] for r in repair.fault_counts(placed).collect()}


def test_repair(spark):
    rows = [
        (1, 0, "system", "Be brief.", 0), (1, 1, "user", "Why?", 0), (1, 3, "assistant", "Because.", 0),
        (2, 0, "user", "Hello.", 0), (2, 1, "user", "Hello.", 0), (2, 2, "tool", "Found it.", 0), (2, 4, "user", " \n", 0),
        (3, None, None, None, 0), (3, None, "assistant", "", 0),
        (None, 5, "assistant", "No id.", 0), (None, 4, "user", "Who is it?\t", 0),
        (4, 1, "user", "cut off in the", 0), (4, 2, "assistant", "Pardon?", 0), (4, 3, "user", "Sorry.", 0), (4, 4, "assistant", "Fine.", 0),
    ]
    report, left, counts = tables(spark, rows)
    assert report == {"1": (0, "KKK", 0), "2": (5, "KDRD", 3), "3": (4, "DD", 1), None: (0, "KK", 0), "4": (4, "DDKK", 0)}
    assert left[1] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.")]
    assert left[2] == [("user", "Hello."), ("assistant", "Found it.")]
    assert left[None] == [("user", "Who is it?\t"), ("assistant", "No id.")]
    assert 3 not in left
    assert counts == {1: (1, 0, 0, 0), 2: (1, 1, 1, 0), 3: (0, 2, 0, 0), None: (0, 0, 0, 0), 4: (0, 0, 0, 1)}


def test_a_long_conversation_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK_BITS", 4)
    draw = random.Random(5)
    rows = [(7, i, draw.choice(("user", "assistant")), f"Turn {i}" + draw.choice(("", ".", ".")), 0) for i in range(1000)]
    report, left, _ = tables(spark, rows)
    symbols = "".join(r[2][0] if r[3].endswith(".") else r[2][0].upper() for r in rows)
    cost, audit, _ = report["7"]
    assert (cost, audit) == by_matrix(repair.matrices([symbols])[symbols])
    assert len(left[7]) == sum(c != "D" for c in audit)
    assert GOOD.fullmatch("".join(role[0] for role, _ in left[7]))
