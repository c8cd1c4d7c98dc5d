"""Suffix arrays against plain sorting, and repeated strings against a count of every string."""

import random
from collections import Counter

from callscope.llm import suffixes


def test_suffix_array_equals_sorting():
    r = random.Random(2)
    for n in [0, 1, 2, 3, *(r.randint(1, 60) for _ in range(1500))]:
        text = [r.randrange(r.choice([1, 2, 3, 8])) for _ in range(n)]
        assert suffixes.suffix_array(text) == sorted(range(n), key=lambda i: text[i:])


def expected(texts, length=200):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        runs = sum(i - 1 not in gone for i in gone)
        out.append((len(t), len(gone), runs, bytes(c for i, c in enumerate(t) if i not in gone)))
    return out


def test_removal_equals_brute_force(spark, monkeypatch):
    r = random.Random(4)
    some = lambda n: "".join(r.choice("abcdé \n") for _ in range(n))
    passages = [some(n) for n in (150, 199, 200, 230, 420, 900)]
    texts = [some(r.randint(0, 500)) + r.choice(passages)[r.randint(0, 20) :] + some(r.randint(0, 300)) for _ in range(60)]
    texts += [None, "", "x" * 199, "ab" * 400, "y" * 200, texts[0], texts[0], passages[-1] + "!" + passages[-1]]
    docs = [(i if i else None, t) for i, t in enumerate(texts)] + [(5, texts[5])]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_bytes int")
    want = sorted(((d, *e) for (d, _), e in zip(docs, expected([t for _, t in docs]))), key=str)
    read = lambda: sorted(((x.doc_id, x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in suffixes.without_repeats(frame).collect()), key=str)
    assert read() == want
    monkeypatch.setattr(suffixes, "CROWD", 2)  # most anchors now take the way of crowded ones
    assert read() == want
    assert suffixes.without_repeats(frame.limit(0)).count() == 0


def test_segments_do_not_depend_on_the_texts_beside_them(monkeypatch):
    r = random.Random(6)
    texts = [bytes(r.choice(b"abcd ") for _ in range(n)) for n in (0, 199, 200, 201, 5000, 3, 30000, 450)] + [b"z" * 900]
    alone = [(i, *map(int, row)) for i, t in enumerate(texts) for _, *row in zip(*suffixes.segments_of([t]))]
    rows = lambda: [tuple(map(int, row)) for row in zip(*suffixes.segments_of(texts))]
    assert rows() == alone
    monkeypatch.setattr(suffixes, "PIECE", 1 << 12)
    covered = [s + j for i, s, size, *_ in rows() if i == 6 for j in range(size - suffixes.LENGTH + 1)]
    assert covered == list(range(30000 - suffixes.LENGTH + 1))  # every string lies in one segment
