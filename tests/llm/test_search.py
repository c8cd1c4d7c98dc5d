"""Vector search and fingerprint links against all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from callscope.llm import simhash, topk
from callscope.llm.components import connected_components


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "TILE", 16)
    monkeypatch.setattr(topk, "FAN_IN", 3)
    r = random.Random(1)
    vectors = [(i, [r.choice([-0.5, 0.1, 0.49, 1.0]) for _ in range(4)]) for i in range(200)]
    vectors += [(200 + i, [1.0] * 4) for i in range(60)] + [(500, None), (520, [1.0, None]), (540, [float("nan")] * 4), (560, [float("inf")] * 4)]
    frame = spark.createDataFrame(vectors, "id long, e array<float>").select("id", topk.quantized(F.col("e")).alias("v"))
    whole = {x.id: x.v for x in frame.collect() if x.v is not None}
    assert len(whole) == 260
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, topk.top_k(frame, frame.where("id % 20 = 0"), 7).collect())) == sorted(want)
    assert topk.top_k(frame.limit(0), frame, 3).count() == 0


def slow_fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("full", [64, 2])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, full):
    monkeypatch.setattr(simhash, "FULL", full)
    r = random.Random(2)
    base = [" ".join(r.choice("abcdefghijk") * r.randint(1, 3) for _ in range(80)) for _ in range(12)]
    docs = [(None, "a b"), (900, None), (901, " \n"), (902, "One"), (903, base[0])]
    for i in range(150):
        w = r.choice(base).split()
        if i % 3:
            w[r.randrange(80)] = "Édited"
        docs.append((i, " ".join(w)))
    prints = [slow_fingerprint(t) for _, t in docs]
    ids = [d for d, _ in docs]
    root = list(range(len(docs)))
    for _ in range(len(docs)):
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[i] == root[root[i]] for i in range(len(root))):
            break
    least = {k: min((d for d, x in zip(ids, root) if x == k and d is not None), default=None) for k in root}
    want = sorted(((d, f"{p:016x}", least[k]) for d, p, k in zip(ids, prints, root)), key=str)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, fp int")
    assert sorted(map(tuple, simhash.near_duplicates(frame).collect()), key=str) == want
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


@pytest.mark.parametrize("full", [64, 2])
def test_fingerprint_links_connect_all_near_pairs(spark, monkeypatch, full):
    monkeypatch.setattr(simhash, "FULL", full)
    r = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        centre = r.getrandbits(64)
        for _ in range(25):
            prints.add(centre ^ sum(1 << b for b in r.sample(range(64), r.randrange(4))))
    signed = lambda x: x - (1 << 64 if x >> 63 else 0)
    near = {(a, b) for a in prints for b in prints if signed(a) < signed(b) and (a ^ b).bit_count() <= 2}
    frame = lambda pairs: spark.createDataFrame([tuple(map(signed, p)) for p in pairs], "a long, b long")
    got = simhash.near_links(spark.createDataFrame([(signed(p),) for p in prints], "fp long"))
    assert near and {tuple(x) for x in got.collect()} <= {(signed(a), signed(b)) for a, b in near}
    roots = lambda links: set(map(tuple, connected_components(links).collect()))
    assert roots(got) == roots(frame(near))


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
