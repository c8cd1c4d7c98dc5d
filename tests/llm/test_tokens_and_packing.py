"""Token counts and packed ids against the tokenizer library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from callscope.llm import packing, tokens

#: Made-up texts with odd characters, blanks and special tokens.
POOL = ["a", "b", "the ", "don't ", " ", "  ", "\n", "\t", "É", "ñ", "İ", "Σ", "ß", "日本", "12", "9", "!?", "...", "\x1c", "\xa0", "<|endoftext|>", "Retokenize", "😀"]


def texts(n=300):
    r = random.Random(6)
    return [None, "", " ", "x" * 5000, "word " * 30_000] + ["".join(r.choices(POOL, k=r.randint(1, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
            return f.read()

    return read


def test_counts_equal_the_library(spark, vocabulary):
    spec = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    got = tokens.token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), spec).collect()
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows}
    assert {x.doc_id: (x.n_bytes, x.n_tokens) for x in got} == want
    assert all(x.over_limit == (x.n_tokens > 2048) for x in got)


def test_blocks_compose_to_the_whole(vocabulary, monkeypatch):
    counter = tokens.TokenCounter(vocabulary("word_bpe_49k.json"))
    some = [t for t in texts(100) if t and len(t) < 1000]
    whole = [counter.count(t) for t in some]
    monkeypatch.setattr(tokens, "BLOCK", 3)
    assert [counter.count(t) for t in some if "<|" not in t] == [n for n, t in zip(whole, some) if "<|" not in t]


def test_packing_keeps_every_token_once(spark, vocabulary):
    spec = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    rows = list(enumerate(texts()))
    got = packing.packed(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), spec).collect()
    pieces, sequences = {}, {}
    for x in got:
        pieces.setdefault(x.doc_id, []).append(x)
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for i, t in rows:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for x in sorted(pieces[i], key=lambda x: x.start):
            assert x.start == at and x.length > 0 and x.doc_tokens == len(ids)
            assert bytes(x.ids) == ids[at : at + x.length].tobytes()
            at += x.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, n in sorted(own):
            assert offset == at
            at += n
        assert at <= 1024
    assert len(sequences) <= sum(x.length for x in got) / 1024 + 3  # one open sequence a task
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string"), spec).count() == 0
