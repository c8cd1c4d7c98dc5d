"""Token files against the tokenizer library, and what a filter on ids reads of them."""

import os

import pyarrow.orc as orc
import pytest
from tokenizers import Tokenizer

from callscope.llm import token_files


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_round_trip(spark, tmp_path, vocabulary):
    # made-up texts: null, empty, repeated rows, a special token's string, a long text, other scripts
    rows = [(5, "to be, or not", 1), (3, None, 2), (9, "", 3), (5, "to be, or not", 4), (5, "another text", 5)]
    rows += [(None, "no id", 6), (1, "stop <|endoftext|> go", 7), (12, "word " * 50_000, 8), (7, "日本語 naïve  \n\n", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    path = str(tmp_path / "ids")
    token_files.write(docs, vocabulary, path)
    got = sorted(token_files.read(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 3, 5, 5, 5, 7, 9, 12]
    library = Tokenizer.from_str(vocabulary)
    want = sorted(([*library.encode(t or "", add_special_tokens=False).ids, 0] for _, t, _ in rows), key=str)
    assert sorted((r.ids for r in got), key=str) == want
    start = 0
    for r in got:
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens


def test_filters_reach_the_files(spark, tmp_path, vocabulary):
    path = str(tmp_path / "ids")
    token_files.write(spark.range(5000).selectExpr("id as doc_id", "repeat(cast(id as string), 20) as text"), vocabulary, path)
    one = token_files.read(spark, path).where("doc_id = 4321")
    assert "EqualTo(doc_id,4321)" in one._jdf.queryExecution().toString()
    assert one.count() == 1
    files = [orc.ORCFile(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".orc")]
    assert sum(f.nrows for f in files) == 5000


def test_no_rows(spark, tmp_path, vocabulary):
    path = str(tmp_path / "ids")
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), vocabulary, path)
    assert token_files.read(spark, path).count() == 0
