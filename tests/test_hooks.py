"""Custom evaluators, the batch model hook and the embedder hook."""

import pandas as pd

from callscope.operators import hooks


def test_custom_evaluator_runs_only_on_its_method(spark):
    def exact(outputs, expected):
        passed = outputs.fillna("") == expected.fillna("")
        return passed, passed.astype(float), pd.Series(["same" if p else "differs" for p in passed])

    hooks.register_evaluator("exact_match", exact)
    df = spark.createDataFrame([(1, "a", "a", "exact_match"), (2, "a", "b", "exact_match"), (3, None, "b", "exact_match"), (4, "a", "a", "contains")], "id int, output string, expected string, eval_method string")
    got = {r.id: r.result for r in hooks.eval_custom(df).collect()}
    assert got[1].passed and got[1].score == 1.0 and got[1].details == "same"
    assert not got[2].passed and not got[3].passed
    assert got[4] is None


def test_score_calls_batches_retries_and_isolates_failures(spark):
    calls = []

    # A made-up model for the test: upper-cases prompts, fails every batch holding "boom".
    def model(prompts):
        calls.append(len(prompts))
        if any("boom" in p for p in prompts):
            raise RuntimeError("model unavailable")
        return [p.upper() for p in prompts]

    rows = [(f"c{i}", f"prompt {i}") for i in range(10)] + [("bad", "boom")]
    df = spark.createDataFrame(rows, "conversation_id string, prompt string").coalesce(1)
    out = {r.conversation_id: r for r in hooks.score_calls(df, model, batch_size=4, max_retries=1, backoff_s=0).collect()}
    assert len(out) == 11
    assert out["c0"].response == "PROMPT 0" and out["c0"].error is None and out["c0"].attempts == 1
    assert out["bad"].response is None and out["bad"].attempts > 2 and "model unavailable" in out["bad"].error
    assert all(r.response for i, r in out.items() if i != "bad")  # the rest of its batch is asked again without it
    assert out["c0"].input_tokens == len("prompt 0") // 4


def test_embed_default_and_custom(spark):
    df = spark.createDataFrame([("ab",), ("",), (None,)], "t string")
    d = [r.embedding for r in hooks.embed(df, "t").collect()]
    assert d[0][:3] == [1.0, 1.0, 0.0] and sum(d[1]) == 0.0 and len(d[2]) == 26

    def embedder(texts):
        assert len(texts) <= hooks.MAX_EMBED_BATCH
        return [[float(len(t))] for t in texts]

    big = spark.range(600).selectExpr("cast(id as string) as t").coalesce(1)
    got = hooks.embed(big, "t", embedder, batch_size=1000).collect()
    assert all(r.embedding == [float(len(r.t))] for r in got)
