"""Dialogue rendering from every point of view. All turns are made up for the test."""

from callscope.llm.chat import perspectives


def test_every_participant_speaks_once_as_assistant(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|end|> all"), (1, 3, "ann", None), (1, 1, "ann", "Hi")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.speaker: r for r in perspectives(rows).collect()}
    assert got.keys() == {"ann", "bob"}
    ann = got["ann"]
    assert ann.text == (
        "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user bob|>\nHello < |end|> all<|end|>\n<|assistant|>\n<|end|>\n"
    )
    assert [ann.text[s.start : s.end] for s in ann.trained] == ["Hi<|end|>", "<|end|>"]
    assert [got["bob"].text[s.start : s.end] for s in got["bob"].trained] == ["Hello < |end|> all<|end|>"]


def test_odd_turns(spark):
    turns = [(None, 1, "a", "x"), (None, 1, "a", "y"), (2, None, "a", "late"), (2, 0, None, "first"), (3, 0, "system", "s"), (4, 600, "a", "far"), (4, 1, "a", "near")]
    got = perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sum(r.conv_id is None for r in got) == 2
    assert {(r.speaker, r.text.count("assistant")) for r in got if r.conv_id == 2} == {("a", 1), ("a", 0), ("unknown", 1), ("unknown", 0)}
    assert [(r.speaker, r.trained) for r in got if r.conv_id == 3] == [(None, [])]
    assert [r.text.split("\n")[1] for r in sorted(got, key=lambda r: r.part) if r.conv_id == 4] == ["near<|end|>", "far<|end|>"]
    assert perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
