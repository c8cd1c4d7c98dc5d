"""Phrase matching against a plain search for every phrase in every turn."""

import random

import pytest

from callscope.operators import enrich

RULES = (
    "rule_id long, matcher_id string, display_name string, category string, phrase string, "
    "case_sensitive boolean, negated boolean, speaker_role string"
)


def slow_hits(turns, rules):
    out = set()
    for call, index, speaker, text in turns:
        for rule, _, _, _, phrase, exact, negated, role in rules:
            if text is None or phrase is None or role not in (None, speaker):
                continue
            found = phrase in text if exact else phrase.lower() in text.lower()
            if found != bool(negated):
                out.add((call, rule, index))
    return out


@pytest.mark.parametrize("rules_per_pass", [100_000, 3])
def test_overlapping_phrases_in_any_number_of_passes(spark, monkeypatch, rules_per_pass):
    monkeypatch.setattr(enrich, "RULES_PER_PASS", rules_per_pass)
    r = random.Random(4)
    texts = ["".join(r.choice("aAbB é") for _ in range(r.randint(0, 30))) for _ in range(60)]
    turns = [(f"c{i % 7}", i, r.choice(["AGENT", "CUSTOMER"]), t) for i, t in enumerate([*texts, None, ""])]
    phrases = ["a", "ab", "b", "bab", "É", "Ab", " ", "", None, "aab", "zz"]
    rules = [(i, None, "Some Name", "x", p, i % 3 == 0, i % 5 == 4, r.choice([None, "AGENT"])) for i, p in enumerate(phrases * 2)]
    rules.append((None, "m", None, "x", "ba", None, None, None))
    frame = spark.createDataFrame(turns, "conversation_id string, turn_index long, speaker string, text string")
    got = [(h.conversation_id, h.rule_id, h.turn_index) for h in enrich.phrase_match(frame, spark.createDataFrame(rules, RULES)).collect()]
    assert len(got) == len(set(got)) and set(got) == slow_hits(turns, rules)


def test_no_rules_and_no_turns(spark):
    turns = spark.createDataFrame([("c", 0, "AGENT", "hello")], "conversation_id string, turn_index long, speaker string, text string")
    rules = spark.createDataFrame([(1, "m", None, "x", "hello", None, None, None)], RULES)
    assert enrich.phrase_match(turns, rules.limit(0)).count() == 0
    assert enrich.phrase_match(turns.limit(0), rules).count() == 0
