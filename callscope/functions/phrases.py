"""Which phrases of a dictionary occur in a text, found in one pass over it by an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def automaton(phrases: Iterable[tuple[str, int | None]]) -> ahocorasick.Automaton:
    """An automaton of (phrase, rule) pairs that yields the rules of every phrase it meets."""
    rules: dict[str, list[int | None]] = {}
    for phrase, rule in phrases:
        rules.setdefault(phrase, []).append(rule)
    out = ahocorasick.Automaton()
    for phrase, own in rules.items():
        out.add_word(phrase, own)
    out.make_automaton()
    return out


def rules_in(
    exact: list[tuple[str, int | None]], folded: list[tuple[str, int | None]], always: list[int | None]
) -> Callable[[str, str], Column]:
    """A column function of (text, lower-cased text) that lists the distinct rules whose phrase occurs, and those of ``always``.

    ``exact`` phrases are looked for in the text, ``folded`` ones in its lower-cased
    form. Phrases must not be empty; a null text has none.
    """

    def search(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        sides = [(i, automaton(p)) for i, p in enumerate((exact, folded)) if p]
        for batch in batches:
            found = [set(always) for _ in batch[0]]
            for i, side in sides:
                for rules, text in zip(found, batch[i]):
                    for _, own in side.iter(text or ""):
                        rules.update(own)
            yield pd.Series([list(rules) for rules in found], dtype=object)

    return F.pandas_udf(search, "array<bigint>")
