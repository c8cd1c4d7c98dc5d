"""Token counts by a finite-state transducer compiled from a byte-pair vocabulary.

Byte-pair encoding has the prefix property: the encoding of a prefix that ends
at a token border is the prefix of the encoding, and a sequence of tokens is an
encoding exactly if each neighbouring pair encodes to itself. What follows a
prefix therefore depends on a bounded look-back alone, and encoding is the run
of a deterministic transducer over symbols. Its transitions carry the number of
tokens they emit, negative where a symbol merges tokens counted before.
States are compiled when a text first reaches them.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters in one block of a text; blocks are counted on their own and then composed.
BLOCK = 1 << 16


def byte_symbols() -> list[str]:
    """The printable character by which byte-level vocabularies write each of the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Transducer:
    """Counts the tokens of one pre-token; ``ranks`` orders the merges of symbol strings, ``end`` closes a word's last symbol."""

    def __init__(self, merges: list[tuple[str, str]], end: str):
        self.end = end
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        split = lambda s: tuple(s.removesuffix(end)) if not s.endswith(end) else (*s.removesuffix(end)[:-1], s.removesuffix(end)[-1] + end)
        self.tokens = {split(a + b): a + b for a, b in merges}
        self.prefixes = {s[:n] for s in self.tokens for n in range(1, len(s))}
        self.fits: dict[tuple[str, str], bool] = {}
        self.start = ((), (None,), (0,))
        self.states = {self.start: 0}
        self.keys = [self.start]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def merged(self, symbols: tuple[str, ...]) -> list[str]:
        """Plain byte-pair encoding: the lowest-ranked pair merges first, from left to right."""
        parts = list(symbols)
        while len(parts) > 1:
            rank, _ = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            out, i = [], 0
            while i < len(parts):
                if self.ranks.get(tuple(parts[i : i + 2])) == rank:
                    out.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return parts

    def follows(self, left: str | None, right: str, symbols: tuple[str, ...]) -> bool:
        """Whether ``right`` may follow ``left`` in an encoding."""
        if left is None:
            return self.merged(symbols) == [right]
        if (key := (left, right)) not in self.fits:
            self.fits[key] = self.merged((*left, *symbols)) == [left, right]
        return self.fits[key]

    def compile(self, state: int, symbol: str) -> tuple[int, int]:
        """The next state and the tokens emitted on ``symbol``.

        A state holds the longest suffix that can still grow into a token, and
        for every position in it the last token and the token count there,
        relative to the count at its end.
        """
        tail, last, counts = self.keys[state]
        grown = (*tail, symbol)
        for n in range(len(grown), 0, -1):  # candidates for the last token, the longest first
            token = symbol if n == 1 else self.tokens.get(grown[-n:])
            if token is not None and self.follows(last[-n], token, grown[-n:]):
                emitted = counts[-n] + 1
                break
        last, counts = (*last, token), (*(c - emitted for c in counts), 0)
        keep = next((n for n in range(len(grown), 0, -1) if grown[-n:] in self.prefixes), 0)
        key = (grown[len(grown) - keep :], last[-keep - 1 :], counts[-keep - 1 :])
        to = 0 if symbol.endswith(self.end) else self.states.setdefault(key, len(self.states))
        if to == len(self.keys):
            self.keys.append(key)
            self.moves.append({})
        self.moves[state][symbol] = (to, emitted)
        return to, emitted

    def count(self, word: str) -> int:
        """Tokens of a whole pre-token, written in byte symbols."""
        state = total = 0
        moves = self.moves
        for symbol in (*word[:-1], word[-1] + self.end):
            state, emitted = moves[state].get(symbol) or self.compile(state, symbol)
            total += emitted
        return total


class TokenCounter:
    """Counts tokens of whole texts as the vocabulary file's own library does.

    The vocabulary must write words with an end mark and drop white space, so
    that white space brings every state back to the start. ``room`` bounds how
    many distinct words and states are remembered; beyond it they are compiled
    anew, which changes no result.
    """

    def __init__(self, vocabulary: str, room: int = 400_000):
        spec = json.loads(vocabulary)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.build = lambda: Transducer(merges, model["end_of_word_suffix"])
        self.machine, self.room = self.build(), room
        self.specials = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.symbols = dict(enumerate(byte_symbols()))
        self.known: dict[str, int] = {}

    def run_count(self, run: str) -> int:
        """Tokens of a run of text between blanks; special tokens inside count one each."""
        parts = self.specials.split(run)
        total = len(parts) - 1
        for part in parts:
            # the vocabulary lower-cases letter by letter: a closing capital sigma gets no form of its own
            part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
            for word in self.words.findall(part):
                total += self.machine.count(word.encode("utf-8", "replace").decode("latin-1").translate(self.symbols))
        return total

    def remembered(self, run: str) -> int:
        if (n := self.known.get(run)) is None:
            if len(self.known) >= self.room:
                self.known.clear()
            if len(self.machine.keys) >= self.room:
                self.machine = self.build()
            n = self.run_count(run)
            if len(run) < 64:
                self.known[run] = n
        return n

    def block_map(self, block: str) -> tuple[str, int | None, str]:
        """What a block does to the state it is entered in.

        Up to the first blank the effect depends on that state: the text there
        is kept (``head``). After a blank every entry state has become the same
        one: the tokens since are counted, and the open run is kept (``tail``).
        A block without a blank only has a head; its count is None.
        """
        head, *rest = block.replace("\n", " ").split(" ")
        return (head, None, "") if not rest else (head, sum(map(self.remembered, rest[:-1])), rest[-1])

    def compose(self, a: tuple[str, int | None, str], b: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        """The map of two neighbouring blocks; associative, so that any grouping gives the same."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.remembered(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str | None) -> int:
        """Tokens of a text; its blocks' maps are composed pairwise in a tree."""
        text = text or ""
        maps = [self.block_map(text[i : i + BLOCK]) for i in range(0, max(len(text), 1), BLOCK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, inner, tail = maps[0]
        return self.remembered(head) + (0 if inner is None else inner + self.remembered(tail))


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row of ``docs``.

    ``vocabulary`` is the content of a tokenizer file; the driver sends it to
    the tasks, which need no file of their own. A null text counts as empty,
    repeated rows and null ids stay, other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(shared.value)
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_bytes": b["n_bytes"], "n_tokens": [counter.count(t) for t in b["text"]]})

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    out = rows.mapInPandas(add, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
