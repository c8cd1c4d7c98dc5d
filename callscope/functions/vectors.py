"""Letter-presence vectors and their cosine similarity.

The stand-in embedding of a text is a 26-entry 0/1 vector: entry i is 1 when
the letter ``chr(97 + i)`` occurs in the lower-cased text. It is carried as a
bit mask (bit i = letter i) so that the dot product is ``bit_count(a & b)``
and the whole computation stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def letter_mask(col: str | Column) -> Column:
    """26-bit mask of the letters a..z present in lower(text); null text -> 0."""
    c = F.col(col) if isinstance(col, str) else col
    low = F.coalesce(F.lower(c), F.lit(""))
    total = F.lit(0).cast("bigint")
    for i, ch in enumerate(LETTERS):
        total = total + F.when(F.instr(low, ch) > 0, F.lit(1 << i).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return total


def mask_cosine(a: Column, b: Column) -> Column:
    """Cosine of two letter masks; 0 when either vector is all zero."""
    na = F.bit_count(a)
    nb = F.bit_count(b)
    dot = F.bit_count(a.bitwiseAND(b))
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot / F.sqrt((na * nb).cast("double")))


def letter_vector(col: str | Column) -> Column:
    """The 0/1 vector itself as array<int> (for export or other metrics)."""
    m = letter_mask(col)
    return F.array(*[F.shiftright(m, i).bitwiseAND(F.lit(1)).cast("int") for i in range(len(LETTERS))])
