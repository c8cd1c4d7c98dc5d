"""Column expressions over identifiers, paths and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def conversation_key(col: str | Column = "conversation_id") -> Column:
    """Normalised conversation key: trimmed, lower-cased; null when empty."""
    c = F.col(col) if isinstance(col, str) else col
    k = F.lower(F.trim(c))
    return F.when(k != "", k)


def blank(col: str | Column) -> Column:
    """True when the value is null or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == "")


def uri_parts(col: str | Column) -> Column:
    """Path segments after ``scheme://``: [BUCKET, DATE, ID, FILE, ...]."""
    c = F.col(col) if isinstance(col, str) else col
    rest = F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.-]*://(.*)$", 1)
    return F.when(rest != "", F.split(rest, "/"))


def landing_date(col: str | Column) -> Column:
    """The DATE segment of ``store://BUCKET/DATE/...`` as a date (null if unparsable)."""
    parts = uri_parts(col)
    return F.try_to_timestamp(F.get(parts, 1), F.lit("yyyy-MM-dd")).cast("date")


def first_line(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "\n", 1)


def collapse_ws_lower(col: str | Column) -> Column:
    """Lower-case with every run of white space collapsed to one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(c), r"\s+", " ")


def sorted_distinct(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def codes(*pairs: tuple[Column, str]) -> Column:
    """Sorted distinct list of the codes whose condition holds."""
    items = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in pairs]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*items))))
