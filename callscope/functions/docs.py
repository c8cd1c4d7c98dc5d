"""Column expressions for knowledge-base documents.

Documents are markdown with a front-matter header:

    ---
    key: value
    list_key: [a, b]
    ---
    # Title
    body ...

The header is split and read with regular expressions and higher-order
functions, so parsing stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Front matter: an opening '---' line, header lines, a closing '---' line, then the body.
FRONT_MATTER = r"(?s)^---[ \t]*\r?\n(.*?)\r?\n---[ \t]*(?:\r?\n(.*))?$"
# Namespace UUID for URLs (RFC 4122, appendix C), as hex.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"


def front_matter(content: str | Column) -> Column:
    """struct(has, header, body): the header text and body of a document (body = content without header)."""
    c = F.col(content) if isinstance(content, str) else content
    has = c.rlike(FRONT_MATTER)
    header = F.when(has, F.regexp_extract(c, FRONT_MATTER, 1))
    body = F.when(has, F.regexp_extract(c, FRONT_MATTER, 2)).otherwise(c)
    return F.struct(has.alias("has"), header.alias("header"), body.alias("body"))


def header_pairs(header: Column) -> Column:
    """array<struct<k, v>> of the ``key: value`` lines of a header (values trimmed)."""
    lines = F.split(header, r"\r?\n")
    pairs = F.transform(
        lines,
        lambda line: F.struct(
            F.trim(F.regexp_extract(line, r"^([^:]*):", 1)).alias("k"),
            F.trim(F.regexp_extract(line, r"^[^:]*:(.*)$", 1)).alias("v"),
            line.contains(":").alias("ok"),
        ),
    )
    return F.filter(pairs, lambda p: p.getField("ok") & (p.getField("k") != ""))


def header_value(pairs: Column, key: str) -> Column:
    """The value of ``key`` in header pairs (first occurrence), null when absent."""
    return F.get(F.filter(pairs, lambda p: p.getField("k") == key), 0).getField("v")


def header_list(value: Column) -> Column:
    """``[a, b]`` (or a bare ``a, b``) as a trimmed array<string>; null stays null."""
    inner = F.regexp_replace(F.regexp_replace(value, r"^\s*\[", ""), r"\]\s*$", "")
    items = F.transform(F.split(inner, ","), lambda x: F.trim(x))
    return F.when(value.isNotNull(), F.filter(items, lambda x: x != ""))


def version_key(version: str | Column) -> Column:
    """struct(major, minor, patch) of a 'M.m.p' version for numeric ordering (null if not of that form)."""
    v = F.col(version) if isinstance(version, str) else version
    ok = v.rlike(r"^\d+\.\d+\.\d+$")
    parts = F.split(v, r"\.")
    return F.when(
        ok,
        F.struct(
            parts[0].try_cast("decimal(38,0)").alias("major"),
            parts[1].try_cast("decimal(38,0)").alias("minor"),
            parts[2].try_cast("decimal(38,0)").alias("patch"),
        ),
    )


def uuid5(name: str | Column, namespace_hex: str = URL_NAMESPACE_HEX) -> Column:
    """Name-based UUID version 5 (SHA-1) of ``name`` in the given namespace, as lower-case text."""
    n = F.col(name) if isinstance(name, str) else name
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(n, "UTF-8")))
    h = F.substring(digest, 1, 32)
    # RFC 4122 variant: the high bits of byte 8 become 10xx.
    variant_nibble = F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)
    variant_hex = F.lower(F.conv(variant_nibble.cast("string"), 10, 16))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant_hex, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def checksum(content: str | Column) -> Column:
    """Lower-hex SHA-256 of the UTF-8 text."""
    c = F.col(content) if isinstance(content, str) else content
    return F.sha2(F.encode(c, "UTF-8"), 256)
