"""Pure-Python text splitters applied per document inside Spark tasks.

Splitting one document is inherently sequential (each chunk depends on the
previous one), so these run per row inside a pandas UDF; documents are
spread over tasks by Spark. Sizes are in characters, or in estimated tokens
(``len(text) // 4``) for the heading splitter.
"""

from __future__ import annotations

import re

DEFAULT_SEPARATORS = ["\n\n", "\n", ". ", " ", ""]


def token_estimate(text: str) -> int:
    return len(text) // 4


def _merge(pieces: list[str], sep: str, size: int, overlap: int) -> list[str]:
    out: list[str] = []
    window: list[str] = []
    total = 0
    for piece in pieces:
        add = len(piece) + (len(sep) if window else 0)
        if total + add > size and window:
            chunk = sep.join(window).strip()
            if chunk:
                out.append(chunk)
            # Drop from the front until the kept tail is within the overlap and the next piece fits.
            while window and (total > overlap or total + len(piece) + (len(sep) if window else 0) > size):
                total -= len(window[0]) + (len(sep) if len(window) > 1 else 0)
                window.pop(0)
        window.append(piece)
        total += len(piece) + (len(sep) if len(window) > 1 else 0)
    chunk = sep.join(window).strip()
    if chunk:
        out.append(chunk)
    return out


def split_recursive(text: str, size: int = 500, overlap: int = 50, separators: list[str] | None = None) -> list[str]:
    """Split text into chunks of at most ``size`` characters with about ``overlap`` shared.

    The first separator (in preference order) that occurs in the text splits
    it; pieces still too long are split again with the remaining separators.
    """
    seps = DEFAULT_SEPARATORS if separators is None else separators
    if not text:
        return []
    sep, rest = "", []
    for i, s in enumerate(seps):
        if s == "" or s in text:
            sep, rest = s, seps[i + 1 :]
            break
    pieces = text.split(sep) if sep else list(text)
    out: list[str] = []
    pending: list[str] = []
    for piece in pieces:
        if len(piece) < size:
            pending.append(piece)
            continue
        if pending:
            out.extend(_merge(pending, sep, size, overlap))
            pending = []
        if rest:
            out.extend(split_recursive(piece, size, overlap, rest))
        else:
            out.append(piece)
    if pending:
        out.extend(_merge(pending, sep, size, overlap))
    return out


HEADING = re.compile(r"^(#{1,4})\s+(.+?)\s*$")


def _sections(body: str) -> list[tuple[str, str]]:
    """(heading path, text) per section; text before the first heading is 'Introduction'."""
    path: list[tuple[int, str]] = []
    current = "Introduction"
    lines: list[str] = []
    out: list[tuple[str, str]] = []
    for line in body.split("\n"):
        m = HEADING.match(line)
        if m:
            text = "\n".join(lines).strip()
            if text:
                out.append((current, text))
            lines = []
            level = len(m.group(1))
            path = [p for p in path if p[0] < level] + [(level, m.group(2))]
            current = " > ".join(name for _, name in path)
        else:
            lines.append(line)
    text = "\n".join(lines).strip()
    if text:
        out.append((current, text))
    return out


def _pack_paragraphs(text: str, max_tokens: int) -> list[str]:
    """Greedy packing of paragraphs into parts of at most ``max_tokens`` (a longer paragraph stands alone)."""
    parts: list[str] = []
    cur = ""
    for para in [p for p in text.split("\n\n") if p.strip()]:
        cand = f"{cur}\n\n{para}" if cur else para
        if cur and token_estimate(cand) > max_tokens:
            parts.append(cur)
            cur = para
        else:
            cur = cand
    if cur:
        parts.append(cur)
    return parts


def split_by_heading(body: str, max_tokens: int = 500, min_tokens: int = 100) -> list[tuple[str, str]]:
    """(heading path, text) chunks: sections packed by paragraphs when too long, merged forward when too short."""
    pieces: list[tuple[str, str]] = []
    for path, text in _sections(body or ""):
        if token_estimate(text) > max_tokens:
            pieces.extend((path, part) for part in _pack_paragraphs(text, max_tokens))
        else:
            pieces.append((path, text))
    merged: list[tuple[str, str]] = []
    carry: tuple[str, str] | None = None
    for path, text in pieces:
        if carry is not None:
            path, text = carry[0], f"{carry[1]}\n\n{text}"
            carry = None
        if token_estimate(text) < min_tokens:
            carry = (path, text)
        else:
            merged.append((path, text))
    if carry is not None:
        if merged:
            p, t = merged[-1]
            merged[-1] = (p, f"{t}\n\n{carry[1]}")
        else:
            merged.append(carry)
    return merged
