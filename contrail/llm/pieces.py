"""Splitting texts into the pieces that byte-level BPE encodes one by one."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode's White_Space
CHUNK_CHARS = 2_000_000


def _ranges(kind: str, last: int) -> str:
    """All characters up to ``last`` whose category starts with ``kind``, as ranges of a class."""
    out, start = [], None
    for i in range(last + 2):
        inside = i <= last and unicodedata.category(chr(i)).startswith(kind)
        if inside and start is None:
            start = i
        elif not inside and start is not None:
            out.append(f"\\U{start:08x}-\\U{i - 1:08x}")
            start = None
    return "".join(out)


def _compiled(pattern: str, last: int) -> re.Pattern:
    """The pattern for the standard library, with ``\\p{..}`` and white space as explicit classes."""
    parts, inside = [], False
    for token in re.findall(r"\\p\{\w+\}|\\.|.", pattern, re.S):
        found = _ranges(token[3:-1], last) if token.startswith(r"\p") else SPACES if token == r"\s" else None
        if found:
            parts.append(found if inside else f"[{found}]")
            continue
        inside = token == "[" or inside and token != "]"
        parts.append(f"[^{SPACES}]" if token == r"\S" else token)
    return re.compile("".join(parts))


@cache
def splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """A function that gives all matches of a split pattern.

    The standard library is faster than others but knows no ``\\p{L}``, and only classes without
    characters above U+FFFF are quick, so texts that have some, such as emoji, use a second pattern.
    """
    usual, every = _compiled(pattern, 0xFFFF).findall, _compiled(pattern, sys.maxunicode).findall
    above = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: every(text) if not text.isascii() and above(text) else usual(text)


def in_chunks(batches: Iterator[pd.Series], most: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts of Arrow batches in lists of bounded size; one long text is a list by itself."""
    for batch in batches:
        chunk, size = [], 0
        for text in batch:
            text = text or ""
            if chunk and size + len(text) > most:
                yield chunk
                chunk, size = [], 0
            chunk.append(text)
            size += len(text)
        if chunk:
            yield chunk
