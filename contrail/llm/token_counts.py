"""Exact token counts of every prefix of a text, for byte-level BPE.

The tokens of a prefix are those of a shorter prefix and one last token, and of all tokens that
end there just one follows the shorter prefix's last token without a merge between the two. So
one pass over a text gives the count of each of its prefixes, and cutting a text or filling a
budget needs no more encoding.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.memory import Memory
from contrail.llm.pieces import SPACES, in_chunks, splitter

CACHED_CHARS = 6_000_000  # of the pieces in one generation of a worker's memory, about 80 MB
CACHED_PAIRS = 1_000_000
BYTES = 256  # the first tokens, one for each byte
NEVER = 1 << 40  # later than every merge


@dataclass(frozen=True)
class Vocabulary:
    """Tokens as bytes in order of their merges, the two tokens that each is merged from, and the
    special strings that are one token each."""

    tokens: tuple[bytes, ...]
    merges: tuple[tuple[int, int], ...]
    special: tuple[str, ...]


def read_vocabulary(path: str, byte_characters: list[str]) -> Vocabulary:
    """The vocabulary of a byte-level BPE ``tokenizer.json``, with a character for every byte."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    back = {c: i for i, c in enumerate(byte_characters)}
    tokens = [bytes([i]) for i in range(BYTES)]
    numbers, merges = {t: i for i, t in enumerate(tokens)}, []
    for merge in saved["model"]["merges"]:
        left, right = [bytes(back[c] for c in part) for part in (merge if isinstance(merge, list) else merge.split(" "))]
        merges.append((numbers[left], numbers[right]))
        numbers.setdefault(left + right, len(tokens))
        tokens.append(left + right)
    return Vocabulary(tuple(tokens), tuple(merges), tuple(t["content"] for t in saved["added_tokens"]))


class PrefixCounter:
    """Counts the tokens of all prefixes of texts within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ending = ahocorasick.Automaton()  # finds all tokens that end at each byte, the longest first
        for number, token in enumerate(vocabulary.tokens):
            self.ending.add_word(token.decode("latin-1"), (number, len(token)))
        self.ending.make_automaton()
        self.merged = {pair: BYTES + i for i, pair in enumerate(vocabulary.merges)}
        self.gaps = re.compile(f"[{SPACES}]{{2,}}(?=[^{SPACES}])")
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")
        self.pairs: dict[int, bool] = {}
        self.known = Memory(CACHED_CHARS)

    def __reduce__(self):
        return PrefixCounter, (self.vocabulary,)

    def stays_apart(self, a: int, b: int) -> bool:
        """Whether two tokens in a row are what their joined bytes encode to.

        The merges of both are undone from the last to the first. If the tokens that then touch
        would have merged before the merge just undone, the two don't stay apart. Of equal merges
        the left one comes first.
        """
        before = NEVER
        while self.merged.get((a, b), NEVER) >= before:
            if max(a, b) < BYTES:
                return True
            if a > b:
                before, a = a, self.vocabulary.merges[a - BYTES][1]
            else:
                before, b = b + 1, self.vocabulary.merges[b - BYTES][0]
        return False

    def piece(self, piece: str) -> bytes:
        """Token counts after each character of a piece, as 32-bit numbers."""
        data, pairs = piece.encode(), self.pairs
        last, counts = [0] * (len(data) + 1), [0] * (len(data) + 1)
        for end, (token, size) in self.ending.iter(data.decode("latin-1")):
            end += 1
            if counts[end]:
                continue
            start = end - size
            if start:
                pair = last[start] << 32 | token
                apart = pairs.get(pair)
                if apart is None:
                    apart = pairs[pair] = self.stays_apart(last[start], token)
                if not apart:
                    continue
            last[end], counts[end] = token, counts[start] + 1
        if len(pairs) > CACHED_PAIRS:
            pairs.clear()
        if len(data) > len(piece):  # keep the counts where characters end
            counts = [0] + [n for n, after in zip(counts[1:], [*data[1:], 0]) if after & 192 != 128]
        if piece[0] == "'" and len(piece) == 3 and piece[1].isalpha():  # 'll cut short is ' and l
            counts[2] = counts[1] + 1
        return array("i", counts[1:]).tobytes()

    def plain(self, text: str, pieces: list[str]) -> np.ndarray:
        """Counts for a text without special strings."""
        parts = [self.known.new[p] for p in pieces]
        counts = np.frombuffer(b"".join(parts), np.int32).copy()
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        ends = np.cumsum(sizes)
        totals = np.cumsum(counts[ends - 1]) if len(ends) else ends
        counts[sizes[0] if len(sizes) else 0:] += np.repeat(totals[:-1], sizes[1:]).astype(np.int32)
        for gap in self.gaps.finditer(text):  # a text that ends in a run of spaces has it as one piece
            before = counts[gap.start() - 1] if gap.start() else 0
            counts[gap.end() - 1] = before + np.frombuffer(self.piece(gap[0]), np.int32)[-1]
        return counts

    def count(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the token counts after each of its characters."""
        segments = []  # (text, its length without the start of the special string that follows, whether one does)
        for text in texts:
            start = 0
            for match in self.special.finditer(text):
                segments.append((text[start : match.end() - 1], match.start() - start, True))
                start = match.end()
            segments.append((text[start:], len(text) - start, False))
        split = [splitter()(s) for s, _, _ in segments]
        self.known.keep({piece: self.piece(piece) for piece in self.known.recall(set().union(*split))})
        out, parts, base = [], [], 0
        for (text, length, more), pieces in zip(segments, split):
            counts = self.plain(text, pieces) + np.int32(base)
            if more:  # before its last character a special string is text like any other
                base = (self.plain_total(text[:length]) if length else 0) + base + 1
                parts += [counts, np.array([base], np.int32)]
            else:
                out.append(np.concatenate([*parts, counts]) if parts else counts)
                parts, base = [], 0
        return out

    def plain_total(self, text: str) -> int:
        return sum(int(np.frombuffer(self.piece(p), np.int32)[-1]) for p in splitter()(text))


def count_prefix_tokens(docs: DataFrame, vocabulary: Vocabulary, text: str = "text",
                        out: str = "prefix_tokens") -> DataFrame:
    """Adds ``out``: its n-th entry is the exact number of tokens of the first n characters.

    Special strings inside a text are one token each, as in the tokenizer's defaults; no tokens
    are added around a text. NULL and empty texts have no entries. Rows and their other columns
    stay as they are; a column named ``out`` is replaced.
    """
    # A worker unpacks a broadcast value once, so what its counter remembers serves all its tasks.
    counter = docs.sparkSession.sparkContext.broadcast(PrefixCounter(vocabulary))

    @F.pandas_udf("array<int>")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for chunk in in_chunks(texts):
            yield pd.Series(counter.value.count(chunk), dtype=object)

    return docs.withColumn(out, counted(F.col(text)))


def tokens_of_prefix(prefix_tokens: Column, characters: Column) -> Column:
    """Tokens of the first ``characters`` characters; of the whole text if it is shorter."""
    at = F.least(characters, F.size(prefix_tokens))
    return F.when(at > 0, F.element_at(prefix_tokens, F.greatest(at, F.lit(1)))).otherwise(0)


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Most characters from the start of a text whose tokens fit the budget."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1))
    return F.coalesce(F.array_max(fits), F.lit(0))
