"""Packing documents into training sequences by concatenation.

All documents form one long line of tokens that is cut every ``length`` tokens. Where a document
lies on that line takes two passes: tasks encode their documents and number the tokens from their
own first one, then the totals of all earlier tasks are added. No document moves to another
task, and a document that crosses a cut gives one piece on each side.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.bpe import byte_characters
from contrail.llm.memory import Memory
from contrail.llm.pieces import SPACES, in_chunks
from contrail.llm.storage import written

CACHED_CHARS = 5_000_000  # of words, about 80 MB with their ids in each generation
LATIN = "À-ÖØ-öø-įı-ſ"  # letters that normalisation keeps, each with one lower-case letter


class WordEncoder:
    """Token ids of texts, by a tokenizer that drops white space and so encodes word by word.

    It remembers words. New ones of Latin letters are cut as the tokenizer's own pattern does and
    given to its merges directly, which takes a third of the time; all others go through the whole
    library.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.merge = self.tokenizer.model.tokenize
        self.words, self.parts = Memory(CACHED_CHARS), Memory(CACHED_CHARS // 2)
        self.cut = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LATIN}]+|[0-9]|[^a-z0-9{LATIN}]+").findall
        self.plain = re.compile(f"[!-~{LATIN}]+").fullmatch
        self.split = re.compile(f"[^{SPACES}]+").findall
        self.characters = byte_characters()

    def merged(self, part: str) -> bytes:
        """The ids of one match of the tokenizer's pattern."""
        mapped = part if part.isascii() else part.encode().decode("latin-1").translate(self.characters)
        return array("I", [t.id for t in self.merge(mapped)]).tobytes()

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of new words, as the bytes of 32-bit numbers."""
        plain = {w: self.cut(w.lower()) for w in words if "<|" not in w and self.plain(w)}  # special strings have own ids
        parts = set().union(*plain.values())
        self.parts.keep({p: self.merged(p) for p in self.parts.recall(parts)})
        found = {w: b"".join([self.parts.new[p] for p in cut]) for w, cut in plain.items()}
        others = list(words.difference(plain))
        if others:
            encoded = self.tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            ends = np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(others) + 1))
            found.update({w: ids[a:b].tobytes() for w, a, b in zip(others, ends, ends[1:])})
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as the bytes of little-endian 32-bit numbers."""
        # U+001C to U+001F separate words for Python, but not for the tokenizer.
        split = [self.split(t) if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split() for t in texts]
        self.words.keep(self.learn(self.words.recall(set().union(*split))))
        known = self.words.new
        return [b"".join([known[w] for w in words]) for words in split]


def _cuts(total: int, length: int) -> tuple[int, list[int]]:
    """Where the last full sequence ends, and the ends of the shorter ones after it.

    Their lengths are falling powers of two, sizes that need no padding.
    """
    full, rest = total // length * length, total % length
    return full, list(accumulate((1 << i for i in reversed(range(length.bit_length())) if rest >> i & 1), initial=full))[1:]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                   length: int = 4096) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    ``tokenizer`` is the content of a ``tokenizer.json`` that drops white space. Each document is
    its ids and then ``end_id``; NULL and empty texts are ``end_id`` alone. A piece has the
    document's ``key``, its first token's place in the document (``start``), its ``length``, its
    ``ids`` (little-endian 32-bit numbers), the document's ``doc_tokens``, and its place:
    ``sequence_id`` and ``offset``. Rows are packed one by one, so repeated and NULL keys do no
    harm; other columns are left out. What remains after the last full sequence fills sequences
    whose lengths are powers of two. An empty table has no pieces.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("ids binary, first long")
    def placed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        first = 0  # the iterator runs over all of a task's rows
        for chunk in in_chunks(texts):
            ids = [i + end for i in encoder.value.encode(chunk)]
            ends = first + np.cumsum([len(i) // 4 for i in ids])
            yield pd.DataFrame({"ids": ids, "first": np.concatenate([[first], ends[:-1]])})
            first = int(ends[-1])

    encoded = written(docs.select(F.col(key).alias("key"), placed(F.col(text)).alias("doc"),
                                  F.spark_partition_id().alias("task")).select("key", "doc.*", "task",
                                  (F.octet_length("doc.ids") / 4).cast("long").alias("doc_tokens")), "packing")
    totals = sorted(encoded.groupBy("task").agg(F.sum("doc_tokens")).collect())  # one row per task
    before = list(accumulate((n for _, n in totals), initial=0))
    bases = docs.sparkSession.createDataFrame([(t, b) for (t, _), b in zip(totals, before)], "task int, base long")
    full, short = _cuts(before[-1], length)

    first = F.col("base") + F.col("first")
    pieces = encoded.join(F.broadcast(bases), "task").select("key", "ids", "doc_tokens", first.alias("first"),
                                                             (first + F.col("doc_tokens")).alias("last"))
    edges = pieces.withColumn("edges", _edges(length, full, short))
    piece = F.transform(F.slice("edges", 1, F.size("edges") - 1), lambda a, i: _piece(a, F.get("edges", i + 1), length, full, short))
    return edges.select(F.col("key").alias(key), "doc_tokens", F.explode(piece).alias("p")).select(
        key, "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")


def _whole(value: Column, length: int) -> Column:
    """How many times ``length`` goes into a value, without rounding large ones."""
    return ((value - value % length) / length).cast("long")


def _edges(length: int, full: int, short: list[int]) -> Column:
    """Where a document and its pieces begin and end, in order."""
    first, last = F.col("first"), F.col("last")
    low, high = _whole(first, length) + 1, _whole(F.least(last - 1, F.lit(full)), length)
    cuts = F.when(low <= high, F.transform(F.sequence(low, high), lambda i: i * length)).otherwise(F.array().cast("array<long>"))
    tail = F.filter(F.array(*map(F.lit, short)).cast("array<long>"), lambda c: (c > first) & (c < last))
    return F.concat(F.array(first), cuts, tail, F.array(last))


def _piece(a: Column, b: Column, length: int, full: int, short: list[int]) -> Column:
    """The piece from ``a`` to ``b`` on the line of all tokens."""
    starts = F.array(F.lit(full), *map(F.lit, short)).cast("array<long>")
    passed = F.filter(starts, lambda s: s <= a)
    tail = a >= full
    start = a - F.col("first")
    return F.struct(
        start.alias("start"), (b - a).alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((b - a) * 4).cast("int")).alias("ids"),
        F.when(tail, F.lit(full // length) + F.size(passed) - 1).otherwise(_whole(a, length)).cast("long").alias("sequence_id"),
        F.when(tail, a - F.array_max(passed)).otherwise(a % length).alias("offset"))
