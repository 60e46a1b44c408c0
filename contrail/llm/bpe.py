"""Byte-level BPE tokens by a sentencepiece model that is written straight from a rank file.

Byte-level BPE merges the pair of lowest rank, sentencepiece the pair of highest score. So a
model whose pieces are the vocabulary, each byte as one printable character and scored by its
negative rank, makes the same merges, as long as each match of the split pattern is encoded by
itself.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.pieces import SPLIT_PATTERN, in_chunks, splitter

CACHED_PIECES = 300_000  # remembered by a worker, about 50 MB


def byte_characters() -> list[str]:
    """A printable character for every byte: itself where it is printable, else one from U+0100 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _field(number: int, value: bytes | int | float | str) -> bytes:
    """One field of a protocol buffer message."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    data = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(data)) + data


def model_from_ranks(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    unknown, bpe = 2, 2
    characters = byte_characters()
    by_rank = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in by_rank] != list(range(len(by_rank))):
        raise ValueError("Ranks must run from 0 without gaps")
    pieces = [_field(1, _field(1, "".join(characters[b] for b in t)) + _field(2, -float(i))) for i, t in enumerate(by_rank)]
    pieces.append(_field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(by_rank))  # kind, size, id of <unk>
    for special in (41, 42, 43):  # no begin, end or padding piece: an id of -1 as 64 bits
        trainer += _field(special, (1 << 64) - 1)
    # Identity normalisation: no leading space added, none removed, none escaped.
    normalizer = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


def read_ranks(spark, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: lines of a token in base 64 and its rank."""
    lines = spark.read.text(path).collect() if "://" in path else [(line,) for line in open(path, encoding="ascii")]
    return {base64.b64decode(token): int(rank) for (line,) in lines if line.strip() for token, rank in [line.split()]}


class ByteBpe:
    """Encodes lists of texts within one task; remembers the pieces that it meets again."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pattern = pattern
        self.characters = byte_characters()
        self.known: dict[str, bytes] = {}  # ids as the bytes of 32-bit numbers, quick to join

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        find = splitter(self.pattern)
        split = [find(t) for t in texts]
        new = list(set().union(*split) - self.known.keys())
        mapped = [p.encode().decode("latin-1").translate(self.characters) for p in new]
        ids = self.processor.encode(mapped, num_threads=1)
        self.known.update(zip(new, [array("i", i).tobytes() for i in ids]))
        out = [np.frombuffer(b"".join([self.known[p] for p in pieces]), np.int32) for pieces in split]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        return out


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds ``out``, the token ids of each text, without special tokens.

    NULL and empty texts have no tokens. Rows and their other columns stay as they are; a column
    named ``out`` is replaced.
    """
    # A worker unpacks a broadcast value once, so the pieces it remembers serve all its tasks.
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(model_from_ranks(ranks), pattern))

    @F.pandas_udf("array<int>")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for chunk in in_chunks(texts):
            yield pd.Series(bpe.value.encode(chunk), dtype=object)

    return docs.withColumn(out, encoded(F.col(text)))


def decode_tokens(docs: DataFrame, ranks: dict[bytes, int], token_ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Adds ``out``, the bytes that each list of token ids stands for; NULL lists decode to no bytes.

    An id outside the vocabulary fails the job, as its bytes are unknown.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(sorted(ranks, key=ranks.get))

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        tokens = vocabulary.value
        return pd.Series([b"" if i is None else b"".join([tokens[t] for t in i.tolist()]) for i in ids], dtype=object)

    return docs.withColumn(out, decoded(F.col(token_ids)))


def ids_text(token_ids: Column) -> Column:
    """Decimal ids joined by commas."""
    return F.array_join(token_ids.cast("array<string>"), ",")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
