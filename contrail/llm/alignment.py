"""Aligning the tokens of two tokenizers on the bytes that they share.

Where a token of each ends at the same byte, the text is cut; the tokens between two cuts are a
group, and the two tokens that end at a cut are linked. A byte range of a text knows the cuts
inside it, but neither where its first group began nor where its last one ends. So it gives a
fragment: an open start, closed groups and an open end. Joining neighbouring fragments is
associative, and a very long text is aligned by many tasks whose fragments are joined in a tree.
"""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.bpe import byte_characters
from contrail.llm.memory import Memory
from contrail.llm.pieces import SPACES, in_chunks
from contrail.llm.storage import written

RANGE_BYTES = 65_536
CHUNK_CHARS = 300_000  # aligned at once; groups take several times the room of their text
JOINED_AT_ONCE = 8
CACHED_CHARS = 1_000_000  # of the words in one generation of a worker's memory, about 35 MB with their groups
LEARNED_AT_ONCE = 10_000  # new words; what the tokenizers say of each takes far more room than its ids
LINKED_AT_ONCE = 2_000  # texts whose links are counted together
RESULT = "n_a long, n_b long, n_groups long, groups string, links binary"
_FRAGMENT = "id long, part int, fragment binary"

Tokens = list[tuple[int, int]]  # (byte after the token, id)


@dataclass
class Closed:
    """Groups with both ends known: their ids as text, their links and how many tokens they have."""

    groups: list[str]
    links: list[bytes]
    n_a: int = 0
    n_b: int = 0

    def __add__(self, other: Closed) -> Closed:
        return Closed(self.groups + other.groups, self.links + other.links, self.n_a + other.n_a, self.n_b + other.n_b)


@dataclass
class Fragment:
    """What a byte range knows: tokens up to its first cut, closed groups, tokens after its last cut.

    ``closed`` is None where no cut was found; all tokens are in the start then. The start is
    empty where the range is known to begin at a cut.
    """

    start: tuple[Tokens, Tokens]
    closed: Closed | None
    end: tuple[Tokens, Tokens]


def _joined(x: tuple[Tokens, Tokens], y: tuple[Tokens, Tokens]) -> tuple[Tokens, Tokens]:
    return x[0] + y[0], x[1] + y[1]


def _cut(a: Tokens, b: Tokens) -> tuple[list[tuple[Tokens, Tokens]], tuple[Tokens, Tokens]]:
    """Groups up to each byte at which a token of both ends, and the tokens after the last one."""
    groups, i, j, from_a, from_b = [], 0, 0, 0, 0
    while i < len(a) and j < len(b):
        x, y = a[i][0], b[j][0]
        i += x <= y
        j += y <= x
        if x == y:
            groups.append((a[from_a:i], b[from_b:j]))
            from_a, from_b = i, j
    return groups, (a[from_a:], b[from_b:])


class TokenAligner:
    """Aligns texts within one task; remembers the groups of words that it meets again.

    A word with the white space before it is encoded by itself, as neither tokenizer joins the end
    of a word to a space or line break after it.
    """

    def __init__(self, byte_tokenizer: str, piece_model: bytes, pairs: np.ndarray | None = None):
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True  # special strings in a text are text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a, self.bytes_b = token_bytes(byte_tokenizer), piece_bytes(piece_model)
        self.pairs = possible_links(self.bytes_a, self.bytes_b) if pairs is None else pairs
        self.source = byte_tokenizer, piece_model, self.pairs
        self.sizes = [np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b)]
        numbers = range(max(map(len, self.sizes)))
        self.before = {mark: np.array([f"{i}{mark}" for i in numbers], object) for mark in ",|;"}
        # Some pieces end in white space, as in ";\r"; where such a character follows a word, the word goes on.
        space = re.compile(f"[{SPACES}]").match
        inner = {c for p in self.bytes_b for c in p.decode("utf-8", "ignore")[1:] if c != " " and space(c)}
        goes_on = f"(?:[{''.join(map(re.escape, sorted(inner)))}][{SPACES}]*[^{SPACES}]*)*" if inner else ""
        self.words = re.compile(f"[{SPACES}]*[^{SPACES}]+{goes_on}|[{SPACES}]+").findall
        self.known = Memory(CACHED_CHARS)

    def __reduce__(self):  # the setting for special strings is not part of a stored tokenizer
        return TokenAligner, self.source

    def encode(self, words: list[str]) -> tuple[list[int], list[int], list[list[int]]]:
        """A's ids of all words and where each word's ids end, and B's ids of each word."""
        encoded = self.a.encode(words, is_pretokenized=True, add_special_tokens=False)
        ends = np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(1, len(words) + 1))
        # A line break is never part of a longer piece, so what follows it is encoded as inside a text.
        pieces = self.b.encode(["\n" + w for w in words], num_threads=1)
        return encoded.ids, ends.tolist(), [p[2:] for p in pieces]

    def tokens(self, words: list[str]) -> Iterator[tuple[Tokens, Tokens] | None]:
        """Both tokenizers' tokens of each word; None where the bytes of one differ from the text."""
        ids, ends, pieces = self.encode(words)
        for word, first, last, piece_ids in zip(words, [0, *ends], ends, pieces):
            data = word.encode()
            found = []
            for token_ids, table in ((ids[first:last], self.bytes_a), (piece_ids, self.bytes_b)):
                tokens, at = [], 0
                for i in token_ids:
                    token = table[i]
                    if not data.startswith(token, at):
                        at = -1
                        break
                    at += len(token)
                    tokens.append((at, i))
                found.append(tokens if at == len(data) else None)
            yield None if None in found else tuple(found)

    def closed(self, groups: list[tuple[Tokens, Tokens]]) -> Closed:
        """Groups in the form of the result."""
        text = [",".join([str(i) for _, i in a]) + "|" + ",".join([str(i) for _, i in b]) for a, b in groups]
        links = np.array([a[-1][1] * len(self.bytes_b) + b[-1][1] for a, b in groups], np.int64)
        places = np.searchsorted(self.pairs, links).astype("<i4")
        return Closed(text, [places.tobytes()], sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))

    def learn(self, words: list[str]) -> dict[str, tuple | None]:
        """(groups, links, tokens of A, tokens of B) of new words, which are cut all at once."""
        if not words:
            return {}
        ids, _, pieces = self.encode(words)
        data = [w.encode() for w in words]
        if b"".join([self.bytes_b[i] for p in pieces for i in p]) != b"".join(data):
            kept = [w for w, d, p in zip(words, data, pieces) if b"".join([self.bytes_b[i] for i in p]) == d]
            return dict.fromkeys(words) | self.learn(kept)
        a, b = np.array(ids), np.fromiter(chain.from_iterable(pieces), np.int64)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)

        # In the result A's tokens of a group come before B's, so each token moves up by those of the other side.
        at_a = np.arange(len(a)) + np.concatenate([[0], last_b + 1])[np.searchsorted(cuts, ends_a)]
        at_b = np.arange(len(b)) + (last_a + 1)[np.searchsorted(cuts, ends_b)]
        parts = np.empty(len(a) + len(b), object)
        parts[at_a], parts[at_b] = self.before[","][a], self.before[","][b]
        parts[at_a[last_a]], parts[at_b[last_b]] = self.before["|"][a[last_a]], self.before[";"][b[last_b]]
        parts = parts.tolist()
        links = np.searchsorted(self.pairs, a[last_a] * len(self.bytes_b) + b[last_b]).astype("<i4").tobytes()

        found, ends = {}, np.cumsum(list(map(len, data)))
        counts = [(np.searchsorted(side, ends) + 1).tolist() for side in (ends_a, ends_b, cuts)]
        n_a = n_b = n = 0
        for word, to_a, to_b, to in zip(words, *counts):
            found[word] = "".join(parts[n_a + n_b : to_a + to_b])[:-1], links[4 * n : 4 * to], to_a - n_a, to_b - n_b
            n_a, n_b, n = to_a, to_b, to
        return found

    def whole(self, texts: list[list[str]]) -> list[Closed | None]:
        """The groups of texts given as words; None where a word has none."""
        new = list(self.known.recall(set().union(*texts)))
        for i in range(0, len(new), LEARNED_AT_ONCE):
            self.known.keep(self.learn(new[i : i + LEARNED_AT_ONCE]))
        out = []
        for words in texts:
            found = [self.known.new[w] for w in words]
            if None in found:
                out.append(None)
            elif found:
                groups, links, n_a, n_b = zip(*found)
                out.append(Closed([";".join(groups)], [b"".join(links)], sum(n_a), sum(n_b)))
            else:
                out.append(Closed([], []))
        return out

    def fragment(self, a: Tokens, b: Tokens) -> Fragment:
        """What the tokens of a byte range show by themselves."""
        groups, rest = _cut(a, b)
        if not groups:
            return Fragment(rest, None, ([], []))
        return Fragment(groups[0], self.closed(groups[1:]), rest)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring byte ranges."""
        middle = self.fragment(*_joined(left.start if left.closed is None else left.end, right.start))
        if left.closed is None:
            if right.closed is None:
                return middle
            return Fragment(middle.start, (middle.closed or Closed([], [])) + right.closed, right.end)
        if middle.closed is None:  # no cut in between, or nothing at all
            return Fragment(left.start, left.closed + (right.closed or Closed([], [])),
                            middle.start if right.closed is None else right.end)
        closed = left.closed + self.closed([middle.start]) + middle.closed
        if right.closed is None:
            return Fragment(left.start, closed, middle.end)
        return Fragment(left.start, closed + right.closed, right.end)

    def within(self, around: str, at: int, first: int, last: int) -> Fragment | None:
        """The fragment of bytes ``first`` to ``last``; None where a word's bytes are not kept.

        A token belongs to the range that it ends in. ``around`` is the text from byte ``at`` on,
        with the whole words that reach beyond the range.
        """
        words = self.words(around)
        starts = np.cumsum([at, *[len(w.encode()) for w in words]]).tolist()
        ends = starts[1:]
        inner = [w for w, a, b in zip(words, starts, ends) if first <= a and b <= last]
        outer = [(w, a, b) for w, a, b in zip(words, starts, ends) if a < first < b or a < last < b]
        found = self.whole([inner])[0]
        if found is None:
            return None
        out = Fragment(([], []), found if inner else None, ([], []))
        for (_, start, _), tokens in zip(outer, self.tokens([w for w, _, _ in outer]) if outer else ()):
            if tokens is None:
                return None
            edge = self.fragment(*[[(start + at, i) for at, i in side if first < start + at <= last] for side in tokens])
            out = self.join(edge, out) if start < first else self.join(out, edge)
        return out

    def finish(self, fragment: Fragment) -> Closed:
        """All groups of a text whose fragments have been joined."""
        return self.closed([fragment.start] if fragment.start[0] else []) + (fragment.closed or Closed([], []))


def token_bytes(byte_tokenizer: str) -> list[bytes]:
    """The bytes of every id of a byte-level ``tokenizer.json``."""
    saved = json.loads(byte_tokenizer)
    back = {c: i for i, c in enumerate(byte_characters())}
    ids = {i: bytes(back[c] for c in token) for token, i in saved["model"]["vocab"].items() if all(c in back for c in token)}
    ids.update({t["id"]: t["content"].encode() for t in saved["added_tokens"]})
    return [ids.get(i, b"") for i in range(max(ids) + 1)]


def piece_bytes(piece_model: bytes) -> list[bytes]:
    """The bytes of every id of a sentencepiece model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of ids that can end at the same byte, as sorted numbers ``a * len(b) + b``.

    One of the two must end with the other, so there are no more than the vocabularies have bytes
    (times the ids that share their bytes), however large the corpus.
    """
    def by_bytes(tokens: list[bytes]) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            found.setdefault(token, []).append(i)
        return found

    ids_a, ids_b = by_bytes(a), by_bytes(b)
    pairs = {i * len(b) + j for i, t in enumerate(a) for k in range(len(t)) for j in ids_b.get(t[k:], ())}
    pairs |= {i * len(b) + j for j, t in enumerate(b) for k in range(1, len(t)) for i in ids_a.get(t[k:], ())}
    return np.array(sorted(pairs), np.int64)


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int, int]]:
    """Ranges of about ``size`` bytes of a text, each as (text around it, where that begins, first byte, last byte).

    The text around a range begins and ends between words. A range that would end in a word longer
    than ``size`` ends after it instead, so no text is encoded more than twice.
    """
    data = text.encode()
    gap = re.compile(rb"(?<=[!-~])[ \n]")
    start = around = 0
    while start < len(data):
        last = start + size
        after = gap.search(data, last) if last < len(data) else None
        after = after.start() if after else len(data)
        before = max((m.start() for m in gap.finditer(data, max(around, after - size), last)), default=None)
        if before is None or last >= len(data):
            last = before = after
        yield data[around:after].decode(), around, start, last
        start, around = last, before


def _digest(found: list[Closed | None]) -> pd.DataFrame:
    closed = [c or Closed([], []) for c in found]
    links = [b"".join(c.links) for c in closed]
    return pd.DataFrame({"n_a": [c.n_a for c in closed], "n_b": [c.n_b for c in closed], "n_groups": [len(i) // 4 for i in links],
                         "groups": [";".join(filter(None, c.groups)) for c in closed], "links": links})


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, text: str = "text", out: str = "alignment",
                 range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Adds ``out``: the groups of tokens of two tokenizers that cover the same bytes of each text.

    ``byte_tokenizer`` is the content of a byte-level ``tokenizer.json`` (A), ``piece_model`` that of
    a sentencepiece BPE model (B). Both see the text after one space. ``out`` has the numbers of
    tokens ``n_a`` and ``n_b`` and of groups, ``groups`` as ids (``a1,a2|b1;a3|b2,b3``) and
    ``links``, for each group the place in ``possible_links`` of the pair that ends it, as 32-bit
    numbers. NULL and empty texts, and those whose bytes a tokenizer doesn't keep, have no tokens.

    Texts of more than ``range_bytes`` are dealt out in ranges, and the fragments joined in a tree.
    Rows, repeated ones too, and other columns stay as they are; a column named ``out`` is replaced.
    """
    aligner = docs.sparkSession.sparkContext.broadcast(TokenAligner(byte_tokenizer, piece_model))

    @F.pandas_udf(RESULT)
    def whole(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        split = aligner.value.words
        for chunk in in_chunks(texts, CHUNK_CHARS):
            yield _digest(aligner.value.whole([split(" " + t) if t else [] for t in chunk]))

    docs = docs.drop(out)
    is_long = F.coalesce(F.octet_length(text), F.lit(0)) > range_bytes
    short = docs.where(~is_long).withColumn(out, whole(F.col(text)))
    long = written(docs.where(is_long).select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")), "long-texts")
    largest = long.agg(F.max(F.octet_length(F.col("row")[text]))).first()[0]
    if largest is None:
        return short
    joined = _join_ranges(long.select("id", F.col("row")[text].alias("text")), aligner, range_bytes, largest)
    return short.unionByName(long.join(joined, "id").select("row.*", F.struct(*[c.split()[0] for c in RESULT.split(", ")]).alias(out)))


def _join_ranges(texts: DataFrame, aligner, range_bytes: int, largest: int) -> DataFrame:
    """The alignment of long texts by ``id``, from fragments of their byte ranges."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, text in zip(frame["id"], frame["text"]):
                for part, (around, at, first, last) in enumerate(byte_ranges(" " + text, range_bytes)):
                    yield pd.DataFrame({"id": [key], "part": part, "around": around, "at": at, "first": first, "last": last})

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [aligner.value.within(*r) for r in zip(frame["around"], frame["at"], frame["first"], frame["last"])]
            yield frame[["id", "part"]].assign(fragment=[pickle.dumps(f) for f in found])

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        found = [pickle.loads(f) for f in frame.sort_values("part")["fragment"]]
        whole = None if None in found else reduce(aligner.value.join, found)
        return frame[:1].assign(part=frame["part"].min() // JOINED_AT_ONCE, fragment=[pickle.dumps(whole)])

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [pickle.loads(f) for f in frame["fragment"]]
            yield pd.concat([frame[["id"]], _digest([f and aligner.value.finish(f) for f in found])], axis=1)

    ranges = texts.mapInPandas(cut, "id long, part int, around string, at long, first long, last long")
    rows = ranges.repartition("id", "part").mapInPandas(align, _FRAGMENT)
    parts = largest // range_bytes + 2
    while parts > 1:
        rows = rows.groupBy("id", F.floor(F.col("part") / JOINED_AT_ONCE)).applyInPandas(join, _FRAGMENT)
        parts = -(-parts // JOINED_AT_ONCE)
    return rows.mapInPandas(finish, f"id long, {RESULT}")


def count_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """How often each possible link occurs: ``place`` in ``possible_links`` and ``n``, those that occur."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for frame in frames:
            for i in range(0, len(frame), LINKED_AT_ONCE):
                places = np.frombuffer(b"".join(frame["links"][i : i + LINKED_AT_ONCE]), "<i4")
                found = np.bincount(places, minlength=len(total))
                found[: len(total)] += total
                total = found
        places = np.flatnonzero(total)
        yield pd.DataFrame({"place": places, "n": total[places]})

    return aligned.select(F.col(links).alias("links")).mapInPandas(counted, "place int, n long").groupBy("place").agg(
        F.sum("n").alias("n"))


def weigh_links(aligned: DataFrame, counts: DataFrame, pairs: np.ndarray, n_pieces: int, links: str = "links") -> DataFrame:
    """Adds ``n_best`` and ``count_sum``: a text's links that are their piece's most frequent, and all their counts summed.

    ``counts`` is that of ``count_links``, at most one row for each of ``pairs`` (``possible_links``).
    """
    found = counts.toPandas()
    n = np.zeros(len(pairs), np.int64)
    n[found["place"]] = found["n"]
    highest = np.zeros(n_pieces, np.int64)
    np.maximum.at(highest, pairs % n_pieces, n)
    weights = aligned.sparkSession.sparkContext.broadcast((n, (n == highest[pairs % n_pieces]).astype(np.int64)))

    @F.pandas_udf("n_best long, count_sum long")
    def weighed(rows: pd.Series) -> pd.DataFrame:
        counts, best = weights.value
        places = [np.frombuffer(r, "<i4") for r in rows]
        return pd.DataFrame({"n_best": [best[p].sum() for p in places], "count_sum": [counts[p].sum() for p in places]})

    return aligned.withColumn("__weights", weighed(F.col(links))).select(*aligned.columns, "__weights.*")
