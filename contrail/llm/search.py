"""Ranked lexical search of all documents for a set of queries.

Tasks rank their own documents by the statistics of the whole corpus, block by block, and keep
the best of each query. In a block a query's short posting lists are summed term by term. The sums
then act as one more list with a known highest score beside the long lists: only documents that
can still reach the best found so far are looked up there.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.llm.storage import written

QUERY_BYTES = 8_000_000  # of the queries that are searched at once
_SEPARATORS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of letters, digits and all that isn't ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_SEPARATORS).split()


@dataclass
class Corpus:
    """Documents with terms, all their terms, and for each query term its weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def norms(self, sizes: np.ndarray) -> np.ndarray:
        """How much the size of each document dampens repeated terms."""
        if 25 * int(sizes.max(initial=0)) * self.documents < 1 << 63:
            return 75 + 25 * sizes * self.documents // self.terms
        return np.array([75 + 25 * int(n) * self.documents // self.terms for n in sizes], np.int64)


def term_weight(documents: int, holding: int) -> int:
    """Rare terms weigh more: 1000 times the logarithm of how few documents hold a term."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Block:
    """Posting lists of some documents: for each term the documents that hold it and its score there."""

    def __init__(self, sizes: np.ndarray, terms: list[bytes], counts: list[bytes], corpus: Corpus):
        self.rows = len(sizes)
        ids, tf = np.frombuffer(b"".join(terms), np.int32), np.frombuffer(b"".join(counts), np.int32).astype(np.int64)
        docs = np.repeat(np.arange(self.rows), [len(t) // 4 for t in terms])
        by_term = np.argsort(ids, kind="stable")
        self.docs = docs[by_term]
        self.scores = (1_000_000_000 * tf // (1000 * tf + 12 * corpus.norms(sizes)[docs]))[by_term]
        self.first = np.searchsorted(ids[by_term], np.arange(len(corpus.weights) + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of up to ``k`` documents that score above 0 and not below ``floor``, best first.

        Scores stay far below 2^53, so sums of doubles are exact.
        """
        first, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        by_size = np.argsort(size, kind="stable")
        n_short = np.searchsorted(np.cumsum(size[by_size]), self.rows, "right")  # no more postings than documents
        short, long = by_size[:n_short], by_size[n_short:]
        places = np.repeat(first[short] - np.cumsum(size[short]) + size[short], size[short]) + np.arange(size[short].sum())
        total = np.bincount(self.docs[places], self.scores[places] * np.repeat(weights[short], size[short]), self.rows)
        floor = max(floor, _kth(total, k))

        lists = [(self.docs[a : a + n], self.scores[a : a + n] * w) for a, n, w in zip(first[long], size[long], weights[long])]
        bounds = [int(scores.max()) for _, scores in lists]
        order = sorted(range(len(lists)), key=bounds.__getitem__, reverse=True)
        rest, found = sum(bounds), None
        for i in order:
            docs, scores = lists[i]
            if found is None and rest >= floor:  # these lists alone can bring in a new document
                total[docs] += scores
            else:
                if found is None:
                    floor = max(floor, _kth(total, k))
                    found = np.flatnonzero(total)
                found = found[total[found] + rest >= floor]
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                total[found] += np.where(docs[at] == found, scores[at], 0)
                floor = max(floor, _kth(total[found], k))
            rest -= bounds[i]
        found = np.flatnonzero(total) if found is None else found
        found = found[total[found] >= max(floor, _kth(total[found], k), 1)]
        found = found[np.lexsort((found, -total[found]))][:k]
        return found, total[found]


def _kth(scores: np.ndarray, k: int) -> float:
    """The k-th highest score, 0 if there are fewer."""
    return float(np.partition(scores, -k)[-k]) if len(scores) >= k else 0.0


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    """The queries in lists of bounded size."""
    block, size = [], 0
    for row in queries.select(key, text).toLocalIterator():
        if block and size + len(row[1] or "") > QUERY_BYTES:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1] or "")
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: ``query_key``, ``rank`` from 1, ``key`` and ``score``.

    A query's terms count as often as they occur in it. Equal scores rank by ascending key, NULL
    first. Repeated rows, of documents as of queries, count and rank one by one. Texts without
    terms, NULL ones too, are never found and find nothing. Other columns are left out.
    """
    query_type = queries.schema[query_key].dataType
    found = [_search(docs, block, query_type, k, key, text) for block in _blocks(queries, query_key, query_text)]
    found = reduce(DataFrame.unionByName, found or [_search(docs, [], query_type, k, key, text)])
    return found.select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score")


def _index(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """For each document with terms its size, and which of the vocabulary it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for value in batch.column("text"):
                words = terms_of(value.as_py())
                held = Counter(map(get, words))
                held.pop(None, None)
                sizes.append(len(words))
                terms.append(np.fromiter(held.keys(), np.int32, len(held)).tobytes())
                counts.append(np.fromiter(held.values(), np.int32, len(held)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()),
                                              pa.array(counts, pa.binary())], ["key", "size", "terms", "counts"])

    kind = docs.schema[key].dataType.simpleString()
    return written(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        indexed, f"key {kind}, size long, terms binary, counts binary").where("size > 0"), "index")


def _statistics(index: DataFrame, n_terms: int) -> Corpus:
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=n_terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    documents, terms = index.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(n_terms, np.int64)
    for term, n in index.select("terms").mapInArrow(held, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        holding[term] = n
    return Corpus(documents, terms, np.array([term_weight(documents, int(n)) for n in holding], np.int64))


def _search(docs: DataFrame, queries: list[tuple], query_type, k: int, key: str, text: str) -> DataFrame:
    """The best documents of one block of queries."""
    vocabulary: dict[bytes, int] = {}
    wanted = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(q)) for _, q in queries]
    index = _index(docs, vocabulary, key, text)
    corpus = _statistics(index, len(vocabulary))
    plans = []
    for terms in wanted:
        ids = np.fromiter(terms.keys(), np.int64, len(terms))
        plans.append((ids, corpus.weights[ids] * np.fromiter(terms.values(), np.int64, len(terms))))
    shared = docs.sparkSession.sparkContext.broadcast((corpus, plans))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, plans = shared.value
        best: list[list[tuple]] = [[] for _ in plans]
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, [("key", "ascending")], null_placement="at_start"))
            block = Block(batch.column("size").to_numpy(), batch.column("terms").to_pylist(), batch.column("counts").to_pylist(), corpus)
            for i, (terms, weights) in enumerate(plans):
                floor = -best[i][-1][0] if len(best[i]) == k else 0
                places, scores = block.best(terms, weights, k, floor)
                if len(places):
                    keys = batch.column("key").take(pa.array(places)).to_pylist()
                    new = [(-int(s), key is not None, key) for s, key in zip(scores, keys)]
                    best[i] = sorted(best[i] + new)[:k]
            kind = batch.schema.field("key").type
        rows = [(i, key, -score) for i, found in enumerate(best) for score, _, key in found]
        if rows:
            places, keys, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(keys, kind), pa.array(scores, pa.int64())],
                                             ["place", "key", "score"])

    found = index.mapInArrow(ranked, f"place int, key {docs.schema[key].dataType.simpleString()}, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_first("key"))
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, q) for i, (q, _) in enumerate(queries)],
                                              StructType().add("place", "integer").add("query", query_type))
    return top.join(F.broadcast(names), "place").select("query", "rank", "key", "score")
