import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm import queries, search
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, k):
    """Scores every document for every item, one term at a time."""
    texts = [(key, TERM.findall((text or "").translate(LOWER))) for key, text in docs]
    texts = [(key, Counter(terms), len(terms)) for key, terms in texts if terms]
    n_docs, n_terms = len(texts), sum(n for _, _, n in texts)
    holding = Counter(term for _, terms, _ in texts for term in terms)
    out = []
    for item, text in items:
        scored = []
        for key, terms, n in texts:
            m = 100 - 25 + 25 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1000000000 * terms[t] // (1000 * terms[t] + 12 * m)) for t in TERM.findall((text or "").translate(LOWER)))
            if score > 0:
                scored.append((-score, key is not None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored)[:k], 1)]
    return out


def found(spark, docs, items, k=3, partitions=2):
    docs = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, rank string").repartition(partitions)
    rows = search.search(docs, spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted(map(tuple, rows.collect()), key=repr)


def test_odd_texts_rank_as_by_brute_force(spark):
    docs = [(4, "Alpha beta, BETA gamma"), (9, "alpha"), (2, "alpha"), (7, "alpha"), (None, "alpha"), (1, None), (3, ""), (5, " .,; "),
            (6, "Éclair ÉCLAIR éclair 中文 a_b"), (6, "alpha beta"), (8, "beta " * 5000), (9007199254740993, "gamma gamma")]
    items = [(1, "alpha"), (2, "BETA gamma gamma"), (3, None), (4, "nowhere"), (None, "éclair b"), (1, "alpha"), (5, "É 中文 a")]
    assert found(spark, docs, items) == sorted(brute_force(docs, items, 3), key=repr)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "alpha")]) == []
    assert found(spark, [(1, "alpha")], []) == []


def test_queries_are_searched_in_blocks(spark, monkeypatch):
    docs, items = [(i, f"w{i} w{i % 3} common") for i in range(20)], [(i, f"w{i} common w{i}") for i in range(5)]
    monkeypatch.setattr(search, "QUERY_BYTES", 30)
    assert found(spark, docs, items) == sorted(brute_force(docs, items, 3), key=repr)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 7).map(lambda i: i * i // 7), min_size=1, max_size=12), min_size=1, max_size=40),
       st.lists(st.integers(0, 7), min_size=1, max_size=6, unique=True), st.integers(1, 5), st.data())
def test_a_block_finds_the_best_whatever_the_floor(docs, terms, k, data):
    weights = np.array(data.draw(st.lists(st.integers(0, 9), min_size=8, max_size=8)), np.int64)
    corpus = search.Corpus(len(docs), sum(map(len, docs)), weights)
    held = [Counter(d) for d in docs]
    block = search.Block(np.array([len(d) for d in docs]), [np.array(list(h), np.int32).tobytes() for h in held],
                         [np.array(list(h.values()), np.int32).tobytes() for h in held], corpus)
    norms = [75 + 25 * len(d) * len(docs) // corpus.terms for d in docs]
    scores = [sum(int(weights[t]) * (10**9 * h[t] // (1000 * h[t] + 12 * m)) for t in terms) for h, m in zip(held, norms)]
    floor = data.draw(st.sampled_from([0, *scores]))
    places, totals = block.best(np.array(terms), weights[terms], k, floor)
    want = sorted((-s, i) for i, s in enumerate(scores) if s > 0)[:k]
    assert [(-int(s), i) for s, i in zip(totals, places.tolist())] == [w for w in want if -w[0] >= floor]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_benchmark_matches_of_a_source_folder(spark, folder):
    folder = data_dir(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, queries.benchmark_matches(spark, folder).collect()), key=repr) == sorted(brute_force(docs, items, 20), key=repr)
