import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from contrail.llm import packing, queries
from contrail.llm.bpe import tokenizer_file
from tests.conftest import data_dir

END = 2


@pytest.fixture(scope="module")
def tokenizer():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return packing.WordEncoder(tokenizer)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids + [END]


def check_places(pieces, length):
    """Sequences are numbered and filled without gaps, and only powers of two stay below ``length``."""
    sizes = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes.get(p.sequence_id, 0)
        sizes[p.sequence_id] = p.offset + p.length
    assert sorted(sizes) == list(range(len(sizes)))
    assert all(n == length or n < length and n & (n - 1) == 0 for n in sizes.values())


def test_pieces_join_to_the_librarys_ids(spark, tokenizer, library):
    texts = [None, "", "   ", "Don't STOP, it's 42!", "a\x1cb\x1f c", "Ünïcode ΟΔΟΣ 中文 text", "x<|endoftext|>y <|startoftext|>",
             "\n\tword " * 900, "long" * 3000, "same text", "same text"]
    docs = spark.createDataFrame([(i, t, 1, "p") for i, t in enumerate(texts)], "doc_id long, text string, length int, key string")
    for length in (7, 64, 4096):
        pieces = packing.pack_documents(docs.repartition(3), tokenizer, END, length=length).collect()
        check_places(pieces, length)
        for i, text in enumerate(texts):
            own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
            ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
            assert ids == ids_of(library, text)
            assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
            assert {p.doc_tokens for p in own} == {len(ids)}


def test_repeated_and_null_keys_are_packed_row_by_row(spark, tokenizer):
    docs = spark.createDataFrame([(None, "one two"), (None, "three"), (5, "four"), (5, "four")], "doc_id long, text string")
    pieces = packing.pack_documents(docs, tokenizer, END).collect()
    check_places(pieces, 4096)
    assert sum(p.length for p in pieces) == 9
    assert packing.pack_documents(docs.limit(0), tokenizer, END).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8") | st.characters(max_codepoint=0x180), max_size=40), max_size=5))
def test_word_by_word_ids_equal_the_librarys(library, encoder, texts):
    for _ in range(2):  # the second time from memory
        found = [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_full_memory_changes_no_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "CACHED_CHARS", 10)
    encoder = packing.WordEncoder(tokenizer)
    first = encoder.encode(["alpha beta gamma", "delta's alpha"])
    assert encoder.encode(["alpha beta gamma", "delta's alpha"]) == first


def test_packed_documents_of_a_source_folder(spark, library):
    folder = data_dir("sf0.001")
    rows = queries.packed_documents(spark, folder).collect()
    check_places(rows, 4096)
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    assert {r.doc_id for r in rows} == set(texts)
    ids = {k: np.array(ids_of(library, t), "<u4") for k, t in texts.items()}
    assert all(zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in rows)
