import hashlib
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from contrail.llm import alignment, queries
from contrail.llm.bpe import tokenizer_file
from tests.conftest import data_dir


class Plain:
    """Both libraries on whole texts, and groups from sets of token ends."""

    def __init__(self):
        with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
            self.byte_tokenizer = file.read()
        with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
            self.piece_model = file.read()
        self.a = Tokenizer.from_str(self.byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)
        self.tables = alignment.token_bytes(self.byte_tokenizer), alignment.piece_bytes(self.piece_model)

    def groups(self, text):
        if not text:
            return []
        sides, every = (self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)), []
        for ids, table in zip(sides, self.tables):
            if b"".join(table[i] for i in ids) != (" " + text).encode():
                return []
            at, ends = 0, {}
            for i in ids:
                at += len(table[i])
                ends[at] = i
            every.append(ends)
        out, last = [], 0
        for cut in sorted(every[0].keys() & every[1].keys()):
            out.append(tuple([i for end, i in ends.items() if last < end <= cut] for ends in every))
            last = cut
        return out


def as_text(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


@pytest.fixture(scope="module")
def plain():
    return Plain()


@pytest.fixture(scope="module")
def aligner(plain):
    return alignment.TokenAligner(plain.byte_tokenizer, plain.piece_model)


TEXTS = [None, "", " ", "one two  three\n\nfour\tfive ", "▁ is taken for a space", "<|endoftext|> and </s> are text", "naïve 中文 😀 text",
         "\x1c odd \x85 spaces 　", "word " * 400, "x" * 500 + " tail " + "yz" * 300, "twice", "twice",
         "a;\r\nb.\r\n\r\n  c)\r", "0.\r"]


@pytest.mark.parametrize("range_bytes", [16, 100, 65_536])
def test_groups_equal_those_of_whole_texts(spark, plain, range_bytes):
    docs = spark.createDataFrame([(i, t, "n", 0) for i, t in enumerate(TEXTS)], "id long, text string, groups string, alignment int")
    found = alignment.align_tokens(docs, plain.byte_tokenizer, plain.piece_model, range_bytes=range_bytes).collect()
    assert sorted(r.id for r in found) == list(range(len(TEXTS)))
    for row in found:
        want = plain.groups(TEXTS[row.id])
        assert row.alignment.groups == as_text(want), TEXTS[row.id]
        assert (row.alignment.n_a, row.alignment.n_b) == (sum(len(a) for a, _ in want), sum(len(b) for _, b in want))
        assert row.alignment.n_groups == len(want) == len(row.alignment.links) // 4


def test_an_empty_table_stays_empty(spark, plain):
    docs = spark.createDataFrame([], "text string")
    assert alignment.align_tokens(docs, plain.byte_tokenizer, plain.piece_model).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab ,.;)\n\r\té中1'") | st.characters(codec="utf-8"), min_size=1, max_size=60), st.integers(1, 12), st.data())
def test_fragments_join_in_any_order(plain, aligner, text, size, data):
    fragments = [aligner.within(*r) for r in alignment.byte_ranges(" " + text, size)]
    want = plain.groups(text)
    if None in fragments:
        assert want == []
        return
    while len(fragments) > 1:
        i = data.draw(st.integers(0, len(fragments) - 2))
        fragments[i : i + 2] = [aligner.join(*fragments[i : i + 2])]
    assert ";".join(filter(None, aligner.finish(fragments[0]).groups)) == as_text(want)


def test_aligned_tokens_of_a_source_folder(spark, plain):
    folder = data_dir("sf0.001")
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    groups = {r.doc_id: plain.groups(r.text) for r in texts}
    counts = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = queries.aligned_tokens(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        links = [(a[-1], b[-1]) for a, b in groups[r.doc_id]]
        assert r.groups_sha256 == (hashlib.sha256(as_text(groups[r.doc_id]).encode()).hexdigest() if links else "")
        assert (r.n_groups, r.n_links) == (len(links), len(links))
        assert r.count_sum == sum(counts[p] for p in links)
        assert r.n_best == sum(counts[p] == highest[p[1]] for p in links)
