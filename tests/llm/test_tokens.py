import base64
import hashlib
import re

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlens.llm.byte_bpe import SPLIT_PATTERN, decode, encode, encode_and_decode, merge_piece, round_trip_digests, vocabulary
from roadlens.llm.token_counts import CountTree, build_and_redact, build_trees, personal_data, redacted_counts

# Characters on which pre-token boundaries turn, next to plain ones.
TEXTS = st.text(st.one_of(st.sampled_from("aré 're'll'ß12\n\t .,-¿ é🚗　\x1c"), st.characters(codec="utf-8")), max_size=60)


@pytest.fixture(scope="module")
def reference(ranks_path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks_path, "rb"))}
    return tiktoken.Encoding("reference", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_reference_library(ranks_path, reference):
    bpe = vocabulary(ranks_path)

    @settings(max_examples=400, deadline=None)
    @given(TEXTS)
    def check(text):
        ids = np.frombuffer(bpe.encode(text), "<u4").tolist()
        assert ids == reference.encode_ordinary(text)
        assert bpe.decode(bpe.encode(text)) == text.encode()

    check()


def test_long_pre_tokens_merge_leftmost_lowest_rank(ranks_path, reference):
    ranks = vocabulary(ranks_path).ranks
    for piece in ["a" * 5000, "ab" * 3000, "thtionou" * 700]:
        assert merge_piece(piece.encode(), ranks) == reference.encode_ordinary(piece)


def test_round_trip_digests_of_odd_rows(spark, make_docs, ranks_path):
    rows = [(1, "Él dijo: don't!"), (2, None), (3, ""), (3, ""), (None, "<|endoftext|>"), (5, "x" * 200_000)]
    got = {(r.doc_id, r.n_tokens, r.decoded_sha256) for r in round_trip_digests(make_docs(rows), ranks_path).collect()}
    sizes = {(i, n) for i, n, _ in got}
    assert {(2, 0), (3, 0)} <= sizes and len(got) == 5
    assert {d for _, _, d in got} == {hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows}
    assert round_trip_digests(make_docs([]), ranks_path).count() == 0
    one_pass, two_passes = encode_and_decode(make_docs(rows), ranks_path), decode(encode(make_docs(rows), ranks_path), ranks_path)
    assert sorted(map(str, one_pass.collect())) == sorted(map(str, two_passes.collect()))


def test_edits_keep_tree_equal_to_full_count(ranks_path):
    bpe = vocabulary(ranks_path)

    @settings(max_examples=2000, deadline=None)
    @given(TEXTS, st.lists(st.tuples(st.integers(0, 80), st.integers(0, 80), TEXTS), max_size=5))
    def check(text, edits):
        tree = CountTree.of(text, bpe)
        for a, b, new in edits:
            start, end = sorted((min(a, len(text)), min(b, len(text))))
            text, _ = tree.edit(text, start, end, new, bpe)
            assert tree.sums[1].tolist() == [len(text), len(bpe.encode(text)) // 4]

    check()


def test_insertion_before_the_first_leaf_keeps_it(ranks_path):
    bpe = vocabulary(ranks_path)
    tree = CountTree.of(":", bpe)
    assert tree.edit(":", 0, 0, "0", bpe)[0] == "0:" and tree.sums[1].tolist() == [2, 2]


def test_edits_of_long_texts_read_little(ranks_path):
    bpe = vocabulary(ranks_path)
    text = "la rue est fermée, on the road " * 5000
    tree = CountTree.of(text, bpe)
    edited, read = tree.edit(text, 70_000, 70_003, "XY", bpe)
    assert read < 40 and tree.tokens == len(bpe.encode(edited)) // 4


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("ab1@._-(é 2"), max_size=40) | st.text("0123456789 ", max_size=60))
def test_personal_data_equals_plain_patterns(text):
    plain = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "<email>"), (r"(?<![0-9])[0-9]{13,19}(?![0-9])", "<card>"),
             (r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}", "<phone>")]
    assert list(personal_data(text)) == [(*m.span(), mark) for pattern, mark in plain for m in re.finditer(pattern, text)]


def test_redacted_counts(spark, make_docs, ranks_path):
    # Made-up personal data.
    text = "Write to jo.doe@mail.example.com or (212) 555-0100 now"
    rows = [(1, text), (2, None), (3, "nothing here"), (4, "4539578763621486")]
    got = {r.doc_id: r for r in redacted_counts(build_trees(make_docs(rows), ranks_path), ranks_path).collect()}
    assert sorted(map(str, build_and_redact(make_docs(rows), ranks_path).collect())) == sorted(map(str, got.values()))
    bpe = vocabulary(ranks_path)
    assert got[1].edited_text == "Write to <email> or <phone> now" and got[1].n_edits == 2
    assert got[1].n_tokens_edited == len(bpe.encode(got[1].edited_text)) // 4
    assert got[1].n_tokens == len(bpe.encode(text)) // 4
    assert (got[2].n_tokens, got[2].edited_text) == (0, None)
    assert got[3].n_tokens == got[3].n_tokens_edited and got[4].edited_text == "<card>"
