"""Token ids, counts and files against the libraries themselves and exact round trips."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from codeledger.llm import byte_bpe, token_counts, token_files
from codeledger.llm.elias_fano import EliasFano
from codeledger.llm.pretokens import long_pieces, words_with_space
from codeledger.llm.texts import tokenizer_file
from codeledger.session import run_dir

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")
FILE = tokenizer_file("byte_bpe_50k.json")
with open(RANKS, "rb") as f:
    ENC = byte_bpe.encoding(f.read())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list(" \n\t \x1cab1é!'s日")), max_size=40))
def test_cuts_never_change_ids(text):
    whole = ENC.encode_ordinary(text)
    assert "".join(words_with_space(text)) == text
    assert [i for w in words_with_space(text) for i in ENC.encode_ordinary(w)] == whole
    assert [i for p in long_pieces(text, 3) for i in ENC.encode_ordinary(p)] == whole


def test_round_trip_of_every_text(docs, texts, no_docs):
    rows = byte_bpe.round_trip(docs, RANKS).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = ENC.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    decoded = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert all(bytes(r.bytes).decode() == (texts[r.doc_id] or "") for r in decoded)
    assert byte_bpe.round_trip(no_docs, RANKS).count() == 0


def test_counts_equal_the_library(docs, texts, no_docs):
    library = Tokenizer.from_file(FILE)
    for r in token_counts.count_tokens(docs, FILE, limit=100).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100), text[:40]
    assert token_counts.count_tokens(no_docs, FILE).count() == 0


def test_files_hold_all_ids_in_order(spark, docs, texts, no_docs):
    library, start = Tokenizer.from_file(FILE), 0
    path = token_files.write_token_files(docs, FILE, run_dir(spark, "test_tokens"), end_id=2, file_tokens=500)
    rows = token_files.document_offsets(token_files.read_token_files(spark, path)).orderBy("start").collect()
    expected = sorted([(-(2**63) if i is None else i, t or "") for i, t in texts.items()] + [(7, "two words")] * 2)
    assert [r.doc_id for r in rows] == [i for i, _ in expected]
    for r, (_, text) in zip(rows, expected, strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(no_docs, FILE, run_dir(spark, "test_tokens"), end_id=2)
    assert token_files.document_offsets(token_files.read_token_files(spark, empty)).count() == 0


@pytest.mark.parametrize("values", [[0], [5], [0, 0, 0, 9], list(range(0, 9000, 7)), [3] * 600 + [10**9], [1, 2, 3, 10**12]])
def test_elias_fano_selects_every_number(values):
    made = EliasFano.encode(np.array(values), values[-1])
    read = EliasFano.from_bytes(len(values), values[-1], memoryview(made.to_bytes()))
    assert read.all().tolist() == values and [read.select(i) for i in range(len(values))] == values
