"""Token ids against the libraries on whole texts, exact round trips and the file format."""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from odd_documents import no_docs, odd_docs  # fixtures
from ordermill.llm.byte_bpe import PATTERN, ByteBpe, decode, encode, tokenizer_json
from ordermill.llm.chunks import ChunkEncoder
from ordermill.llm.token_files import pack, token_file_digests, unpack, write_token_files
from tokenizers import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/word_bpe_49k.json"
#: Texts rich in borders between white space, letters, digits, marks and apostrophes.
TEXTS = st.lists(st.text(st.sampled_from("aB é1½'s.,x  　\n\t́İſ漢😀×÷llDe\x1c\x85"), max_size=30) | st.text(max_size=20),
                 min_size=1, max_size=6)


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(tokenizer_json(None, RANKS))


@pytest.fixture(scope="module")
def word_encoder():
    return ChunkEncoder(Tokenizer.from_file(WORDS), folds=True)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_byte_bpe_equals_the_library(codec, texts):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))} if not hasattr(codec, "other") else None
    if ranks:
        codec.other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids, first = codec.encode(pa.array(texts))
    for i, text in enumerate(texts):
        own = ids[first[i]:first[i + 1]]
        assert own.tolist() == codec.other.encode_ordinary(text)
        assert codec.decode(own) == text


@settings(max_examples=300, deadline=None)
@given(TEXTS)
@example(["İ.", "aİ!b İ İ1 .İ"])
@example(["  B", "a  b", "  é"])
def test_word_bpe_equals_the_library(word_encoder, texts):
    ids, first = word_encoder(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[first[i]:first[i + 1]].tolist() == word_encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_spans_and_decoding(spark, odd_docs, no_docs):
    tokens = encode(odd_docs, RANKS)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in tokens.collect():
        assert not r.ids or (r.starts[0], r.ends[-1]) == (0, len(texts[r.doc_id]))
    assert {r.doc_id: r.text for r in decode(tokens, RANKS).collect()} == texts
    assert encode(no_docs, RANKS).count() == 0


@given(st.integers(0, 3000), st.sampled_from([1, 2, 300, 49408, 2 ** 32 - 1]), st.integers(0, 9))
@settings(deadline=None)
def test_packed_ids_round_trip(n, top, seed):
    ids = (np.random.default_rng(seed).random(n) ** 4 * top).astype(np.uint32)
    payload = pack(ids)
    assert (unpack(payload) == ids).all()
    assert (unpack(payload, n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_token_files(spark, odd_docs, scratch):
    write_token_files(odd_docs, WORDS, f"{scratch}/tokens", 2)
    rows = sorted(token_file_digests(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(rows) == odd_docs.count()
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    library = Tokenizer.from_file(WORDS)
    text = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in rows:
        own = [*library.encode(text[r.doc_id], add_special_tokens=False).ids, 2]
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
