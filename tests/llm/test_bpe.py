import base64
import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dwell.llm.bpe import SPLIT, decode_ids, encode_and_decode, encode_texts, encoder, read_ranks, token_digests


@pytest.fixture(scope="module")
def usual():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def ids_of(text):
    return encoder(read_ranks()).encode(text).tolist()


@settings(max_examples=400, deadline=None)
@given(st.text())
def test_any_text_encodes_as_by_merging(usual, text):
    assert ids_of(text) == usual.encode_ordinary(text)


def test_letter_runs_encode_as_by_merging(usual):
    draw = random.Random(1)
    for letters in ("ab", "aAnNeE", "etaoinshrdlu", "éèàn", "=-_*", "01"):
        for length in (*range(1, 30), 500):
            for _ in range(10):
                word = "".join(draw.choices(letters, k=length))
                assert ids_of(word) == usual.encode_ordinary(word)


def test_very_long_word(usual):
    word = "the" * 40_000
    assert ids_of(word) == usual.encode_ordinary(word)


def test_rows_round_trip(spark):
    texts = ["Hello world's  end\n\n x", "", None, "<|endoftext|>", "é𝄞   1234", "Hello world's  end\n\n x"]
    docs = spark.createDataFrame([(i, t, "ids", 1) for i, t in enumerate(texts)], "doc_id int, text string, IDS string, decoded int")
    coded = decode_ids(encode_texts(docs, read_ranks()), read_ranks()).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in coded} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_and_decode(docs, read_ranks()).collect() == coded


def test_digests(spark, usual):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id int, text string")
    one, none = token_digests(docs, read_ranks()).orderBy("doc_id").collect()
    ids = usual.encode_ordinary("one two")
    assert one.n_tokens == len(ids) and none.n_tokens == 0
    assert one.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert one.decoded_sha256 == hashlib.sha256(b"one two").hexdigest()
    assert none.ids_sha256 == none.decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert token_digests(docs.limit(0), read_ranks()).count() == 0
