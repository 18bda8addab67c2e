"""Test the backtracking BPE encoder for parity with tiktoken and lossless round trips."""

import hashlib
import os
import random
import struct

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.bpe import (
    DEFAULT_RANKS_FILE,
    SPLIT_PATTERN,
    Tokenizer,
    Vocabulary,
    load_vocabulary,
    tokenize_documents,
)
from quoteloom.llm.tables import read_corpus_table
from tests.llm.corpus import column, make_documents

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    )


@pytest.fixture(scope="module")
def expected(vocabulary):
    return build_tiktoken_encoding(vocabulary).encode_ordinary


@settings(max_examples=500, deadline=None)
@given(
    text=st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("ab '\n\t\x00\x1c\x85\xa0s1é=-")
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected, text):
    token_ids = vocabulary.encode(text).tolist()
    assert token_ids == expected(text)
    assert vocabulary.decode(token_ids) == text.encode()


def test_pretokenization_matches_tiktoken_across_unicode():
    # These tokens make the IDs reveal whether a pre-token continues after a letter, a digit or punctuation.
    boundary_tokens = [
        bytes([first, second]) for first in b"a1." for second in range(0xC2, 0xF5)
    ]
    vocabulary = Vocabulary(
        BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(boundary_tokens)}
    )
    characters = (
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(f"a{character}1{character}.{character}" for character in characters)
    assert np.array_equal(
        vocabulary.encode(text),
        build_tiktoken_encoding(vocabulary).encode_ordinary(text),
    )


@pytest.mark.parametrize("seed", range(20))
def test_encoding_handles_unreachable_tokens_and_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(30)
    )
    vocabulary = Vocabulary(
        BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    )
    encoding = build_tiktoken_encoding(vocabulary)
    for _ in range(100):
        text = "".join(rng.choices("ab", k=rng.randint(1, 40)))
        assert vocabulary.encode(text).tolist() == encoding.encode_ordinary(text)


@pytest.mark.parametrize("unit", ["a", "ab", " ", "=", "0", "語", "therein"])
def test_encoding_handles_long_repetitive_text(vocabulary, expected, unit):
    text = unit * 20_001
    assert vocabulary.encode(text).tolist() == expected(text)


def test_rejects_incomplete_vocabulary_and_unknown_token_id(vocabulary):
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="no token id"):
        vocabulary.decode([10**6])


def test_dataframe_round_trip(spark, expected):
    texts = [
        None,
        "",
        "It's <|endoftext|> 12  naïve 🙂\n\n",
        "\ufeffmarked",
        *["several chunks " * 50_000] * 6,
    ]
    tokenizer = Tokenizer(spark)
    decoded_df = tokenizer.decode(tokenizer.encode(make_documents(spark, texts)))
    assert column(decoded_df, "token_ids") == [expected(text or "") for text in texts]
    assert column(decoded_df, "decoded") == [(text or "").encode() for text in texts]
    assert sorted(
        tokenizer.round_trip(make_documents(spark, texts)).collect()
    ) == sorted(decoded_df.collect())
    assert (
        tokenizer.decode(spark.sql("select cast(null as array<int>) as token_ids"))
        .first()
        .decoded
        == b""
    )


def test_sample_corpus_digests_match_reference(spark, sample_dir, expected):
    actual_by_id = {
        row.doc_id: tuple(row)[1:]
        for row in tokenize_documents(spark, sample_dir).collect()
    }
    for doc in read_corpus_table(spark, sample_dir, "documents").collect():
        token_ids = expected(doc.text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        digests = (
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )
        assert actual_by_id.pop(doc.doc_id) == (len(token_ids), *digests)
    assert not actual_by_id
