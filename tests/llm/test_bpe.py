"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.bpe import Vocabulary, decode_ids, encode_texts, round_trip
from starmart.llm.pretokens import find_word_starts
from starmart.llm.queries import token_digests
from tests.comparing import tuples
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    library_tokenizer,
    prose,
    read_document_texts,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.samples import make_df

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u3000\x1c'stmdé漢😀1½!aA",
    "  ",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|end",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=8))
def test_encode_matches_reference_and_round_trips(vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(90, 260) | st.integers(50_200, 50_300)), max_size=4)
)
def test_decode_matches_reference(vocabulary, id_lists):
    expected = [
        library_tokenizer().decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert (
        vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
        == expected
    )


def test_pretokenization_matches_reference_across_assigned_unicode_planes():
    code_points = (
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(f"a{chr(cp)}1{chr(cp)}{chr(cp)}!" for cp in code_points)
    words = library_tokenizer().pre_tokenizer.pre_tokenize_str(text)
    data = np.frombuffer(text.encode(), np.uint8)
    lengths = np.diff(np.flatnonzero(find_word_starts(data, np.array([0, len(data)]))))
    assert np.array_equal(lengths, [len(word) for word, _ in words])


def test_special_tokens_can_be_encoded_as_plain_text():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    text = "a <|endoftext|>"
    tokenizer.encode_special_tokens = True
    ids = Vocabulary(tokenizer_path(), match_special=False).encode(pa.array([text]))
    assert ids.to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(tokenizer_path("word_bpe_49k.json"))


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, random):
    long_word = "".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        " " * 50_000,
        long_word,
        prose(random, 700_000),
        "last",
    ]
    encoded_df = encode_texts(documents(spark, texts).coalesce(1), vocabulary)
    assert tuples(encoded_df) == list(enumerate(map(library_ids, texts)))
    assert tuples(decode_ids(encoded_df, vocabulary)) == [
        (n, t or "") for n, t in enumerate(texts)
    ]


def test_handles_invalid_utf8_and_null_or_invalid_ids(spark, vocabulary):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert round_trip(invalid_utf8_df, vocabulary).first().decoded == "a\ufffdb"
    ids_df = spark.sql(
        "SELECT * FROM VALUES (1, array(64, NULL, -1, 65)), (2, NULL) t(doc_id, token_ids)"
    )
    assert tuples(decode_ids(ids_df, vocabulary)) == [(1, "ab"), (2, "")]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, vocabulary):
    df = with_conflicting_columns(
        make_df(spark, [(None, "a")] * 2, COLUMNS), "token_ids", "source", "key"
    )
    assert tuples(round_trip(df, vocabulary)) == [(None, [64], "a")] * 2
    assert round_trip(df.limit(0), vocabulary).isEmpty()


def test_token_digests_match_reference(spark, small_dir):
    def compute_digests(text):
        ids = library_ids(text)
        payloads = (",".join(map(str, ids)), text or "")
        return len(ids), *(sha256(payload.encode()).hexdigest() for payload in payloads)

    expected = sorted(
        (doc_id, *compute_digests(text))
        for doc_id, text in read_document_texts(small_dir).items()
    )
    assert tuples(token_digests(spark, small_dir)) == expected
