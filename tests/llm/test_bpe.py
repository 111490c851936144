import os
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coldlake.llm.bpe import decode, encode
from coldlake.llm.tokenizer_files import load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_sentence,
)
from tests.support import create_df

VOCABULARY = load_vocabulary()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "a",
    "aa",
    "the",
    "'s",
    "'LL",
    "0",
    "=",
    "é",
    "<|endoftext|>",
    "<|",
]


def assert_matches_reference_tokenizer(texts):
    token_ids = VOCABULARY.encode(pa.array([text.encode() for text in texts]))
    expected = [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        text
        for text, *encodings in zip(texts, token_ids.to_pylist(), expected)
        if encodings[0] != encodings[1]
    ] == []
    assert VOCABULARY.decode(token_ids).to_pylist() == texts


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_arbitrary_batches_match_reference_tokenizer(texts):
    assert_matches_reference_tokenizer(texts)


def test_repeated_characters_merge_left_to_right():
    assert_matches_reference_tokenizer(
        [char * count for char in "a=0 \n." for count in range(70)]
    )


def test_code_point_classification_matches_reference_tokenizer():
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    # During pre-tokenization, only punctuation consumes the apostrophe of the following contraction.
    assert_matches_reference_tokenizer(
        [
            "'s".join(chars[start : start + 256]) + "'s"
            for start in range(0, len(chars), 256)
        ]
    )


def test_very_long_texts_and_words():
    assert_matches_reference_tokenizer(
        [generate_sentence(100_000, 1).replace(" ka", " \n  ka"), "ab" * 200_000]
    )


def test_dataframe_encode_decode_round_trip(spark):
    decoded_df = decode(
        encode(create_documents_df(spark, EDGE_CASE_TEXTS), VOCABULARY), VOCABULARY
    )
    assert collect_by_id(decoded_df, "token_ids", "decoded_text") == {
        doc_id: (REFERENCE_TOKENIZER.encode(text or "").ids, text or "")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_decode_handles_nulls_invalid_ids_and_partial_characters(spark):
    partial_char_ids = REFERENCE_TOKENIZER.encode("😀").ids[:1]
    token_id_lists = [None, [], [64, None, -1, 10**6, 50256], partial_char_ids]
    tokens_df = create_df(
        spark, "doc_id long, token_ids array<int>", *enumerate(token_id_lists)
    )
    expected = {
        0: "",
        1: "",
        2: "a<|endoftext|>",
        3: REFERENCE_TOKENIZER.decode(partial_char_ids),
    }
    assert collect_by_id(decode(tokens_df, VOCABULARY), "decoded_text") == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")
