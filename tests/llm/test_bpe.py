"""Test BPE parity with the tokenizers library and lossless round trips."""

import os
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tailback.llm import bpe, jobs
from tests.llm.support import collect_by_doc_id, documents
from tests.support import make_df

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　aZé7٣'.—😀\0",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.BpeCodec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{jobs.VOCABULARY_FILE}")


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == reference_token_ids(library, texts)
    assert codec.decode(token_ids).to_pylist() == texts


@pytest.mark.parametrize(("kind", "example"), [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_categories_match_reference(kind, example):
    code_points = (
        code for code in range(sys.maxunicode // 4) if not 0xD800 <= code < 0xE000
    )
    characters = "".join(map(chr, code_points))
    splitter = pre_tokenizers.Split(Regex(f"{kind}+"), "removed", invert=True)
    expected = "".join(run for run, _ in splitter.pre_tokenize_str(characters))
    is_single_pretoken = bpe.pretokenizer_pattern().fullmatch
    assert set(expected) == {
        char for char in characters if is_single_pretoken(example + char)
    }


def test_edge_case_and_long_texts_round_trip_in_spark(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "PORTION_BYTES", 1000)
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 5)
    texts = [
        None,
        "",
        "a" * 50_000,
        " " * 999,
        "It's 2 <|endoftext|> naïve words.\n" * 500,
    ] * 2
    encoded_df = bpe.encode_texts(documents(spark, texts), vocabulary)
    assert collect_by_doc_id(encoded_df, "token_ids") == reference_token_ids(
        library, texts
    )
    assert collect_by_doc_id(bpe.decode_tokens(encoded_df, vocabulary), "text") == [
        text or "" for text in texts
    ]


def test_invalid_token_ids_decode_without_error(spark, vocabulary, library):
    truncated_ids = library.encode("a😀").ids[:-1]
    rows = list(enumerate([truncated_ids, None, [None, -1, 64, 10**6]]))
    decoded_df = bpe.decode_tokens(
        make_df(spark, "doc_id int, token_ids array<int>", rows), vocabulary
    )
    assert collect_by_doc_id(decoded_df, "text") == [
        library.decode(truncated_ids),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
