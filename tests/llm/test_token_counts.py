"""Tests that token counts match the encoded lengths from the `tokenizers` library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import TEXT_FRAGMENTS, EDGE_CASE_ROWS, read_sample_texts
from tillhouse.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from tillhouse.llm.segments import SegmentCache, read_tokenizer
from tillhouse.llm.token_counts import TokenCounter, count_merges, count_tokens


@pytest.fixture(scope="module")
def encoded_length():
    tokenizer = Tokenizer.from_str(read_tokenizer(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_tokenizer(COUNTING_TOKENIZER))


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_counts_match_reference_tokenizer(counter, encoded_length, texts):
    counts = counter.count(pa.array(["skipped", *texts], pa.string())[1:])
    assert counts.tolist() == [encoded_length(text) for text in texts]


def test_cache_resets_when_full_and_returns_correct_values():
    cache = SegmentCache(pa.int32(), most_bytes=40)
    cache_misses = []

    def compute_lengths(segments):
        cache_misses.extend(segments)
        return [len(segment) for segment in segments]

    for segments in (["a", "bb", "a"], ["bb", "cccccccccccccccc"], ["a"]):
        values = cache.values(pa.array(segments, pa.large_string()), compute_lengths)
        assert values.to_pylist() == [len(segment) for segment in segments]
    assert cache_misses == ["a", "bb", "cccccccccccccccc", "a"]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, encoded_length):
    counts_df = count_tokens(odd_docs, COUNTING_TOKENIZER).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    expected = [
        (doc_id, len((text or "").encode()), encoded_length(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(counts_df, expected)
    assert count_tokens(no_docs, COUNTING_TOKENIZER).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(read_tokenizer(PACKING_TOKENIZER))


def test_query_counts_tokens_in_every_sample_document(
    spark, small_sample_dir, encoded_length
):
    expected = [
        (doc_id, len(text.encode()), n_tokens := encoded_length(text), n_tokens > 1024)
        for doc_id, text in read_sample_texts(small_sample_dir).items()
    ]
    assert_same_rows(document_token_counts(spark, small_sample_dir), expected)
