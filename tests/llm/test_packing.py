"""Test that packing places every token exactly once in a near-minimal number of sequences."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    TEXT_FRAGMENTS,
    EDGE_CASE_ROWS,
    read_sample_texts,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.packing import (
    TokenChunker,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_pieces,
)
from tillhouse.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, packed_pieces
from tillhouse.llm.segments import read_tokenizer


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def assert_gapless_and_count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, COUNTING_TOKENIZER])
def assert_encoded_like_whole_texts(request):
    tokenizer_json = read_tokenizer(request.param)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    chunker = TokenChunker(tokenizer_json, 10**9, 1)

    def check(texts):
        for text, (ids,) in zip(
            texts, chunker.cut(pa.array(texts, pa.string())), strict=True
        ):
            expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
            assert np.frombuffer(ids, "<u4").tolist() == expected

    return check


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_token_ids_match_reference_tokenizer(assert_encoded_like_whole_texts, texts):
    assert_encoded_like_whole_texts(texts)


def test_cached_unicode_words_encode_correctly_when_reordered(
    assert_encoded_like_whole_texts,
):
    words = [f" {chr(code_point)}a{chr(code_point)}" for code_point in range(0x3100)]
    assert_encoded_like_whole_texts(["".join(words), "".join(reversed(words))])


def test_words_encode_correctly_when_normalization_changes_length(
    assert_encoded_like_whole_texts,
):
    # Combining marks that compose or reorder, Hangul jamo, and letters that decompose or expand.
    letters = "aeJİΣǰ.'\u0301\u0323\u0307\u030c\u0344\u0958\u0f73\u1100\u1161\u11a8\u2000\ufb2c"
    rng = random.Random(2)
    words = [
        rng.choice(" \n") + "".join(rng.choices(letters, k=4)) for _ in range(20_000)
    ]
    assert_encoded_like_whole_texts(["".join(words), "".join(reversed(words))])


def test_best_fit_picks_fullest_bin_with_room_and_breaks_ties_by_oldest():
    assert pack_best_fit([6, 7, 6, 3, 4, 4], 10) == (
        [0, 1, 2, 1, 0, 2],
        [0, 0, 0, 7, 6, 6],
    )


def test_grouped_packing_is_close_to_global_best_fit(spark):
    rng = random.Random(1)
    lengths = [min(1000, math.ceil(rng.lognormvariate(5, 1))) for _ in range(3000)]
    chunks = with_conflicting_columns(
        table(spark, enumerate(lengths), "doc_id long, length long")
    )
    rows = pack_pieces(chunks, 1000, nearly_full=0.99, group_size=40).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    global_bin_count = len(set(pack_best_fit(sorted(lengths, reverse=True), 1000)[0]))
    assert assert_gapless_and_count_sequences(rows, 1000) <= 1.04 * global_bin_count


def test_partial_bins_merge_across_levels_until_full(spark):
    rows = pack_pieces(
        table(spark, [(1,)] * 1000, "length long"), 1000, group_size=10
    ).collect()
    assert assert_gapless_and_count_sequences(rows, 1000) == 1


def test_unmergeable_bins_stay_separate(spark):
    rows = pack_pieces(
        table(spark, [(6,)] * 100, "length long"), 10, group_size=10
    ).collect()
    assert assert_gapless_and_count_sequences(rows, 10) == 100


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(table(spark, [(length,), (3,)], "length long"), 10)


def test_edge_case_rows_round_trip_through_sequences(odd_docs):
    packed = pack_pieces(
        tokenize_and_chunk(odd_docs, PACKING_TOKENIZER, 512, end_id=1), 512
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed.collect()
    ]
    assert_same_rows(unpacked, expected_pieces(EDGE_CASE_ROWS, 512))


def test_splits_only_documents_exceeding_capacity(spark):
    chunks = tokenize_and_chunk(
        table(spark, [(1, "a a a"), (2, "a a a a")]), PACKING_TOKENIZER, 4, 1
    )
    assert_same_rows(chunks.drop("ids"), [(1, 0, 0, 4), (2, 0, 0, 4), (2, 1, 4, 1)])


def test_handles_empty_input(no_docs):
    assert (
        pack_pieces(tokenize_and_chunk(no_docs, PACKING_TOKENIZER, 8, 1), 8).collect()
        == []
    )


def test_query_packs_all_sample_documents(spark, small_sample_dir):
    rows = packed_pieces(spark, small_sample_dir).collect()
    chunks = expected_pieces(read_sample_texts(small_sample_dir).items(), 4096)
    assert_same_rows(
        [row[:5] for row in rows], [(*c[:4], zlib.crc32(c[4])) for c in chunks]
    )
    min_sequences = math.ceil(sum(row.length for row in rows) / 4096)
    assert assert_gapless_and_count_sequences(rows, 4096) <= min_sequences + 1
