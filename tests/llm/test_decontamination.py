"""Test that spaced seeds find exactly the same overlaps as brute-force alignment."""

import random
import re

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    prose,
    read_sample_rows,
    read_sample_texts,
    table,
)
from tillhouse.llm.bloom import build_bloom_filter
from tillhouse.llm.decontamination import drop_contaminated, find_overlaps
from tillhouse.llm.queries import benchmark_contamination
from tillhouse.llm.spaced_seeds import OverlapRule, SeedIndex

BENCHMARK_SCHEMA = "item_id long, text string"
VARIABLE_LENGTH_ITEMS = [
    (n, prose(n, size)) for n, size in enumerate([5, 6, 12, 13, 14, 20, 30])
]


def has_overlap_brute_force(text, item):
    words, item_words = text.split(), item.split()
    width = min(13, len(item_words))
    return width >= 6 and any(
        sum(a != b for a, b in zip(words[i:], item_words[j : j + width]))
        <= 3 * (width == 13)
        for i in range(len(words) - width + 1)
        for j in range(len(item_words) - width + 1)
    )


def generate_random_excerpts():
    rng = random.Random(0)
    for seed in range(400):
        excerpt = rng.choice(VARIABLE_LENGTH_ITEMS)[1].split()[
            rng.choice([0, 0, 2, 9]) :
        ]
        substitution_rate = rng.choice([0, 0.15, 0.3])
        mutated = [
            "swapped" if rng.random() < substitution_rate else word for word in excerpt
        ]
        yield " ".join(
            [prose(100 + seed, seed % 4), *mutated, prose(900 + seed, seed % 3)]
        )


def test_seed_index_matches_brute_force_with_random_substitutions():
    index = SeedIndex(VARIABLE_LENGTH_ITEMS, OverlapRule())
    overlap_flags = []
    for text in generate_random_excerpts():
        expected = {
            n
            for n, item in VARIABLE_LENGTH_ITEMS
            if has_overlap_brute_force(text, item)
        }
        assert {overlap[0] for overlap in index.overlaps(text)} == expected
        overlap_flags.append(bool(expected))
    assert 100 < sum(overlap_flags) < 300


def test_join_and_broadcast_find_same_overlaps(cluster):
    all_items_text = " ".join(item for _, item in VARIABLE_LENGTH_ITEMS)
    rows = list(enumerate([*generate_random_excerpts(), *[all_items_text] * 200]))
    index = SeedIndex(VARIABLE_LENGTH_ITEMS, OverlapRule())
    expected = [
        (n, *map(int, overlap)) for n, text in rows for overlap in index.overlaps(text)
    ]
    benchmark = table(cluster, VARIABLE_LENGTH_ITEMS, BENCHMARK_SCHEMA)
    assert_same_rows(
        find_overlaps(table(cluster, rows), benchmark, block_characters=200), expected
    )


@pytest.mark.parametrize(
    ("max_words", "most_mistaken"), [(10**6, 0.005), (500, 0.1), (1, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_words, most_mistaken
):
    keys, absent_keys = np.random.default_rng(0).integers(
        1 << 64, size=(2, 5000), dtype=np.uint64
    )
    keys_df = table(spark, zip([None, *keys.view(np.int64).tolist()]), "seed long")
    bloom_filter = build_bloom_filter(keys_df, "seed", max_words)
    assert len(bloom_filter.words) <= max_words
    assert bloom_filter.may_hold(keys).all()
    assert bloom_filter.may_hold(absent_keys).mean() <= most_mistaken


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask"):
        OverlapRule(masks=("111111",))


def test_offsets_ignore_case_and_punctuation():
    item = prose(1, 20)
    quoted = item.upper().replace(" ", ",\n", 5)
    (overlap,) = SeedIndex([(7, item)], OverlapRule()).overlaps(
        f"İ😀 said: «{quoted}» and left"
    )
    assert overlap == (7, 10, 10 + len(quoted), 20, 20)


@pytest.mark.parametrize("block_characters", [10**6, 100])
def test_edge_cases_with_single_or_multiple_benchmark_blocks(
    spark, odd_docs, block_characters
):
    words = LONG_TEXT.split()
    head = " ".join(words[:15])
    tail = " ".join(words[-15:])
    items = [
        (1, tail),
        (1, tail),
        (None, head),
        (2, None),
        (3, ""),
        (4, "x"),
        (5, prose(5, 30)),
    ]
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    overlaps_df = find_overlaps(odd_docs, benchmark, block_characters=block_characters)
    end = len(LONG_TEXT)
    expected = [(10, None, 0, len(head), 15, 15), (10, 1, end - len(tail), end, 15, 15)]
    assert_same_rows(overlaps_df, expected)
    clean_df = drop_contaminated(odd_docs, benchmark, block_characters=block_characters)
    assert clean_df.columns == odd_docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[0] != 10],
    )


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    benchmark = table(spark, [(1, prose(1, 20))], BENCHMARK_SCHEMA)
    assert find_overlaps(no_docs, benchmark).collect() == []
    assert find_overlaps(no_docs, benchmark, block_characters=10).collect() == []
    assert drop_contaminated(
        odd_docs, table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)


def test_query_flags_contaminated_sample_documents(spark, sample_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [
        normalize(row["text"]) for row in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    match_counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(match_counts.values())
    expected = [(doc_id, count > 0, count) for doc_id, count in match_counts.items()]
    assert_same_rows(benchmark_contamination(spark, sample_dir).drop("spans"), expected)
