"""Test that near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random

import duckdb
import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.faults import simulate_executor_data_loss
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    prose,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.hashing import BASE, mix64
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.plain_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from tillhouse.llm.queries import near_duplicate_components
from tillhouse.llm.superminhash import compute_signatures
from tillhouse.llm.union_find import find_components


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_groups_brute_force(rows):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    for (id_a, a), (id_b, b) in itertools.combinations(eligible, 2):
        if roots[id_a] != roots[id_b] and 7 * len(a & b) >= 3 * (len(a) + len(b)):
            low, high = sorted([roots[id_a], roots[id_b]])
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return [(doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in shingle_sets]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["", "typo", f"typo{rng.random()}"])
    return " ".join(words)


def make_adversarial_corpus():
    """Build near-threshold duplicates, a transitive chain, and texts dominated by boilerplate."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(prose(1, 120), rng.randint(1, 5), rng) for _ in range(150)
    ]
    texts += itertools.accumulate(
        range(25), lambda t, _: apply_random_edits(t, 2, rng), initial=prose(2, 100)
    )
    texts += [
        f"{prose(3, 64)} {prose(100 + n, rng.randint(6, 30))}" for n in range(150)
    ]
    texts += [prose(4, 50)] * 150
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def compute_reference_signature(elements, n_slots):
    signature = [2**64] * n_slots
    for element in elements:
        perm = list(range(n_slots))
        hashes = mix64(
            element + np.arange(1, n_slots + 1, dtype=np.uint64) * BASE
        ).tolist()
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + hash_value % (n_slots - rank)
            perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
            signature[perm[rank]] = min(
                signature[perm[rank]], rank << 48 | hash_value >> 16
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    rng = np.random.default_rng(0)
    sets = [rng.integers(2**63, size=size, dtype=np.uint64) for size in (1, 2, 30, 400)]
    assert compute_signatures(sets, 32).tolist() == [
        compute_reference_signature(s, 32) for s in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**63, size=(500, 80), dtype=np.uint64)
    estimates = (
        compute_signatures(unions[:, :70], 128)
        == compute_signatures(unions[:, 10:], 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.7 * 0.75 * 0.25 / 128


def test_chain_across_partitions_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = table(spark, zip(nodes, nodes[1:]), "one long, other long").repartition(3)
    assert_same_rows(
        find_components(edges, links_per_task=50), [(n, 0) for n in range(1, 200)]
    )


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(bands=1, rows=0)],
    ids=["many", "one"],
)
def test_skewed_lsh_buckets_do_not_miss_duplicates(cluster, likeness):
    # A zero-row band puts all documents in one bucket, which cannot be resolved by comparing
    # against a single representative.
    rows = make_adversarial_corpus()
    groups = find_near_duplicate_groups(table(cluster, rows), likeness)
    simulate_executor_data_loss(cluster)
    assert_same_rows(groups, find_groups_brute_force(rows))


def test_handles_edge_cases_and_threshold_boundary(spark):
    ten_words = prose(5, 10)
    eleven_words = prose(6, 11)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (20, " X\n"),
            (21, "OTHER"),
            (22, "nameless"),
            (23, "Ä"),
            (24, "ä"),
            (25, ""),
        ],
        *[
            (26, LONG_TEXT[: len(LONG_TEXT) * 4 // 5]),
            (27, LONG_TEXT[: len(LONG_TEXT) // 2]),
        ],
        *[
            (30, ten_words),
            (31, f"{ten_words} two more"),
            (32, eleven_words),
            (33, f"{eleven_words} and three more"),
        ],
    ]
    docs = with_conflicting_columns(table(spark, rows))
    expected = find_groups_brute_force(rows)
    assert {(31, 8, 30), (33, 10, 33), (20, 1, 3), (24, 1, 24)} < set(expected)
    assert_same_rows(find_near_duplicate_groups(docs), expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    root_ids = {(doc_id,) for doc_id, _, root in expected if doc_id == root}
    assert_same_rows(deduplicated_df.select("doc_id"), [*root_ids, (None,)])


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATE_COMPONENTS_SQL).fetchall()
    assert not all(row[-1] for row in expected)
    assert_same_rows(near_duplicate_components(spark, sample_dir), expected)
