"""Test that exhaustive search is exact and that approximate search has high recall."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import read_sample_rows, table, with_conflicting_columns
from tillhouse.llm.multi_index import (
    Codebooks,
    build_index,
    estimate_candidates_for_recall,
    search,
)
from tillhouse.llm.queries import nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def find_neighbours_brute_force(rows, query_stride, k=10):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query_id, query in zip(ids.tolist(), vectors):
        if query_id % query_stride == 0:
            distances = np.linalg.norm(vectors - query, axis=1).tolist()
            ranked = sorted(
                pair for pair in zip(distances, ids.tolist()) if pair[1] != query_id
            )
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1):
                yield query_id, rank, vec_id, distance


def compute_recall(result_df, expected):
    ground_truth = {(row[0], row[2]): row[3] for row in expected}
    hits = [
        row for row in result_df.collect() if (row.query_id, row.vec_id) in ground_truth
    ]
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )
    return len(hits) / len(ground_truth)


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.random((7, 2)), rng.random((5, 3)))
    query = rng.random(5)
    expected_order = np.add.outer(*codebooks.gaps(query)).ravel().argsort()
    assert list(codebooks.traverse(query)) == expected_order.tolist()


def test_clustered_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 16)).repeat(50, axis=0) + rng.normal(
        0, 0.3, (3000, 16)
    )
    rows = list(enumerate(points.tolist()))
    vectors = table(spark, rows, VECTORS_SCHEMA)
    index = build_index(vectors, max_values=16_000, shard_size=500)
    assert index.entries.count() == len(rows)
    n_candidates = estimate_candidates_for_recall(index, 10, 0.96)
    assert n_candidates < len(rows) / 10
    result_df = search(index, vectors.where("vec_id % 50 = 0"), 10, n_candidates)
    assert compute_recall(result_df, find_neighbours_brute_force(rows, 50)) >= 0.9


def test_shards_skewed_cell_and_breaks_ties_by_smallest_id(cluster):
    rng = np.random.default_rng(0)
    rows = [
        (n, [1.0, 2.0, 3.0] if n % 3 else rng.random(3).tolist())
        for n in range(-90, 90)
    ]
    vectors = table(cluster, rows, VECTORS_SCHEMA)
    index = build_index(vectors, shard_size=32)
    assert index.layout.value.sizes.max() > 3 * 32
    result_df = search(
        index, vectors.where("vec_id % 5 = 0"), 10, len(rows), block_size=8
    )
    assert_same_rows(result_df, find_neighbours_brute_force(rows, 5))


def test_close_vectors_far_from_the_origin_are_ranked_exactly(spark):
    points = 1e8 + np.random.default_rng(0).normal(0, 1e-3, (200, 4))
    vectors = table(spark, rows := list(enumerate(points.tolist())), VECTORS_SCHEMA)
    result_df = search(
        build_index(vectors), vectors.where("vec_id % 20 = 0"), 10, len(rows)
    )
    assert_same_rows(result_df, find_neighbours_brute_force(rows, 20))


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(0, [1.0]), (1, [3.0]), (2, [-1.0]), (3, [1.0])]
    invalid_vectors = [None, [], [0.0], [None], [math.nan], [math.inf], [1.0, 1.0]]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 4),
        (1, [3.0]),
        (2, [5.0]),
        (None, [1.0]),
    ]
    vectors = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    index = build_index(vectors)
    result_df = search(
        index, vectors, 10, estimate_candidates_for_recall(index, 10, 0.9)
    )
    assert_same_rows(result_df, find_neighbours_brute_force(valid_rows, 1))


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["none", "one"])
def test_returns_no_neighbours_for_fewer_than_two_rows(spark, rows):
    index = build_index(vectors := table(spark, rows, VECTORS_SCHEMA))
    assert (
        search(
            index, vectors, 10, estimate_candidates_for_recall(index, 10, 0.9)
        ).collect()
        == []
    )


def test_query_meets_recall_target_on_sample_data(spark, large_sample_dir):
    rows = [
        (r["vec_id"], r["embedding"])
        for r in read_sample_rows(large_sample_dir, "embeddings")
    ]
    result_df = nearest_neighbours(spark, large_sample_dir)
    assert compute_recall(result_df, find_neighbours_brute_force(rows, 100)) >= 0.9
