"""Tests that compare the generic operators with brute-force results on skewed data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise
from math import ceil

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.shop import create_df
from tillhouse.operators.asof import join_as_of_day, join_as_of_second
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.ranking import top_n_per_group, with_running_totals
from tillhouse.operators.sampling import stratified_sample
from tillhouse.operators.sequences import explode_range

MIDNIGHT = datetime(2024, 3, 10)
SKEWED_KEYS = [1, 1, 1, 1, 2, 3, 4, None]


@pytest.fixture
def rng():
    return random.Random(11)


def day(number):
    return date(2024, 3, number)


def test_as_of_day_join_uses_latest_state_on_or_before_event(cluster, rng):
    events = [
        (rng.choice(SKEWED_KEYS), rng.choice([None, *map(day, range(1, 20))]))
        for _ in range(300)
    ]
    states = [
        (key, day(n), rng.choice([n, None])) for key in (1, 2, 5) for n in (4, 5, 9, 25)
    ]

    def lookup_state(key, as_of):
        matches = [
            state[1:]
            for state in states
            if state[0] == key and as_of and state[1] <= as_of
        ]
        return matches[-1] if matches else (None, None)

    joined_df = join_as_of_day(
        create_df(cluster, events, "key long, day date"),
        create_df(cluster, states, "key long, since date, value long"),
        ["key"],
        "day",
        "since",
    )
    assert_same_rows(joined_df, [(*event, *lookup_state(*event)) for event in events])


def test_as_of_second_join_handles_fractional_seconds_ties_and_midnight(cluster, rng):
    def random_timestamp(*micros):
        seconds = rng.choice([-1, 0, 1, 9000, 9001])
        return MIDNIGHT + timedelta(rng.choice([-4, 0, 1]), seconds, rng.choice(micros))

    events = [(rng.choice(SKEWED_KEYS), random_timestamp(0)) for _ in range(300)]
    changes = [
        (rng.choice([1, 1, 2, 3]), random_timestamp(0, 0, 1, 999_999), n)
        for n in range(40)
    ]

    def lookup_state(key, as_of):
        matches = [
            change[1:] for change in changes if change[0] == key and change[1] <= as_of
        ]
        return max(matches, default=(None, None))

    joined_df = join_as_of_second(
        create_df(cluster, events, "key long, time timestamp_ntz"),
        create_df(cluster, changes * 2, "key long, since timestamp_ntz, number long"),
        ["key"],
        "time",
        ["since", "number"],
    )
    assert_same_rows(joined_df, [(*event, *lookup_state(*event)) for event in events])


def test_connected_components_handles_long_chains_and_hubs(spark, rng):
    chain_edges = list(pairwise(rng.sample(range(-100, 100), 200)))
    hub_edges = [(500, spoke) for spoke in range(400, 600)]
    random_edges = [
        (rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)
    ]
    edges = chain_edges + hub_edges + random_edges + random_edges[:10]

    component = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component[src] | component[dst]
        component.update(dict.fromkeys(merged, merged))
    roots = [
        (node, min(nodes)) for node, nodes in component.items() if node != min(nodes)
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "a long, b long"), "a", "b"), roots
    )


@pytest.mark.parametrize("narrow", [3, 64])
def test_frequent_itemsets_are_exact_for_narrow_and_wide_baskets(spark, rng, narrow):
    baskets = [rng.sample(range(9), rng.randint(1, 5)) for _ in range(60)]
    baskets += [rng.sample(range(24), size) for size in (9, 12, 12, 16, 24)]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]

    itemset_dfs = frequent_itemsets(
        create_df(spark, rows, "basket long, item long"), 3, 4, narrow
    )
    for size, itemset_df in zip(range(1, 5), itemset_dfs, strict=True):
        counts = Counter(
            subset for items in baskets for subset in combinations(sorted(items), size)
        )
        assert_same_rows(
            itemset_df, [(*items, n) for items, n in counts.items() if n >= 3]
        )


def test_frequent_itemsets_avoids_pair_explosion_on_huge_baskets(spark):
    huge_df = spark.range(400_000).selectExpr("id % 2 AS basket", "id div 2 AS item")
    baskets_df = huge_df.union(
        create_df(spark, [(2, 7), (2, 8)], "basket long, item long")
    )
    _, pairs_df = frequent_itemsets(baskets_df, min_baskets=3, max_size=2)
    assert_same_rows(pairs_df, [(7, 8, 3)])


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_totals_accumulate_across_partitions(cluster, rng, groups):
    rows = [
        (rng.choice(SKEWED_KEYS), number, rng.randint(-5, 9)) for number in range(500)
    ]
    expected, values_by_group = [], defaultdict(list)
    for key, number, value in reversed(rows):
        values = values_by_group[key if groups else "all"]
        values.append(value)
        expected.append((key, number, value, len(values), sum(values)))

    totals = {"position": F.lit(1), "so_far": F.col("value")}
    df = create_df(cluster, rows, "key long, number long, value long")
    assert_same_rows(
        with_running_totals(df, groups, [F.desc("number")], totals), expected
    )


def test_top_n_per_group_handles_large_and_small_groups(cluster):
    rows = [(1, number) for number in range(5000)] + [(None, 7), (None, 3)]
    top_df = top_n_per_group(
        create_df(cluster, rows, "key long, number long"), ["key"], ["number"], 1200
    )
    expected = [(1, number, number + 1) for number in range(1200)] + [
        (None, 3, 1),
        (None, 7, 2),
    ]
    assert_same_rows(top_df, expected)


def test_stratified_sample_fills_quotas_and_ignores_row_order(spark, cluster, rng):
    sizes = {"one": 1, "ten": 10, "eleven": 11, None: 47, "large": 3000}
    rows = [
        (name, rng.choice([n, n, None]))
        for name, size in sizes.items()
        for n in range(size)
    ]

    def draw_sample(session, input_rows, seed):
        population_df = create_df(session, input_rows, "stratum string, value long")
        return stratified_sample(population_df, ["stratum"], 10, seed).collect()

    sample = draw_sample(spark, rows, seed=1)
    quotas = {name: ceil(size / 10) for name, size in sizes.items()}
    assert Counter(row.stratum for row in sample) == quotas
    assert all(row.weight == sizes[row.stratum] / quotas[row.stratum] for row in sample)
    assert Counter(row[:2] for row in sample) <= Counter(rows)
    assert_same_rows(draw_sample(cluster, rows[::-1], seed=1), sample)
    assert Counter(draw_sample(spark, rows, seed=2)) != Counter(sample)


def test_stratified_sample_is_unchanged_by_insufficient_oversampling(spark):
    df = spark.range(3000).selectExpr("id % 300 AS stratum", "id AS value")
    margin_df, no_margin_df = (
        stratified_sample(df, ["stratum"], 10, 0, margin) for margin in (32, 0)
    )
    assert margin_df.count() == 300
    assert_same_rows(no_margin_df, margin_df)


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(60_000).selectExpr(
        "0 AS stratum", "if(id % 3 = 0, -1, id) AS value"
    )
    n_duplicates = (
        stratified_sample(df, ["stratum"], 100, seed=0).where("value = -1").count()
    )
    # Expect 200 duplicates among the 600 sampled rows, with a standard deviation of 11.5.
    assert 160 < n_duplicates < 240


def test_explode_range_spans_chunk_boundaries(cluster):
    limits = [1, 6, 7, 8, 30]
    df = create_df(cluster, [(limit,) for limit in limits], "n long")
    expected = [(limit, number + 1) for limit in limits for number in range(limit)]
    assert_same_rows(explode_range(df, "n", "number", chunk=7), expected)


def test_fill_missing_days_covers_full_date_range_for_every_key(spark):
    rows = [("a", day(1), 5), (None, day(3), 6)]
    gap_rows = [
        ("a", day(2), None),
        ("a", day(3), None),
        (None, day(1), None),
        (None, day(2), None),
    ]
    series_df = create_df(spark, rows, "key string, day date, value long")
    assert_same_rows(fill_missing_days(series_df, ["key"], "day"), rows + gap_rows)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [(1, None, 9, "a"), (1, 2, 1, "b"), (1, 2, 2, None), (None, None, 1, "c")]
    df = create_df(spark, rows * 2, "key long, time long, number long, value string")
    assert_same_rows(get_latest_per_key(df, ["key"], ["time", "number"]), rows[2:])


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(
        spark, [(1, "a"), (None, "b"), (2, "c")], "key long, name string"
    )
    right_df = create_df(spark, [(1, 10), (None, 20)], "key long, value long")
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"]), [(1, "a", 10), (None, "b", 20)]
    )
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"], "left_anti"), [(2, "c")]
    )
