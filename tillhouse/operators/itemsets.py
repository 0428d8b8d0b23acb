"""Exact frequent itemset mining for baskets of any size.

Itemsets grow one item at a time (Eclat; Zaki, 2000): two frequent itemsets in the same basket that
differ only in their last item produce a candidate that is one item longer. The rows that share a
basket and a prefix (all but the last item) are called a *group* here.

Narrow groups have few items and are paired with a self-join. A wide group, such as a shared account
in a busy second, would produce a quadratic number of pairs, nearly all below the minimum support.
It is pruned first with the prefix filter used in set-similarity joins (Chaudhuri, Ganti and
Kaushik, 2006): each item is excluded from its `min_baskets - 1` widest groups. A frequent pair
still co-occurs in at least one group, and its other co-occurrences are then looked up by key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sequences import spread
from tillhouse.session import materialize

MAX_NARROW_GROUP_SIZE = 64


def item_columns(size: int) -> list[str]:
    """Return the column names for an itemset of the given size, in ascending item order."""
    return [f"item_{position}" for position in range(1, size + 1)]


def _narrow_pairs(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Generate item pairs with a self-join; groups must be narrow to keep the fan-out small."""
    left, right = (
        members.select(*group_cols, F.col("item").alias(name)) for name in "ab"
    )
    return left.join(right, group_cols).where(F.col("a") < F.col("b"))


def _tiled_pairs(
    members: DataFrame, group_cols: Sequence[str], tile_size: int
) -> DataFrame:
    """Generate item pairs for wide groups in parallel, from tiles of about `tile_size` items."""
    tile_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    tiles = materialize(
        members.join(materialize(tile_counts), group_cols)
        .groupBy(*group_cols, F.pmod(F.xxhash64("item"), "n_tiles").alias("tile"))
        .agg(F.collect_list("item").alias("items"))
    )
    replicated_tiles = tiles.select(
        *group_cols,
        F.col("items").alias("others"),
        F.col("tile").alias("other_tile"),
        F.explode(F.sequence(F.lit(0).cast("long"), "tile")).alias("tile"),
    )
    return (
        spread(replicated_tiles, *group_cols, "tile")
        .join(tiles, [*group_cols, "tile"])
        .withColumn("x", F.explode("items"))
        .withColumn("y", F.explode("others"))
        .where((F.col("tile") < F.col("other_tile")) | (F.col("x") < F.col("y")))
        .select(
            *group_cols, F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
        )
    )


def _find_wide_groups(
    members: DataFrame, group_cols: Sequence[str], max_narrow_size: int
) -> DataFrame | None:
    group_sizes = members.groupBy(*group_cols).agg(F.count("*").alias("width"))
    wide_groups = materialize(group_sizes.where(F.col("width") > max_narrow_size))
    return None if wide_groups.isEmpty() else wide_groups


def _pruned_pairs(
    members: DataFrame,
    wide_groups: DataFrame,
    basket_cols: Sequence[str],
    prefix_cols: Sequence[str],
    min_baskets: int,
    max_narrow_size: int,
    counts_only: bool,
) -> DataFrame:
    """Return all co-occurrences of items a < b in a group; infrequent pairs may be omitted.

    With `counts_only`, rows are aggregated into `n_baskets` counts and have no basket columns.
    """

    def maybe_aggregate(pairs: DataFrame) -> DataFrame:
        if not counts_only:
            return pairs
        return pairs.groupBy(*prefix_cols, "a", "b").agg(
            F.count("*").alias("n_baskets")
        )

    group_cols = [*basket_cols, *prefix_cols]
    wide_members = materialize(members.join(wide_groups, group_cols))
    width_window = Window.partitionBy(*prefix_cols, "item").orderBy(
        F.desc("width"), *basket_cols
    )
    # Spark pushes a limit this small below the shuffle, so a common item does not cause skew.
    excluded = materialize(
        wide_members.withColumn("place", F.row_number().over(width_window))
        .where(F.col("place") < min_baskets)
        .select(*group_cols, "item")
    )
    included = wide_members.join(excluded, [*group_cols, "item"], "left_anti")
    narrow_pairs = _narrow_pairs(
        members.join(wide_groups, group_cols, "left_anti"), group_cols
    )
    initial_pairs = materialize(
        maybe_aggregate(
            narrow_pairs.unionByName(
                _tiled_pairs(included, group_cols, max_narrow_size)
            )
        )
    )
    candidates = (
        initial_pairs.drop("n_baskets")
        if counts_only
        else initial_pairs.select(*prefix_cols, "a", "b").distinct()
    )

    def recover_pairs(excluded_col: str, other_col: str) -> DataFrame:
        return candidates.join(
            excluded.withColumnRenamed("item", excluded_col),
            [*prefix_cols, excluded_col],
        ).join(
            wide_members.select(*group_cols, F.col("item").alias(other_col)),
            [*group_cols, other_col],
            "left_semi",
        )

    return initial_pairs.unionByName(
        maybe_aggregate(
            recover_pairs("a", "b").unionByName(recover_pairs("b", "a")).distinct()
        )
    )


def frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    max_narrow_size: int = MAX_NARROW_GROUP_SIZE,
) -> Iterator[DataFrame]:
    """Yield the itemsets found in at least `min_baskets` baskets, for sizes 1 to `max_size`.

    `basket_items` has distinct rows of an `item` and its basket key columns, and is scanned more
    than once. Each result has the `item_columns` for its size and `n_baskets`. `max_narrow_size`
    affects only performance.
    """
    basket_cols = basket_items.drop("item").columns
    occurrences = basket_items.withColumnRenamed("item", "item_1")
    has_wide_groups = True
    for size in range(1, max_size + 1):
        *prefix_cols, last_col = item_cols = item_columns(size)
        support = (
            F.sum("n_baskets") if "n_baskets" in occurrences.columns else F.count("*")
        )
        counts = occurrences.groupBy(*item_cols).agg(support.alias("n_baskets"))
        frequent = counts.where(F.col("n_baskets") >= min_baskets)
        if size == max_size:
            yield frequent
            return
        # Nearly every single item is frequent, so pruning with a join only pays off from size 2.
        if prefix_cols:
            frequent = materialize(frequent)
            occurrences = occurrences.join(frequent, item_cols, "left_semi")
        yield frequent

        members = occurrences.withColumnRenamed(last_col, "item")
        group_cols = [*basket_cols, *prefix_cols]
        is_last_expansion = size + 1 == max_size
        # Groups only shrink from one size to the next, so stop checking once none are wide.
        wide_groups = (
            _find_wide_groups(members, group_cols, max_narrow_size)
            if has_wide_groups
            else None
        )
        if has_wide_groups := wide_groups is not None:
            pairs = _pruned_pairs(
                members,
                wide_groups,
                basket_cols,
                prefix_cols,
                min_baskets,
                max_narrow_size,
                is_last_expansion,
            )
        else:
            pairs = _narrow_pairs(members, group_cols)
        occurrences = pairs.withColumnsRenamed({"a": last_col, "b": f"item_{size + 1}"})
        if not is_last_expansion:
            occurrences = materialize(occurrences)
