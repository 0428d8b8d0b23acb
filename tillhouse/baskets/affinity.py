"""Product pairs, frequent itemsets and co-purchase groups, computed from `get_basket_lines`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_itemsets, item_columns
from tillhouse.plans.cleaning import filter_timestamped_sales
from tillhouse.session import materialize

_BASKET_KEYS = ["customer_id", "sale_time"]


def get_basket_lines(sales_df: DataFrame) -> DataFrame:
    """Return the distinct products in each basket, keyed by customer and exact sale timestamp."""
    valid_df = sales_df.where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return (
        filter_timestamped_sales(valid_df)
        .select(*_BASKET_KEYS, "product_id")
        .distinct()
    )


def _materialize_basket_items(lines_df: DataFrame) -> DataFrame:
    return materialize(
        lines_df.select(*_BASKET_KEYS, F.col("product_id").alias("item"))
    )


def _count_pairs(items_df: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs in at least `min_baskets` baskets, with per-product and joint support counts."""
    item_counts_df, pair_counts_df = frequent_itemsets(
        items_df, min_baskets, max_size=2
    )
    item_counts_df = materialize(item_counts_df)
    return (
        pair_counts_df.toDF("product_a", "product_b", "n_both")
        .join(item_counts_df.toDF("product_a", "n_a"), "product_a")
        .join(item_counts_df.toDF("product_b", "n_b"), "product_b")
        .select("product_a", "product_b", "n_both", "n_a", "n_b")
    )


def find_product_pairs(lines_df: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return co-purchased pairs with their `lift`, the ratio of observed to expected co-occurrence."""
    items_df = _materialize_basket_items(lines_df)
    n_baskets = items_df.agg(F.count_distinct(*_BASKET_KEYS).cast("double")).scalar()
    lift = F.col("n_both") * n_baskets / (F.col("n_a").cast("double") * F.col("n_b"))
    return _count_pairs(items_df, min_baskets).withColumn("lift", lift)


def find_frequent_itemsets(
    lines_df: DataFrame, min_baskets: int = 5, min_size: int = 3, max_size: int = 5
) -> DataFrame:
    """Return itemsets found in at least `min_baskets` baskets, as comma-separated product IDs."""
    itemsets_by_size = frequent_itemsets(
        _materialize_basket_items(lines_df), min_baskets, max_size
    )
    bundle_dfs = [
        itemsets_df.select(
            F.concat_ws(",", *item_columns(size)).alias("bundle"),
            F.lit(size).alias("n_products"),
            "n_baskets",
        )
        for size, itemsets_df in enumerate(itemsets_by_size, start=1)
        if size >= min_size
    ]
    return reduce(DataFrame.unionByName, bundle_dfs)


def find_product_groups(
    lines_df: DataFrame, min_baskets: int = 3, max_inverse_jaccard: int = 40
) -> DataFrame:
    """Group products into connected components, each identified by its smallest product ID.

    Two products share an edge if they co-occur in at least `min_baskets` baskets and the Jaccard
    similarity of their basket sets is at least `1 / max_inverse_jaccard`.
    """
    items_df = _materialize_basket_items(lines_df)
    union_count = F.col("n_a") + F.col("n_b") - F.col("n_both")
    edges_df = _count_pairs(items_df, min_baskets).where(
        max_inverse_jaccard * F.col("n_both") >= union_count
    )
    members_df = connected_components(edges_df, "product_a", "product_b").toDF(
        "product_id", "group_id"
    )
    non_root_counts_df = materialize(members_df.groupBy("group_id").count())
    return (
        items_df.select(F.col("item").alias("product_id"))
        .distinct()
        .join(members_df, "product_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
        .join(non_root_counts_df, "group_id", "left")
        .select(
            "product_id", "group_id", (F.zeroifnull("count") + 1).alias("group_size")
        )
    )
