"""Market basket queries that run on a raw data directory or a lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.baskets import affinity
from tillhouse.plans.shop import open_shop


def _load_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.get_basket_lines(open_shop(spark, data_dir).sales)


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their lift."""
    return affinity.find_product_pairs(_load_basket_lines(spark, data_dir))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of three to five products bought in the same basket."""
    return affinity.find_frequent_itemsets(_load_basket_lines(spark, data_dir))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return affinity.find_product_groups(_load_basket_lines(spark, data_dir))
