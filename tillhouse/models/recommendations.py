"""Recommend the products that each customer is most likely to buy next for the first time.

A product's score is its share of all buyers, plus a bonus for each of the customer's products
that is frequently bought with it. A product without a bonus cannot outrank the most popular ones
the customer has not bought, so scoring only those and the ones with a bonus gives the exact top N.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.baskets.affinity import get_basket_lines, find_product_pairs
from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ranking import with_row_number
from tillhouse.operators.sequences import explode_range, repartition_by_row_count
from tillhouse.plans.cleaning import filter_dated_sales, filter_priced_products
from tillhouse.plans.product_days import sales_period
from tillhouse.session import materialize, run_concurrently

# Standard association rule thresholds. Lift is how many times more often two products share a
# checkout than by chance; confidence is the share of a product's checkouts that contain the other.
_MIN_LIFT = 3.0
_MIN_CONFIDENCE = 0.01
# The weight of a customer's own purchases relative to popularity. It reaches half of its full
# value at `_SHRINKAGE_COUNT` purchases.
_AFFINITY_WEIGHT = 0.5
_SHRINKAGE_COUNT = 5

# A customer with more products, such as a shared guest account, is scored across many tasks.
_MAX_PRODUCTS_IN_A_TASK = 20_000

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_ASSOCIATION_COLUMNS = ["n_both", "n_buyers", "companion"]


def _confidence() -> Column:
    return F.col("n_both") / F.col("n_checkouts")


def _find_co_purchases(basket_lines: DataFrame) -> DataFrame:
    """Return association rules: `companion` is in `n_both` of the `n_checkouts` of `product_id`."""
    directions = [
        F.struct(
            F.col(f"product_{antecedent}").alias("product_id"),
            F.col(f"product_{consequent}").alias("companion"),
            "n_both",
            F.col(f"n_{antecedent}").alias("n_checkouts"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    pairs = find_product_pairs(basket_lines).where(F.col("lift") >= _MIN_LIFT)
    rules = pairs.select(F.inline(F.array(*directions)))
    return materialize(rules.where(_confidence() >= _MIN_CONFIDENCE))


def _popularity(n_train_pairs: int) -> Column:
    return F.col("n_buyers") / max(n_train_pairs, 1)


def _rank_by_popularity(train_pairs: DataFrame, n_train_pairs: int) -> DataFrame:
    """Return each product's rank (`position`) and share of all first purchases (`popularity`)."""
    buyer_counts = train_pairs.groupBy("product_id").agg(F.count("*").alias("n_buyers"))
    ranked = with_row_number(buyer_counts, [], [F.desc("n_buyers"), "product_id"])
    return materialize(ranked.withColumn("popularity", _popularity(n_train_pairs)))


def _build_buyer_profiles(
    train_pairs: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Compute each customer's per-purchase `weight` and cutoff in the popularity ranking.

    The first `depth` ranks include `top_n` products that the customer has not bought, so the
    popularity at that rank, `floor`, is a lower bound on the score of any recommendation.
    """
    customer_stats = train_pairs.groupBy("customer_id").agg(
        F.count("*").alias("n_products"),
        (_AFFINITY_WEIGHT / (F.sum("n_before") + _SHRINKAGE_COUNT)).alias("weight"),
    )
    within_max_depth = F.col("position") <= F.col("n_products") + top_n
    min_scores = ranking.select("position", "popularity").toDF("depth", "floor")
    return materialize(
        train_pairs.join(materialize(customer_stats), "customer_id")
        .join(ranking, "product_id")
        .groupBy("customer_id", "weight", "n_products")
        .agg((F.count_if(within_max_depth) + top_n).alias("depth"))
        .join(min_scores, "depth", "left")
    )


def _collect_associations(rules: DataFrame, ranking: DataFrame) -> DataFrame:
    """Collect each product's rules into parallel `companion`, `n_both` and `n_buyers` arrays."""
    buyer_counts = ranking.select(F.col("product_id").alias("companion"), "n_buyers")
    return materialize(
        rules.join(buyer_counts, "companion")
        .groupBy("product_id", "n_checkouts")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_ASSOCIATION_COLUMNS))).alias("leads")
        )
        .select(
            "product_id",
            "n_checkouts",
            *(f"leads.{name}" for name in _ASSOCIATION_COLUMNS),
        )
    )


def _build_scoring_inputs(
    interactions: DataFrame,
    profiles: DataFrame,
    ranking: DataFrame,
    associations: DataFrame,
) -> DataFrame:
    """Attach associations to training purchases, then union test purchases and popular products."""
    popular = explode_range(profiles, "depth", "position").join(ranking, "position")
    popular_fields = {
        "companion": "product_id",
        "n_both": F.lit(0).cast("long"),
        "n_buyers": "n_buyers",
    }
    popular_arrays = [
        F.array(value).alias(name) for name, value in popular_fields.items()
    ]
    return (
        interactions.where(F.col("n_before") > 0)
        .join(associations, "product_id", "left")
        .unionByName(
            interactions.where(F.col("n_before") == 0), allowMissingColumns=True
        )
        .unionByName(
            popular.select("customer_id", *popular_arrays), allowMissingColumns=True
        )
    )


def _score_candidates(
    scoring_inputs: DataFrame, profiles: DataFrame, n_train_pairs: int
) -> DataFrame:
    """Return each customer's candidate products with their `score` and `hit` flag.

    Purchases and candidates share one aggregation, which both excludes products already bought
    and flags the hits. A null appended to each `companion` array represents the purchase itself.
    """
    padded = F.concat(F.coalesce("companion", F.array()), F.array(F.lit(None)))
    counts = (
        F.coalesce(name, F.array()).alias(name) for name in ("n_both", "n_buyers")
    )
    exploded = F.inline(F.arrays_zip(padded.alias("companion"), *counts))
    bonus = F.col("weight") * F.col("n_before") * _confidence()
    return (
        scoring_inputs.join(profiles, "customer_id")
        .select(
            *_CUSTOMER_PRODUCT_KEY,
            "n_before",
            "n_checkouts",
            "weight",
            "floor",
            exploded,
        )
        .groupBy(
            "customer_id", F.coalesce("companion", "product_id").alias("product_id")
        )
        .agg(
            F.sum(F.zeroifnull(bonus)).alias("bonus"),
            F.zeroifnull(F.max("floor")).alias("floor"),
            F.max("n_buyers").alias("n_buyers"),
            F.max(F.when(F.isnull("companion"), F.col("n_before"))).alias("n_before"),
        )
        .where(F.col("n_buyers").isNotNull() & (F.zeroifnull("n_before") == 0))
        .withColumn("score", _popularity(n_train_pairs) + F.col("bonus"))
        .where(F.col("score") >= F.col("floor"))
        .select(*_CUSTOMER_PRODUCT_KEY, "score", F.isnotnull("n_before").alias("hit"))
    )


def _filter_known_keys(sales: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    """Keep sales whose `key` is in `dimension`, without shuffling them if few keys are unknown."""
    unknown_keys = materialize(
        sales.select(key).distinct().join(dimension, key, "left_anti")
    )
    return sales.where(F.col(key).isNotNull()).join(
        broadcast_if_small(unknown_keys), key, "left_anti"
    )


def recommend_products(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    top_n: int = 10,
    test_days: int = 14,
) -> DataFrame:
    """Recommend products, holding out the last `test_days`; `hit` flags a holdout purchase."""
    is_train = F.datediff(sales_period(sales)[1], SALE_DATE_COL) >= test_days
    priced_sales = _filter_known_keys(
        sales, "product_id", filter_priced_products(products)
    )
    purchases = filter_dated_sales(
        _filter_known_keys(priced_sales, "customer_id", customers)
    )

    def aggregate_purchases() -> tuple[DataFrame, DataFrame, DataFrame, int]:
        interactions = materialize(
            purchases.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
                F.count_if(is_train).alias("n_before")
            )
        )
        train_pairs = interactions.where(F.col("n_before") > 0)
        n_train_pairs = train_pairs.count()
        ranking = _rank_by_popularity(train_pairs, n_train_pairs)
        return (
            interactions,
            _build_buyer_profiles(train_pairs, ranking, top_n),
            ranking,
            n_train_pairs,
        )

    (interactions, profiles, ranking, n_train_pairs), rules = run_concurrently(
        sales.sparkSession,
        aggregate_purchases,
        lambda: _find_co_purchases(get_basket_lines(purchases.where(is_train))),
    )
    associations = _collect_associations(rules, ranking)
    rule_counts = associations.select(
        "product_id", F.size("companion").alias("size")
    ).join(ranking, "product_id")
    n_association_rows = (
        rule_counts.agg(F.sum(F.col("size") * F.col("n_buyers"))).first()[0] or 0
    )
    n_rows = n_association_rows + interactions.count() + top_n * profiles.count()

    def select_top_candidates(
        scoring_inputs: DataFrame, buyer_profiles: DataFrame
    ) -> DataFrame:
        rank_window = Window.partitionBy("customer_id").orderBy(
            F.desc("score"), "product_id"
        )
        return (
            _score_candidates(scoring_inputs, buyer_profiles, n_train_pairs)
            .withColumn("position", F.row_number().over(rank_window))
            .where(F.col("position") <= top_n)
            .select("customer_id", "position", "product_id", "score", "hit")
        )

    # After a single shuffle by customer, associations are exploded, summed and ranked in one task.
    is_skewed = F.col("n_products") > _MAX_PRODUCTS_IN_A_TASK
    regular = profiles.where(~is_skewed)
    skewed = profiles.where(is_skewed)
    skewed_ids = broadcast_if_small(skewed.select("customer_id"))
    regular_inputs = _build_scoring_inputs(
        interactions.join(skewed_ids, "customer_id", "left_anti"),
        regular,
        ranking,
        associations,
    )
    skewed_inputs = _build_scoring_inputs(
        interactions.join(skewed_ids, "customer_id", "left_semi"),
        skewed,
        ranking,
        associations,
    )
    copartitioned = (
        repartition_by_row_count(df, n_rows, "customer_id")
        for df in (regular_inputs, regular)
    )
    return (
        select_top_candidates(*copartitioned)
        if skewed.isEmpty()
        else select_top_candidates(*copartitioned).union(
            select_top_candidates(skewed_inputs, skewed)
        )
    )
