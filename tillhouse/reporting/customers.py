"""Customer RFM (recency, frequency, monetary) scoring and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL, week_start
from tillhouse.functions.pricing import round_money
from tillhouse.operators.ranking import with_running_totals
from tillhouse.session import materialize

NUM_SCORE_BINS = 5


def compute_rfm_metrics(silver_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute `recency_days`, `frequency` (distinct days) and `monetary` for each known buyer.

    Recency is relative to the latest sale date among these customers.
    """
    buyers = materialize(
        silver_sales.where(F.col(SALE_DATE_COL).isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(SALE_DATE_COL).alias("last_day"),
            F.count_distinct(SALE_DATE_COL).alias("frequency"),
            F.zeroifnull(F.sum("total_sale_amount")).alias("monetary"),
        )
        .join(customers.select("customer_id", "segment"), "customer_id")
    )
    reference_day = F.lit(buyers.agg(F.max(F.unix_date("last_day"))).first()[0]).cast(
        "long"
    )
    return buyers.select(
        "customer_id",
        "segment",
        (reference_day - F.unix_date("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def _compute_score_thresholds(
    df: DataFrame, metrics: dict[str, Column]
) -> dict[str, list[float]]:
    """Return each metric's four quintile thresholds, which a row must exceed to score 2 to 5."""
    value_counts = (
        df.select(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    cumulative_counts = with_running_totals(
        value_counts, ["merit"], ["value"], {"at_most": F.col("count")}
    )
    n_rows = df.count()
    thresholds = [
        F.min(
            F.when(
                NUM_SCORE_BINS * F.col("at_most") >= quintile * n_rows, F.col("value")
            )
        )
        for quintile in range(1, NUM_SCORE_BINS)
    ]
    return dict(cumulative_counts.groupBy("merit").agg(F.array(*thresholds)).collect())


def with_rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Add recency, frequency and monetary quintile scores from 1 (worst) to 5 (best).

    Ties get the same score. Exact thresholds are computed first, so each score only takes four
    comparisons. `rfm_df` is read several times.
    """
    metrics = {
        "r_score": -F.col("recency_days").cast("double"),
        "f_score": F.col("frequency").cast("double"),
        "m_score": round_money("monetary"),
    }
    thresholds = _compute_score_thresholds(rfm_df, metrics)
    return rfm_df.withColumns(
        {
            name: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(name, [])
                ),
                F.lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def cohort_retention(silver_sales: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by their first purchase week."""
    customer_weeks = (
        silver_sales.where(
            F.col(SALE_DATE_COL).isNotNull() & F.col("customer_id").isNotNull()
        )
        .groupBy("customer_id", week_start(SALE_DATE_COL).alias("week"))
        .agg(F.sum("total_sale_amount").alias("revenue"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_activity = materialize(
        customer_weeks.groupBy("cohort_week", "week").agg(
            F.count("*").alias("n_active"), F.sum("revenue").alias("revenue")
        )
    )
    week_starts = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    all_weeks = (
        cohort_activity.where(F.col("week") == F.col("cohort_week"))
        .withColumn("last_week", cohort_activity.agg(F.max("week")).scalar())
        .select(
            "cohort_week",
            F.col("n_active").alias("cohort_size"),
            F.explode(week_starts).alias("week"),
        )
    )
    return (
        all_weeks.join(cohort_activity, ["cohort_week", "week"], "left")
        .fillna(0, ["n_active", "revenue"])
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("long").alias("weeks_since"),
            "cohort_size",
            "n_active",
            (F.col("n_active") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )
