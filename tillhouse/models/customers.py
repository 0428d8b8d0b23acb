"""Customer segmentation and repeat purchase prediction."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.functions.pricing import round_money
from tillhouse.models.classifier import fit_probability_model
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.plans.product_days import sales_period
from tillhouse.session import materialize


def cluster_customers(
    rfm_metrics: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Run k-means on the log-transformed, standardised output of `compute_rfm_metrics`."""
    rfm = rfm_metrics.select("customer_id", "recency_days", "frequency", "monetary")
    monetary = F.greatest(round_money("monetary"), F.lit(0.0))
    features = [F.log1p("recency_days"), F.log1p("frequency"), F.log1p(monetary)]
    n_rows, *stats = rfm.agg(
        F.count("*"), *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    if not n_rows:
        return rfm.withColumn("cluster_id", F.lit(0))
    scaled = [
        (col - mean) / sd if sd else F.lit(0.0)
        for col, (mean, sd) in zip(features, stats)
    ]
    training = rfm.withColumn("features", array_to_vector(F.array(*scaled)))
    # The default solver can fail if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=n_clusters, seed=seed, maxIter=100, solver="row", predictionCol="cluster_id"
    )
    return kmeans.fit(training).transform(training).drop("features")


def _build_purchase_features(
    sales: DataFrame, customers: DataFrame, period_days: int
) -> DataFrame:
    """Build per-customer features as of the start of each of the last two periods.

    `periods_back` is 1 for the last period and 2 for the one before it.
    """
    _, last_day = sales_period(sales)
    cutoff = F.date_sub(last_day, F.col("periods_back") * period_days - 1)
    age = F.col("age")
    purchase_days = (
        filter_dated_sales(sales)
        .select("customer_id", SALE_DATE_COL)
        .distinct()
        .withColumn("periods_back", F.explode(F.lit([1, 2])))
        .withColumn("age", F.datediff(cutoff, SALE_DATE_COL))
    )
    return (
        purchase_days.groupBy("customer_id", "periods_back")
        .agg(
            F.max(F.when(age > 0, F.col(SALE_DATE_COL))).alias("last_purchase_date"),
            F.min(F.when(age > 0, age)).alias("recency"),
            F.max(age).alias("tenure"),
            F.count_if(age > 0).alias("n_days"),
            F.count_if(age.between(1, period_days)).alias("n_last_period"),
            F.count_if(age.between(1, 2 * period_days)).alias("n_last_two_periods"),
            F.bool_or(age.between(1 - period_days, 0)).alias("bought_again"),
        )
        .where(F.col("n_days") > 0)
        .join(customers, "customer_id", "left_semi")
    )


def predict_repeat_purchases(
    sales: DataFrame, customers: DataFrame, period_days: int = 14
) -> DataFrame:
    """Predict each existing customer's purchase probability for the last `period_days` of sales.

    The model is trained on features and labels from one period earlier, which prevents leakage
    from the prediction period.
    """
    examples = materialize(_build_purchase_features(sales, customers, period_days))
    purchase_rate = F.col("n_days") / (F.col("tenure") + period_days)
    active_purchase_rate = F.col("n_days") / (
        F.col("tenure") - F.col("recency") + period_days
    )
    missed_purchases = F.col("recency") * active_purchase_rate
    features = [
        F.log(purchase_rate),
        F.log("recency"),
        missed_purchases,
        F.log1p(missed_purchases),
        F.log1p("n_last_period"),
        F.log1p("n_last_two_periods"),
    ]
    probability = fit_probability_model(
        examples.where("periods_back = 2"), features, "bought_again"
    )
    return examples.where("periods_back = 1").select(
        "customer_id",
        "last_purchase_date",
        "bought_again",
        probability.alias("probability"),
    )
