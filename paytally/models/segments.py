"""Cluster senders by transaction count, distinct receiver count and mean amount."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log1p, stddev_pop, struct

from paytally.operators.mart import aggregate_by_account
from paytally.storage.shared import checkpoint_reliably

SENDER_FEATURE_COLUMNS = ["cnt_transactions", "cnt_receivers", "mean_dollars"]


def compute_sender_features(payments: DataFrame) -> DataFrame:
    """Compute each sender's row count, distinct receiver count and mean absolute dollar amount.

    Rows with a null dollar amount are ignored.
    """
    abs_payments = payments.dropna(subset=["amount_dollars"]).withColumn(
        "amount_dollars", F.abs("amount_dollars")
    )
    return (
        aggregate_by_account(
            abs_payments, [F.col("account_number_from").alias("account_number")]
        )
        .groupBy("account_number")
        .agg(
            F.sum("row_count").alias("cnt_transactions"),
            count("account").alias("cnt_receivers"),
            (F.sum("dollars").cast("double") / F.sum("row_count")).alias(
                "mean_dollars"
            ),
        )
    )


def segment_senders(
    payments: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return sender features with a ``segment`` from k-means on the standardized log features."""
    features = checkpoint_reliably(compute_sender_features(payments))
    log_cols = [log1p(name) for name in SENDER_FEATURE_COLUMNS]
    stats = features.select(
        *[struct(avg(col), stddev_pop(col)) for col in log_cols]
    ).first()
    scaled_cols = [
        (col - mean) / stddev for col, (mean, stddev) in zip(log_cols, stats) if stddev
    ]
    if not scaled_cols:
        return features.withColumn("segment", lit(0))

    vectors = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
