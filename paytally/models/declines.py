"""Predict the probability that a payment is declined from features known at initiation.

Fits a logistic regression on transaction type, time of day, currency/country pair and amount
relative to the currency's average. All features are discrete, so one pass aggregates the training
payments into counts per combination, and the optimizer iterates over those counts only.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    floor,
    hour,
    lit,
    log1p,
)

from paytally.functions.ordering import nulls_last
from paytally.functions.times import day_of
from paytally.operators.dollars import has_real_sender
from paytally.operators.joins import join_lookup
from paytally.operators.rows import first_per_key
from paytally.schemas import DECLINED, DONE, TRANSACTION_KEY
from paytally.storage.shared import checkpoint_reliably

_DETAIL_COLUMNS = ["currency_code", "country", "transaction_type", "amount"]
_FEATURE_COLUMNS = ["transaction_type", "time_of_day", "place", "size"]
_HOURS_PER_BUCKET = 3
_SIZE_BUCKET_WIDTH = 0.25

# The L2 penalty on the summed log loss; it only matters for rare feature values.
_REGULARIZATION = 3.0


def _label_payments(transactions: DataFrame, train_before: date) -> DataFrame:
    finalized = transactions.filter(
        col("status").isin(DONE, DECLINED) & has_real_sender()
    )
    labelled = finalized.dropna(subset=TRANSACTION_KEY).select(
        *TRANSACTION_KEY,
        *_DETAIL_COLUMNS,
        (col("status") == DECLINED).alias("declined")
    )
    order_by = ["transaction_dt", *nulls_last(*_DETAIL_COLUMNS)]
    payments = first_per_key(
        labelled, ["operation_id"], order_by, declined=bool_or("declined")
    )
    return payments.withColumns(
        {
            "is_training": day_of("transaction_dt") < train_before,
            "log_amount": log1p(F.abs("amount")),
        }
    )


def _with_features(payments: DataFrame) -> DataFrame:
    training = payments.filter("is_training")
    avg_log_amounts = checkpoint_reliably(
        training.groupBy("currency_code").agg(avg("log_amount").alias("usual"))
    )
    centered_log_amount = coalesce(col("log_amount") - col("usual"), lit(0.0))
    return join_lookup(
        payments, avg_log_amounts, ["currency_code"], "left"
    ).withColumns(
        {
            "time_of_day": floor(hour("transaction_dt") / _HOURS_PER_BUCKET).cast(
                "string"
            ),
            "place": concat_ws("/", "currency_code", "country"),
            "size": F.round(centered_log_amount / _SIZE_BUCKET_WIDTH)
            * _SIZE_BUCKET_WIDTH,
        }
    )


def predict_decline_risk(transactions: DataFrame, train_before: date) -> DataFrame:
    """Score the decline risk of every completed or declined payment from a real sender.

    Returns ``operation_id``, ``is_training``, ``declined`` and ``risk``. The model is trained on
    payments that first reached a final status before ``train_before``. If the training set does
    not contain both classes, every payment is assigned the smoothed training decline rate.
    """
    payments = _with_features(
        checkpoint_reliably(_label_payments(transactions, train_before))
    )
    label = col("declined").cast("double").alias("label")
    training_counts = checkpoint_reliably(
        payments.filter("is_training").groupBy(*_FEATURE_COLUMNS, label).count()
    )
    label_counts = dict(training_counts.groupBy("label").agg(F.sum("count")).collect())
    num_samples = sum(label_counts.values())

    if len(label_counts) < 2:
        scored = payments.withColumn(
            "risk", lit((label_counts.get(1.0, 0) + 1) / (num_samples + 2))
        )
    else:
        hasher = FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=2**14
        )
        model = LogisticRegression(
            weightCol="count",
            regParam=_REGULARIZATION / num_samples,
            standardization=False,
            tol=1e-4,
        ).fit(hasher.transform(training_counts))
        risk = vector_to_array("probability")[1]
        scored = model.transform(hasher.transform(payments)).withColumn("risk", risk)
    return scored.select("operation_id", "is_training", "declined", "risk")
