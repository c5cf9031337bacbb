"""Queries for forecasting, scoring and segmentation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally.models.declines import predict_decline_risk
from paytally.models.forecast import forecast_volume
from paytally.models.outliers import find_outlier_payments
from paytally.models.segments import segment_senders
from paytally.operators.dollars import convert_to_dollars
from paytally.queries.defaults import FORECAST_START, SCORING_START
from paytally.queries.dollars import COMPLETED_SQL
from paytally.schemas import TRANSACTION_KEY
from paytally.sources.inputs import Inputs


def daily_volume_forecast(
    spark: SparkSession, folder: str, start: date = FORECAST_START
) -> DataFrame:
    """Return a two-week forecast of daily payment volume per currency, alongside actuals."""
    return forecast_volume(Inputs(spark, folder).transactions(), start)


def decline_risk_model(
    spark: SparkSession, folder: str, start: date = SCORING_START
) -> DataFrame:
    """Predict decline probability for payments with an outcome; train on those before ``start``."""
    return predict_decline_risk(Inputs(spark, folder).transactions(), start)


def account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group senders into four segments by payment frequency, diversity and amount."""
    inputs = Inputs(spark, folder)
    return segment_senders(convert_to_dollars(inputs.transactions(), inputs.rates()))


def unusual_payment_scores(
    spark: SparkSession, folder: str, start: date = SCORING_START
) -> DataFrame:
    """Find payments on or after ``start`` with outlier amounts for their currency and type."""
    detail_cols = ["account_number_from", "currency_code", "transaction_type", "amount"]
    outliers_df = find_outlier_payments(Inputs(spark, folder).transactions(), start)
    return outliers_df.select(*TRANSACTION_KEY, *detail_cols, "score")


UNUSUAL_PAYMENT_SCORES_SQL = f"""
    WITH sized AS (SELECT *, ln(abs(amount)) AS size FROM ({COMPLETED_SQL}) WHERE amount <> 0),
    usual AS (
        SELECT currency_code, transaction_type, avg(size) AS mean, stddev_pop(size) AS deviation
        FROM sized WHERE day < '{SCORING_START}'
        GROUP BY 1, 2 HAVING count(*) >= 30 AND count(DISTINCT abs(amount)) > 1
    )
    SELECT operation_id, transaction_dt, account_number_from, currency_code, transaction_type,
        amount, (size - mean) / deviation AS score
    FROM sized JOIN usual USING (currency_code, transaction_type)
    WHERE day >= '{SCORING_START}' AND abs(score) > 3
"""
