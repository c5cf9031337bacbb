"""Model tests on held-out data and edge cases."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from paytally.models.declines import predict_decline_risk
from paytally.models.forecast import forecast_volume
from paytally.models.outliers import find_outlier_payments
from paytally.models.segments import SENDER_FEATURE_COLUMNS, segment_senders
from paytally.operators.dollars import convert_to_dollars
from paytally.queries import models
from paytally.queries.defaults import FORECAST_START, SCORING_START
from paytally.queries.dollars import COMPLETED_SQL, DOLLAR_ROWS_SQL
from paytally.sources.inputs import Inputs
from tests.support.records import payment, rate
from tests.support.results import assert_matches_sql, values


@pytest.fixture(params=["sf0.01", "sf0.1"])
def tables(request, data_dir):
    return str(data_dir / request.param)


def test_forecast_outperforms_four_week_mean_baseline(spark, tables):
    rows = models.daily_volume_forecast(spark, tables).collect()
    forecast_error = sum(abs(row.forecast_count - row.actual_count) for row in rows)
    assert forecast_error < sum(
        abs(row.baseline_count - row.actual_count) for row in rows
    )


def test_forecast_covers_every_known_currency_and_day(spark, odd_tables):
    expected_sql = f"""
        WITH done AS ({COMPLETED_SQL})
        SELECT currency_code, tx_date, count(*) FILTER (day = tx_date) AS actual_count,
            count(*) FILTER (DATE '{FORECAST_START}' - day BETWEEN 1 AND 28) / 28 AS baseline_count
        FROM (SELECT *, DATE '{FORECAST_START}' + unnest(range(14))::INTEGER AS tx_date FROM done)
        WHERE currency_code IN (SELECT currency_code FROM done WHERE day < '{FORECAST_START}')
        GROUP BY ALL
    """
    forecast_df = models.daily_volume_forecast(spark, odd_tables)
    assert_matches_sql(forecast_df.drop("forecast_count"), expected_sql, odd_tables)
    assert all(0 <= count < math.inf for count in values(forecast_df, "forecast_count"))


def test_forecast_learns_weekly_seasonality_without_data_leakage(make):
    days = [FORECAST_START - timedelta(days_ago) for days_ago in range(1, 29)]
    history = [
        payment(transaction_dt=str(day))
        for day in days
        for _ in range(5 if day.weekday() else 50)
    ]
    future = [payment(transaction_dt=str(FORECAST_START))] * 500
    forecast_without_future, forecast_with_future = (
        values(
            forecast_volume(make.transactions(*rows), FORECAST_START), "forecast_count"
        )
        for rows in (history, history + future)
    )
    assert forecast_with_future == pytest.approx(forecast_without_future)
    assert forecast_without_future == pytest.approx([5] * 12 + [50] * 2, rel=0.1)


def test_forecast_uses_older_history_but_ignores_out_of_range_dates(make):
    def get_forecast_total(*extra_days):
        history_days = [
            FORECAST_START - timedelta(days_ago) for days_ago in range(1, 121)
        ] * 5
        df = make.transactions(
            *[payment(transaction_dt=str(day)) for day in (*history_days, *extra_days)]
        )
        return sum(values(forecast_volume(df, FORECAST_START), "forecast_count"))

    assert get_forecast_total(date(2000, 10, 1)) == pytest.approx(5 * 14)
    assert get_forecast_total(*[FORECAST_START - timedelta(100)] * 50) != pytest.approx(
        5 * 14, abs=0.1
    )


def test_decline_risk_meets_auc_threshold_on_holdout(spark, tables):
    holdout_pdf = (
        models.decline_risk_model(spark, tables).where("NOT is_training").toPandas()
    )
    declined_count = holdout_pdf.declined.sum()
    done_count = (~holdout_pdf.declined).sum()
    rank_sum = holdout_pdf.risk.rank()[holdout_pdf.declined].sum()
    roc_auc = (rank_sum - declined_count * (declined_count + 1) / 2) / (
        declined_count * done_count
    )
    assert min(declined_count, done_count) >= 100
    assert roc_auc >= 0.70


def test_decline_risk_scores_edge_cases_without_label_leakage(spark, odd_tables):
    expected_sql = f"""
        SELECT operation_id, min(transaction_dt) < '{SCORING_START}' AS is_training,
            bool_or(status = 'declined') AS declined
        FROM staged_transactions
        WHERE status IN ('done', 'declined') AND account_number_from <> -1
            AND operation_id IS NOT NULL AND transaction_dt IS NOT NULL
        GROUP BY 1
    """
    scored_df = models.decline_risk_model(spark, odd_tables)
    assert_matches_sql(scored_df.drop("risk"), expected_sql, odd_tables)
    risks = dict(values(scored_df, "operation_id", "risk"))
    assert all(0 <= risk <= 1 for risk in risks.values())

    is_holdout = col("operation_id").isin(
        values(scored_df.where("NOT is_training"), "operation_id")
    )
    status = when(is_holdout & (col("status") == "done"), "declined").otherwise(
        col("status")
    )
    relabeled_df = Inputs(spark, odd_tables).transactions().withColumn("status", status)
    rescored_df = predict_decline_risk(relabeled_df, SCORING_START)
    assert dict(values(rescored_df, "operation_id", "risk")) == pytest.approx(risks)


def test_decline_risk_falls_back_to_smoothed_rate_without_declines(make):
    history = [
        payment(operation_id=op_id, transaction_dt="2022-09-01") for op_id in "ab"
    ]
    scored_df = predict_decline_risk(
        make.transactions(*history, payment()), SCORING_START
    )
    assert values(scored_df, "risk") == [0.25] * 3


def test_segments_have_low_within_cluster_variance(spark, tables):
    accounts_pdf = models.account_segments(spark, tables).toPandas()
    log_features = np.log1p(accounts_pdf[SENDER_FEATURE_COLUMNS].to_numpy())
    labels = accounts_pdf.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3}

    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(4)]
    )
    nearest_labels = (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.45 * (
        scaled_features**2
    ).sum()


def test_every_sender_is_segmented_with_expected_features(spark, odd_tables):
    expected_sql = f"""
        SELECT account_number_from AS account_number, count(*) AS cnt_transactions,
            count(DISTINCT account_number_to) AS cnt_receivers,
            avg(abs(amount_dollars)) AS mean_dollars
        FROM ({DOLLAR_ROWS_SQL}) WHERE amount_dollars IS NOT NULL GROUP BY 1
    """
    segmented_df = models.account_segments(spark, odd_tables)
    assert_matches_sql(segmented_df.drop("segment"), expected_sql, odd_tables)
    assert set(values(segmented_df, "segment")) <= {0, 1, 2, 3}


@pytest.mark.parametrize("amounts", [["10"] * 3, ["10", "10", "500"]])
def test_senders_with_identical_features_share_a_segment(make, amounts):
    rows = [
        payment(account_number_from=sender, amount=amount)
        for sender, amount in enumerate(amounts)
    ]
    segmented_df = segment_senders(
        convert_to_dollars(make.transactions(*rows), make.rates(rate()))
    )
    assert len(set(values(segmented_df, "segment"))) == len(set(amounts))


def test_outlier_detection_requires_enough_history_and_variance_per_type(make):
    def make_payments(transaction_type, training_amounts):
        history = [
            payment(
                transaction_type=transaction_type,
                amount=amount,
                transaction_dt="2022-09-30 23:59:59",
            )
            for amount in training_amounts
        ]
        scoring_amounts = ("15", "-1000", "0", None)
        return history + [
            payment(transaction_type=transaction_type, amount=amount)
            for amount in scoring_amounts
        ]

    transactions_df = make.transactions(
        *make_payments("varied", ["10", "20"] * 15),
        *make_payments("short", ["10", "20"] * 14),
        *make_payments("constant", ["10", "-10"] * 15),
    )
    outliers_df = find_outlier_payments(transactions_df, date(2022, 10, 1))
    expected_z_score = (math.log(1000) - math.log(200) / 2) / (math.log(2) / 2)
    assert values(outliers_df, "transaction_type", "amount", "score") == [
        ("varied", "-1000.00", pytest.approx(expected_z_score))
    ]
