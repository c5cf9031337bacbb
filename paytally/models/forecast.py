"""Forecast the daily number of completed payments per currency.

The model is a linear trend times a weekday factor, fitted to the full history with exponentially
decaying weights. Low-volume currencies are shrunk toward the global weekday pattern and a flat
trend. Transactions are scanned once to compute daily counts, which all later steps use.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    concat,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from paytally.operators.audits import daily_turnover
from paytally.operators.days import DAY
from paytally.operators.dollars import CURRENCY_DAY
from paytally.storage.shared import checkpoint_reliably

BASELINE_DAYS = 28

# Prior weight of the global weekday pattern, expressed as a payment count.
_SHARED_PATTERN_WEIGHT = 200.0

# A slope this many standard errors from zero is shrunk by half.
_HALF_TRUST_ERRORS = 2.0


def _build_calendar(
    counts: DataFrame, start: date, horizon: int, half_life: float
) -> DataFrame:
    """Build a date spine of history and forecast days per known currency, with t = 0 at ``start``.

    History covers each day with a payment in any currency and the six days after it. Longer gaps,
    such as after a row with a bad timestamp, are treated as missing data rather than zero counts.
    """
    history = counts.filter(col(DAY) < start)
    padded_days = history.select(explode(sequence(DAY, date_add(DAY, 6))).alias(DAY))
    history_days = (
        padded_days.filter(col(DAY) < start).select(collect_set(DAY)).scalar()
    )
    forecast_days = sequence(lit(start), lit(start + timedelta(horizon - 1)))
    currencies = history.groupBy("currency_code").agg(F.min(DAY).alias("began"))
    age = datediff("latest", DAY)
    return (
        currencies.withColumn("history", history_days)
        .withColumn("latest", array_max("history"))
        .withColumn(DAY, explode(concat("history", forecast_days)))
        .filter(col(DAY) >= col("began"))
        .select(
            *CURRENCY_DAY, when(age >= 0, F.pow(0.5, age / half_life)).alias("weight")
        )
        .join(counts, CURRENCY_DAY, "left")
        .fillna(0)
        .withColumns({"t": datediff(DAY, lit(start)), "weekday": weekday(DAY)})
        .withColumn("seen", col("weight") * col("row_count"))
    )


def _with_weekday_factor(calendar: DataFrame) -> DataFrame:
    by_currency = Window.partitionBy("currency_code")
    by_weekday = Window.partitionBy("weekday")
    by_weekday_currency = Window.partitionBy("weekday", "currency_code")
    level = F.sum("seen").over(by_currency) / F.sum("weight").over(by_currency)
    observed = F.sum("seen")
    expected = F.sum("expected")
    global_factor = (observed.over(by_weekday) + 1) / (expected.over(by_weekday) + 1)
    factor = (
        observed.over(by_weekday_currency) + _SHARED_PATTERN_WEIGHT * global_factor
    ) / (expected.over(by_weekday_currency) + _SHARED_PATTERN_WEIGHT)
    return calendar.withColumn("expected", col("weight") * level).withColumn(
        "factor", factor
    )


def _fit_trends(calendar: DataFrame) -> DataFrame:
    # Least squares on count / factor, weighted by recency and by the factor, as suits count data.
    # The slope is then shrunk toward zero according to how much of it could be Poisson noise.
    t = col("t")
    observed = col("seen")
    exposure = col("weight") * col("factor")
    level = F.sum(observed) / F.sum(exposure)
    t_mean = F.sum(exposure * t) / F.sum(exposure)
    s_tt = F.sum(exposure * t * t) - F.sum(exposure * t) * t_mean
    s_ty = F.sum(observed * t) - F.sum(observed) * t_mean
    shrinkage = try_divide(
        s_ty * s_ty, s_ty * s_ty + _HALF_TRUST_ERRORS**2 * level * s_tt
    )
    recent_count = when(t >= -BASELINE_DAYS, col("row_count")).otherwise(0)
    return (
        calendar.filter(t < 0)
        .groupBy("currency_code")
        .agg(
            level.alias("level"),
            t_mean.alias("centre"),
            zeroifnull(try_divide(s_ty, s_tt) * shrinkage).alias("slope"),
            (F.sum(recent_count) / BASELINE_DAYS).alias("baseline_count"),
        )
    )


def forecast_volume(
    transactions: DataFrame, start: date, horizon: int = 14, half_life_days: float = 56
) -> DataFrame:
    """Forecast ``horizon`` days beginning at ``start``, training on all earlier days.

    Training weights halve every ``half_life_days``. Returns ``forecast_count`` along with
    ``actual_count`` and ``baseline_count``, the daily mean over the last four weeks.
    """
    counts = (
        daily_turnover(transactions)
        .dropna(subset=CURRENCY_DAY)
        .select(*CURRENCY_DAY, "row_count")
    )
    calendar = _with_weekday_factor(
        _build_calendar(checkpoint_reliably(counts), start, horizon, half_life_days)
    )
    trend = col("level") + col("slope") * (col("t") - col("centre"))
    return (
        calendar.filter(col("t") >= 0)
        .join(_fit_trends(calendar), "currency_code")
        .select(
            "currency_code",
            col(DAY).alias("tx_date"),
            col("row_count").alias("actual_count"),
            "baseline_count",
            greatest(trend * col("factor"), lit(0.0)).alias("forecast_count"),
        )
    )
