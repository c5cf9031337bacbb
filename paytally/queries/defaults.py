"""Default date parameters for the queries."""

from datetime import date, datetime

from paytally.operators.days import DayRange

# Date range covered by a mart update.
MART_DAYS = DayRange(date(2022, 10, 1), date(2022, 10, 31))

# Incremental job simulations run once up to this cutoff, then again on the full dataset.
FIRST_RUN = datetime(2022, 10, 17, 12)

# Models are trained on data before these dates.
SCORING_START = date(2022, 10, 1)
FORECAST_START = date(2022, 10, 18)
