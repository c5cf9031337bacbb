from datetime import date

import pytest

from paytally.operators.days import DayRange
from paytally.plans.compaction import compact
from paytally.plans.views import create_views, publish_warehouse
from tests.support.records import payment, rate
from tests.support.results import get_physical_plan, values

FIRST, SECOND, THIRD = (date(2022, 10, day) for day in (1, 2, 3))
OCTOBER = DayRange.of("2022-10-01", "2022-10-31")


@pytest.fixture
def staged(make, warehouse):
    """Return a warehouse with one payment on each of three days and rates for the first two."""
    payments = [payment(transaction_dt=str(day)) for day in (FIRST, SECOND, THIRD)]
    warehouse.transactions.append(make.transactions(*payments), "early")
    warehouse.currencies.append(make.rates(rate(), rate(time=str(SECOND))), "early")
    return warehouse


def read_mart_rows(warehouse):
    return values(warehouse.mart.read(), "date_update", "cnt_transactions", "version")


def test_day_filter_on_view_prunes_partitions_of_both_staging_tables(spark, staged):
    create_views(staged)
    filtered_df = spark.sql(
        "SELECT amount_dollars FROM transactions_dollars WHERE day = '2022-10-02'"
    )
    partition_filters = [
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert len(partition_filters) == 2 and all(
        "2022-10-02" in line for line in partition_filters
    )
    assert values(filtered_df) == ["5.00000000"]
