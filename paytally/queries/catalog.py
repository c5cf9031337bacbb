"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paytally.queries import (
    accounts,
    audits,
    dollars,
    files,
    mart,
    models,
    payments,
    rates,
    staging,
    topic,
    views,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    dollars,
    mart,
    audits,
    staging,
    rates,
    files,
    topic,
    views,
    payments,
    accounts,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
