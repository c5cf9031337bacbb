"""Deduplicate and reconcile transactions from the file feed and the topic.

The feeds use different casing for operation IDs, so ASCII letters are lowercased before keys are
compared.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    length,
    lower,
    octet_length,
    translate,
    when,
)

from paytally.functions.ordering import nulls_last
from paytally.functions.times import day_of
from paytally.operators.rows import first_per_key
from paytally.operators.staging import VERSION_COLUMNS
from paytally.schemas import MESSAGE_KEY, TRANSACTION, TRANSACTION_KEY

FILES = "files"
TOPIC = "topic"


def with_lowercase_id(transactions: DataFrame) -> DataFrame:
    """Lowercase only the ASCII letters in ``operation_id``."""
    operation_id = col("operation_id")
    is_ascii = octet_length(operation_id) == length(operation_id)
    translated = translate(operation_id, ascii_uppercase, ascii_lowercase)
    return transactions.withColumn(
        "operation_id", when(is_ascii, lower(operation_id)).otherwise(translated)
    )


def infer_source_feed() -> Column:
    """Infer a row's source feed from whether ``file_name`` is set."""
    return when(col("file_name").isNotNull(), FILES).otherwise(TOPIC)


def _union_feeds(files: DataFrame, topic: DataFrame) -> DataFrame:
    from_files = files.select(*TRANSACTION.names, "file_name")
    from_topic = topic.select(*TRANSACTION.names, *MESSAGE_KEY)
    return with_lowercase_id(
        from_files.unionByName(from_topic, allowMissingColumns=True)
    )


def deduplicate_feeds(files: DataFrame, topic: DataFrame) -> DataFrame:
    """Keep one transaction per key, with its source file or message. Files take precedence."""
    order = [
        infer_source_feed() != FILES,
        *nulls_last(*VERSION_COLUMNS),
        "file_name",
        *MESSAGE_KEY,
    ]
    return first_per_key(_union_feeds(files, topic), TRANSACTION_KEY, order)


def compare_feeds(files: DataFrame, topic: DataFrame) -> DataFrame:
    """Count, per day, the keys found in only one feed and those that match or differ across feeds.

    A key matches if both feeds have the same set of versions for it. Files cannot distinguish
    empty strings from nulls, so the two are treated as equal.
    """
    in_files = col("in_files")
    in_topic = col("in_topic")
    is_match = col("agreed")
    versions = (
        _union_feeds(files, topic)
        .replace("", None, subset=VERSION_COLUMNS)
        .groupBy(*TRANSACTION.names)
        .agg(
            bool_or(infer_source_feed() == FILES).alias("in_files"),
            bool_or(infer_source_feed() == TOPIC).alias("in_topic"),
        )
    )
    keys = versions.groupBy(*TRANSACTION_KEY).agg(
        bool_and(in_files & in_topic).alias("agreed"),
        bool_or(in_files).alias("in_files"),
        bool_or(in_topic).alias("in_topic"),
    )
    return keys.groupBy(day_of("transaction_dt").alias("tx_date")).agg(
        count_if(~in_topic).alias("files_only"),
        count_if(~in_files).alias("topic_only"),
        count_if(is_match).alias("keys_equal"),
        count_if(in_files & in_topic & ~is_match).alias("keys_different"),
    )
