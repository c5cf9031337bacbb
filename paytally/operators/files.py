"""Determine which bucket files to load and in what order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, octet_length, when

from paytally.functions.file_names import IGNORED, load_seq, route
from paytally.operators.sequences import with_position

LOAD_ORDER = ["load_seq", "file_name"]


def classify_files(listing: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Derive ``is_new``, ``route`` and ``load_seq`` from each listed file's exact name alone."""
    loaded_names = loaded_files.select("file_name", lit(True).alias("known")).distinct()
    return listing.join(loaded_names, "file_name", "left").select(
        "file_name",
        col("known").isNull().alias("is_new"),
        route().alias("route"),
        load_seq().alias("load_seq"),
    )


def build_load_plan(listing: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Classify the files and assign a ``load_position`` to those that would be loaded."""
    files = classify_files(listing, loaded_files)
    skipped = ~col("is_new") | (col("route") == IGNORED)
    numbered = with_position(
        files.withColumn("skipped", skipped), ["skipped", *LOAD_ORDER], "turn"
    )
    return numbered.select(
        *files.columns, when(~skipped, col("turn")).alias("load_position")
    )


def summarize_file_contents(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each listed file with its ``route``, line count and text size in bytes."""
    sizes = lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line_text")).alias("text_bytes"),
    )
    return (
        listing.withColumn("route", route()).join(sizes, "file_name", "left").fillna(0)
    )


def build_load_history(
    loaded_files: DataFrame,
    failed_files: DataFrame,
    transactions: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Return each loaded file with its first ``failure``, if any, and its ``stored_rows`` count."""
    failures = failed_files.groupBy("file_name").agg(
        min_by("reason", "batch").alias("failure")
    )
    source_files = transactions.select("file_name").union(rates.select("file_name"))
    row_counts = source_files.groupBy("file_name").agg(count("*").alias("stored_rows"))
    history = loaded_files.join(failures, "file_name", "left").join(
        row_counts, "file_name", "left"
    )
    return history.fillna({"stored_rows": 0})
