"""Reports that run each corpus operator over a full table with its default parameters.

Each takes a folder with ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet`` and
returns one row per document or page. Large outputs are reduced to digests so that runs are cheap
to compare. Any output files are written to a new scratch path in the shared folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from paytally.llm.dedup.near import near_duplicate_groups
from paytally.llm.dedup.repeats import RepeatConfig, find_repeats
from paytally.llm.filters.decontamination import Benchmark, find_contamination
from paytally.llm.filters.language import identify_languages, train_language_model
from paytally.llm.filters.quality import evaluate_quality
from paytally.llm.tokens import bpe
from paytally.llm.tokens.files import read_token_files, write_token_files
from paytally.llm.web.extraction import extract_main_text, train_extractor
from paytally.llm.web.warc import read_warc, write_warc
from paytally.storage.shared import new_scratch_path

END_OF_DOCUMENT = 2
PASSAGE_WORDS = 51


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _count(array_column: str) -> Column:
    return size(array_column).cast("long")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to token files, read them back and summarize each document."""
    tokens_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"), tokens_path, END_OF_DOCUMENT
    )
    n_tokens = (length("ids") / 4).cast("long")
    return read_token_files(spark, tokens_path).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, then read back and summarize each record."""
    warc_path = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), warc_path)
    return read_warc(spark, warc_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with 20% of documents ``held_out`` from training.

    Rows with a null id are also excluded from training; their ``held_out`` is null.
    """
    documents = read_table(spark, folder, "documents")
    fold = crc32(col("doc_id").cast("string")) % 5
    model = train_language_model(documents.filter(fold != 0))
    return identify_languages(documents, model).select(
        "doc_id", (fold == 0).alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document overlap with the benchmark, and which items match."""
    benchmark = Benchmark(read_table(spark, folder, "benchmark"))
    return find_contamination(read_table(spark, folder, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("items").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by long duplicate substrings.

    Duplicate substrings of at least 400 bytes are removed. ``n_passage_bytes`` and ``n_passages``
    cover these as well as shorter repeats of more than 50 words.
    """
    repeats = find_repeats(
        read_table(spark, folder, "documents"), RepeatConfig(words=PASSAGE_WORDS)
    )
    n_passage_bytes = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_passage_bytes.alias("n_passage_bytes"),
        _count("passages").alias("n_passages"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with BPE and decode it again."""
    return bpe.round_trip(read_table(spark, folder, "documents")).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, train_extractor(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts and whether it passes for its language and source."""
    return evaluate_quality(read_table(spark, folder, "documents"))
