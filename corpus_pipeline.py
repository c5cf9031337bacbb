"""Training corpus preparation pipeline: filter, deduplicate and tokenize raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full
output of the previous stage, and every stage except the last preserves the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from paytally.llm.dedup.near import drop_near_duplicates
from paytally.llm.dedup.repeats import remove_long_passages
from paytally.llm.filters.decontamination import Benchmark, drop_contaminated
from paytally.llm.filters.language import drop_unidentified, train_language_model
from paytally.llm.queries import read_table
from paytally.llm.tokens import bpe
from paytally.session import build_session
from paytally.storage.folders import escape_glob
from paytally.storage.shared import new_scratch_path, scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the corpus's labels and drop documents it cannot classify."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages (> 50 words or >= 400 bytes) and drop documents left empty."""
    return remove_long_passages(docs).withColumn("n_chars", length("text").cast("long"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are contaminated with benchmark text."""
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return its token ``ids``, token count and decoded text."""
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return bpe.round_trip(docs).select("doc_id", "ids", n_tokens, "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized in shared storage, so losing an executor recomputes at most
    part of one stage. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        output_path = new_scratch_path(spark, "corpus")
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(escape_glob(output_path))


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a training corpus.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
