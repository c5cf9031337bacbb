import re
from collections import Counter

import numpy as np
import pytest

from paytally.llm.filters import sketches
from paytally.llm.filters.quality import drop_low_quality, evaluate_quality
from paytally.llm.queries import document_quality
from paytally.operators.rows import create_local_df
from tests.llm.corpus import collect_row_counts, generate_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(doc_id, text):
    words = WORD.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_quality_metrics_match_brute_force(spark, tables, mixed_rows):
    rows = [
        *mixed_rows,
        (1, "a\n\n \n \na\na \na\r\n<a>"),
        (2, "a a a a"),
        (3, "a b c A b c"),
    ]
    tables.documents(rows)
    results = document_quality(spark, tables.folder).collect()
    assert Counter(row[:7] for row in results) == Counter(
        brute_force(*row) for row in rows
    )
    assert all(
        row.kept == (not row.base_failed and not row.outlying) for row in results
    )


def test_rejects_symbol_heavy_documents_with_few_false_positives(spark, sample_tables):
    base_passed_rows = (
        document_quality(spark, sample_tables).filter("NOT base_failed").collect()
    )
    symbol_heavy_rows = [
        row for row in base_passed_rows if row.n_symbols > row.n_words / 2
    ]
    assert symbol_heavy_rows and not any(row.kept for row in symbol_heavy_rows)
    assert np.mean([row.kept for row in base_passed_rows if not row.n_symbols]) > 0.97


def test_outlier_thresholds_depend_on_language_and_source(tables):
    def generate_prose(seed):
        return generate_text(seed, 60)

    def generate_code(seed):
        return generate_prose(seed).replace(" ", "* ")

    generators = {
        ("en", "news"): generate_prose,
        ("en", "code"): generate_code,
        (None, None): generate_code,
        ("de", "a"): generate_prose,
    }
    rows = [
        (seed, generate(seed), *group)
        for group, generate in generators.items()
        for seed in range(120)
    ]
    rows += [
        (-1, generate_code(1), "en", "news"),
        (-2, generate_code(2), "de", "tiny"),
        (-3, generate_code(3), "xx", "tiny"),
    ]
    documents_df = tables.documents(rows)
    rejected_rows = evaluate_quality(documents_df).filter("NOT kept").collect()
    assert {row.doc_id: row.outlying for row in rejected_rows} == {
        -1: ["symbols"],
        -2: ["symbols"],
    }
    filtered_df = drop_low_quality(documents_df)
    assert (
        filtered_df.dtypes == documents_df.dtypes
        and filtered_df.count() == len(rows) - 2
    )


def test_merged_sketch_quantiles_are_within_relative_accuracy(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 900), np.zeros(100))
    values_df = create_local_df(
        spark, [(i % 7, x) for i, x in enumerate(values)], "part int, x double"
    )
    merged_df = sketches.merge_sketches(sketches.sketch(values_df, ["part"], "x"), [])
    assert collect_row_counts(merged_df) == collect_row_counts(
        sketches.sketch(values_df, [], "x")
    )
    count, *approx_quantiles = sketches.quantiles(
        merged_df, [], {"a": 0.05, "b": 0.5, "c": 0.99}
    ).first()
    exact_quantiles = np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf")
    assert count == 1_000 and approx_quantiles == pytest.approx(
        exact_quantiles, rel=sketches.RELATIVE_ACCURACY
    )
