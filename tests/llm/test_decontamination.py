import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from paytally.llm.filters import decontamination
from paytally.llm.filters.decontamination import (
    Benchmark,
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from paytally.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_text,
    sha256,
    utf8,
)

EDGE_CASE_ITEMS = [
    (9, "ONE, two!"),
    (100, "two"),
    (100, generate_text(3, 30)),
    (101, generate_text(3, 15)),
    (None, generate_text(4, 12)),
    (102, None),
    (103, "?!"),
    (104, "ab " * 12),
    (105, "two one"),
]


def tokenize_words(text):
    return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower()))


def brute_force(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matches := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    item_ids |= matches - {None}
        serialized_ids = ",".join(sorted(map(str, item_ids))).encode()
        yield doc_id, len(words), len(matched_positions), len(item_ids), sha256(
            serialized_ids
        ), bool(matched_positions)


def test_contamination_matches_brute_force(spark, tables, mixed_rows, sample_tables):
    sample_items = pq.read_table(f"{sample_tables}/benchmark.parquet").to_pylist()
    items = [(item["item_id"], item["text"]) for item in sample_items] + EDGE_CASE_ITEMS
    tables.documents(mixed_rows)
    tables.benchmark(items)
    expected = Counter(brute_force(mixed_rows, items))
    assert collect_row_counts(benchmark_contamination(spark, tables.folder)) == expected
    assert 10 < sum(row[-1] for row in expected) < 100


def test_benchmark_over_broadcast_limit_is_scanned_in_chunks(tables):
    documents_df = tables.documents(EDGE_CASE_ROWS)
    items_df = tables.benchmark(EDGE_CASE_ITEMS)
    expected = find_contamination(documents_df, Benchmark(items_df)).collect()
    assert (
        find_contamination(
            documents_df, Benchmark(items_df, broadcast_bytes=120)
        ).collect()
        == expected
    )


def test_removes_contaminated_spans_or_documents(tables):
    documents_df = tables.documents(
        [(1, "Ça: Red-Fox, red fox. End"), (2, "a red hen"), (3, None)]
    )
    benchmark = Benchmark(tables.benchmark([(1, "red fox")]))
    cleaned_df = cut_contamination(documents_df, benchmark)
    filtered_df = drop_contaminated(documents_df, benchmark)
    assert cleaned_df.dtypes == filtered_df.dtypes == documents_df.dtypes
    assert [row.text for row in cleaned_df.collect()] == [
        "Ça: . End",
        "a red hen",
        None,
    ]
    assert [row.doc_id for row in filtered_df.collect()] == [2, 3]


def test_empty_benchmark_drops_no_documents(tables):
    filtered_df = drop_contaminated(
        tables.documents(EDGE_CASE_ROWS), Benchmark(tables.benchmark([]))
    )
    assert filtered_df.count() == len(EDGE_CASE_ROWS)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def mock_window_hashes(codes, width, seed):
        return np.zeros(len(codes) - width + 1, np.uint64)

    monkeypatch.setattr(decontamination, "_window_hashes", mock_window_hashes)
    (windows,) = decontamination._BenchmarkIndex(["1"], [b"red fox"], 10).sets
    assert windows.find(np.array([1, 0, 1, 1]), np.zeros(4)).tolist() == [-1, 0, -1, -1]
