from string import ascii_letters

import pytest

import corpus_pipeline
from paytally.llm import queries
from paytally.llm.filters.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS

QUERIES = [
    queries.token_file_round_trip,
    queries.warc_round_trip,
    queries.document_languages,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.bpe_round_trip,
    queries.near_duplicates,
    queries.page_main_texts,
    queries.document_quality,
    corpus_pipeline.run,
]


def test_pipeline_applies_all_stages(spark, tables, sample_documents, tokenizer):
    english_texts = [row["text"] for row in sample_documents if row["lang"] == "en"]
    words = list(
        dict.fromkeys(
            word for word in " ".join(english_texts).split() if word.isalpha()
        )
    )
    original, passage, benchmark_text, *clean_texts = (
        " ".join(words[i::40][:100]) for i in range(7)
    )
    injected_docs = {
        20_000: "1234 5678",
        20_001: original,
        20_002: f"{original} and",
        20_003: f"{clean_texts[0]}1{passage}",
        20_004: f"{passage}2{clean_texts[1]}",
        20_005: f"{clean_texts[2]} {benchmark_text}",
        20_006: clean_texts[3],
    }
    labelled_rows = [
        (row["doc_id"], row["text"], row["lang"]) for row in sample_documents[:150]
    ]
    tables.documents([*labelled_rows, *injected_docs.items(), *EDGE_CASE_ROWS])
    tables.benchmark([(1, benchmark_text)])

    rows = corpus_pipeline.run(spark, tables.folder).collect()
    expected = {
        20_001: original,
        20_003: f"{clean_texts[0]}1",
        20_004: f"2{clean_texts[1]}",
        20_006: clean_texts[3],
    }
    assert {row.doc_id: row.ids for row in rows if row.doc_id in injected_docs} == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in expected.items()
    }


def test_removes_repeated_passages_over_50_words_or_at_least_400_bytes(spark, tables):
    words_51 = " ".join(ascii_letters[:51])
    words_50 = " ".join(ascii_letters[::-1][:50])
    digits = "".join(map(str, range(1_000, 1_200)))
    # Map each passage to the text expected to remain after deduplication.
    cases = {
        words_51: "",
        words_50: words_50,
        digits[:400]: "",
        digits[401:]: digits[401:],
    }
    expected = {
        f"{delimiter}{passage}{delimiter}": f"{delimiter}{remainder}{delimiter}"
        for passage, remainder in cases.items()
        for delimiter in "<>"
    }
    expected |= {
        f"{words_50}|{words_51}": f"{words_50}|",
        " " * 200: " " * 200,
        None: None,
    }
    documents_df = tables.documents(list(enumerate([*expected, words_51])))

    rows = corpus_pipeline.cut_repeated_passages(
        spark, documents_df, tables.folder
    ).collect()
    assert {row.doc_id: (row.text, row.n_chars) for row in rows} == {
        doc_id: (text, text and len(text))
        for doc_id, text in enumerate(expected.values())
    }


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tables, query):
    for write_table in (tables.documents, tables.pages, tables.benchmark):
        write_table([])
    assert query(spark, tables.folder).collect() == []


def test_license_scan_returns_no_rows_for_empty_table(tables):
    assert scan_licenses(tables.files([])).collect() == []
