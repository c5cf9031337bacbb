import zlib

import numpy as np
import pytest

from paytally.llm.filters.language import (
    TrainingConfig,
    drop_unidentified,
    identify_languages,
    hash_subwords,
    train_language_model,
)
from paytally.llm.queries import document_languages, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return train_language_model(
        read_table(spark, sample_tables, "documents").filter("doc_id < 600")
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, tables, sample_documents
):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    tables.documents(
        [
            (
                row["doc_id"],
                row["text"],
                "leak" if is_held_out(row["doc_id"]) else row["lang"],
            )
            for row in sample_documents
        ]
    )
    rows = document_languages(spark, tables.folder).collect()
    assert [row.held_out for row in rows] == [is_held_out(row.doc_id) for row in rows]
    assert {row.lang_pred for row in rows} - {"und"} == set(true_labels.values())
    eval_rows = [row for row in rows if row.held_out and row.lang_pred != "und"]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in eval_rows]) > 0.98
    )
    assert np.mean([row.rejected for row in eval_rows]) < 0.01


def test_single_word_scores_are_calibrated(model, sample_documents):
    predictions = [
        (model.predict(word), row["lang"])
        for row in sample_documents[600:]
        for word in row["text"].split()[20:25]
    ]
    scores = np.array([score for (_, score), _ in predictions])
    is_correct = np.array([predicted == lang for (predicted, _), lang in predictions])
    assert abs(scores.mean() - is_correct.mean()) < 0.05
    assert (
        is_correct[scores <= 0.5].mean() < 0.6 < 0.95 < is_correct[scores > 0.9].mean()
    )


def test_handles_edge_case_rows(tables, model):
    rows = identify_languages(tables.documents(EDGE_CASE_ROWS), model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    for row, (_, text) in zip(rows, EDGE_CASE_ROWS):
        has_letter = any(map(str.isalpha, text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)


def test_drops_unknown_scripts_and_non_alphabetic_text(tables, model, sample_documents):
    texts = [
        sample_documents[0]["text"],
        "Это текст на совсем другом языке.",
        "1 2 3",
        None,
    ]
    documents_df = tables.documents(list(enumerate(texts)))
    filtered_df = drop_unidentified(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_prediction_uses_full_text(model, sample_documents):
    def concat_texts(language):
        return " ".join(
            row["text"] for row in sample_documents if row["lang"] == language
        )

    assert model.predict(concat_texts("en")[:20_000] + concat_texts("de"))[0] == "de"


def test_training_is_independent_of_partitioning(spark, sample_tables):
    documents_df = read_table(spark, sample_tables, "documents")
    config = TrainingConfig(max_documents=40)
    model_a, model_b = (
        train_language_model(documents_df.repartition(n), config) for n in (1, 5)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)


def test_predicts_undetermined_without_training_labels(tables):
    documents_df = tables.documents([(1, "some words")])
    predictions_df = identify_languages(
        documents_df, train_language_model(documents_df)
    )
    assert set(collect_row_counts(predictions_df)) == {(1, "und", 0.0, True)}


def test_subwords_do_not_cross_word_boundaries():
    assert len(hash_subwords("a", 18)) == len(["a", "<a", "a>", "<a>"])
    assert sorted(hash_subwords("Ab, cde!", 18)) == sorted(
        [*hash_subwords("ab", 18), *hash_subwords("cde", 18)]
    )
