import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from eventlens.llm import queries
from eventlens.llm.documents import read_documents
from eventlens.llm.language import identify_languages, train_language_model
from eventlens.llm.mixtures import Spans, fit_shares, select_mixture
from tests.helpers import assert_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_document_rows,
)

# Synthetic languages with partially overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεabc"}


def synthetic_model(spark):
    rows = [
        (seed, generate_text(seed, 400, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    return train_language_model(documents(spark, rows))


@pytest.mark.background
def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    labels = {doc_id: lang for doc_id, _, lang, _ in read_document_rows(data_dir)}
    result = queries.language_id(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )

    masked_lang = when(
        col("doc_id").isin([row.doc_id for row in result if row.held_out]), "xx"
    ).otherwise(col("lang"))
    read_documents(spark, str(data_dir)).withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(queries.language_id(spark, str(tmp_path)), result)


@pytest.mark.background
def test_estimates_language_proportions_and_ignores_isolated_foreign_words(spark):
    def make_segment(lang: str, n_words: int) -> str:
        return generate_text(99, n_words, ALPHABETS[lang]) + " "

    texts = [
        make_segment("bb", 300) + make_segment("aa", 100),
        make_segment("aa", 200) + make_segment("cc", 1),
        make_segment("aa", 80) + make_segment("bb", 120) + make_segment("cc", 200),
    ]
    predictions = (
        identify_languages(documents(spark, enumerate(texts)), synthetic_model(spark))
        .orderBy("doc_id")
        .collect()
    )
    expected = [{"bb": 0.75, "aa": 0.25}, {"aa": 1}, {"cc": 0.5, "bb": 0.3, "aa": 0.2}]
    assert [dict(row.languages) for row in predictions] == [
        pytest.approx(shares, abs=0.02) for shares in expected
    ]
    assert [row.lang_pred for row in predictions] == ["bb", "aa", "cc"]


@pytest.mark.background
def test_edge_cases_are_undetermined_only_when_text_has_no_letters(spark):
    rows = [*edge_case_rows(), (30, "12 ... ́ ²", "fr", None), (31, "漢", None, None)]
    docs = documents(spark, rows)
    model = train_language_model(docs)
    assert model.languages == ("de", "en", "fr")
    result = identify_languages(docs, model).select(
        "doc_id", col("lang_pred") != "und", col("score") > 0
    )
    assert_rows(
        result,
        [
            (doc_id, *[any(map(str.isalpha, text or ""))] * 2)
            for doc_id, text, *_ in rows
        ],
    )


@pytest.mark.background
def test_handles_empty_training_set_and_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), model),
        [(1, "und", 0.0, [])],
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_expectation_maximization_matches_grid_search():
    spans = Spans(np.random.default_rng(0).random((2, 90)) ** 6, np.array([30, 60]))
    grid = np.linspace(0, 1, 1001)
    best_shares = grid[
        np.argmax(
            [
                spans.log_likelihood(np.array([[share] * 2, [1 - share] * 2]))
                for share in grid
            ],
            axis=0,
        )
    ]
    assert fit_shares(spans, np.ones((2, 2), bool))[0] == pytest.approx(
        best_shares, abs=0.01
    )


def test_penalty_controls_selection_of_second_language():
    spans = Spans(np.array([[1.0] * 9 + [1e-4], [1e-4] * 9 + [1.0]]), np.array([10]))
    assert select_mixture(spans, penalty=8).ravel().tolist() == [1, 0]
    assert select_mixture(spans, penalty=1).ravel() == pytest.approx(
        [0.9, 0.1], abs=0.01
    )
