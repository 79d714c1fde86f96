"""Tests for language identification, evaluated on held-out documents."""

import random
from zlib import crc32

import pytest

from shelfstar.llm.jobs import language_predictions
from shelfstar.llm.language import fit_language_identifier
from shelfstar.llm.storage import load_model, save_model
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    preserves_colliding_columns,
    read_stored_rows,
    with_colliding_columns,
)

# Synthetic languages. The first two have the same letter frequencies and differ only in order.
SYLLABLES = {
    "open": ["ka", "to", "mi"],
    "shut": ["ak", "ot", "im"],
    "wide": ["日", "本", "語"],
}


def make_sentence(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, make_sentence(language, 3 + n, n), language)
        for language in SYLLABLES
        for n in range(40)
    ]
    edge_cases = [
        (100, None, "open"),
        (101, "123", "digits"),
        (102, "no language", None),
    ]
    return fit_language_identifier(
        with_colliding_columns(documents(spark, rows + edge_cases)), steps=80
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    languages = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(languages)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_long_text_is_scored_without_truncation(spark, identifier):
    text = f"{make_sentence('open', 5000, 1)} {make_sentence('shut', 15_000, 2)}"
    prediction = identifier.identify(documents(spark, [(1, text)])).first()
    assert prediction.lang_pred == "shut"
    expected_probabilities = {"open": 0.25, "shut": 0.75, "wide": 0}
    assert prediction.lang_probabilities == pytest.approx(
        expected_probabilities, abs=0.03
    )


def test_save_and_load_preserves_predictions(spark, identifier, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    save_model(spark, identifier, str(tmp_path))
    docs_df = documents(spark, [(1, make_sentence("shut", 9, 1))])
    loaded_model = load_model(spark, str(tmp_path))
    assert (
        loaded_model.identify(docs_df).collect()
        == identifier.identify(docs_df).collect()
    )


def test_handles_edge_case_rows(spark, identifier):
    rows = [*make_edge_case_rows(), (20, "12 + 3 😀"), (21, "本")]
    predictions_df = identifier.identify(with_colliding_columns(documents(spark, rows)))
    predictions = predictions_df.collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred not in SYLLABLES} == {
        1,
        2,
        3,
        20,
    }
    assert {(row.lang_pred, row.score) for row in predictions if row.doc_id == 1} == {
        ("und", 0)
    }
    assert preserves_colliding_columns(predictions_df, ("score",))
    assert identifier.identify(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "word", "en")], ("en", 1))]
)
def test_fit_with_zero_or_one_language(spark, rows, expected):
    prediction = (
        fit_language_identifier(documents(spark, rows))
        .identify(documents(spark, [(2, "text")]))
        .first()
    )
    assert (prediction.lang_pred, prediction.score) == expected
