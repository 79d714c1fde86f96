"""Tests for toxicity features and model accuracy on held-out texts. All insults are synthetic."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfstar.llm.boosting import BoostedTrees, Isotonic
from shelfstar.llm.jobs import is_held_out, read, train_toxicity_model, toxicity_scores
from shelfstar.llm.lexicon import ABUSIVE_WORDS, Lexicon
from shelfstar.llm.texts import Texts
from shelfstar.llm.toxicity import FEATURES, FeatureExtractor, fit_toxicity
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    preserves_colliding_columns,
    prose,
    read_stored_rows,
    with_colliding_columns,
)


def extract_features(*texts: str | None) -> list[dict]:
    extractor = FeatureExtractor(
        Lexicon(ABUSIVE_WORDS, frozenset({"grob*"}), frozenset())
    )
    rows = extractor.features(Texts.of(pa.array(texts, pa.string())))
    return [
        {FEATURES[index]: row[index] for index in np.flatnonzero(row)} for row in rows
    ]


def test_features_detect_obfuscation_and_respect_text_boundaries():
    insult_features, _, adjacent_features, null_features = extract_features(
        "YOU 1 stuuupid id10t!", "you", "grobian", None
    )
    assert insult_features == pytest.approx(
        {
            "listed_rate": 2 / 4,
            "listed_kinds": 2,
            "abuse_rate": 2 / 4,
            "densest_abuse": 2,
            "second_person_rate": 1 / 4,
            "addressed_abuse_rate": 2 / 4,
            "second_person_proximity": 1 / 3,
            "capitals_rate": 3 / 21,
            "shouted_rate": 1 / 4,
            "punctuation_rate": 1 / 21,
            "exclamation_rate": 1 / 21,
            "disguised_rate": 2 / 4,
            "disguised_abuse_rate": 2 / 4,
            "words": 4,
        }
    )
    assert set(adjacent_features) == {
        "strong_rate",
        "strong_kinds",
        "abuse_rate",
        "densest_abuse",
        "words",
    }
    assert null_features == {} and extract_features("", " ") == [{}, {}]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(size=(3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    margins = BoostedTrees.fit(features[:2000], labels[:2000]).margins(features[2000:])
    assert np.mean((margins > 0) == labels[2000:]) > 0.96


def test_isotonic_calibration_pools_adjacent_violators():
    calibration = Isotonic.fit(
        np.array([1, 2, 3, 4, 4, 6]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert calibration(np.array([0, 1, 2, 3, 4, 5, 9])).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.75,
        1,
    ]


def test_job_is_accurate_on_held_out_data_without_label_leakage(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored_rows = toxicity_scores(spark, sample_dir).collect()
    assert len(scored_rows) == len(read_stored_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    eval_rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted for row in eval_rows if labels[row.doc_id]]) > 0.7
    assert (
        np.mean([row.predicted for row in eval_rows if not labels[row.doc_id]]) < 0.03
    )

    docs_df = read(spark, sample_dir, "documents").repartition(3)
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    retrained_model = train_toxicity_model(
        docs_df, read(spark, sample_dir, "labels").withColumn("toxic", flipped_label)
    )
    scores = dict(retrained_model.score(docs_df).select("doc_id", "score").collect())
    assert scores == {row.doc_id: row.score for row in scored_rows}


def test_model_learns_new_words_and_second_person_abuse(spark):
    def make_example(seed: int) -> tuple[str, int]:
        suffix = "".join(random.Random(seed).choices("aeiklmn", k=4))
        phrases = [
            f"zwurg{suffix}",
            "you idiot",
            f"you {prose(-seed, 20)} idiot",
            "you",
            "",
            "",
        ]
        return f"{prose(seed, 30)} {phrases[seed % 6]} {prose(seed + 9999, 9)}", int(
            seed % 6 < 2
        )

    def make_labeled_df(seeds: range):
        return spark.createDataFrame(map(make_example, seeds), "text string, toxic int")

    scored_rows = (
        fit_toxicity(make_labeled_df(range(600)))
        .score(make_labeled_df(range(600, 900)))
        .collect()
    )
    assert np.mean([(row.score >= 0.5) == row.toxic for row in scored_rows]) > 0.98


@pytest.mark.parametrize("label, score", [(None, 0), (0, 0), (1, 1)])
def test_edge_case_rows_with_single_class_or_null_labels(spark, label, score):
    docs_df = with_colliding_columns(documents(spark, make_edge_case_rows()))
    model = fit_toxicity(docs_df.withColumn("toxic", F.lit(label).cast("int")))
    assert [row.score for row in model.score(docs_df).collect()] == [score] * len(
        make_edge_case_rows()
    )
    assert model.drop_toxic(docs_df).count() == (1 - score) * len(make_edge_case_rows())
    assert preserves_colliding_columns(model.score(docs_df), ("score",))
    assert model.score(documents(spark, [])).collect() == []
