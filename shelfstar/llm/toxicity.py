"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Features are computed per document: lexicon match rates, the proximity of those matches to
second-person pronouns, and the rates of capital letters, punctuation and obfuscated spellings.

Part of the lexicon is learned from the labels. To avoid target leakage, the features of each
training text come from an out-of-fold lexicon, and the calibration is fitted on out-of-fold
predictions.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.boosting import BoostedTrees, Isotonic
from shelfstar.llm.frames import (
    bounded_sample,
    make_text_udf,
    broadcast_to_workers,
    text_or_empty,
)
from shelfstar.llm.lexicon import (
    ABUSIVE_WORDS,
    SECOND_PERSON_PRONOUNS,
    Lexicon,
    TermCounts,
    is_obfuscated,
    plain_spelling,
    extract_terms,
)
from shelfstar.llm.texts import BoundedCache, Texts, matrix_to_list_array
from shelfstar.session import shuffle_partitions
from shelfstar.sources.scratch import materialize

THRESHOLD = 0.5
FEATURES = (
    "listed_rate",
    "listed_kinds",
    "strong_rate",
    "strong_kinds",
    "weak_rate",
    "weak_kinds",
    "abuse_rate",
    "densest_abuse",
    "second_person_rate",
    "addressed_abuse_rate",
    "second_person_proximity",
    "capitals_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguised_rate",
    "disguised_abuse_rate",
    "words",
)

_NUM_FOLDS = 5
_PROXIMITY_WORDS = 5
_PASSAGE_WORDS = 50
_TOKEN_BYTES = bytes(range(0x21, 0x100))


class FeatureExtractor:
    """Computes the :data:`FEATURES` of texts, classifying each distinct token once."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._traits = BoundedCache(self._traits_of)

    def features(self, texts: Texts) -> np.ndarray:
        """Return a feature matrix with one row per text. Empty texts get all zeros."""
        words = texts.words(_TOKEN_BYTES)
        tokens = texts.slices(words.starts, words.ends).dictionary_encode()
        vocabulary = tokens.dictionary.to_numpy(False)
        token_ids = tokens.indices.to_numpy()
        flags = np.fromiter(map(self._traits.__getitem__, vocabulary), np.uint8)[
            token_ids
        ]
        listed, strong, weak, second_person, all_caps, obfuscated = (
            np.flatnonzero(flags & (1 << bit)) for bit in range(6)
        )
        row_indices = words.rows()
        abusive = np.union1d(listed, strong)

        def word_rate(positions: np.ndarray) -> np.ndarray:
            return np.bincount(
                row_indices[positions], minlength=len(texts)
            ) / np.maximum(words.counts, 1)

        def count_distinct(positions: np.ndarray) -> np.ndarray:
            pairs = np.unique(
                row_indices[positions] * len(vocabulary) + token_ids[positions]
            )
            return np.bincount(pairs // max(len(vocabulary), 1), minlength=len(texts))

        def byte_rate(charset: str) -> np.ndarray:
            match_counts = texts.count(texts.is_among(charset.encode()))
            return match_counts / np.maximum(np.diff(texts.offsets), 1)

        def max_per_text(abusive_word_values: np.ndarray) -> np.ndarray:
            maxima = np.zeros(len(texts))
            np.maximum.at(maxima, row_indices[abusive], abusive_word_values)
            return maxima

        passage_ends = np.minimum(
            abusive + _PASSAGE_WORDS, words.offsets[row_indices[abusive] + 1]
        )
        distances = _distances_to_nearest(abusive, second_person, row_indices)
        features = {
            "listed_rate": word_rate(listed),
            "listed_kinds": count_distinct(listed),
            "strong_rate": word_rate(strong),
            "strong_kinds": count_distinct(strong),
            "weak_rate": word_rate(weak),
            "weak_kinds": count_distinct(weak),
            "abuse_rate": word_rate(abusive),
            "densest_abuse": max_per_text(
                np.searchsorted(abusive, passage_ends) - np.arange(len(abusive))
            ),
            "second_person_rate": word_rate(second_person),
            "addressed_abuse_rate": word_rate(abusive[distances <= _PROXIMITY_WORDS]),
            "second_person_proximity": max_per_text(1 / (1 + distances)),
            "capitals_rate": byte_rate(string.ascii_uppercase),
            "shouted_rate": word_rate(all_caps),
            "punctuation_rate": byte_rate(string.punctuation),
            "exclamation_rate": byte_rate("!?"),
            "disguised_rate": word_rate(obfuscated),
            "disguised_abuse_rate": word_rate(np.intersect1d(abusive, obfuscated)),
            "words": words.counts,
        }
        return np.column_stack([features[name] for name in FEATURES])

    def _traits_of(self, token_bytes: bytes) -> int:
        token = token_bytes.decode(errors="replace")
        word = plain_spelling(token)
        terms = extract_terms(word)
        return (
            (word in self._lexicon.listed)
            | (not self._lexicon.strong.isdisjoint(terms)) << 1
            | (not self._lexicon.weak.isdisjoint(terms)) << 2
            | (word in SECOND_PERSON_PRONOUNS) << 3
            | (len(word) > 1 and token.isupper()) << 4
            | is_obfuscated(token) << 5
        )


def _distances_to_nearest(
    positions: np.ndarray, targets: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return each position's distance in words to the nearest target in its text, or infinity."""
    min_distances = np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    for indices in (next_indices - 1, next_indices) if len(targets) else ():
        target = targets.take(indices, mode="clip")
        distances = np.where(
            row_indices[target] == row_indices[positions],
            np.abs(target - positions),
            np.inf,
        )
        min_distances = np.minimum(min_distances, distances)
    return min_distances


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Scores depend only on the text."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability of being toxic; null and empty texts are scored too."""
        return docs.withColumn("score", self._probability(docs, text))

    def drop_toxic(
        self, docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``."""
        return docs.where(self._probability(docs, text) < threshold)

    def _probability(self, docs: DataFrame, text: str) -> Column:
        get_extractor = broadcast_to_workers(
            docs.sparkSession, FeatureExtractor(self.lexicon)
        )
        trees, calibration = self.trees, self.calibration

        def score_batch(texts: Texts) -> pa.Array:
            return pa.array(calibration(trees.margins(get_extractor().features(texts))))

        return make_text_udf(score_batch, "double")(text_or_empty(text))


def fit_toxicity(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    label: str = "toxic",
    listed_words: Iterable[str] = ABUSIVE_WORDS,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` distinct rows, keeping at most ``max_terms`` terms.

    Any non-zero label means toxic, and rows with a null label are ignored. If there is only one
    class, every text gets that label as its score. If there are no labels, every score is 0.
    """
    is_toxic = (F.col(label).cast("int") != 0).cast("int").alias("label")
    valid_df = labelled_df.select(text_or_empty(text).alias("text"), is_toxic).dropna()
    sample_df = bounded_sample(valid_df, max_examples, seed=seed)
    repartitioned_df = sample_df.repartition(
        shuffle_partitions(labelled_df.sparkSession), "draw"
    )
    examples = materialize(
        repartitioned_df.withColumn("fold", F.pmod(F.hash("text"), F.lit(_NUM_FOLDS)))
    )

    word_list = list(listed_words)
    term_counts = TermCounts.of(examples, _NUM_FOLDS, max_terms)
    fold_dfs = [
        _extract_features(
            examples.where(F.col("fold") == fold),
            term_counts.lexicon(word_list, without_fold=fold),
        )
        for fold in range(_NUM_FOLDS)
    ]
    table = reduce(DataFrame.union, fold_dfs).toArrow().sort_by("draw")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    labels = table["label"].to_numpy()
    folds = table["fold"].to_numpy()

    oof_margins = np.zeros(len(labels))
    for fold in range(_NUM_FOLDS):
        held_out = folds == fold
        oof_margins[held_out] = BoostedTrees.fit(
            features[~held_out], labels[~held_out]
        ).margins(features[held_out])
    calibration = Isotonic.fit(oof_margins, labels)
    return ToxicityModel(
        term_counts.lexicon(word_list), BoostedTrees.fit(features, labels), calibration
    )


def _extract_features(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    extractor = FeatureExtractor(lexicon)

    def featurize(texts: Texts) -> pa.Array:
        return matrix_to_list_array(extractor.features(texts))

    return examples.withColumn(
        "features", make_text_udf(featurize, "array<double>")("text")
    ).drop("text")
