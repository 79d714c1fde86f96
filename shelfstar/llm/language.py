"""Language identification using a byte-level bidirectional GRU.

The network predicts language probabilities for every byte, which are mean-pooled per document.
A mixed-language text therefore has its probability split between its languages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.frames import (
    collect_sample,
    sample_excerpt,
    make_text_udf,
    text_or_empty,
    apply_with_temp_column,
)
from shelfstar.llm.recurrent import (
    PADDING,
    Gru,
    Network,
    Weights,
    Windows,
    softmax,
    train,
)
from shelfstar.llm.texts import Texts, matrix_to_list_array

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_WINDOW_BYTES = 128
_BATCH_WINDOWS = 48
_TRUNCATION_RATE = 0.3


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language for each of its output classes."""

    languages: tuple[str, ...]
    network: Network

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, and the map ``lang_probabilities``.

        Ties resolve to the language that sorts first. Texts with no letters, including null and
        empty texts, get ``und``, score 0 and a null map, as do all texts if the model has no
        languages.
        """
        language_names = F.array(*map(F.lit, self.languages)).cast("array<string>")
        is_known = _has_letter(text_or_empty(text)) & F.lit(bool(self.languages))

        def add_predictions(df: DataFrame, probs: Column) -> DataFrame:
            score = F.array_max(probs)
            top_language = F.get(
                language_names, (F.array_position(probs, score) - 1).cast("int")
            )
            return df.withColumns(
                {
                    "lang_pred": F.when(is_known, top_language).otherwise(UNDETERMINED),
                    "score": F.when(is_known, score).otherwise(0.0),
                    "lang_probabilities": F.when(
                        is_known, F.map_from_arrays(language_names, probs)
                    ),
                }
            )

        return apply_with_temp_column(
            docs,
            make_text_udf(self._pooled, "array<double>")(text_or_empty(text)),
            add_predictions,
        )

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes; zeros if empty."""
        totals = np.zeros((len(texts), len(self.languages)))
        windows = Windows(texts.lowered().codes, texts.offsets, _WINDOW_BYTES)
        for window_indices, scores, mask in (
            windows.scored_by(self.network) if self.languages else ()
        ):
            sums = np.einsum(
                "plw,pw->wl", softmax(scores, axis=1), mask.astype(scores.dtype)
            )
            np.add.at(totals, windows.rows[window_indices], sums)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)

    def _pooled(self, texts: Texts) -> pa.Array:
        return matrix_to_list_array(self.probabilities(texts))


def fit_language_identifier(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    excerpts_per_language: int = 2000,
    hidden: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on up to ``excerpts_per_language`` texts per language, using one window from each.

    Rows with a null language or no letters are skipped. The default ``hidden`` size and number of
    ``steps`` suit up to about ten languages. Raises ValueError for more than 256 languages.
    """
    examples = labelled_df.select(
        sample_excerpt(text_or_empty(text), _WINDOW_BYTES).alias("text"),
        F.col(language).cast("string").alias("language"),
    ).dropna()
    if examples.select("language").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} values")
    examples = examples.where(_has_letter(F.col("text")))
    sample = collect_sample(examples, excerpts_per_language, by="language", seed=seed)
    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(seed)
    network = Network.untrained(Gru, hidden, len(languages), rng)
    windows = np.full((_WINDOW_BYTES, len(labels)), PADDING)
    for column, content in enumerate(
        Texts.of(sample["text"].combine_chunks()).lowered()
    ):
        windows[: len(content), column] = list(content[:_WINDOW_BYTES])
    if len(languages) > 1:
        train(
            network.weights,
            lambda: _compute_gradients(network, windows, labels, rng),
            steps,
            rate=0.03,
        )
    return LanguageIdentifier(tuple(languages), network)


def _compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Weights:
    """Compute the gradients of the per-byte cross-entropy loss on a random mini-batch.

    Some windows are randomly truncated to simulate short texts.
    """
    batch_indices = rng.integers(len(labels), size=_BATCH_WINDOWS)
    lengths = rng.integers(1, _WINDOW_BYTES / _TRUNCATION_RATE, size=_BATCH_WINDOWS)
    inputs = np.where(
        np.arange(_WINDOW_BYTES)[:, None] < lengths, windows[:, batch_indices], PADDING
    )
    tape, mask = [], inputs != PADDING
    d_scores = softmax(network.scores(inputs, tape), axis=1)
    d_scores[:, labels[batch_indices], np.arange(_BATCH_WINDOWS)] -= 1
    d_scores *= (mask / mask.sum(axis=0) / _BATCH_WINDOWS)[:, None]
    return network.gradients(inputs, tape, d_scores)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
