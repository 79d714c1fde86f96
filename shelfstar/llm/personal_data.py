"""PII detection with a character-level bidirectional LSTM and CRF transitions.

The network scores every character of every text using overlapping windows. Where windows overlap,
each character is scored by the window that gives it context on both sides. The CRF then decodes
the whole text at once, so spans can cross window boundaries.

Identifiers that pass strict rule-based validation are always reported. The tagger adds what those
rules miss: obfuscated addresses, national phone numbers, IPv6 addresses and mistyped card numbers.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.crf import viterbi_decode, compute_nll_gradients
from shelfstar.llm.frames import (
    collect_sample,
    make_text_udf,
    replace_spans,
    text_or_empty,
    apply_with_temp_column,
)
from shelfstar.llm.identifiers import PII_TYPES, Span, is_plausible, find_verified_spans
from shelfstar.llm.recurrent import PADDING, Lstm, Network, Weights, Windows, train
from shelfstar.llm.texts import Runs, Texts, counts_to_offsets
from shelfstar.sources.scratch import materialize

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, verified: boolean>>"
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("verified", pa.bool_()),
    ]
)
_TRAINING_WINDOW = 96
_BATCH_WINDOWS = 40
_FORCED_TAG_SCORE = 1e4

# Map all digits to one symbol and all non-ASCII characters to another, and lowercase letters.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BYTE_TO_SYMBOL = bytes.maketrans(
    (string.digits + string.ascii_uppercase).encode() + bytes(range(0xC0, 0x100)),
    ("0" * 10 + string.ascii_lowercase).encode() + b"\xc0" * 0x40,
)


@dataclass(frozen=True)
class Tagger:
    """A trained network and its window settings. Label 0 is "outside"; the rest are PII types."""

    network: Network
    stride: int = 320
    margin: int = 24

    def find(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``spans`` (``kind``, ``start``, ``end``, ``verified``), sorted by start, then kind.

        Offsets are in code points and ``end`` is exclusive. Verified spans of different kinds may
        overlap; a predicted span that overlaps a verified one is dropped. Null and empty texts
        have no spans.
        """
        return docs.withColumn("spans", self._spans_of(text))

    def redact(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace each span with a placeholder such as ``[EMAIL]``. Null texts stay null."""

        def format_placeholder(span: Column) -> Column:
            return F.format_string("[%s]", F.upper(span.kind))

        def redact_spans(df: DataFrame, spans: Column) -> DataFrame:
            return df.withColumn(
                text, replace_spans(F.col(text), spans, format_placeholder)
            )

        return apply_with_temp_column(docs, self._spans_of(text), redact_spans)

    def tagged_spans(self, texts: Texts) -> list[list[Span]]:
        """Return the spans the model predicts for each text, without rule-based detection."""
        lengths = np.diff(texts.offsets) - texts.count(~texts.starts_character())
        windows = Windows(
            _symbols(texts.data), counts_to_offsets(lengths), self.stride, self.margin
        )
        scores = np.empty(
            (len(PII_TYPES) + 1, len(windows.rows), self.stride), np.float32
        )
        for batch_slice, batch_scores, valid_mask in windows.scored_by(self.network):
            batch_scores[:, 0][~valid_mask] = _FORCED_TAG_SCORE
            scores[:, batch_slice] = batch_scores.transpose(1, 2, 0)

        offsets = windows.offsets * self.stride
        transitions = self.network.weights["transitions"]
        tags = viterbi_decode(scores.reshape(len(scores), -1), transitions, offsets)
        runs = Runs.where(tags > 0, offsets)
        spans = [[] for _ in range(len(texts))]
        for row, start, end in zip(runs.rows(), runs.starts, runs.ends, strict=True):
            kind = np.bincount(tags[start:end]).argmax() - 1
            spans[row].append(
                Span(start - offsets[row], kind, end - offsets[row], False)
            )
        return spans

    def _spans_of(self, text_col: str) -> Column:
        return make_text_udf(self._all_spans, _SPANS_SCHEMA, batch_bytes=1 << 20)(
            text_or_empty(text_col)
        )

    def _all_spans(self, texts: Texts) -> pa.Array:
        row_spans = self.tagged_spans(texts)
        trigger_counts = texts.count(texts.is_among(b"@0123456789"))
        for row, content in enumerate(texts):
            if trigger_counts[row] or row_spans[row]:
                row_spans[row] = _reconcile_spans(
                    content.decode(errors="replace"), row_spans[row]
                )
        records = [
            [(PII_TYPES[s.kind], s.start, s.end, s.verified) for s in spans]
            for spans in row_spans
        ]
        return pa.array(records, pa.list_(_SPAN_TYPE))


def fit_tagger(
    labelled_df: DataFrame,
    *,
    max_windows: int = 12_000,
    hidden: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on ``text`` and its labelled ``spans`` (``kind``, ``start``, ``end``).

    Texts are split into 96-character windows. Training samples up to ``max_windows`` windows with
    a span and up to ``max_windows`` without. Spans of unknown kinds are treated as ordinary text.
    With no positive examples, the tagger reports only verified spans.
    """
    sample = collect_sample(
        materialize(_windows(labelled_df)), max_windows, by="has_span", seed=seed
    )
    symbols = np.full((_TRAINING_WINDOW, len(sample)), PADDING, np.int16)
    tags = np.zeros_like(symbols)
    for index, example in enumerate(sample.to_pylist()):
        symbols[: len(example["text"]), index] = _symbols(example["text"].encode())
        for span in example["spans"]:
            tags[max(span["start"], 0) : span["end"], index] = (
                PII_TYPES.index(span["kind"]) + 1
            )

    rng = np.random.default_rng(seed)
    network = Network.untrained(Lstm, hidden, len(PII_TYPES) + 1, rng)
    network.weights["transitions"] = 3 * (
        np.eye(len(PII_TYPES) + 1, dtype=np.float32) - 1
    )
    if tags.any():
        train(
            network.weights,
            lambda: _compute_gradients(network, symbols, tags, rng),
            steps,
            rate=0.02,
        )
    else:
        network.weights["bias"][0] = _FORCED_TAG_SCORE
    return Tagger(network)


def _symbols(content: bytes) -> np.ndarray:
    """Encode UTF-8 bytes as one symbol per code point."""
    return np.frombuffer(
        content.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8
    )


def _reconcile_spans(text: str, predicted_spans: list[Span]) -> list[Span]:
    """Return the verified spans plus any plausible predicted spans that do not overlap them."""
    spans = find_verified_spans(text)
    verified_mask = np.zeros(len(text), bool)
    for span in spans:
        verified_mask[span.start : span.end] = True
    for span in predicted_spans:
        span_slice = slice(span.start, span.end)
        if not verified_mask[span_slice].any() and is_plausible(
            span.kind, text[span_slice]
        ):
            spans.append(span)
    return sorted(spans)


def _windows(labelled_df: DataFrame) -> DataFrame:
    """Split texts into training windows with ``text``, overlapping ``spans`` and ``has_span``."""
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_TRAINING_WINDOW}}}"), 0)
    windows_df = labelled_df.select(
        "spans", F.posexplode(chunks).alias("number", "text")
    )
    window_start = F.col("number") * _TRAINING_WINDOW

    def to_window_offsets(span: Column) -> Column:
        bounds = ((span[name] - window_start).alias(name) for name in ("start", "end"))
        return F.struct(span.kind.alias("kind"), *bounds)

    def is_pii_in_window(span: Column) -> Column:
        return (
            span.kind.isin(*PII_TYPES)
            & (span.end > 0)
            & (span.start < _TRAINING_WINDOW)
        )

    spans = F.coalesce(
        F.filter(F.transform("spans", to_window_offsets), is_pii_in_window), F.array()
    )
    return windows_df.select(
        "text", spans.alias("spans"), (F.size(spans) > 0).alias("has_span")
    )


def _compute_gradients(
    network: Network, symbols: np.ndarray, tags: np.ndarray, rng: np.random.Generator
) -> Weights:
    batch_indices = rng.integers(symbols.shape[1], size=_BATCH_WINDOWS)
    tape = []
    symbols = symbols[:, batch_indices]
    tags = tags[:, batch_indices]
    scores = network.scores(symbols, tape)
    d_scores, d_transitions = compute_nll_gradients(
        scores, network.weights["transitions"], tags
    )
    gradients = network.gradients(symbols, tape, d_scores) | {
        "transitions": d_transitions
    }
    return {name: gradient / _BATCH_WINDOWS for name, gradient in gradients.items()}
