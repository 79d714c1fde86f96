"""Count tokens with a pretrained tokenizer, without storing or shuffling the tokens.

Each task reads its texts in batches of similar byte size and splits them into chunks at boundaries
that cannot change the tokenization. Identical chunks have identical token counts, so each distinct
chunk is encoded once and the counts are summed per text. This also keeps memory usage flat on very
long texts.
"""

import json
import os
import re
import string
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfstar.llm.frames import make_text_udf, broadcast_to_workers, text_or_empty
from shelfstar.llm.texts import Texts, counts_to_offsets

_CHUNKS_PER_CALL = 4096
_MAX_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_CHUNK_BYTES = 48
_CLAUSE_PUNCTUATION = ".,;:!?"
# Equivalent punctuation for Chinese and Japanese, which are written without spaces.
_FULLWIDTH_PUNCTUATION = "。、，；：！？"
_FULLWIDTH_PUNCTUATION_PATTERN = re.compile("|".join(_FULLWIDTH_PUNCTUATION).encode())


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text: str = "text",
    batch_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Add ``n_tokens``, the token count that the tokenizer's library gives for each full text.

    ``tokenizer_file`` is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file,
    and only needs to exist on the driver. No special tokens are added, and no truncation or padding
    is applied. Special-token strings inside a text get the library's default handling. Null and
    empty texts have a count of 0.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _ENCODERS:
        raise ValueError(
            f"a tokenizer file must end in one of {sorted(_ENCODERS)}: {path}"
        )
    counter = _TokenCounter(_ENCODERS[path.suffix], path.read_bytes())
    get_counter = broadcast_to_workers(docs.sparkSession, counter)
    count_udf = make_text_udf(
        lambda texts: get_counter().count(texts), "long", batch_bytes
    )
    return docs.withColumn("n_tokens", count_udf(text_or_empty(text)))


class _JsonEncoder:
    """Encoder for ``tokenizers`` JSON files.

    Byte-level tokenizers end a word at whitespace or punctuation and keep the delimiter, so no
    bytes are dropped at a split point.
    """

    dropped_at_cut = 0

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        has_split_sensitive_token = any(
            token["rstrip"]
            or token["single_word"]
            or re.search(
                rf"[\s{_CLAUSE_PUNCTUATION}{_FULLWIDTH_PUNCTUATION}]", token["content"]
            )
            for token in config["added_tokens"]
        )
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel" and config["normalizer"] is None
        )
        self._allows_cuts = (
            is_byte_level and is_standard and not has_split_sensitive_token
        )

    def cuts(self, texts: Texts) -> np.ndarray:
        if not self._allows_cuts:
            return texts.offsets[:0]
        can_split = np.zeros(len(texts.data) + 1, bool)
        follows_letter = texts.is_among(string.ascii_letters.encode())[:-1]
        can_split[1:-1] = (
            follows_letter & texts.is_among(_CLAUSE_PUNCTUATION.encode())[1:]
        )
        line_ends = _find_word_separators(texts, "\n")
        can_split[_find_word_separators(texts, " ")] = can_split[line_ends] = can_split[
            line_ends + 1
        ] = True
        can_split[_find_fullwidth_clause_ends(texts.data)] = True
        can_split[texts.offsets] = False
        return np.flatnonzero(can_split)

    def lengths(self, chunks: list[str]) -> list[int]:
        return list(
            map(
                len, self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            )
        )


class _SentencePieceEncoder:
    """Encoder for SentencePiece models.

    These models prepend a space to every input, which replaces the one dropped at a split point.
    """

    dropped_at_cut = 1

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        vocabulary = map(model.id_to_piece, range(len(model)))
        has_multiword_piece = any(re.search("[^▁]▁", piece) for piece in vocabulary)
        adds_prefix_space = model.encode("a b") == model.encode("a") + model.encode("b")
        self._allows_cuts = adds_prefix_space and not has_multiword_piece

    def cuts(self, texts: Texts) -> np.ndarray:
        return (
            _find_word_separators(texts, " ")
            if self._allows_cuts
            else texts.offsets[:0]
        )

    def lengths(self, chunks: list[str]) -> list[int]:
        return list(map(len, self._model.encode(chunks, num_threads=1)))


_ENCODERS = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}


class _TokenCounter:
    """Counts tokens in batches of texts, caching the token counts of short chunks."""

    def __init__(self, encoder_type: type, content: bytes):
        self._encoder_type = encoder_type
        self._content = content
        self._encoder = None
        self._known: dict[bytes, int] = {}

    def count(self, texts: Texts) -> pa.Array:
        self._encoder = self._encoder or self._encoder_type(self._content)
        split_points = self._encoder.cuts(texts)
        split_offsets = np.searchsorted(split_points, texts.offsets)
        next_starts = split_points + self._encoder.dropped_at_cut
        starts = np.insert(next_starts, split_offsets[:-1], texts.offsets[:-1])
        ends = np.insert(split_points, split_offsets[1:], texts.offsets[1:])

        chunks = texts.slices(starts, ends).dictionary_encode()
        lengths = self._lengths(chunks.dictionary.to_numpy(zero_copy_only=False))
        token_offsets = counts_to_offsets(lengths[chunks.indices.to_numpy()])
        return pa.array(
            np.diff(token_offsets[split_offsets + np.arange(len(split_offsets))])
        )

    def _lengths(self, chunks: np.ndarray) -> np.ndarray:
        if len(self._known) > _MAX_CACHED_CHUNKS:
            self._known.clear()
        lengths = np.array([self._known.get(chunk, -1) for chunk in chunks], np.int64)
        cache_misses = np.flatnonzero(lengths < 0)
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            batch_lengths = self._encoder.lengths(
                [c.decode(errors="replace") for c in chunks[indices]]
            )
            lengths[indices] = batch_lengths
            for chunk, length in zip(chunks[indices], batch_lengths, strict=True):
                if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
                    self._known[chunk] = length
        return lengths


def _find_fullwidth_clause_ends(data: bytes) -> list[int]:
    """Return the byte offsets of fullwidth punctuation that follows a letter.

    Only Unicode 3.2 ``Lo`` letters count, as any tokenizer will recognize them as letters.
    """

    def follows_letter(offset: int) -> bool:
        prev_char = data[max(offset - 3, 0) : offset].decode(errors="ignore")[-1:]
        return prev_char.isalpha() and unicodedata.ucd_3_2_0.category(prev_char) == "Lo"

    return list(
        filter(
            follows_letter,
            map(re.Match.start, _FULLWIDTH_PUNCTUATION_PATTERN.finditer(data)),
        )
    )


def _find_word_separators(texts: Texts, separator: str) -> np.ndarray:
    """Return the byte offsets where ``separator`` is inside a text with no adjacent whitespace."""
    codes = np.pad(texts.codes, 3)
    is_separator = texts.codes == ord(separator)
    non_empty = np.diff(texts.offsets) > 0
    is_separator[texts.offsets[:-1][non_empty]] = is_separator[
        texts.offsets[1:][non_empty] - 1
    ] = False
    positions = np.flatnonzero(is_separator)

    # Non-ASCII whitespace is two bytes with lead byte C2, or three bytes with lead byte E1 to E3.
    def is_three_byte_lead(code: np.ndarray) -> np.ndarray:
        return (code >= 0xE1) & (code <= 0xE3)

    prev3, prev2, prev1, next1 = (codes[positions + shift] for shift in (0, 1, 2, 4))
    maybe_space_before = (prev1 <= 0x20) | (prev2 == 0xC2) | is_three_byte_lead(prev3)
    maybe_space_after = (next1 <= 0x20) | (next1 == 0xC2) | is_three_byte_lead(next1)
    return positions[~maybe_space_before & ~maybe_space_after]
