"""Detect benchmark passages in training texts, and remove the passages or their documents.

Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters, so matching
ignores ASCII case, punctuation and line breaks. The benchmark's word n-grams ("windows") are
broadcast as a hash set, so the corpus is scanned without a shuffle. Every hash match is verified
word by word, so collisions cannot cause false positives.
"""

import math
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.frames import (
    pack_columns,
    make_text_udf,
    broadcast_to_workers,
    replace_spans,
    text_or_empty,
    unpack_columns,
)
from shelfstar.llm.texts import (
    Runs,
    Texts,
    expand_ranges,
    group_values_by_row,
    counts_to_offsets,
    make_struct_array,
)
from shelfstar.operators.ordering import add_running_aggregates
from shelfstar.sources.scratch import materialize

WINDOW_WORDS = 10
INDEX_BYTES = 8 * 1024 * 1024

_WORD_BYTES = (string.digits + string.ascii_lowercase).encode() + bytes(
    range(0x80, 0x100)
)
_MATCHES_SCHEMA = (
    "n_words long, item_ids array<string>,"
    " leaks array<struct<start: long, end: long, first_word: long, end_word: long>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add columns describing each text's overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item; a shorter item is one window, and an
    item without words has none. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words in a matched window;
    - ``leaks``: the spans of matched words, as code points (``start``, ``end``) and word positions;
    - ``item_ids``: the distinct ids of the matched items, sorted as strings. An item with a null id
      is still matched but is not listed.

    At most ``index_bytes`` of benchmark text, plus one item, are indexed at a time, which takes
    about fifteen times as much memory. A larger benchmark is split into chunks, which costs one
    pass over the corpus per chunk and gives the same result.
    """
    scanned_df = _scan_documents(docs, benchmark, text, window_words, index_bytes)
    leaks = F.col("found.leaks")
    n_hit = F.aggregate(
        leaks, F.lit(0).cast("long"), lambda acc, x: acc + x.end_word - x.first_word
    )
    return unpack_columns(
        scanned_df,
        n_words=F.col("found.n_words"),
        n_hit=n_hit,
        leaks=leaks,
        item_ids=F.col("found.item_ids"),
    )


def drop_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a leak; null and empty texts are kept."""
    scanned_df = _scan_documents(docs, benchmark, text, window_words, index_bytes)
    return unpack_columns(scanned_df.where(F.size("found.leaks") == 0))


def remove_leaked_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Replace each leaked span with a line break, keeping all rows; a null text stays null."""
    scanned_df = _scan_documents(docs, benchmark, text, window_words, index_bytes)
    cleaned_text = replace_spans(
        F.col("row")[text], F.col("found.leaks"), lambda _: F.lit("\n")
    )
    return unpack_columns(scanned_df, **{text: cleaned_text})


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str,
    window_words: int,
    index_bytes: int,
) -> DataFrame:
    """Return the documents packed into ``row``, with their benchmark matches in ``found``."""
    df = pack_columns(docs)
    for chunk_index, items in enumerate(_iter_benchmark_chunks(benchmark, index_bytes)):
        matches = _make_scan_udf(docs, WindowIndex(items, window_words))(
            text_or_empty(f"row.{text}")
        )
        if chunk_index == 0:
            df = df.withColumn("found", matches)
        else:
            unmerged_df = materialize(df).withColumn("more", matches)
            df = unmerged_df.select(
                "row", _merge_matches(F.col("found"), F.col("more")).alias("found")
            )
    return df


def _iter_benchmark_chunks(
    benchmark: DataFrame, index_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= index_bytes:
        yield items.toArrow()
        return
    offsets_df = materialize(
        add_running_aggregates(items, [], items.columns, size=(F.sum, item_bytes))
    )
    for chunk_index in range(math.ceil(total_bytes / index_bytes)):
        yield offsets_df.where(
            F.floor(F.zeroifnull("size_before") / index_bytes) == chunk_index
        ).toArrow()


def _make_scan_udf(docs: DataFrame, index: "WindowIndex") -> Callable[[Column], Column]:
    get_index = broadcast_to_workers(docs.sparkSession, index)
    return make_text_udf(lambda texts: get_index().scan(texts), _MATCHES_SCHEMA)


def _merge_matches(left: Column, right: Column) -> Column:
    """Merge the matches from two benchmark chunks, combining overlapping or adjacent spans."""

    def merge_span(acc: Column, leak: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last.end, leak.end))
        extended = extended.withField(
            "end_word", F.greatest(last.end_word, leak.end_word)
        )
        combined = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        appended = F.array_append(acc, leak)
        return F.when(leak.first_word <= last.end_word, combined).otherwise(appended)

    leaks = F.sort_array(F.concat(left.leaks, right.leaks))
    merged = left.withField(
        "leaks", F.aggregate(leaks, F.slice(leaks, 1, 0), merge_span)
    )
    return merged.withField(
        "item_ids", F.sort_array(F.array_union(left.item_ids, right.item_ids))
    )


def _extract_normalised_words(texts: Texts) -> tuple[Runs, pa.Array]:
    lowered = texts.lowered()
    words = lowered.words(_WORD_BYTES)
    return words, lowered.slices(words.starts, words.ends)


class _NgramIndex:
    """A chained hash table from fixed-length windows of word ids to the items that contain them."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self._factors = np.random.default_rng(0).integers(
            2**64, size=self.length, dtype=np.uint64
        )
        self._bits = len(windows).bit_length() + 1
        buckets = self._buckets(windows)
        order = np.lexsort([*windows.T, buckets])
        windows = windows[order]
        unique_indices = np.flatnonzero(
            np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
        )
        self._windows = windows[unique_indices]
        chain_lengths = np.bincount(
            buckets[order][unique_indices], minlength=1 << self._bits
        )
        self._chains = counts_to_offsets(chain_lengths).astype(np.int32)
        self._items = items[order]
        self._item_offsets = np.append(unique_indices, len(items))

    def _buckets(self, windows: np.ndarray) -> np.ndarray:
        hashes = windows.astype(np.uint64) @ self._factors
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``windows`` and return the matches as (index into ``windows``, entry index)."""
        buckets = self._buckets(windows)
        starts = self._chains[buckets]
        query_indices, entries = expand_ranges(
            starts, self._chains[buckets + 1] - starts
        )
        is_match = (windows[query_indices] == self._windows[entries]).all(axis=1)
        return query_indices[is_match], entries[is_match]

    def items_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the items that contain each entry, as (index into ``entries``, item)."""
        starts = self._item_offsets[entries]
        entry_indices, positions = expand_ranges(
            starts, self._item_offsets[entries + 1] - starts
        )
        return entry_indices, self._items[positions]


class WindowIndex:
    """An index of the word windows (n-grams) in a table of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        ids = items["item_id"].combine_chunks()
        self._item_ids = ids.drop_null().unique().sort()
        item_indices = pc.index_in(ids, self._item_ids).fill_null(-1).to_numpy()

        words, tokens = _extract_normalised_words(
            Texts.of(items["text"].combine_chunks())
        )
        encoded = tokens.dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        lengths = np.minimum(words.counts, window_words)
        self._sets = []
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            row_indices, starts = expand_ranges(
                words.offsets[rows], words.counts[rows] - length + 1
            )
            windows = word_ids[starts[:, None] + np.arange(length)]
            self._sets.append(_NgramIndex(windows, item_indices[rows[row_indices]]))

    def scan(self, texts: Texts) -> pa.Array:
        """Return each text's word count, matched item ids and leaked spans."""
        words, tokens = _extract_normalised_words(texts)
        word_ids = pc.index_in(tokens, self._vocabulary).fill_null(-1).to_numpy()
        rows = words.rows()
        positions = np.arange(len(word_ids))

        # A match cannot extend past the next out-of-vocabulary word or the end of the text.
        stops = np.where(word_ids < 0, positions, words.offsets[rows + 1])
        max_lengths = np.minimum.accumulate(stops[::-1])[::-1] - positions
        is_matched = np.zeros(len(word_ids), bool)
        row_item_pairs = [np.empty((0, 2), np.int64)]
        for index in self._sets:
            candidates = np.flatnonzero(max_lengths >= index.length)[
                :, None
            ] + np.arange(index.length)
            match_indices, entries = index.find(word_ids[candidates])
            is_matched[candidates[match_indices]] = True
            pairs = np.unique(
                np.column_stack([rows[candidates[match_indices, 0]], entries]), axis=0
            )
            pair_indices, items = index.items_of(pairs[:, 1])
            row_item_pairs.append(
                np.column_stack([pairs[pair_indices, 0], items])[items >= 0]
            )

        matched_rows, matched_items = np.unique(
            np.concatenate(row_item_pairs), axis=0
        ).T
        return make_struct_array(
            n_words=words.counts,
            item_ids=group_values_by_row(
                self._item_ids.take(matched_items), matched_rows, len(texts)
            ),
            leaks=_find_matched_spans(is_matched, words, texts),
        )


def _find_matched_spans(is_matched: np.ndarray, words: Runs, texts: Texts) -> pa.Array:
    """Return the spans of consecutive matched words in each text."""
    runs = Runs.where(is_matched, words.offsets)
    rows = runs.rows()
    continuation_offsets = np.flatnonzero(~texts.starts_character())

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(texts.offsets[rows])
    leaks = make_struct_array(
        start=to_code_point_offsets(words.starts[runs.starts]) - text_starts,
        end=to_code_point_offsets(words.ends[runs.ends - 1]) - text_starts,
        first_word=runs.starts - words.offsets[rows],
        end_word=runs.ends - words.offsets[rows],
    )
    return group_values_by_row(leaks, rows, len(texts))
