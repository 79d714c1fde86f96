"""Mix sources according to target weights, in fixed-length blocks of words.

1. Each source's documents are concatenated in pseudorandom order and packed into blocks.
2. Each output shard samples how many of its slots go to each source. The draw is multinomial,
   conditioned on each source's total, so shards vary while the overall mix meets its targets.
3. A source's slots are numbered across shards and mapped to its blocks by a pseudorandom
   permutation that changes every epoch. No block repeats until all have been used.
4. Slots and blocks are joined by index.

Planning uses word counts; text is only loaded when blocks or documents are requested. All random
choices hash the seed and the data, so results are deterministic. No Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.frames import pack_columns, text_or_empty, unpack_columns
from shelfstar.operators.joins import join_lookup
from shelfstar.operators.ordering import add_row_numbers, add_running_aggregates
from shelfstar.session import shuffle_partitions
from shelfstar.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_ROUNDS = 32
_DRAWS_PER_BATCH = 4096
_IDENTITY_COLUMNS = ["key", "digest"]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: sample ``share`` of the corpus's words, capping each source at ``max_epochs``."""

    share: float = 1.0
    max_epochs: float = 3.0
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


def permute_index(index: Column, count: Column, seed: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(count)`` selected by ``seed``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(
            F.pmod(F.xxhash64(seed, round_number), count) - position, count
        )
        should_swap = F.xxhash64(seed, round_number, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def assign_cyclic_weights(
    docs_df: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order, nulls last."""
    sources_df = docs_df.select(F.col(source).cast("string").alias("source")).distinct()
    ranked_df = add_row_numbers(
        sources_df, [F.asc_nulls_last("source")], "rank", start=0
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked_df.select(
        "source", weights[F.col("rank") % len(cycle)].alias("weight")
    )


def mix_sources(
    docs_df: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    config: MixConfig = MixConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> "Mix":
    """Plan a mix. ``weights`` is a mapping or a DataFrame with one ``weight`` per ``source``.

    Words are allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed among the other sources. Each source contributes
    its target, rounded to a whole word. Null is treated as a regular source, and sources without a
    positive weight contribute nothing. Null and empty texts have no words and are never sampled.
    Duplicate rows are counted separately.
    """
    if not isinstance(weights, DataFrame):
        entries = [
            F.struct(F.lit(n).cast("string"), F.lit(float(w)))
            for n, w in weights.items()
        ]
        weights = docs_df.sparkSession.range(1).select(F.inline(F.array(*entries)))
        weights = weights.toDF("source", "weight")
    packed_df = pack_columns(
        docs_df,
        key=F.col(key),
        digest=F.xxhash64(_encode_source_key(source), text_or_empty(text)),
        pool=_encode_source_key(source),
        text=text_or_empty(text),
    )
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    row_id = F.monotonically_increasing_id().alias("entry")
    sizes_df = materialize(
        packed_df.select(*_IDENTITY_COLUMNS, "pool", word_count, row_id)
    )

    order_by = [F.xxhash64(F.lit(config.seed), *_IDENTITY_COLUMNS), "entry"]
    cumulative_df = add_running_aggregates(
        sizes_df, ["pool"], order_by, words=(F.sum, F.col("size"))
    )
    layout_df = cumulative_df.select(
        *sizes_df.columns, F.zeroifnull("words_before").alias("offset")
    )
    targets_df = materialize(_targets(sizes_df, weights, config))
    return Mix(
        config,
        packed_df,
        layout_df,
        targets_df,
        materialize(_schedule(targets_df, config)),
    )


@dataclass(frozen=True)
class Mix:
    """A planned mix that can be read as blocks, whole documents or a usage report."""

    recipe: MixConfig
    _rows: DataFrame
    _layout: DataFrame
    _targets: DataFrame
    _schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` per input row.

        ``taken`` is the number of the row's words that appear in the blocks, including repeats.
        """
        taken = F.zeroifnull(F.sum("words")).alias("taken")
        totals_df = self._pieces().groupBy("entry", "key", "pool", "size").agg(taken)
        joined_df = join_lookup(totals_df, self._targets, ["pool"], spread_by=["entry"])
        return joined_df.select(
            "key", _decode_source_key("pool"), "size", "source_size", "target", "taken"
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences: ``shard``, ``slot``, ``source``, ``epoch`` and ``words``.

        Only a source's last block in each epoch can be partial.
        """
        words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("all_words")
        texts_df = self._rows.select(*_IDENTITY_COLUMNS, "text").dropDuplicates(
            _IDENTITY_COLUMNS
        )
        docs_df = join_lookup(
            self._layout,
            texts_df,
            _IDENTITY_COLUMNS,
            spread_by=["entry"],
            nulls_equal=True,
        )
        exploded_df = self._by_block(
            docs_df.select("pool", "size", "offset", words).where("size > 0")
        )

        start, end = self._extent(F.lit(self.recipe.block_words))
        segment = F.slice("all_words", start - F.col("offset") + 1, end - start).alias(
            "words"
        )
        # Slice before grouping to avoid copying a long document in full for each of its blocks.
        segments_df = exploded_df.select(
            "pool", "block", F.struct(start.alias("start"), segment).alias("piece")
        )
        sorted_segments = F.sort_array(F.collect_list("piece"))
        blocks_df = segments_df.groupBy("pool", "block").agg(
            F.flatten(sorted_segments["words"]).alias("words")
        )
        truncated_words = F.slice("words", 1, F.col("length")).alias("words")
        joined_df = self._schedule.join(blocks_df, ["pool", "block"])
        return joined_df.select(
            "shard", "slot", _decode_source_key("pool"), "epoch", truncated_words
        )

    def documents(self) -> DataFrame:
        """Return whole input rows, each repeated once per block that contains its middle word.

        Sources meet their targets apart from documents that cross block boundaries. Rows with the
        same key, source and text all use their average repeat count.
        """
        middle = F.col("offset") + _integer_divide(F.col("size"), 2)
        contains_middle = (F.col("start") <= middle) & (
            middle < F.col("start") + F.col("words")
        )
        repeat_count = F.round(
            F.count_if(contains_middle) / F.count_distinct("entry")
        ).cast("int")
        counts_df = (
            self._pieces().groupBy(*_IDENTITY_COLUMNS).agg(repeat_count.alias("times"))
        )
        sampled_df = join_lookup(
            self._rows.select("row", *_IDENTITY_COLUMNS),
            materialize(counts_df.where("times > 0")),
            _IDENTITY_COLUMNS,
            spread_by=["key"],
            how="inner",
            nulls_equal=True,
        )
        return unpack_columns(
            sampled_df.select("row", F.explode(F.sequence(F.lit(1), "times")))
        )

    def _pieces(self) -> DataFrame:
        """Return the ``start`` and number of ``words`` of the document segment used by each slot."""
        slots_df = self._schedule.select("pool", "block", "length")
        joined_df = self._by_block(self._layout).join(
            slots_df, ["pool", "block"], "left"
        )
        start, end = self._extent(F.zeroifnull("length"))
        return joined_df.withColumns(
            {"start": start, "words": F.greatest(end - start, F.lit(0))}
        )

    def _by_block(self, layout_df: DataFrame) -> DataFrame:
        """Explode each document into one row per ``block`` that it overlaps."""
        last_word = F.col("offset") + F.greatest(F.col("size") - 1, F.lit(0))
        bounds = (
            _integer_divide(word, self.recipe.block_words)
            for word in (F.col("offset"), last_word)
        )
        return layout_df.withColumn("block", F.explode(F.sequence(*bounds)))

    def _extent(self, length: Column) -> tuple[Column, Column]:
        """Return the source offsets where a document overlaps the first ``length`` words of a block."""
        block_start = F.col("block") * self.recipe.block_words
        doc_end = F.col("offset") + F.col("size")
        return F.greatest("offset", block_start), F.least(doc_end, block_start + length)


def _encode_source_key(source: str) -> Column:
    """Encode the source column as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _decode_source_key(source_key: str) -> Column:
    return F.substr(F.nullif(source_key, F.lit("")), F.lit(2)).alias("source")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _targets(
    sizes_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` by water-filling.

    Sources reach their cap in order of cap divided by weight. For each source, assume all earlier
    ones are capped and compute the words per unit weight left for the rest. The maximum of these
    rates is the correct one.
    """
    max_weights_df = weights_df.groupBy(_encode_source_key("source").alias("pool")).agg(
        F.max("weight").alias("weight")
    )
    sources_df = sizes_df.groupBy("pool").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    size = F.col("source_size")
    weighted_df = materialize(
        sources_df.join(max_weights_df, "pool", "left").withColumn("weight", weight)
    )
    order_by = [F.try_divide(size, "weight").asc_nulls_last(), "pool"]
    cumulative_df = add_running_aggregates(
        weighted_df, [], order_by, size=(F.sum, size), weight=(F.sum, F.col("weight"))
    )

    word_budget = config.share * F.col("size_overall")
    words_left = word_budget - config.max_epochs * F.zeroifnull("size_before")
    weight_left = F.greatest(
        F.col("weight_overall") - F.zeroifnull("weight_before"), "weight"
    )
    words_per_weight = (
        cumulative_df.where("weight > 0")
        .agg(F.max(words_left / weight_left))
        .first()[0]
        or 0.0
    )
    target = F.least(
        float(config.max_epochs) * size, words_per_weight * F.col("weight")
    )
    return weighted_df.select("pool", "source_size", target.alias("target"))


def _schedule(targets_df: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each slot of each shard a ``block`` and the ``length`` in words to take from it."""
    size = F.col("source_size")
    block_size = config.block_words

    def count_blocks(word_count: Column) -> Column:
        return _integer_divide(word_count + block_size - 1, block_size)

    quota = F.least(F.round("target").cast("long"), F.floor(config.max_epochs * size))
    sources_df = targets_df.select("pool", size, quota.alias("quota")).where(
        "quota > 0"
    )
    draws = _integer_divide(F.col("quota"), size) * count_blocks(size) + count_blocks(
        F.col("quota") % size
    )
    allocations_df = materialize(
        _allocate_slots(sources_df.withColumn("draws", draws), config)
    )

    cumulative_df = add_running_aggregates(
        allocations_df, ["pool"], ["shard"], drawn=(F.sum, F.size("slots"))
    )
    slots_df = cumulative_df.select("*", F.posexplode("slots").alias("rank", "slot"))
    draw = F.zeroifnull("drawn_before") + F.col("rank")
    epoch_columns = {
        "epoch": _integer_divide(draw, count_blocks(size)),
        "turn": draw % count_blocks(size),
    }

    # A source's trailing partial block is always scheduled last, so the quota is met exactly.
    epoch = F.col("epoch")
    position = F.col("turn")
    full_blocks = _integer_divide(size, block_size)
    epoch_seed = F.xxhash64(F.lit(config.seed), "pool", epoch)
    block = F.when(
        position < full_blocks, permute_index(position, full_blocks, epoch_seed)
    ).otherwise(position)
    length = F.least(
        F.least(size, F.col("quota") - epoch * size) - position * block_size,
        F.lit(block_size),
    )
    return slots_df.withColumns(epoch_columns).select(
        "shard", "slot", "pool", epoch, block.alias("block"), length.alias("length")
    )


def _allocate_slots(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``slots`` allocated to each source in each ``shard``.

    Each of a source's ``draws`` gets a global index, and the indices are permuted over all slots.
    """
    cumulative_df = add_running_aggregates(
        sources_df, [], ["pool"], tickets=(F.sum, F.col("draws"))
    )
    last_draw = F.col("draws") - 1
    batches_df = cumulative_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_draw, F.lit(_DRAWS_PER_BATCH)))
    ).repartition(shuffle_partitions(sources_df.sparkSession), "pool", "first")
    local_indices = F.sequence(
        "first", F.least(F.col("first") + _DRAWS_PER_BATCH - 1, last_draw)
    )
    global_index = F.zeroifnull("tickets_before") + F.col("own")
    permuted_df = batches_df.withColumn("own", F.explode(local_indices)).withColumn(
        "place",
        permute_index(global_index, F.col("tickets_overall"), F.lit(config.seed)),
    )
    shard = _integer_divide(F.col("place"), config.shard_blocks).alias("shard")
    slots = F.sort_array(F.collect_list(F.col("place") % config.shard_blocks))
    return permuted_df.groupBy("pool", "source_size", "quota", shard).agg(
        slots.alias("slots")
    )
