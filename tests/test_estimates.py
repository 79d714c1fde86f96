"""Tests that approximate results stay within their documented error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random
from string import ascii_lowercase

from pyspark.sql import functions as F

from shelfstar.functions.text import trigrams
from shelfstar.operators import profiling
from shelfstar.operators.similarity import generate_candidate_pairs
from shelfstar.plans.products.identity import match_missing_upcs, match_titles
from shelfstar.plans.staging.profile import (
    SKETCH_COLUMNS,
    approx_distinct_profile,
    update_load_sketches,
)
from shelfstar.plans.warehouse.price_reports import PERCENTILES, approx_price_quantiles
from tests.support.compare import collect_rows
from tests.support.rows import make_timestamp, read_rows, make_raw_record, staged, table


def test_distinct_estimates_per_load_and_overall(spark, data_dir):
    values = defaultdict(list)
    for row in read_rows(data_dir, "raw_books"):
        for name in SKETCH_COLUMNS:
            values[name, row["created_at"]].append(row[name])
            values[name, None].append(row[name])
    estimates = collect_rows(approx_distinct_profile(spark, data_dir))
    assert len(estimates) == len(values)
    for row in estimates:
        group_values = values.pop((row["column_name"], row["created_at"]))
        exact_count = len(set(group_values) - {None})
        assert (row["row_count"], row["null_count"]) == (
            len(group_values),
            group_values.count(None),
        )
        assert abs(row["estimate"] - exact_count) <= 0.05 * exact_count


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    df = spark.range(10**6).select(
        "id", (F.col("id") % 3).alias("part"), F.lit(None).alias("none")
    )
    sketches_df = profiling.sketch_columns(df, ["id", "none"], by=["part"])
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    estimates = {
        row.column_name: row.estimate
        for row in profiling.merge_sketches(sketches_df).collect()
    }
    assert abs(estimates["id"] - 10**6) < 30_000
    assert estimates["none"] == 0


def test_each_load_is_sketched_once(spark, tmp_path):
    loads = [staged(1), staged(2, created_at=make_timestamp(days=7))]
    update_load_sketches(table(spark, "raw_books", loads[:1]), str(tmp_path))
    sketches_df = update_load_sketches(table(spark, "raw_books", loads), str(tmp_path))
    assert sketches_df.count() == 2 * len(SKETCH_COLUMNS)


def test_late_arriving_rows_of_existing_load_are_counted_once(spark, tmp_path):
    for ids in ([5, 7], [5, 7, 9], [6], [6, 9]):
        sketches_df = update_load_sketches(
            table(spark, "raw_books", list(map(staged, ids))), str(tmp_path)
        )
    titles_df = profiling.merge_sketches(sketches_df, ["created_at"]).where(
        "column_name = 'title'"
    )
    assert titles_df.select("row_count", "estimate").collect() == [(4, 4)]


def test_percentile_rank_error_is_within_half_a_point(spark, data_dir):
    category_names = {
        row["id"]: row["category_name"] for row in read_rows(data_dir, "category_info")
    }
    prices_by_group = defaultdict(list)
    for fact in read_rows(data_dir, "books_fact"):
        if fact["price"] is not None:
            prices_by_group["category", category_names.get(fact["category_id"])].append(
                fact["price"]
            )
            prices_by_group["all", None].append(fact["price"])
    estimates = approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(prices_by_group) * len(PERCENTILES)
    for scope, name, percentile, price_count, price in estimates:
        prices = sorted(prices_by_group[scope, name])
        assert price_count == len(prices) and price in prices
        assert 100 * bisect_right(prices, price) >= (percentile - 0.5) * price_count
        assert 100 * bisect_left(prices, price) <= (percentile + 0.5) * price_count


def get_trigrams(title):
    normalized = re.sub(r"\s+", " ", title.lower(), flags=re.ASCII).strip(" ")
    return {normalized[start : start + 3] for start in range(len(normalized) - 2)}


def verify_matches(matches, records, details, share=0.98):
    """Check matches against a brute-force Jaccard similarity search.

    Return the number of titles whose best match meets the threshold but is not exact.
    ``share`` is the minimum fraction of those titles for which the best match must be found.
    """
    products = {row["id"]: row for row in details if (row["upc"] or "").strip("0")}
    trigrams_by_id = {key: get_trigrams(row["title"]) for key, row in products.items()}
    title_counts = Counter(
        row["title"] for row in records if not (row["upc"] or "").strip("0")
    )
    del title_counts[None]
    assert sorted((match.title, match.records) for match in matches) == sorted(
        title_counts.items()
    )

    fuzzy_hits = []
    for match in matches:
        query = get_trigrams(match.title)
        scores = {
            key: len(query & other) / max(len(query | other), 1)
            for key, other in trigrams_by_id.items()
        }
        best_score = max(scores.values(), default=0)
        if match.details_id is not None:
            assert match.similarity == scores[match.details_id] >= 0.7
            assert match.upc == products[match.details_id]["upc"]
        if best_score == 1:
            assert match.similarity == 1
        elif best_score >= 0.7:
            fuzzy_hits.append(match.similarity == best_score)
    assert sum(fuzzy_hits) >= share * len(fuzzy_hits)
    return len(fuzzy_hits)


def test_title_matches_agree_with_brute_force(spark, data_dir):
    records = read_rows(data_dir, "book_records")
    details = read_rows(data_dir, "books_details")
    verify_matches(match_missing_upcs(spark, data_dir).collect(), records, details)


def test_matches_titles_with_typos_near_threshold(spark):
    rng, records, details = Random(1), [], []
    for i in range(500):
        title = "".join(rng.choices(ascii_lowercase, k=rng.randint(18, 24)))
        details.append({"id": i, "title": title, "upc": f"code{i}"})
        records.append(
            make_raw_record(i, title=f"{title[:9]}?{title[10:]}".upper(), upc=None)
        )
    matches_df = match_titles(
        table(spark, "book_records", records), table(spark, "books_details", details)
    )
    assert verify_matches(matches_df.collect(), records, details) > 400


def test_finds_best_match_among_many_near_duplicates(spark, as_if_large):
    rng = Random(1)

    def make_title():
        suffix = rng.choice(["", "", " revised", " (large print)"])
        return f"Collected Letters, volume {rng.randrange(10**5)}{suffix}"

    details = [{"id": i, "title": make_title(), "upc": f"code{i}"} for i in range(3000)]
    records = [make_raw_record(i, title=make_title(), upc=None) for i in range(200)]
    inputs = table(spark, "book_records", records), table(
        spark, "books_details", details
    )
    assert (
        verify_matches(match_titles(*inputs).collect(), records, details, share=1) > 150
    )


def test_near_duplicates_generate_few_candidate_pairs(spark):
    title = F.format_string(
        "Collected Letters, volume %d", F.pmod(F.xxhash64("id"), 10**5)
    )
    tokens = F.transform(trigrams(title), lambda trigram: F.xxhash64(trigram)).alias(
        "tokens"
    )
    queries_df = spark.range(1000)
    candidates_df = spark.range(1000, 5000)
    pairs_df = generate_candidate_pairs(
        queries_df.select("id", tokens), candidates_df.select("id", tokens), 0.7
    )
    assert pairs_df.count() < 0.02 * 1000 * 4000
