"""Tests that the models beat their baselines on held-out rows without data leakage."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest

from shelfstar.learning.categories import learn_missing_categories
from shelfstar.learning.prices import learn_missing_prices
from shelfstar.learning.segments import learn_offer_segments
from shelfstar.learning.stockouts import TEST_PERIOD_START, learn_stockout_risk
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.rows import (
    make_timestamp,
    read_rows,
    make_raw_record,
    staged,
    write_tables,
)
from tests.support.settings import get_scale_dir

TRAIN_TEST_SPLIT_SQL = "if(right(upc, 1) IN ('0', '1', '2', '3'), 'test', 'train')"


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def typical_dir(request):
    return get_scale_dir(request.param)


def test_predicts_positive_price_for_every_row(spark, data_dir):
    predictions_df = learn_missing_prices(spark, data_dir)
    splits_sql = f"SELECT id, if(price > 0, {TRAIN_TEST_SPLIT_SQL}, 'unpriced') AS split FROM raw_books"
    assert_same_rows(predictions_df.select("id", "split"), query(data_dir, splits_sql))
    assert all(0 < row.predicted_price < math.inf for row in predictions_df.collect())


def test_price_model_beats_category_mean_baseline(spark, typical_dir):
    rows_by_id = {row["id"]: row for row in read_rows(typical_dir, "raw_books")}
    predictions = [
        rows_by_id[row["id"]] | row
        for row in collect_rows(learn_missing_prices(spark, typical_dir))
    ]
    train_prices = defaultdict(list)
    for row in predictions:
        if row["split"] == "train":
            for group in {row["category"], None}:
                train_prices[group].append(float(row["price"]))
    means = {group: fmean(prices) for group, prices in train_prices.items()}

    def mean_abs_log_error(predict):
        test_rows = (row for row in predictions if row["split"] == "test")
        return fmean(
            abs(math.log(predict(row) / float(row["price"]))) for row in test_rows
        )

    baseline = mean_abs_log_error(lambda row: means.get(row["category"], means[None]))
    assert mean_abs_log_error(lambda row: row["predicted_price"]) <= 0.75 * baseline


def test_predicts_training_category_for_every_offer(spark, data_dir):
    predictions_df = learn_missing_categories(spark, data_dir)
    offers_sql = f"""
        SELECT book_url, category,
               if(category NOT IN ('', 'Others'), {TRAIN_TEST_SPLIT_SQL}, 'unlabelled') AS split
        FROM book_records
        QUALIFY row_number() OVER (PARTITION BY book_url ORDER BY scraped_at DESC, seq DESC) = 1
    """
    assert_same_rows(
        predictions_df.drop("predicted_category"), query(data_dir, offers_sql)
    )
    rows = predictions_df.collect()
    train_categories = {row.category for row in rows if row.split == "train"}
    assert {row.predicted_category for row in rows} <= train_categories


def test_category_model_beats_majority_class_baseline(spark, typical_dir):
    rows = learn_missing_categories(spark, typical_dir).collect()
    [(majority_class, _)] = Counter(
        row.category for row in rows if row.split == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.split == "test"]
    baseline = fmean(row.category == majority_class for row in test_rows)
    assert (
        fmean(row.category == row.predicted_category for row in test_rows)
        >= baseline + 0.15
    )


def test_common_words_do_not_bias_towards_majority_class(spark, tmp_path):
    common_words = " ".join(f"word{i}" for i in range(50))
    titles = {"Fiction": "novel", "Maps": "atlas"}
    rows = [
        make_raw_record(
            seq,
            book_url=str(seq),
            title=titles[name],
            product_description=common_words,
            category=name,
        )
        for seq, name in enumerate(["Fiction"] * 20 + ["Maps"] * 3)
    ]
    rows.append(rows[-1] | {"seq": 99, "book_url": "unlabelled", "category": None})
    predictions_df = learn_missing_categories(
        spark, write_tables(tmp_path, book_records=rows)
    )
    assert (
        predictions_df.where("split = 'unlabelled'").first().predicted_category
        == "Maps"
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    def get_predictions(price, category):
        (tmp_path / category).mkdir()
        data_dir = write_tables(
            tmp_path / category,
            raw_books=[staged(1, price=Decimal(price)), staged(8, price=Decimal(5))],
            book_records=[
                make_raw_record(1, upc="1", book_url="a", category=category),
                make_raw_record(2),
            ],
        )
        prices = [
            row.predicted_price
            for row in learn_missing_prices(spark, data_dir).collect()
        ]
        categories = learn_missing_categories(spark, data_dir).collect()
        return prices, [row.predicted_category for row in categories]

    expected = (pytest.approx([5, 5]), ["Poetry", "Poetry"])
    assert get_predictions(1, "Travel") == get_predictions(900, "Maps") == expected


def test_predicts_risk_for_every_in_stock_observation(spark, data_dir):
    risks_df = learn_stockout_risk(spark, data_dir)
    outcomes_sql = f"""
        SELECT id, CASE lead(created_at) OVER timeline < TIMESTAMPTZ '{TEST_PERIOD_START}'
                   WHEN true THEN 'train' WHEN false THEN 'test' ELSE 'open' END AS split,
               lead(availability IS NOT TRUE) OVER timeline AS went_out
        FROM (FROM raw_books QUALIFY id = max(id) OVER (PARTITION BY book_url, created_at))
        WINDOW timeline AS (PARTITION BY book_url ORDER BY created_at)
        QUALIFY availability
    """
    assert_same_rows(risks_df.drop("risk"), query(data_dir, outcomes_sql))
    assert all(0 <= row.risk <= 1 for row in risks_df.collect())


def test_stockout_model_meets_auc_threshold(spark, typical_dir):
    test_rows = (
        learn_stockout_risk(spark, typical_dir).where("split = 'test'").collect()
    )
    positives, negatives = (
        [row.risk for row in test_rows if row.went_out is label]
        for label in (True, False)
    )
    assert (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2 >= 0.72


def test_risks_do_not_depend_on_future_observations(spark, sample_dir, tmp_path):
    earlier_rows = [
        row
        for row in read_rows(sample_dir, "raw_books")
        if row["created_at"] < make_timestamp(days=52)
    ]
    earlier_risks = learn_stockout_risk(
        spark, write_tables(tmp_path, raw_books=earlier_rows)
    ).collect()
    full_risks = {
        row.id: row.risk for row in learn_stockout_risk(spark, sample_dir).collect()
    }
    assert [row.risk for row in earlier_risks] == pytest.approx(
        [full_risks[row.id] for row in earlier_risks]
    )


def get_verified_clusters(spark, data_dir):
    """Verify each offer's centroid distance; return the scaled features, distances and centroids."""
    offers = query(
        data_dir,
        """
        SELECT book_url,
               [rating, ln(price), ln(1.0 + available_quantity), ln(1.0 + no_of_reviews)] AS point
        FROM (FROM raw_books
              QUALIFY id = arg_max(id, (created_at, id)) OVER (PARTITION BY book_url))
        WHERE price > 0 AND rating IS NOT NULL AND available_quantity >= 0 AND no_of_reviews >= 0
        ORDER BY book_url
        """,
    )
    urls, segments, distances = zip(
        *sorted(learn_offer_segments(spark, data_dir).collect()), strict=True
    )
    assert list(urls) == [offer["book_url"] for offer in offers]
    points, segments = np.array([offer["point"] for offer in offers]), np.array(
        segments
    )
    points = (points - points.mean(0)) / points.std(0)
    centroids = {
        segment: points[segments == segment].mean(0) for segment in set(segments)
    }
    assigned_centroids = np.array([centroids[segment] for segment in segments])
    assert distances == pytest.approx(
        np.linalg.norm(points - assigned_centroids, axis=1), abs=1e-9
    )
    return points, np.array(distances), np.array(list(centroids.values()))


def test_segments_have_low_within_cluster_variance(spark, typical_dir):
    points, distances, centroids = get_verified_clusters(spark, typical_dir)
    min_distances = np.linalg.norm(points[:, None] - centroids, axis=2).min(1)
    assert len(centroids) == 8
    assert np.mean(distances <= min_distances + 1e-9) >= 0.95
    assert (distances**2).sum() <= 0.47 * (points**2).sum()


def test_segment_distances_are_correct_on_edge_case_data(spark, awkward_dir):
    get_verified_clusters(spark, awkward_dir)


@pytest.mark.parametrize("offers", [0, 1, 3])
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, offers):
    features = {"price": Decimal(5), "available_quantity": 1, "no_of_reviews": 1}
    rows = [
        staged(
            10 * week + offer,
            book_url=str(offer),
            created_at=make_timestamp(weeks=week),
            **features,
        )
        for offer in range(offers)
        for week in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path, raw_books=rows, book_records=[make_raw_record(1, category=None)]
    )
    segments_df = learn_offer_segments(spark, data_dir).select("segment", "distance")
    assert segments_df.collect() == [(0, 0)] * offers
    assert [row.risk for row in learn_stockout_risk(spark, data_dir).collect()] == [
        0
    ] * len(rows)
    assert learn_missing_categories(spark, data_dir).first().predicted_category is None


def test_learns_per_shop_price_levels_at_high_cardinality(spark, tmp_path):
    rows = [
        staged(
            row_id,
            book_url=f"http://shop{shop}/catalogue/a",
            upc="f",
            price=Decimal(price),
        )
        for shop, price in ((shop, 40 if shop % 2 else 10) for shop in range(10_000))
        for row_id in range(10 * shop, 10 * shop + 10)
    ]
    predictions_df = learn_missing_prices(spark, write_tables(tmp_path, raw_books=rows))
    price_levels_df = predictions_df.selectExpr(
        "id div 10 % 2", "round(predicted_price)"
    ).distinct()
    assert sorted(price_levels_df.collect()) == [(0, 12), (1, 34)]


@pytest.mark.parametrize("learn", [learn_missing_prices, learn_stockout_risk])
def test_retraining_saves_new_model_version(spark, sample_dir, tmp_path, learn):
    for _ in range(2):
        learn(spark, sample_dir, str(tmp_path))
    assert {path.name for path in tmp_path.rglob("version=*")} == {
        "version=1",
        "version=2",
    }
