"""Regression tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from shelfstar.plans.cleaning.audits import duplicate_records
from shelfstar.plans.cleaning.records import clean_records, normalize_prices
from shelfstar.plans.crawl.details import detail_fields
from shelfstar.plans.crawl.extraction import compute_card_outcomes, parse_crawl
from shelfstar.plans.crawl.listings import listing_cards
from shelfstar.plans.crawl.monitoring import recrawl_changes
from shelfstar.plans.crawl.pages import snapshot
from shelfstar.plans.offers.stock import stock_movements, stockout_spells
from shelfstar.plans.staging.profile import distinct_values
from shelfstar.plans.warehouse.load import map_to_star_columns
from shelfstar.plans.warehouse.star import DIMENSIONS, read_star
from shelfstar.plans.warehouse.stock_reports import stock_cube
from shelfstar.sources.inputs import read_table


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job):
        job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_nodes(plan, node_pattern):
    """Return the descriptions of the plan nodes matching `node_pattern`, from the scans upwards."""
    return re.findall(
        rf"^\(\d+\) {node_pattern}\b.*?\n\n", plan, flags=re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize("job", [listing_cards, detail_fields, recrawl_changes])
def test_pages_are_filtered_at_scan_parsed_once_and_not_shuffled(plan_of, job):
    plan = plan_of(job)
    [scan] = find_plan_nodes(plan, "Scan parquet")
    assert "EqualTo(status,200)" in scan
    assert len(find_plan_nodes(plan, "MapInArrow")) == 1
    assert not any(
        "html#" in exchange for exchange in find_plan_nodes(plan, "Exchange")
    )


@pytest.mark.parametrize("job", [normalize_prices, clean_records])
def test_cleaning_uses_no_python_udfs_or_shuffles(plan_of, job):
    plan = plan_of(job)
    assert not re.search("EvalPython|MapInArrow", plan)
    assert not find_plan_nodes(plan, "Exchange")


def test_duplicate_detection_does_not_shuffle_descriptions(plan_of):
    exchanges = find_plan_nodes(plan_of(duplicate_records), "Exchange")
    assert exchanges and not any(
        "product_description" in exchange for exchange in exchanges
    )


@pytest.mark.parametrize("job", [distinct_values, stockout_spells, stock_movements])
def test_staging_is_scanned_once_with_description_column_pruned(plan_of, job):
    [scan] = find_plan_nodes(plan_of(job), "Scan parquet")
    assert "product_description" not in scan


@pytest.mark.parametrize("job", [stockout_spells, stock_movements, stock_cube])
def test_partial_aggregation_precedes_shuffle_join_and_expand(plan_of, job):
    first_node = find_plan_nodes(
        plan_of(job), r"(?:\w*Aggregate|Exchange|Window|\w+Join|Expand)"
    )[0]
    assert "partial_" in first_node


def test_snapshot_does_not_shuffle_pages_fetched_once(plan_of):
    plan = plan_of(
        lambda spark, data_dir: snapshot(read_table(spark, data_dir, "crawl_pages"))
    )
    tree = plan.partition("\n\n")[0]
    branches = tree.partition("Union")[2].splitlines()
    last_branch = [line for line in branches if line.strip()[0] != ":"]
    assert any("BroadcastHashJoin" in line for line in last_branch)
    assert not any(re.search(r"\b(Exchange|Sort)\b", line) for line in last_branch)


def test_card_outcomes_do_not_scan_descriptions(plan_of):
    def card_outcomes_job(spark, data_dir):
        return compute_card_outcomes(
            parse_crawl(read_table(spark, data_dir, "crawl_pages"))
        )

    assert not any(
        "description" in scan
        for scan in find_plan_nodes(plan_of(card_outcomes_job), "Scan parquet")
    )
