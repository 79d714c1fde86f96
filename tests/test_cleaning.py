"""Example-based tests for the cleaning rules. The mis-encoded prices are synthetic."""

import pytest

from shelfstar.plans.cleaning.records import (
    CleaningReport,
    clean,
    clean_runs,
    cleaned_runs_table,
    parse_amount_columns,
    report_cleaning,
)
from shelfstar.schemas import AMOUNT_COLUMNS
from tests.support.rows import make_raw_record, table

# seq: (title, category, four raw amounts, expected cleaned amounts or None if the record is dropped).
CLEANING_CASES = {
    1: ("T1", "A", ("Â£10.00", "Â£10.00", "Â£10.00", "Â£0.00"), (10, 10, 10, 0)),
    2: ("T1", "A", ("Â£10.00", "Â£10.00", "Â£10.00", "Â£0.00"), None),
    3: ("T3", "A", ("£20.00", "£18.00", "£20.00", "£2.00"), (20, 18, 20, 2)),
    # The imputed means exclude the duplicate above and the null-title record below.
    4: ("", "A", ("", None, None, None), (15, 14, 15, 1)),
    5: (None, "A", ("£900.00", "£900.00", "£900.00", "£0.00"), None),
    6: ("T6", "B", ("$0.06", "$0.06", "$0.06", "$0.00"), (0.04, 0.04, 0.04, 0)),
    7: ("T7", "C", ("£12.00", "£9.00", "£12.00", "£2.00"), (12, 10, 12, 2)),
    8: ("T8", "C", ("£99.00", "£30.00", "£30.00", "£0.00"), (30, 30, 30, 0)),
    # An imputed gross price overwrites prices that were parsed successfully.
    9: ("T9", "C", ("£50.00", "£50.00", "€50.00", "£0.00"), (21, 21, 21, 0)),
    10: ("T10", None, ("£7.00", "£7.00", "£7.00", "£0.00"), (None,) * 4),
    11: ("T11", "D", ("£1,000.00", "", "12.50", "£abc"), (None,) * 4),
    # In double precision, the first 0.01 difference is within the tolerance and the second is not.
    12: ("T12", "E", ("£10.01", "£10.00", "£10.00", "£0.00"), (10.01, 10, 10, 0)),
    13: ("T13", "E", ("£20.01", "£20.00", "£20.00", "£0.00"), (20, 20, 20, 0)),
    14: ("T12", "E", ("Â£10.01", "£10.00", "£10.00", "£0.00"), (10.01, 10, 10, 0)),
}


@pytest.fixture
def examples(spark):
    rows = [
        make_raw_record(
            seq,
            title=title,
            category=category,
            **dict(zip(AMOUNT_COLUMNS, raw_amounts, strict=True))
        )
        for seq, (title, category, raw_amounts, _) in CLEANING_CASES.items()
    ]
    return table(spark, "book_records", rows)


def test_clean_produces_expected_amounts_and_report(examples):
    cleaned_df = clean(examples)
    amounts_by_seq = {
        seq: tuple(amounts)
        for seq, *amounts in cleaned_df.select("seq", *AMOUNT_COLUMNS).collect()
    }
    assert amounts_by_seq == {
        seq: expected for seq, (*_, expected) in CLEANING_CASES.items() if expected
    }
    assert report_cleaning(cleaned_df) == CleaningReport(
        12, tax_mismatches=2, price_mismatches=3
    )


def test_keep_uncategorised_preserves_amounts(examples):
    uncategorised_df = clean(examples, keep_uncategorised=True).where("seq = 10")
    columns = ["category", "product_type", "available_quantity", *AMOUNT_COLUMNS]
    assert uncategorised_df.select(*columns).first() == (
        "Others",
        "Books",
        0,
        7,
        7,
        7,
        0,
    )


def test_parse_amount_columns_reports_parse_outcome(spark):
    cases = {
        "£1.250e+01": (12.5, "pounds"),
        "\xa0Â££ -3 ": (-3.0, "pounds"),
        "$1.50": (1.12, "dollars"),
        "": (None, "missing"),
        " ": (None, "unknown_currency"),
        "5 £": (None, "unknown_currency"),
        "£": (None, "unparsable"),
        "£12d": (None, "unparsable"),
        "$1e999": (None, "unparsable"),
    }
    rows = [
        make_raw_record(seq, title=raw_price, price=raw_price)
        for seq, raw_price in enumerate(cases)
    ]
    parsed_rows = parse_amount_columns(table(spark, "book_records", rows)).collect()
    assert {row.title: (row.price, row.price_outcome) for row in parsed_rows} == cases


def test_reprocessing_overwrites_only_selected_runs(spark, tmp_path):
    target_table = cleaned_runs_table(spark, str(tmp_path))
    clean_runs(
        table(
            spark,
            "book_records",
            [make_raw_record(run_id, run_id=run_id) for run_id in (1, 2, 3)],
        ),
        target_table,
    )
    corrected_rows = [
        make_raw_record(1, run_id=1, title="Not asked for"),
        make_raw_record(2, run_id=2, title="Corrected"),
        make_raw_record(3, run_id=3, title=None),
    ]
    clean_runs(
        table(spark, "book_records", corrected_rows), target_table, run_ids=[2, 3]
    )
    titles_df = target_table.read().orderBy("run_id").select("run_id", "title")
    assert titles_df.collect() == [(1, "Title 1"), (2, "Corrected")]
