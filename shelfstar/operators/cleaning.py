"""Parse currency amounts, impute missing values and reconcile inconsistent amounts.

Each operator adds an audit column for every column it changes. Reports are built from the audit
columns; they add no cost to jobs that do not select them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.money import convert_currency, exceeds_tolerance, stable_mean
from shelfstar.functions.numbers import parse_decimal
from shelfstar.functions.text import first_matching_label, strip_mojibake, strip_text
from shelfstar.operators.joins import join_lookup


@dataclass(frozen=True)
class Currency:
    """A currency with its one-character prefix symbol and exchange rate to the base currency."""

    symbol: str
    name: str
    rate: float


def parse_amounts(
    df: DataFrame, columns: Sequence[str], currencies: Sequence[Currency]
) -> DataFrame:
    """Parse amount strings into doubles in the base currency, or null where parsing fails.

    ``COLUMN_outcome`` holds the currency's name, or ``missing``, ``unknown_currency`` or
    ``unparsable``. Each step is a separate projection, so that it is evaluated once per value.
    """
    rates = {currency.symbol: currency.rate for currency in currencies}
    text_exprs = {}
    split_exprs = {}
    number_exprs = {}
    output_exprs = {}
    for name in columns:
        text_col, symbol_col, digits_col, number_col = (
            f"_{name}_{suffix}" for suffix in ("text", "symbol", "digits", "number")
        )
        text_exprs[text_col] = strip_mojibake(F.col(name))
        split_exprs[symbol_col] = F.substring(text_col, 1, 1)
        split_exprs[digits_col] = strip_text(
            F.replace(text_col, split_exprs[symbol_col])
        )
        number_exprs[number_col] = parse_decimal(F.col(digits_col))
        output_exprs[name] = convert_currency(
            F.col(symbol_col), F.col(number_col), rates
        )
        output_exprs[f"{name}_outcome"] = _outcome(
            F.col(name), F.col(symbol_col), F.col(number_col), currencies
        )
    for projection in (text_exprs, split_exprs, number_exprs, output_exprs):
        df = df.withColumns(projection)
    return df.drop(*text_exprs, *split_exprs, *number_exprs)


def _outcome(
    raw_amount: Column, symbol: Column, number: Column, currencies: Sequence[Currency]
) -> Column:
    return first_matching_label(
        {
            "missing": raw_amount.isNull() | (raw_amount == ""),
            "unknown_currency": ~symbol.isin(
                [currency.symbol for currency in currencies]
            ),
            "unparsable": number.isNull() | (F.abs(number) == float("inf")),
            **{currency.name: symbol == currency.symbol for currency in currencies},
        }
    )


def compute_group_means(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``COLUMN_mean`` per group in a single pass, excluding rows with a null group key."""
    mean_exprs = [
        stable_mean(F.col(name).cast("double")).alias(f"{name}_mean")
        for name in columns
    ]
    return df.dropna(subset=list(group_cols)).groupBy(*group_cols).agg(*mean_exprs)


def impute_group_means(
    df: DataFrame,
    means_df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    row_id: str,
) -> DataFrame:
    """Fill nulls from :func:`compute_group_means`; ``COLUMN_filled`` flags the imputed values."""
    output_exprs = {}
    for name in columns:
        output_exprs[name] = F.coalesce(name, f"{name}_mean")
        output_exprs[f"{name}_filled"] = F.isnull(name) & F.isnotnull(f"{name}_mean")
    joined_df = join_lookup(df, means_df, group_cols, spread_by=[row_id])
    return joined_df.withColumns(output_exprs).drop(
        *(f"{name}_mean" for name in columns)
    )


def reconcile(
    df: DataFrame, column: str, expected: Column, tolerance: float
) -> DataFrame:
    """Overwrite ``column`` with ``expected`` where the two differ by more than ``tolerance``.

    ``COLUMN_replaced`` holds the overwritten value, and null where nothing was overwritten.
    """
    is_mismatch = exceeds_tolerance(expected, F.col(column), tolerance)
    return df.withColumns(
        {
            column: F.when(is_mismatch, expected).otherwise(F.col(column)),
            f"{column}_replaced": F.when(is_mismatch, F.col(column)),
        }
    )
