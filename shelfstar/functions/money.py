"""Currency conversion, rounding, comparison and aggregation of monetary amounts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfstar.schemas import MONEY, MONEY_TOTAL


def round_binary(amount: Column) -> Column:
    """Round a double to two decimal places, half to even, using its exact binary value.

    ``round`` and ``bround`` use the shortest decimal representation instead, which treats 0.045 as
    a tie although the double is slightly smaller.
    """
    return F.call_function("format_number", amount, F.lit("0.00")).try_cast("double")


def convert_currency(
    symbol: Column, amount: Column, rates: Mapping[str, float]
) -> Column:
    """Convert ``amount`` to the base currency, rounding the result unless the rate is 1.

    Returns null if the symbol has no exchange rate or the amount is not finite.
    """
    conversions = [
        F.when(symbol == currency, amount if rate == 1 else round_binary(amount * rate))
        for currency, rate in rates.items()
    ]
    return F.when(F.abs(amount) < float("inf"), F.coalesce(*conversions))


def to_money(amount: Column) -> Column:
    """Cast a double to ``MONEY``, rounding half away from zero; null on overflow.

    Rounding to six places first prevents floating-point error from affecting half-penny ties.
    """
    return amount.try_cast("decimal(18,6)").try_cast(MONEY)


def exceeds_tolerance(expected: Column, actual: Column, tolerance: float) -> Column:
    """Return whether two amounts differ by more than ``tolerance``; null if either is null."""
    return F.abs(expected - actual) > tolerance


def sum_amounts(amount: Column) -> Column:
    """Aggregate decimal amounts into an exact sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount.cast("decimal(28,2)")), F.lit(0).cast(MONEY_TOTAL))


def stable_mean(amount: Column) -> Column:
    """Aggregate double amounts into a mean that is stable across summation orders.

    Whole pennies sum exactly in any order. Only the remainder, which is zero for amounts with two
    decimal places, is subject to floating-point error.
    """
    pennies = F.when(F.abs(amount) < 1e12, F.rint(amount * 100)).otherwise(amount * 0)
    return F.avg(pennies) / 100 + F.avg(amount - pennies / 100)
