"""Balance parsing and aggregation.

Amounts are 64-bit integers in whole currency units. Sums are computed as decimals and cast back
at the end, so overflow never depends on the order of addition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    coalesce,
    concat,
    lit,
    raise_error,
    when,
)

_WHOLE_NUMBER = r"\A\s*+[+-]?[0-9]++\s*+\z"
_BLANK = r"\A\s*+\z"


def parse_balance(text: Column) -> Column:
    """Parse a balance as a bigint; null for fractions, separators, non-numeric text or overflow."""
    return when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def balance_status(text: Column) -> Column:
    """Classify a balance as "valid", "missing" (null or blank) or "invalid"."""
    return (
        when(parse_balance(text).isNotNull(), "valid")
        .when(text.isNull() | text.rlike(_BLANK), "missing")
        .otherwise("invalid")
    )


def to_wide_decimal(amount: Column) -> Column:
    """Cast an amount to a decimal wide enough for any sum of balances."""
    return amount.cast("decimal(38,0)")


def to_bigint_checked(total: Column) -> Column:
    """Cast a decimal total to bigint, failing the job on overflow regardless of ANSI mode."""
    overflow = raise_error(concat(lit("Total balance exceeds 64 bits: "), total))
    return coalesce(total.try_cast("bigint"), when(total.isNotNull(), overflow))


def wide_sum(amount: Column) -> Column:
    """Sum a group's non-null amounts as a wide decimal; 0 if there are none."""
    return coalesce(F.sum(to_wide_decimal(amount)), lit(0))


def total_balance(balance: Column) -> Column:
    """Sum a group's balances; null if any balance is null."""
    return when(bool_and(balance.isNotNull()), to_bigint_checked(wide_sum(balance)))


def array_total(balances: Column) -> Column:
    """Sum an array of balances; 0 if it is empty, null if any element is null."""
    return to_bigint_checked(
        aggregate(
            balances, to_wide_decimal(lit(0)), lambda total, balance: total + balance
        )
    )


def average_balance(total: Column, count: Column) -> Column:
    """Return the unrounded mean balance, or 0.0 if there are no accounts."""
    return when(count == 0, 0.0).otherwise(total.cast("double") / count)
