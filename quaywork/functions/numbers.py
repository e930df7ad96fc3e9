"""Numeric parsing, and sums that tolerate null, NaN and infinite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Euclid's algorithm needs at most this many steps on 64-bit numbers.
_EUCLID_STEPS = 93


def parse_strict_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse optionally signed digits as an integer. Return null for other input or on overflow."""
    return F.when(text.rlike(r"^[+-]?[0-9]++\z"), text.try_cast(data_type))


def finite_or_null(column: str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def amount_sum() -> Column:
    """Sum the finite amounts as ``amount_sum``, which is null if there are none."""
    return F.sum(finite_or_null("amount")).alias("amount_sum")


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two partial sums, ignoring nulls. The result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def greatest_common_divisor(numbers: Column) -> Column:
    """Return the greatest common divisor of an array of positive integers."""

    def make_state(a: Column, b: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"))

    def euclid_step(state: Column, _: Column) -> Column:
        return F.when(state.b == 0, state).otherwise(
            make_state(state.b, state.a % state.b)
        )

    def gcd(acc: Column, number: Column) -> Column:
        steps = F.array_repeat(F.lit(0), _EUCLID_STEPS)
        return F.aggregate(
            steps, make_state(number, acc), euclid_step, lambda state: state.a
        )

    return F.aggregate(numbers, F.lit(0).cast("long"), gcd)
