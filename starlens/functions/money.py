"""Rounding, sums and ratios for monetary amounts.

Amounts are rounded once per line item and then kept as decimals, so totals never depend on
partitioning. An empty sum is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

ColumnOrName = Column | str


def _column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_positive(value: ColumnOrName) -> Column:
    """Check whether a number is finite and greater than 0; false for null and NaN."""
    number = _column(value)
    return F.coalesce((number > 0) & (number < float("inf")), F.lit(False))


def round_half_even(value: ColumnOrName, places: int) -> Column:
    """Scale a double, round half to even and scale back.

    ``round`` and ``bround`` use the double's decimal representation instead, which changes the
    result by a cent on a few line items per thousand.
    """
    scale = 10.0**places
    return F.rint(_column(value) * scale) / scale


def to_amount(value: ColumnOrName) -> Column:
    """Round a double half to even to whole cents; return null if it is not finite or overflows."""
    cents = F.rint(_column(value) * 100.0).try_cast("bigint").try_cast("decimal(18,0)")
    return (cents * F.expr("0.01")).cast(AMOUNT_TYPE)


def line_amount() -> Column:
    """Return ``quantity * net_price``, rounded to whole cents."""
    return to_amount(F.expr("quantity * net_price"))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of an amount, optionally limited to rows matching ``where``."""
    return F.sum(value if where is None else F.when(where, _column(value))).cast(
        TOTAL_TYPE
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace a null total with 0."""
    return F.coalesce(value, F.expr(f"CAST(0 AS {TOTAL_TYPE})"))


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right``, treating a null operand as 0; null if both are null."""
    left, right = _column(left), _column(right)
    return F.coalesce(left - right, left, -right).cast(TOTAL_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide for reporting: null for a null numerator, else 0 for a null or zero denominator."""
    return F.when(
        F.isnotnull(numerator),
        F.coalesce(safe_divide(numerator, denominator), F.lit(0.0)),
    )


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``(value - base) / base``, such as growth over a base year or forecast variance."""
    return divide_or_zero(difference(value, base), base)


def accuracy(variance: ColumnOrName) -> Column:
    """Return ``1 - |variance|``. The result can be negative, and is 1 when there is no forecast."""
    return 1.0 - F.abs(F.coalesce(variance, F.lit(0.0)))
