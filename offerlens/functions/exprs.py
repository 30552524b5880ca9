"""Small aggregate and arithmetic expressions with the library's null rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def n_distinct_with_null(c: Column | str, where: Column | None = None) -> Column:
    """Distinct values of ``c`` in a group, a missing value counting as one value.

    Spark's ``count(DISTINCT c)`` skips nulls; profiling counts them as a level
    of their own.  With ``where``, only rows meeting the predicate count.
    """
    c = _col(c)
    if where is None:
        return F.count_distinct(c) + F.max(c.isNull().cast("long"))
    return (F.count_distinct(F.when(where, c))
            + F.coalesce(F.max(F.when(where, c.isNull().cast("long"))), F.lit(0).cast("long")))


def n_values_with_null(c: Column | str, where: Column | None = None) -> Column:
    """As :func:`n_distinct_with_null`, for columns with few values in any one group.

    Each group gathers its values in a set.  Spark repeats every row for each
    ``count(DISTINCT ...)`` of a query, but not for sets, so several of these
    in one aggregation shuffle far less.  Not for floating-point columns.
    """
    c = _col(c)
    value = c if where is None else F.when(where, c)
    missing = c.isNull() if where is None else where & c.isNull()
    return F.size(F.collect_set(value)).cast("long") + F.coalesce(F.max(missing.cast("long")), F.lit(0).cast("long"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def decimal_mean(total: Column | str, count: Column | str) -> Column:
    """Mean from an exact decimal sum and a count, as a double; null for no values."""
    return F.when(_col(count) > 0, _col(total).cast("double") / _col(count).cast("double"))


def is_coupon_line(coupon_discount: Column | str = "coupon_discount") -> Column:
    """A purchase line on which a coupon discount applied: present and not zero."""
    c = _col(coupon_discount)
    return c.isNotNull() & (c != 0)


def cents(amount: Column | str) -> Column:
    """An exact two-decimal money amount as a whole number of cents (a long).

    Sums of longs stay in fast fixed-width arithmetic, while a sum of
    decimal(18,2) widens to decimal(28,2), which Spark computes with
    arbitrary-precision objects.  With ANSI mode an overflow raises rather than
    wraps.
    """
    return (_col(amount) * 100).cast("long")


def cents_to_money(total_cents: Column | str) -> Column:
    """A sum of cents back to an exact decimal(28,2) amount."""
    return (_col(total_cents).cast("decimal(26,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(
        "decimal(28,2)")


def cents_mean(total_cents: Column | str, count: Column | str) -> Column:
    """Mean amount from a sum of cents and a count, as a double; null for no values.

    Equal to :func:`decimal_mean` of the decimal sum: below 2^53 cents both
    round the same exact quotient once.
    """
    return F.when(_col(count) > 0, (_col(total_cents).cast("double") / 100.0)
                  / _col(count).cast("double"))
