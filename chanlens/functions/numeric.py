"""Numeric column expressions: exact money sums, rounding and guarded ratios.

Money is summed as ``decimal(28,6)`` and cast back to double, so a total
does not depend on how rows were split across partitions (double addition
is not associative). Ratios round half away from zero on the binary value
of the double, and give NULL instead of dividing by a zero or negative
denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Sum of the non-NULL values, exact to 6 decimals; NULL when none."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def money_sum(c: Column | str) -> Column:
    """Sum of the non-NULL values, exact to 6 decimals; 0 when none."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    The value is scaled, rounded to a whole number and scaled back, so a
    value such as 1.005 (stored as 1.00499999...) rounds down, as it does in
    most SQL engines.
    """
    scale = float(10**places)
    return F.round(_col(c).cast("double") * F.lit(scale), 0) / F.lit(scale)


def ratio(
    numerator: Column | str,
    denominator: Column | str,
    places: int | None = None,
    positive: bool = False,
) -> Column:
    """``numerator / denominator``, rounded, or NULL when the guard fails.

    ``positive=True`` requires a denominator above 0, otherwise a non-zero
    denominator is enough. ``places=None`` leaves the ratio unrounded.
    """
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    guard = den > 0 if positive else den != 0
    value = F.try_divide(num, den)
    if places is not None:
        value = round_half_away(value, places)
    return F.when(guard, value)


def count_type(column: Column | str, value: str) -> Column:
    """Rows whose text column equals ``value`` exactly; 0 on no rows."""
    return F.count_if(_col(column) == F.lit(value)).cast("long")


def sum_type_revenue(
    type_col: Column | str, amount: Column | str, value: str = "purchase"
) -> Column:
    """Exact sum of ``amount`` over rows of one type; 0 when none."""
    return money_sum(F.when(_col(type_col) == F.lit(value), _col(amount)))
