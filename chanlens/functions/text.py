"""Text column expressions: composite keys and human-readable numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_key(*cols: Column | str) -> Column:
    """Concatenate values as text; NULL as soon as one part is NULL.

    Dates render as ``yyyy-MM-dd``. Unlike ``concat_ws``, a NULL part is not
    skipped, so a row with any missing key part has no key at all.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat(*parts)


def percent_text(rate: Column | str) -> Column:
    """A rate as a percentage with one decimal and a '%' sign.

    Rounds the exact binary value half to even, so 0.0625 gives '6.2%'.
    """
    c = F.col(rate) if isinstance(rate, str) else rate
    return F.concat(F.regexp_replace(F.format_number(c * 100.0, 1), ",", ""), F.lit("%"))


def money_text(amount: Column | str) -> Column:
    """Money with thousands separators and two decimals, such as 35,909.65.

    Rounds the exact binary value half to even; NULL stays NULL.
    """
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.format_number(c, 2)
