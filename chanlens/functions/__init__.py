"""Column expressions shared by every job."""

from chanlens.functions.numeric import (
    count_type,
    exact_sum,
    money_sum,
    ratio,
    round_half_away,
    sum_type_revenue,
)
from chanlens.functions.text import concat_key, money_text, percent_text

__all__ = [
    "concat_key",
    "count_type",
    "exact_sum",
    "money_sum",
    "money_text",
    "percent_text",
    "ratio",
    "round_half_away",
    "sum_type_revenue",
]
