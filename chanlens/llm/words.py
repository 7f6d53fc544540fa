"""Words as the corpus jobs count them: runs without ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: One or more of the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The text's words as an array."""
    return F.array_remove(F.split(text, SPACE), "")
