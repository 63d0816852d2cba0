"""Column expressions shared by the text operators.

A word is a run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without_white_space(text: Column) -> Column:
    """The text with every white-space character deleted; '' for NULL."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")
