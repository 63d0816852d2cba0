"""Listings from a database dump in which every value is text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import FACILITY_COLUMNS, PLATFORM_FEED_B
from .tables import LISTING_SCHEMA, conform_types

# A whole number, which a dump may write with zeros behind a decimal point.
_WHOLE = r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*\z"


def _whole_number(text: Column) -> Column:
    """The whole number that a text states, as a long; NULL if it states none."""
    return F.regexp_extract(text, _WHOLE, 1).try_cast("long")


def restore_types(dump: DataFrame) -> DataFrame:
    """The listing columns of a text dump with their types, one row per dump row.

    Facility counts and distances of feed B went through a tool that wrote
    them with a decimal point and damaged some: '3.0' is 3, and what is no
    whole number becomes NULL. Every other value must fit its type; one that
    doesn't fails the job. NULL stays NULL and text is unchanged.
    """
    feed_b = F.col("platform").eqNullSafe(PLATFORM_FEED_B)
    facilities = {c: F.when(feed_b, _whole_number(F.col(c)).cast("string")).otherwise(F.col(c))
                  for c in FACILITY_COLUMNS}
    return conform_types(dump.withColumns(facilities), LISTING_SCHEMA, strict=True)
