"""Renter-facing scores of a listing: monthly cost and amenity points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months of rent that a deposit is worth, counting it at 5% a year (12 / 0.05).
DEPOSIT_MONTHS = 240


def monthly_cost(deposit: str = "deposit", rent: str = "rent") -> Column:
    """Deposit spread at 5% a year plus the monthly rent; the fee is not included."""
    return F.col(deposit).cast("double") / F.lit(float(DEPOSIT_MONTHS)) + F.col(rent).cast("double")


def price_key(deposit: str = "deposit", rent: str = "rent") -> Column:
    """``deposit + 240 * rent``: an exact integer that orders like :func:`monthly_cost`.

    NULL, not a failed job, when the sum does not fit in a long.
    """
    return F.try_add(F.col(deposit), F.try_multiply(F.lit(DEPOSIT_MONTHS).cast("long"), F.col(rent)))


def _bands(c: Column, bands) -> Column:
    """Points of the first inclusive band (low, high, points) holding ``c``; else 0."""
    expr = None
    for low, high, points in bands:
        cond = c >= low if high is None else c.between(low, high)
        expr = F.when(cond, points) if expr is None else expr.when(cond, points)
    return F.coalesce(expr, F.lit(0))


# Points scale of the surroundings: (low, high, points) bands, inclusive; None = no upper end.
PRESENCE_BANDS = ((1, None, 3),)
RESTAURANT_BANDS = ((1, 5, 1), (6, 15, 2), (16, None, 3))
DISTANCE_BANDS = ((0, 100, 3), (101, 300, 2), (301, 500, 1))
HOSPITAL_BANDS = ((1, 8, 1), (9, 19, 2), (20, None, 3))
# Direction points: a south-facing room gains, a west or north one loses.
DIRECTION_GOOD, DIRECTION_BAD, DIRECTION_POINTS = "남", ("서", "북"), 3


def amenity_points(direction: str = "direction") -> Column:
    """Points from -3 to 21 for the surroundings and direction; NULL scores 0."""
    d = F.col(direction)
    facing = (F.when(d.contains(DIRECTION_GOOD), DIRECTION_POINTS)
              .when(d.contains(DIRECTION_BAD[0]) | d.contains(DIRECTION_BAD[1]), -DIRECTION_POINTS)
              .otherwise(0))
    total = (_bands(F.col("market_count"), PRESENCE_BANDS)
             + _bands(F.col("subway_count"), PRESENCE_BANDS)
             + _bands(F.col("restaurant_count"), RESTAURANT_BANDS)
             + _bands(F.col("nearest_store_distance"), DISTANCE_BANDS)
             + _bands(F.col("nearest_cafe_distance"), DISTANCE_BANDS)
             + _bands(F.col("hospital_count"), HOSPITAL_BANDS)
             + facing)
    return total.cast("int")


def deposit_and_rents(deposit="deposit", rent="rent") -> Column:
    """The monthly cost times ``DEPOSIT_MONTHS``, exact at any size; NULL if either is unknown."""
    return F.col(deposit).cast("decimal(20,0)") + F.col(rent).cast("decimal(20,0)") * DEPOSIT_MONTHS
