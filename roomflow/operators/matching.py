"""Rooms advertised on both feeds under different texts.

Two adverts are taken for one room if position, area, price and floor agree
within tolerances. Every tolerance becomes a grid: one feed's rows are copied
into the few cells that their tolerances reach, the other feed's rows lie in
one cell each, and both meet by an equi-join on all grids and the floor at once.
So the rooms of one tower, which share a position, spread over tasks by floor,
area and price.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import cells_within, grid_cell, haversine_m, valid_position
from ..functions.scoring import price_key
from ..settings import EARTH_RADIUS_M


@dataclass(frozen=True)
class Tolerances:
    """Largest differences, inclusive: metres, hundredths of m2 and percent of the first room's price."""

    distance_m: float = 200
    area_hundredths: int = 100
    price_percent: int = 5


# Cells are this many tolerances wide: wider ones need fewer copies and bring more chance pairs together.
WIDTH = 4


def _comparable(rooms: DataFrame) -> DataFrame:
    """Distinct (room_id, lat, lon, area, price, floor) of rooms with every value."""
    floor = F.regexp_replace(F.when(F.col("floor") == "옥탑방", "옥탑").otherwise(F.col("floor")), r"층\z", "")
    return (rooms.where(valid_position())
            .select("room_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                    F.round(F.col("area") * 100).try_cast("bigint").alias("area"), price_key().alias("price"),
                    floor.alias("floor"))
            .dropna().distinct())


def _price_cell(price: Column, percent: float) -> Column:
    """Number of a price on a scale of ratios; a price of 0 has a cell of its own."""
    width = -WIDTH * math.log(1 - percent / 100)
    return F.when(price > 0, F.floor(F.ln(price.cast("double")) / width)).otherwise(-1)


def match_rooms(rooms_a: DataFrame, rooms_b: DataFrame, limits: Tolerances = Tolerances()) -> DataFrame:
    """Pairs (room_id_a, room_id_b) with the smallest distance among their matching rows.

    The price is the deposit plus 240 monthly rents. Floors are equal without a
    final '층', '옥탑방' being '옥탑'. A row with a NULL in any of these columns matches
    nothing; repeated rows change nothing.
    """
    height = WIDTH * math.degrees(limits.distance_m / EARTH_RADIUS_M)
    a, b = _comparable(rooms_a), _comparable(rooms_b)
    area_width = WIDTH * limits.area_hundredths
    share = limits.price_percent / 100
    # A price reaches from (1 - share) to (1 + share) of itself; a hair more covers rounding.
    reach = F.sequence(_price_cell(F.col("price") * (1 - share - 1e-9), limits.price_percent),
                       _price_cell(F.col("price") * (1 + share + 1e-9), limits.price_percent))
    spread = (a.where("price >= 0")
              .withColumn("cell", F.explode(cells_within("lat", "lon", limits.distance_m, height)))
              .withColumn("area_cell", F.explode(F.sequence(
                  F.floor((F.col("area") - limits.area_hundredths) / area_width),
                  F.floor((F.col("area") + limits.area_hundredths) / area_width))))
              .withColumn("price_cell", F.explode(reach)))
    placed = b.select(*[F.col(c).alias(f"{c}_b") for c in b.columns if c != "floor"], "floor",
                      grid_cell("lat", "lon", height).alias("cell"),
                      F.floor(F.col("area") / area_width).alias("area_cell"),
                      _price_cell(F.col("price"), limits.price_percent).alias("price_cell"))
    wide = lambda c: F.col(c).cast("decimal(24,0)")
    near = haversine_m("lat", "lon", "lat_b", "lon_b")
    return (spread.join(placed, ["floor", "cell", "area_cell", "price_cell"])
            .where((F.abs(F.col("area") - F.col("area_b")) <= limits.area_hundredths)
                   & (100 * F.abs(wide("price") - wide("price_b")) <= limits.price_percent * wide("price")))
            .withColumn("distance", near).where(F.col("distance") <= limits.distance_m)
            .groupBy(F.col("room_id").alias("room_id_a"), F.col("room_id_b"))
            .agg(F.min("distance").alias("distance")))
