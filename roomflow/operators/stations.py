"""Rooms on offer around every subway station, and what they cost."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import cells_within, grid_cell, valid_position
from ..functions.radius import line_of, sphere_points
from ..functions.scoring import DEPOSIT_MONTHS, deposit_and_rents
from ..session import meet_in_cells
from ..settings import EARTH_RADIUS_M, FACILITY_RADII_M

FOUND = "poi_id long, latitude double, longitude double, rooms long, median_cost double, cheapest_room string"
STATION_COLUMNS = ("room_id", "latitude", "longitude", "deposit", "rent")


def _station_rents(stations: pa.Table, offers: pa.Table, radius_m: float) -> pa.Table:
    """Rooms, median cost and cheapest room of every station of one cell with rooms in reach."""
    offers = offers.sort_by([("total", "ascending"), ("room_id", "ascending")])
    n_priced = len(offers) - offers["total"].null_count
    x, y, z = np.ascontiguousarray(sphere_points(offers["latitude"], offers["longitude"]).T)
    rooms, cost = offers["offers"].to_numpy(), offers["cost"].to_numpy()
    found = []
    keys = [stations[c].to_pylist() for c in ("poi_id", "latitude", "longitude")]
    for *key, at in zip(*keys, sphere_points(stations["latitude"], stations["longitude"])):
        near = np.flatnonzero((x - at[0]) ** 2 + (y - at[1]) ** 2 + (z - at[2]) ** 2 <= line_of(radius_m) ** 2)
        if not len(near):
            continue
        priced = near[:np.searchsorted(near, n_priced)]
        median = cheapest = None
        if len(priced):
            upto = np.cumsum(rooms[priced])
            middle = np.searchsorted(upto, [(upto[-1] - 1) // 2, upto[-1] // 2], "right")
            median, cheapest = float(cost[priced[middle]].mean()), offers["room_id"][priced[0]].as_py()
        found.append((*key, int(rooms[near].sum()), median, cheapest))
    types = (pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.float64(), pa.string())
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 6, types)],
                    names=["poi_id", "latitude", "longitude", "rooms", "median_cost", "cheapest_room"])


def rents_around_stations(listings: DataFrame, places: DataFrame,
                          radius_m: float = FACILITY_RADII_M["subway"]) -> DataFrame:
    """Per station: rooms within ``radius_m``, their median monthly cost and the cheapest of them.

    Rooms of one position and price are counted together first, so a tower
    block with thousands of equal offers is compared with a station once.
    Each station lies in one cell of a grid, and offers are copied into the cells
    that they may reach; what is shuffled grows with both tables and not with
    their pairs. A station without a room has 0 and NULLs; rooms of unknown
    price count, but have no cost.
    """
    stations = places.where((F.col("kind") == "subway") & F.col("latitude").isNotNull()
                            & F.col("longitude").isNotNull())
    height = math.degrees(radius_m / EARTH_RADIUS_M)
    offers = (listings.where(valid_position()).groupBy("latitude", "longitude", "deposit", "rent")
              .agg(F.count("*").alias("offers"), F.min("room_id").alias("room_id"))
              .select("latitude", "longitude", "offers", "room_id", deposit_and_rents("deposit", "rent").alias("total"),
                      (F.col("deposit") / DEPOSIT_MONTHS + F.col("rent")).alias("cost"),
                      F.explode(cells_within("latitude", "longitude", radius_m, height)).alias("cell"))
              .select("*", "cell.*").drop("cell"))
    placed = (stations.where(valid_position()).select("poi_id", "latitude", "longitude").distinct()
              .select("*", grid_cell("latitude", "longitude", height).alias("cell"))
              .select("poi_id", "latitude", "longitude", "cell.*"))
    found = meet_in_cells(placed, offers, ["row", "column"],
                          lambda own, near: _station_rents(own, near, radius_m), FOUND)
    return stations.join(found, ["poi_id", "latitude", "longitude"], "left").select(
        "poi_id", "place_name", F.coalesce("rooms", F.lit(0).cast("long")).alias("rooms"), "median_cost", "cheapest_room")
