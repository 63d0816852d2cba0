"""Map-cell membership of listings: which swept geohash cells hold a position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import MAX_GEOHASH_LENGTH, valid_position, with_geohash


def swept_cells(cell_sweeps: DataFrame) -> DataFrame:
    """Distinct geohash cells of a sweep with their lengths."""
    return (cell_sweeps.select(F.col("geohash").alias("cell")).where(F.col("cell").isNotNull())
            .distinct().withColumn("len", F.length("cell")))


def cells_of_positions(positions: DataFrame, cells: DataFrame) -> DataFrame:
    """For each distinct position, the longest cell of ``cells`` containing it.

    A position's geohash at the longest cell length is cut to every length
    present, and the prefixes are equi-joined with the cells; the set of
    lengths is read from the (small, one row per length) distinct lengths.
    """
    lengths = sorted(r[0] for r in cells.select("len").distinct().collect() if r[0])
    if lengths and lengths[-1] > MAX_GEOHASH_LENGTH:
        raise ValueError(f"a cell has {lengths[-1]} characters; geohashes have at most {MAX_GEOHASH_LENGTH}")
    pos = (positions.select("latitude", "longitude")
           .where(valid_position()).distinct())
    if not lengths:
        return pos.select("latitude", "longitude", F.lit(None).cast("string").alias("cell")).limit(0)
    gh = F.col("_gh")
    prefixes = F.explode(F.array(*[F.struct(F.lit(n).alias("len"), F.substring(gh, 1, n).alias("cell"))
                                   for n in lengths])).alias("p")
    candidates = with_geohash(pos, lengths[-1], out="_gh").select("latitude", "longitude", prefixes).select(
        "latitude", "longitude", "p.len", "p.cell")
    hits = candidates.join(cells.select("cell", "len"), ["cell", "len"], "left_semi")
    return (hits.groupBy("latitude", "longitude")
            .agg(F.max(F.struct("len", "cell")).getField("cell").alias("cell")))


def rooms_in_cells(stored_rooms: DataFrame, cell_sweeps: DataFrame) -> DataFrame:
    """Stored rows inside any swept cell, each with the longest matching cell."""
    cells = cells_of_positions(stored_rooms, swept_cells(cell_sweeps))
    return (stored_rooms.select("room_id", "latitude", "longitude")
            .join(cells, ["latitude", "longitude"], "inner")
            .select("room_id", "latitude", "longitude", "cell"))
