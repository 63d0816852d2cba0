"""Cross-feed merge: union of both feeds, de-duplication and text clean-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import (sanitize_address, sanitize_title, translate_direction,
                              validate_direction)
from ..settings import DEDUP_KEYS, LISTING_COLUMNS


def feed_a_listings(stored_rooms: DataFrame, columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """Feed A's listing columns with compass codes translated to Korean."""
    return stored_rooms.select(
        *[translate_direction("direction").alias("direction") if c == "direction" else F.col(c)
          for c in columns])


def union_feeds(feed_a: DataFrame, feed_b: DataFrame,
                columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """UNION ALL of both feeds on their shared listing columns, matched by name."""
    cols = list(columns)
    return feed_a.select(*cols).unionByName(feed_b.select(*cols))


def dedup_listings(df: DataFrame, keys: Sequence[str] = DEDUP_KEYS,
                   order: Sequence[str] = ("room_id", "platform")) -> DataFrame:
    """One row per group of equal ``keys`` (NULL equal to NULL): the smallest ``order``.

    Written as a grouped minimum over a struct that starts with ``order``
    rather than as a window: the aggregate combines rows map-side before the
    shuffle, so a group holding a large share of the rows still reaches the
    reducer as one row per input partition.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*[F.col(f"_best.{c}").alias(c) if c not in keys else F.col(c)
                      for c in df.columns]))


def clean_merged_text(df: DataFrame) -> DataFrame:
    """Direction outside the eight names to '', title and address comma clean-up."""
    rules = {"direction": validate_direction, "title": sanitize_title, "address": sanitize_address}
    for name, rule in rules.items():
        if name in df.columns:
            df = df.withColumn(name, rule(name))
    return df


def merge_feeds(stored_rooms: DataFrame, feed_b_latest: DataFrame,
                keys: Sequence[str] = DEDUP_KEYS,
                columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """Merged listing table: translate feed A, union, de-duplicate, clean text.

    ``columns`` narrows the result to what a consumer reads (the key, id and
    platform columns are always carried), so the scans and the shuffle of the
    de-duplication move only those columns.
    """
    needed = ["room_id", "platform"] + [c for c in keys if c not in ("room_id", "platform")]
    cols = needed + [c for c in LISTING_COLUMNS if c in columns and c not in needed]
    cols = [c for c in LISTING_COLUMNS if c in cols]
    union = union_feeds(feed_a_listings(stored_rooms, cols), feed_b_latest, cols)
    return clean_merged_text(dedup_listings(union, keys)).select(*cols)


def duplicate_groups(stored_rooms: DataFrame, feed_b_latest: DataFrame,
                     keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Groups that the merge collapses: key values, surviving id, size and platforms."""
    cols = [c for c in LISTING_COLUMNS if c in ("room_id", "platform", *keys)]
    union = union_feeds(feed_a_listings(stored_rooms, cols), feed_b_latest, cols)
    return (union.groupBy(*keys)
            .agg(F.min(F.struct("room_id", "platform")).getField("room_id").alias("kept_room_id"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("platform").alias("platforms"))
            .where(F.col("rows") > 1)
            .select(*keys, "kept_room_id", "rows", "platforms"))
