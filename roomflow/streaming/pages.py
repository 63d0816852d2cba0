"""Streaming parse of feed-B list pages into listing rows as the pages land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import feed_b
from ..sources.tables import RAW_SCHEMAS
from .upsert import read_latest, start_upsert_stream, use_rocksdb_state

KEYS = ["snapshot_date", "room_id"]


def stream_page_rows(spark: SparkSession, landing: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     file_pattern: str | None = None, available_now: bool = True):
    """Start the stream over page files landing in ``landing``; returns the query.

    Per (snapshot_date, room) the state keeps the element of the lowest page
    and position seen so far, so a later page never displaces an earlier one
    and a page landing twice changes nothing.
    """
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(RAW_SCHEMAS["feed_b_pages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    pages = reader.parquet(landing)
    e = feed_b.page_elements(pages)
    updates = (e.groupBy("snapshot_date", F.col("e.id").alias("room_id"))
               .agg(F.min(F.struct("page", "pos", "fetched_at", "e")).getField("e").alias("e")))
    return start_upsert_stream(updates, root, checkpoint, feed_b.rows_from_elements, available_now)


def latest_page_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_latest(spark, root, KEYS).select(*feed_b.PAGE_ROW_COLUMNS)
