"""Streaming jobs over the landed fetch and page tables, each a function of (spark, data_dir).

Each job runs its stream until everything available has been processed,
then writes the resolved latest state as a new version of the state table
and returns it. State and checkpoints live in the warehouse, keyed by the
source folder, so a second run resumes from the checkpoint and only picks up
files that landed since.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..session import warehouse_dir
from ..sources.tables import Inputs, landing, table_path
from ..streaming.pages import KEYS, latest_page_rows, stream_page_rows
from ..streaming.payloads import latest_items, stream_latest_items
from ..streaming.upsert import compact


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder for the state and results of stream ``name`` over ``source``."""
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/streams/{name}/{key}"


def stream_room_payloads_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state per item while the fetch files of ``data_dir`` arrive as a stream."""
    root = stream_root(spark, "room_payloads_latest", table_path(data_dir, "room_payloads"))
    folder, pattern = landing(spark, data_dir, "room_payloads")
    query = stream_latest_items(spark, folder, Inputs(spark, data_dir).agent_profiles,
                                root, f"{root}/checkpoint", file_pattern=pattern)
    query.awaitTermination()
    return compact(spark, root, ["room_id"]).select(*latest_items(spark, root).columns)


def stream_feed_b_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows of the page files of ``data_dir``, parsed as a stream."""
    root = stream_root(spark, "feed_b_pages", table_path(data_dir, "feed_b_pages"))
    folder, pattern = landing(spark, data_dir, "feed_b_pages")
    query = stream_page_rows(spark, folder, root, f"{root}/checkpoint", file_pattern=pattern)
    query.awaitTermination()
    return compact(spark, root, KEYS).select(*latest_page_rows(spark, root).columns)
