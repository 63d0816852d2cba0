"""Feed-A jobs, each a function of (spark, data_dir).

The day's inputs are the map-cell sweep, the item fetches and the agent
look-ups; the stored listing table and the label history come from the
previous day. Jobs that change a table write a new version of it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import translate_direction
from ..operators import sync
from ..operators.cells import rooms_in_cells as _rooms_in_cells
from ..operators.nearby import nearby_facilities as _nearby_facilities
from ..settings import RUN_DATE, STALE_DAYS
from ..sources import feed_a
from ..sources.sinks import KeyedAppendTable, VersionedTable
from ..session import checkpointed
from ..sources.tables import Inputs

LISTING_TABLE = "feed_a_listings"
LABEL_TABLE = "label_events"
QUARANTINE_TABLE = "feed_a_quarantine"


def parse_feed_a_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh listing row per fetched item; unusable fetches are skipped."""
    t = Inputs(spark, data_dir)
    return feed_a.parse_feed_a_payloads(t.room_payloads, t.agent_profiles)


def skipped_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the day's fetches the parse skipped, by reason."""
    return feed_a.skipped_fetch_counts(Inputs(spark, data_dir).room_payloads)


def _fresh_open(t: Inputs) -> DataFrame:
    return feed_a.filter_open_rooms(feed_a.parse_feed_a_payloads(t.room_payloads, t.agent_profiles))


def _live(t: Inputs) -> DataFrame:
    return feed_a.collect_live_ids(t.cell_sweeps)


def _live_fresh(t: Inputs) -> DataFrame:
    return sync.live_fresh(_fresh_open(t), _live(t))


def filter_open_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fresh_open(Inputs(spark, data_dir))


def collect_live_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(Inputs(spark, data_dir))


def rooms_in_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return _rooms_in_cells(t.stored_rooms, t.cell_sweeps)


def nearby_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return _nearby_facilities(t.stored_rooms, t.places)


def translate_feed_a_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return t.stored_rooms.select("room_id", "direction",
                                 translate_direction("direction").alias("direction_ko"))


def sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return sync.sync_counts(_live(t), t.stored_rooms)


def diff_live_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return sync.diff_ids(_live(t), t.stored_rooms)


def label_sold_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return sync.label_sold(t.stored_rooms, _live(t))


def label_stale_rooms(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE,
                      days: int = STALE_DAYS) -> DataFrame:
    t = Inputs(spark, data_dir)
    return sync.label_stale(t.stored_rooms, _live(t), t.sold_status, as_of, days)


def refresh_kept_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return sync.refresh_kept(_live_fresh(t), t.stored_rooms)


def split_new_and_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return sync.split_new_and_kept(_live_fresh(t), t.stored_rooms)


def delete_vanished_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows still in the sweep, written as a new version of the listing table."""
    t = Inputs(spark, data_dir)
    table = VersionedTable.named(spark, LISTING_TABLE)
    table.replace(sync.delete_vanished(t.stored_rooms, _live(t)))
    return table.read()


def reject_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable fetches with their reason, written to the quarantine table."""
    t = Inputs(spark, data_dir)
    table = VersionedTable.named(spark, QUARANTINE_TABLE)
    table.replace(feed_a.reject_reasons(t.room_payloads))
    return table.read()


def initial_load_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """First full load: live, open, accepted items with facilities, as the listing table."""
    t = Inputs(spark, data_dir)
    # The parsed fetches feed both the facility look-up and the output rows;
    # checkpointing them once keeps the JSON parse to a single pass.
    fresh = checkpointed(_live_fresh(t))
    table = VersionedTable.named(spark, LISTING_TABLE)
    table.replace(sync.initial_load(fresh, t.places))
    return table.read()


def daily_sync_labels(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE,
                      days: int = STALE_DAYS) -> DataFrame:
    """Label events of the day's sync, appended to the label table under the run date."""
    t = Inputs(spark, data_dir)
    labels = sync.sync_labels(t.stored_rooms, _live(t), t.sold_status, as_of, days)
    table = KeyedAppendTable.named(spark, LABEL_TABLE, "run_date")
    table.append(labels.withColumn("run_date", F.lit(as_of)), key_value=as_of)
    return (table.read().where(F.col("run_date") == F.lit(as_of)).drop("run_date")
            .select(*labels.columns))


def daily_sync_feed_a(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE,
                      days: int = STALE_DAYS) -> DataFrame:
    """The daily sync: label, then write the next listing table as a new version.

    Labels are appended first (a rerun replaces the run date's rows); the
    stale test therefore sees the stored update times before any refresh.
    The label append and the parse of the day's fetches are independent, so
    they run as two concurrent jobs; the table is replaced once both are done.
    """
    t = Inputs(spark, data_dir)
    current, live = t.stored_rooms, _live(t)
    labels = sync.sync_labels(current, live, t.sold_status, as_of, days)
    label_table = KeyedAppendTable.named(spark, LABEL_TABLE, "run_date")
    with ThreadPoolExecutor(max_workers=2) as pool:
        appended = pool.submit(label_table.append, labels.withColumn("run_date", F.lit(as_of)),
                               as_of)
        # Survivors, new rooms and their facility look-up all read the parsed
        # fetches; a checkpoint keeps the JSON parse to one pass.
        parsed = pool.submit(checkpointed, sync.live_fresh(_fresh_open(t), live))
        appended.result()
        fresh = parsed.result()
    empty = fresh.limit(1).count() == 0
    table = VersionedTable.named(spark, LISTING_TABLE)
    table.replace(sync.next_listing_table(current, fresh, t.places, empty))
    return table.read()
