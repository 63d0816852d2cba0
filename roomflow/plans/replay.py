"""Feed-A syncs over several days, each starting from what the day before left.

Every day keeps its listing table and its labels as versions of its own. So any
single day can be run again: it starts from the last day before it, replaces
its own output and leaves all other days as they are.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sync
from ..session import checkpointed
from ..settings import LABEL_COLUMNS, RUN_DATE
from ..sources import feed_a
from ..sources.sinks import KeyedAppendTable
from ..sources.tables import Inputs, table_path
from .streams import stream_root


@dataclass
class DailySync:
    """The tables that days pass on to each other, and those that serve every day.

    ``listings`` and ``labels`` are what was stored before the first day.
    """

    root: str
    listings: DataFrame
    labels: DataFrame
    agents: DataFrame
    places: DataFrame

    def __post_init__(self) -> None:
        spark = self.listings.sparkSession
        self.listings_by_day = KeyedAppendTable(spark, f"{self.root}/listings", "run_date")
        self.labels_by_day = KeyedAppendTable(spark, f"{self.root}/labels", "run_date")

    def before(self, day: dt.date) -> tuple[DataFrame, DataFrame]:
        """Listing table and all labels as they stood when ``day`` began."""
        past = F.col("run_date") < F.lit(day)
        listings, labels = self.listings, self.labels.select("room_id")
        if self.listings_by_day.exists():
            last = self.listings_by_day.read().where(past).agg(F.max("run_date")).first()[0]
            if last is not None:
                listings = self.listings_by_day.read().where(F.col("run_date") == F.lit(last)).drop("run_date")
        if self.labels_by_day.exists():
            labels = labels.union(self.labels_by_day.read().where(past).select("room_id"))
        return listings, labels

    def fetched(self, sweeps: DataFrame, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
        """A day's live ids and its usable fetches, which no other day has a part in."""
        live = checkpointed(feed_a.collect_live_ids(sweeps))
        fresh = feed_a.filter_open_rooms(feed_a.parse_feed_a_payloads(payloads, self.agents))
        return live, checkpointed(sync.live_fresh(fresh, live))

    def run(self, day: dt.date, sweeps: DataFrame, payloads: DataFrame) -> None:
        """One day alone, from its sweep and fetches."""
        self.apply(day, *self.fetched(sweeps, payloads))

    def apply(self, day: dt.date, live: DataFrame, fresh: DataFrame) -> None:
        """Label, then write the day's listing table; a day without usable fetches keeps the table."""
        current, known = self.before(day)
        labels = sync.sync_labels(current, live, known, day)
        self.labels_by_day.append(labels.withColumn("run_date", F.lit(day)), key_value=day)
        table = sync.next_listing_table(current, fresh, self.places, fresh.isEmpty())
        self.listings_by_day.append(table.withColumn("run_date", F.lit(day)), key_value=day)

    def labels_of(self, days: list[dt.date]) -> DataFrame:
        """The labels that ``days`` made, with their ``label_date``."""
        return (self.labels_by_day.read().where(F.col("run_date").isin(days))
                .select(*LABEL_COLUMNS, F.col("run_date").alias("label_date")))


def feed_a_days(spark: SparkSession, data_dir: str) -> DailySync:
    """The syncs of one data folder, before or after any of its days."""
    t = Inputs(spark, data_dir)
    root = stream_root(spark, "feed_a_days", table_path(data_dir, "stored_rooms"))
    return DailySync(root, t.stored_rooms, t.sold_status, t.agent_profiles, t.places)


def replay_feed_a_days(spark: SparkSession, data_dir: str, first: dt.date = RUN_DATE) -> DataFrame:
    """All labels made from the first day's sweep to the last later one; days without a sweep are skipped.

    While one day is applied, the fetches of the next are already parsed.
    """
    t = Inputs(spark, data_dir)
    syncs = feed_a_days(spark, data_dir)
    later = sorted(r.run_date for r in t.later_sweeps.select("run_date").distinct().collect())
    landed = [(t.cell_sweeps, t.room_payloads)] + [
        tuple(rows.where(F.col("run_date") == F.lit(day)) for rows in (t.later_sweeps, t.later_payloads)) for day in later]
    with ThreadPoolExecutor(max_workers=1) as pool:
        fetched = [pool.submit(syncs.fetched, *tables) for tables in landed]
        for day, tables in zip([first, *later], fetched):
            syncs.apply(day, *tables.result())
    return syncs.labels_of([first, *later])
