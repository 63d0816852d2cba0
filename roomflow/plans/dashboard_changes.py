"""Dashboard counts kept up to date from the listings that a night changed.

Every dashboard counts listings, so a count moves by what the added rows count
less what the removed rows count. Only those rows pass through the dashboards.
The listings and counts that each night leaves are published together, and a
night starts from the last one before it, so it can run again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import marts
from ..operators.clean import CLEAN_COLUMNS, clean_listings
from ..operators.merge import merge_feeds
from ..session import checkpointed
from ..settings import RUN_DATE
from ..sources.releases import Releases
from ..sources.tables import Inputs, table_path
from .merge_and_dashboards import clean_plan
from .nightly import Night
from .streams import stream_root

GROUP = ("dashboard", "label", "agent_name")


def dashboard_counts(clean: DataFrame, register: DataFrame) -> DataFrame:
    """(dashboard, label, agent_name, n) of the five dashboards that count listings."""
    tables = {
        "fully_served_by_district": ("district", marts.fully_served_by_district(clean)),
        "listings_by_agency": ("agency_name", marts.listings_by_agency(clean)),
        "listings_by_floor": ("floor", marts.listings_by_floor(clean)),
        "listings_by_certificate": ("certificate_status", marts.listings_by_certificate(clean, register)),
        "uncertified_agents": ("agency_name", marts.uncertified_agents(clean, register)),
    }
    return reduce(DataFrame.union, [
        rows.select(F.lit(name).alias("dashboard"), F.col(label).alias("label"),
                    (F.col("agent_name") if "agent_name" in rows.columns else F.lit(None).cast("string")).alias("agent_name"),
                    F.col("property_count").cast("long").alias("n")) for name, (label, rows) in tables.items()])


def changed_rows(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that ``new`` has more often than ``old``, and those that it has less often, as often as they differ."""
    signed = new.withColumn("_by", F.lit(1)).union(old.select(*new.columns).withColumn("_by", F.lit(-1)))
    moved = checkpointed(signed.groupBy(*new.columns).agg(F.sum("_by").alias("_by")).where("_by != 0"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_by")))
    return tuple(moved.where(sign).withColumn("_copy", copies).select(*new.columns) for sign in ("_by > 0", "_by < 0"))


def moved_counts(before: DataFrame, old: DataFrame, new: DataFrame, register: DataFrame) -> DataFrame:
    """Every group of the counts ``before``, or new since, with its count ``before`` and ``after`` the change of listings."""
    added, removed = changed_rows(old, new)
    steps = [before.select(*GROUP, F.col("n").alias("before"), F.lit(0).alias("step")),
             *[dashboard_counts(rows, register).select(*GROUP, F.lit(0).alias("before"), (sign * F.col("n")).alias("step"))
               for rows, sign in ((added, 1), (removed, -1))]]
    return (reduce(DataFrame.union, steps).groupBy(*GROUP)
            .agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("step")).alias("after")))


def update_dashboards(releases: Releases, day: dt.date, first: DataFrame, new: DataFrame,
                      register: DataFrame) -> DataFrame:
    """Bring the stored counts to the ``new`` clean listings; returns the groups whose count moved.

    ``first`` has the clean listings to start from where no earlier night is stored.
    """
    past = [d for d in releases.paths("counts") if d < day]
    if not past:
        start = releases.begin(day - dt.timedelta(days=1))
        start.write("counts", dashboard_counts(start.write("clean", first), register))
        start.publish()
        past = [start.day]
    clean, counts = (releases.spark.read.parquet(releases.paths(name)[max(past)]) for name in ("clean", "counts"))
    release = releases.begin(day)
    moved = release.write("moves", moved_counts(counts, clean, release.write("clean", new), register))
    release.write("counts", moved.where("after != 0").select(*GROUP, F.col("after").alias("n")))
    release.publish()
    return moved.where("before != after").select(*GROUP, F.col("before").cast("int"), F.col("after").cast("int"))


def dashboard_releases(spark: SparkSession, data_dir: str) -> Releases:
    return Releases(spark, stream_root(spark, "dashboard_counts", table_path(data_dir, "stored_rooms")))


def update_dashboards_from_changes(spark: SparkSession, data_dir: str, day: dt.date = RUN_DATE) -> DataFrame:
    """Apply the night's listing changes to the stored dashboard counts."""
    t = Inputs(spark, data_dir)
    night = Night(t, day)
    merged = merge_feeds(night.feed_a_table(), night.feed_b_snapshot(), columns=CLEAN_COLUMNS + ("address",))
    return update_dashboards(dashboard_releases(spark, data_dir), day, clean_plan(spark, data_dir),
                             clean_listings(merged), t.agent_register)
