"""Jobs of the merge and dashboard stage, each a function of (spark, data_dir).

The merge reads stored feed A and the latest feed-B snapshot; the clean
listing table and the dashboards derive from it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import marts
from ..operators.clean import CLEAN_COLUMNS, clean_listings, position_and_fee as _position_and_fee
from ..operators.fair_rent import estimate_rents
from ..operators.matching import match_rooms
from ..operators.merge import duplicate_groups, merge_feeds as _merge_feeds
from ..operators.stations import STATION_COLUMNS, rents_around_stations as _rents_around_stations
from ..sources.dump import restore_types
from ..sources.sinks import VersionedTable, export_csv, publish_serving, read_csv_export, scan_table, table_root
from ..sources.snapshots import read_snapshot
from ..functions.text import assign_district
from ..settings import LISTING_COLUMNS, OTHER
from ..sources.tables import LISTING_SCHEMA, Inputs


def merged_listings(spark: SparkSession, data_dir: str, columns=LISTING_COLUMNS) -> DataFrame:
    """Lazy merged listing plan over the raw tables, narrowed to ``columns``."""
    t = Inputs(spark, data_dir)
    return _merge_feeds(t.stored_rooms, read_snapshot(t.feed_b_snapshots), columns=columns)


def clean_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings; the merge carries only the columns the clean table keeps."""
    return clean_listings(merged_listings(spark, data_dir, CLEAN_COLUMNS + ("address",)))


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds and replace the merged listing table in one step."""
    table = VersionedTable.named(spark, "merged_listings")
    table.replace(merged_listings(spark, data_dir))
    return table.read()


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing groups the merge collapses, with the surviving id and group size."""
    t = Inputs(spark, data_dir)
    return duplicate_groups(t.stored_rooms, read_snapshot(t.feed_b_snapshots))


def estimate_fair_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean listing's rent beside the rent that comparable listings suggest."""
    return estimate_rents(clean_plan(spark, data_dir))


def rents_around_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms on offer around every subway station, with their median cost and the cheapest one."""
    return _rents_around_stations(merged_listings(spark, data_dir, STATION_COLUMNS), Inputs(spark, data_dir).places)


def match_rooms_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms that stand on both feeds although their adverts differ, which the merge keeps apart."""
    t = Inputs(spark, data_dir)
    return match_rooms(t.stored_rooms, read_snapshot(t.feed_b_snapshots))


def build_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listing table, written once so that the dashboards share it."""
    table = VersionedTable.named(spark, "clean_listings")
    table.replace(clean_plan(spark, data_dir))
    return table.read()


def fully_served_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fully_served_by_district(clean_plan(spark, data_dir))


def listings_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.listings_by_agency(clean_plan(spark, data_dir))


def listings_by_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.listings_by_floor(clean_plan(spark, data_dir))


def listings_by_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return marts.listings_by_certificate(clean_plan(spark, data_dir), t.agent_register)


def uncertified_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return marts.uncertified_agents(clean_plan(spark, data_dir), t.agent_register)


def position_and_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    return _position_and_fee(clean_plan(spark, data_dir))


def approx_rent_quantiles_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rent_quantiles_by_district(clean_plan(spark, data_dir))


def approx_distinct_agents_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.distinct_agents_by_district(clean_plan(spark, data_dir))


def listings_by_district_and_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's listings and mean rent per district of the merged listings."""
    merged = merged_listings(spark, data_dir, ("platform", "address", "rent"))
    districted = (merged.withColumn("district", assign_district("address"))
                  .where(F.col("district") != OTHER))
    return marts.listings_by_district_and_platform(districted)


DASHBOARDS = (
    "position_and_fee", "fully_served_by_district", "listings_by_agency",
    "listings_by_floor", "listings_by_certificate", "uncertified_agents",
)


def refresh_dashboards(spark: SparkSession, data_dir: str, parallel: int = 6) -> DataFrame:
    """Rebuild the six dashboard tables from one materialised clean table.

    The clean table is written once and read back, which cuts the merge's
    lineage; the six aggregates then scan it. They are independent small
    jobs, so they are submitted together from ``parallel`` threads and share
    the cluster instead of queueing one after another. Returns one row per
    dashboard table with its row count and the version folder written.
    """
    t = Inputs(spark, data_dir)
    clean_table = VersionedTable.named(spark, "clean_listings")
    clean_table.replace(clean_plan(spark, data_dir))
    clean = clean_table.read().persist(StorageLevel.MEMORY_AND_DISK)
    register = t.agent_register
    builders = {
        "position_and_fee": lambda: _position_and_fee(clean),
        "fully_served_by_district": lambda: marts.fully_served_by_district(clean),
        "listings_by_agency": lambda: marts.listings_by_agency(clean),
        "listings_by_floor": lambda: marts.listings_by_floor(clean),
        "listings_by_certificate": lambda: marts.listings_by_certificate(clean, register),
        "uncertified_agents": lambda: marts.uncertified_agents(clean, register),
    }

    def build(name: str):
        table = VersionedTable.named(spark, f"dashboard_{name}")
        path = table.replace(builders[name]())
        return name, spark.read.parquet(path).count(), path

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            summary = list(pool.map(build, DASHBOARDS))
    finally:
        clean.unpersist()
    return spark.createDataFrame(summary, "table string, rows long, path string")


def export_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the merged listings as one CSV file with a header and read it back.

    The merge is written as a table first, so that only the file itself is one task's work.
    """
    rows = VersionedTable.named(spark, "merged_listings")
    rows.replace(merged_listings(spark, data_dir))
    path = f"{table_root(spark, 'merged_listings_export')}"
    export_csv(rows.read(), path, single_file=True)
    return read_csv_export(spark, path, LISTING_SCHEMA)


def publish_serving_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full reload of the serving listing table, one row per room id, status reset."""
    rows = merged_listings(spark, data_dir).withColumn("status", F.lit(None).cast("short"))
    return publish_serving(rows, "room_id", table_root(spark, "serving_listings"))


def restore_listings(spark: SparkSession, source: str) -> DataFrame:
    """Take both feeds' listings over from the text dump at ``source``.

    They replace the restored table in one step; a value that does not fit its
    type stops the job and leaves the table as it was.
    """
    table = VersionedTable.named(spark, "restored_listings")
    table.replace(restore_types(scan_table(spark, source, list(LISTING_COLUMNS))))
    return table.read()
