"""Merge, clean and dashboard jobs against their SQL statements, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from roomflow.operators.merge import dedup_listings
from roomflow.plans import merge_and_dashboards as jobs

SQL_CHECKED = [
    "merge_feeds", "build_clean_listings", "fully_served_by_district", "listings_by_agency",
    "listings_by_floor", "listings_by_certificate", "uncertified_agents", "position_and_fee",
    "duplicate_listing_groups",
]


def test_dedup_keeps_smallest_text_id_and_null_keys_group(spark):
    df = spark.createDataFrame(
        [("9", "a", None, 1), ("10", "a", None, 2), ("8", "b", "3", 3), ("7", "b", "3층", 4)],
        "room_id string, address string, floor string, rent long")
    out = dedup_listings(df, keys=("address", "floor"), order=("room_id",))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("10", "a", None, 2), ("7", "b", "3층", 4), ("8", "b", "3", 3)]


def test_district_list_order_wins(spark):
    df = spark.createDataFrame(
        [("1", "중구 강남구"), ("2", "인천광역시 중구"), ("3", "성남시 분당구"), ("4", None)],
        "room_id string, address string")
    from roomflow.functions.text import assign_district
    got = {r.room_id: r.d for r in df.select("room_id", assign_district("address").alias("d")).collect()}
    assert got == {"1": "강남구", "2": "중구", "3": "기타", "4": "기타"}


def test_csv_export_round_trip(spark, small_dir):
    out = jobs.export_merged_csv(spark, small_dir)
    want = jobs.merged_listings(spark, small_dir)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_serving_one_row_per_room(spark, small_dir):
    out = jobs.publish_serving_listings(spark, small_dir)
    assert out.count() == out.select("room_id").distinct().count()
    assert out.where(F.col("status").isNotNull()).count() == 0


def test_dashboard_refresh_equals_the_single_dashboards(spark, mid_dir):
    summary = {r.table: r for r in jobs.refresh_dashboards(spark, mid_dir).collect()}
    assert set(summary) == set(jobs.DASHBOARDS)
    for name in jobs.DASHBOARDS:
        written = spark.read.parquet(summary[name].path)
        single = getattr(jobs, name)(spark, mid_dir)
        assert written.count() == summary[name].rows
        assert written.exceptAll(single).count() == 0 and single.exceptAll(written).count() == 0
