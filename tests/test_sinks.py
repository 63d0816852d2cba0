"""Table sinks: one-step replacement, repeatable keyed appends and snapshot partitions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from roomflow.plans import feed_a
from roomflow.sources.sinks import KeyedAppendTable, VersionedTable
from roomflow.sources.snapshots import write_snapshot


def test_replace_makes_a_new_current_version_and_skips_uncommitted(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    table = VersionedTable(spark, root)
    first = table.replace(spark.range(3))
    second = table.replace(spark.range(5))
    assert table.current_path() == second and table.read().count() == 5
    assert spark.read.parquet(first).count() == 3
    # A folder left by a failed attempt has no commit marker: it is never read nor reused.
    broken = os.path.join(root, "v=00000003")
    os.makedirs(broken)
    spark.range(1).toPandas().to_parquet(os.path.join(broken, "part-0.parquet"))
    assert table.current_path() == second
    third = table.replace(spark.range(7))
    assert third.endswith("v=00000004") and table.read().count() == 7


def test_keyed_append_rerun_replaces_only_its_key(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedAppendTable(spark, root, "run_date")
    day1, day2 = dt.date(2027, 1, 4), dt.date(2027, 1, 5)
    table.append(spark.range(3).withColumn("run_date", F.lit(day1)))
    table.append(spark.range(4).withColumn("run_date", F.lit(day2)))
    table.append(spark.range(2).withColumn("run_date", F.lit(day1)))
    counts = {r.run_date: r["count"] for r in table.read().groupBy("run_date").count().collect()}
    assert counts == {day1: 2, day2: 4}


def test_daily_labels_rerun_never_adds_twice(spark, small_dir):
    first = feed_a.daily_sync_labels(spark, small_dir).count()
    again = feed_a.daily_sync_labels(spark, small_dir).count()
    assert first == again


def test_snapshot_rerun_replaces_that_day_only(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    d1, d2 = dt.date(2027, 1, 4), dt.date(2027, 1, 5)
    write_snapshot(spark.range(3).withColumn("snapshot_date", F.lit(d1)), root)
    write_snapshot(spark.range(5).withColumn("snapshot_date", F.lit(d2)), root)
    latest = VersionedTable(spark, f"{root}-latest")
    write_snapshot(spark.range(2).withColumn("snapshot_date", F.lit(d2)), root, latest=latest)
    from roomflow.sources.snapshots import read_written_snapshots
    counts = {r.snapshot_date: r["count"]
              for r in read_written_snapshots(spark, root).groupBy("snapshot_date").count().collect()}
    assert counts == {d1: 3, d2: 2}
    assert latest.read().count() == 2


def test_scan_table_reads_the_current_version(spark):
    from roomflow.sources.sinks import scan_table
    root = tempfile.mkdtemp(prefix="scan-")
    table = VersionedTable(spark, root)
    table.replace(spark.range(4).withColumn("x", F.col("id") * 2))
    table.replace(spark.range(6).withColumn("x", F.col("id") * 3))
    out = scan_table(spark, root, columns=["x"])
    assert out.columns == ["x"] and sorted(r.x for r in out.collect()) == [0, 3, 6, 9, 12, 15]
