"""Jobs over a whole night: tables that become current together, dashboards, fair rents and the register."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomflow.operators.fair_rent import estimate_rents
from roomflow.operators.merge import merge_feeds
from roomflow.plans import merge_and_dashboards as dash
from roomflow.session import checkpointed
from roomflow.sources.sinks import export_csv, read_csv_export
from roomflow.sources.tables import Inputs


def rows_of(df, *columns) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_fair_rents_beat_the_median_and_never_see_their_room(spark, data_root):
    clean = checkpointed(dash.clean_plan(spark, f"{data_root}/sf0.1"))
    found = estimate_rents(clean).toPandas()
    assert len(found) > 2000
    assert found.gap.abs().mean() <= 0.75 * (found.rent - found.rent.median()).abs().mean()
    # A rent like no other moves no estimate of its own room, though the room stands there twice.
    room = clean.where("rent is not null and area is not null and deposit is not null").orderBy("room_id").first()
    one = spark.createDataFrame([room] * 2, clean.schema)
    some = clean.where(F.pmod(F.xxhash64("room_id"), F.lit(20)) == 0).where(F.col("room_id") != room.room_id)
    prices = [estimate_rents(some.union(one.withColumn("rent", F.lit(rent).cast("long"))))
              .where(F.col("room_id") == room.room_id).select("expected_rent").distinct().collect() for rent in (1, 90_000)]
    assert prices[0] == prices[1] and len(prices[0]) == 1
    assert [r.expected_rent for r in estimate_rents(one).collect()] == [None, None]


def test_texts_that_look_like_null_survive_an_export(spark, tmp_path):
    texts = ["\\N", "\\", "\\\\N", "N", "", None, 'a "b", c\nd', " x "]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    export_csv(rows, str(tmp_path), single_file=True)
    assert dict(map(tuple, read_csv_export(spark, str(tmp_path), rows.schema).collect())) == dict(enumerate(texts))


def test_one_exported_file_is_read_by_many_tasks(spark, tmp_path):
    texts = ["a\nb", "a\r\nb", "\\n", "\\\n", "\\\\n\r", '"\n"', "\n", "a,\\"] * 500
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    files = glob.glob(f"{export_csv(rows, str(tmp_path), single_file=True)}/*.csv")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        found = read_csv_export(spark, str(tmp_path), rows.schema)
        assert len(files) == 1 and found.rdd.getNumPartitions() > 1
        assert dict(map(tuple, found.collect())) == dict(enumerate(texts))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
