"""Streams: any arrival order gives the batch result; a restart neither loses nor repeats."""

from __future__ import annotations

import random
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roomflow.sources import feed_a
from roomflow.sources.tables import read_table
from roomflow.streaming.payloads import latest_items, stream_latest_items


def _land_in_pieces(source: str, folder: str, prefix: str, pieces: int, seed: int) -> list[str]:
    """Split a table into shuffled row groups written as separate files, in random order."""
    table = pq.read_table(source)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    chunks = [order[i::pieces] for i in range(pieces)]
    paths = []
    for i, rows in enumerate(chunks):
        path = f"{folder}/{prefix}-{i:03d}.parquet"
        pq.write_table(table.take(rows), path)
        paths.append(path)
    return paths


def test_payload_stream_matches_batch_in_any_order(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="state-")
    _land_in_pieces(f"{small_dir}/room_payloads.parquet", landing, "room_payloads", 5, seed=1)
    agents = read_table(spark, small_dir, "agent_profiles")
    q = stream_latest_items(spark, landing, agents, root, f"{root}/checkpoint",
                            max_files_per_trigger=1, file_pattern="room_payloads-*.parquet")
    q.awaitTermination()
    got = latest_items(spark, root)
    want = feed_a.parse_feed_a_payloads(read_table(spark, small_dir, "room_payloads"), agents)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A restart with nothing new changes nothing.
    q = stream_latest_items(spark, landing, agents, root, f"{root}/checkpoint",
                            file_pattern="room_payloads-*.parquet")
    q.awaitTermination()
    again = latest_items(spark, root)
    assert again.exceptAll(want).count() == 0 and again.count() == want.count()


def test_replayed_batch_leaves_the_latest_state_unchanged(spark):
    from roomflow.streaming.upsert import read_latest
    root = tempfile.mkdtemp(prefix="changes-")
    rows = spark.createDataFrame([("a", 1, 0), ("b", 2, 0), ("a", 5, 1)], "room_id string, v int, batch_id long")
    rows.write.mode("append").partitionBy("batch_id").parquet(f"{root}/changes")
    once = {r.room_id: r.v for r in read_latest(spark, root, ["room_id"]).collect()}
    # The same batch 1 lands a second time, as after a failure between write and commit.
    rows.where(F.col("batch_id") == 1).write.mode("append").partitionBy("batch_id").parquet(f"{root}/changes")
    twice = read_latest(spark, root, ["room_id"])
    assert once == {"a": 5, "b": 2}
    assert {r.room_id: r.v for r in twice.collect()} == once and twice.count() == 2


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, small_dir):
    from roomflow.plans import streams
    data_dir = tempfile.mkdtemp(prefix="folder-tables-")
    # Copy the two tables the job reads, the fetches as a folder of part files.
    import os
    os.makedirs(f"{data_dir}/room_payloads.parquet")
    _land_in_pieces(f"{small_dir}/room_payloads.parquet", f"{data_dir}/room_payloads.parquet", "part", 3, 4)
    pq.write_table(pq.read_table(f"{small_dir}/agent_profiles.parquet"), f"{data_dir}/agent_profiles.parquet")
    got = streams.stream_room_payloads_latest(spark, data_dir)
    want = feed_a.parse_feed_a_payloads(read_table(spark, small_dir, "room_payloads"),
                                        read_table(spark, small_dir, "agent_profiles"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
