"""Operators checked against brute force, laws and worked examples."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F
from roomflow.operators.cells import rooms_in_cells
from roomflow.operators.matching import match_rooms
from roomflow.operators.ranking import rank_by
from roomflow.plans import feed_a
from roomflow.sources.tables import Inputs

from test_functions import _geohash_reference


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(x))


def test_matching_rooms_equal_brute_force(spark):
    """Differences on, inside and beyond every tolerance, in one tower and around it."""
    rng = random.Random(6)
    floors = ["3", "3층", "옥탑방", "옥탑", "B1", None]
    side = lambda name, n: [(f"{name}{rng.randrange(n)}", 37.5 + rng.choice([0, 0, rng.uniform(-0.003, 0.003)]), 127.0,
                             rng.choice([20.0, 21.0, 21.01, 19.99, 35.5, None]), rng.choice([0, 100, 500, 524, 525, 526]),
                             rng.choice([0, 0, 40, 42, 45]), rng.choice(floors)) for _ in range(n)]
    a, b = side("a", 150), side("b", 150)
    schema = "room_id string, latitude double, longitude double, area double, deposit long, rent long, floor string"
    plain = lambda f: {"옥탑방": "옥탑", "3층": "3"}.get(f, f)
    want: dict = {}
    for i, la, lo, ar, d, r, f in a:
        for j, lb, lp, br, e, s, g in b:
            if None in (ar, br, f, g) or plain(f) != plain(g) or abs(round(ar * 100) - round(br * 100)) > 100:
                continue
            distance = _haversine(la, lo, lb, lp)
            if 100 * abs(d + 240 * r - e - 240 * s) <= 5 * (d + 240 * r) and distance <= 200:
                want[i, j] = min(want.get((i, j), 999), distance)
    found = match_rooms(spark.createDataFrame(a, schema), spark.createDataFrame(b + b[:9], schema)).collect()
    assert len(found) == len(want) > 100
    assert all(abs(want[r.room_id_a, r.room_id_b] - r.distance) < 1e-6 for r in found)


def test_rooms_in_cells_picks_longest_cell(spark):
    rooms = [("a", 37.5665, 126.9780), ("b", 37.5665, 126.9780), ("c", 35.1, 129.0), ("d", None, 127.0)]
    long_cell = _geohash_reference(37.5665, 126.9780, 6)
    sweeps = spark.createDataFrame(
        [(1, long_cell[:5], [1]), (2, long_cell, []), (3, "zzzzz", [2])],
        "sweep_id long, geohash string, item_ids array<long>")
    rdf = spark.createDataFrame(rooms, "room_id string, latitude double, longitude double")
    got = sorted((r.room_id, r.cell) for r in rooms_in_cells(rdf, sweeps).collect())
    assert got == [("a", long_cell), ("b", long_cell)]


def test_rank_by_equals_sql_rank(spark):
    rng = random.Random(11)
    data = [(i, rng.randint(0, 40)) for i in range(500)] + [(900, None)]
    df = spark.createDataFrame(data, "id long, v long")
    got = {r.id: (r.up, r.down) for r in rank_by(rank_by(df, "v", "up", ranges=8), "v", "down",
                                                 descending=True, ranges=8).collect()}
    want = {r.id: (r.up, r.down) for r in df.where(F.col("v").isNotNull()).select(
        "id", F.rank().over(Window.orderBy("v")).alias("up"),
        F.rank().over(Window.orderBy(F.col("v").desc())).alias("down")).collect()}
    assert {k: v for k, v in got.items() if k != 900} == want
    assert got[900] == (None, None)


def test_score_worked_example(spark):
    from roomflow.operators.recommend import score_recommendations
    cols = ("room_id string, platform string, title string, address string, deposit long, rent long, "
            "market_count long, subway_count long, restaurant_count long, nearest_store_distance long, "
            "nearest_cafe_distance long, hospital_count long, direction string")
    # (monthly cost, points): x (50, 10), y (60, 20), z (60, 5).
    df = spark.createDataFrame([
        ("x", "p", "t", "a", 0, 50, 1, 1, 16, None, None, 1, None),
        ("y", "p", "t", "a", 0, 60, 1, 1, 16, 50, 50, 9, "남"),
        ("z", "p", "t", "a", 0, 60, 1, 0, 0, None, None, 9, None),
    ], cols)
    got = {r.room_id: (r.monthly_cost, r.points, r.score) for r in score_recommendations(df).collect()}
    assert got == {"x": (50.0, 10, 13), "y": (60.0, 20, 9), "z": (60.0, 5, 5)}


def test_skipped_fetches_are_counted(spark, mid_dir):
    counts = feed_a.skipped_fetch_counts(spark, mid_dir).first()
    reasons = Counter(r.reason for r in feed_a.reject_bad_payloads(spark, mid_dir).collect())
    assert counts.skipped_http == reasons["http"]
    assert counts.skipped_empty == reasons["empty"]
    assert counts.skipped_malformed == reasons["malformed"]


def test_missing_snapshot_date_fails(spark, small_dir):
    import datetime as dt
    import pytest
    from roomflow.sources.snapshots import read_snapshot
    snaps = Inputs(spark, small_dir).feed_b_snapshots
    with pytest.raises(ValueError):
        read_snapshot(snaps, dt.date(2020, 1, 1))
    assert read_snapshot(snaps, "2027-01-04").count() == read_snapshot(snaps).count()
