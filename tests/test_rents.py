"""Station rents and the rent index against brute force and worked examples."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from roomflow.operators.rent_index import rent_index
from roomflow.operators.stations import rents_around_stations

from test_operators import _haversine

ROOMS = "room_id string, latitude double, longitude double, deposit long, rent long"
PLACES = "poi_id long, place_name string, kind string, latitude double, longitude double"
SNAPSHOTS = "room_id string, snapshot_date date, address string, deposit long, rent long"


def test_station_rents_equal_brute_force(spark):
    """Around Seoul, across 180 degrees and at a pole, with a tower block of equal offers."""
    rng = random.Random(8)
    rooms, places = [], []
    for lat, lon in ((37.5, 127.0), (10.0, 179.999), (10.0, -179.999), (89.999, 40.0)):
        for side, n in ((rooms, 60), (places, 6)):
            for _ in range(n):
                at = (min(90.0, lat + rng.uniform(-0.01, 0.01)), (lon + rng.uniform(-0.01, 0.01) + 180) % 360 - 180)
                if side is rooms:
                    rooms.append((f"r{len(rooms)}", *at, rng.choice([None, 0, 500, 1000]), rng.randint(30, 60)))
                else:
                    places.append((len(places), "same name", "subway", *at))
    rooms += [(f"tower{i}", 37.5, 127.0, 100, 40) for i in range(500)] + [rooms[0], ("lost", None, None, 1, 1)]
    places += [(900, "far away", "subway", -40.0, 5.0), (901, "no place", "subway", None, 5.0),
               (902, "a shop", "store", 37.5, 127.0)]
    got = {r.poi_id: tuple(r)[2:] for r in rents_around_stations(
        spark.createDataFrame(rooms, ROOMS), spark.createDataFrame(places, PLACES)).collect()}
    assert set(got) == {p[0] for p in places} - {901, 902} and got[900] == (0, None, None)
    for poi, _, _, lat, lon in places[:-3]:
        near = [r for r in rooms if r[1] is not None and _haversine(r[1], r[2], lat, lon) <= 1058]
        priced = [(r[3] + 240 * r[4], r[0]) for r in near if r[3] is not None]
        rooms_near, median, cheapest = got[poi]
        assert (rooms_near, cheapest) == (len(near), min(priced)[1] if priced else None)
        assert median == (pytest.approx(statistics.median(c for c, _ in priced) / 240) if priced else None)


def test_rent_index_follows_rooms_on_offer_on_both_days(spark):
    day = [dt.date(2027, 1, d) for d in (1, 2, 5, 6)]
    gu = "서울 마포구 1"
    rows = [("a", day[0], gu, 0, 10), ("a", day[1], gu, 0, 11), ("a", day[2], gu, 0, 11), ("a", day[2], gu, 0, 99),
            # Comes on the second day and is gone on the third: only its own move could count.
            ("b", day[1], gu, 0, 1000), ("b", day[3], gu, 0, 5),
            ("c", day[0], "서울 중구", 0, 0), ("c", day[1], "서울 중구", 0, 7), ("c", day[2], "서울 중구", None, 7),
            ("d", day[0], "부산", 0, 10), ("d", day[1], None, 0, 10)]
    got = {(r.district, r.snapshot_date): (r.matched, round(r.rent_index, 9))
           for r in rent_index(spark.createDataFrame(rows, SNAPSHOTS)).collect()}
    assert [got.pop(("마포구", d)) for d in day] == [(0, 100.0), (1, 110.0), (1, 110.0), (0, 110.0)]
    assert [got.pop(("중구", d)) for d in day] == [(0, 100.0), (1, 100.0), (0, 100.0), (0, 100.0)]
    assert not got


def test_empty_tables_have_no_rents(spark):
    assert rent_index(spark.createDataFrame([], SNAPSHOTS)).count() == 0
    assert rents_around_stations(spark.createDataFrame([], ROOMS), spark.createDataFrame([], PLACES)).count() == 0
