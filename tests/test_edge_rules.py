"""Rules at their edges: cut-off times, odd payloads and areas, NULL keys and rerun days."""

from __future__ import annotations

import datetime as dt

import pytest
from roomflow.operators.cells import cells_of_positions
from roomflow.sources.feed_a import parse_feed_a_payloads, reject_reasons
from roomflow.sources.sinks import KeyedAppendTable, VersionedTable
from roomflow.sources.snapshots import write_snapshot
from roomflow.sources.tables import read_table


def test_text_around_a_payload_makes_it_malformed(spark):
    # Payloads corrupted on purpose for the test.
    good = '{"item": {"itemId": 7}}'
    bodies = [good, good + " tail", good + good, good + "," + good, "\n", None]
    rows = spark.createDataFrame([(i, 7, 200, b) for i, b in enumerate(bodies)],
                                 "fetch_id long, item_id long, http_status int, payload string")
    reasons = {r.fetch_id: r.reason for r in reject_reasons(rows).collect()}
    assert reasons == {1: "malformed", 2: "malformed", 3: "malformed", 4: "empty", 5: "empty"}


def test_a_payload_is_parsed_once(spark, small_dir):
    rows = parse_feed_a_payloads(*(read_table(spark, small_dir, t) for t in ("room_payloads", "agent_profiles")))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(ArrayType(") == 1


def test_long_cells_and_null_keys_fail(spark, tmp_path):
    places = spark.createDataFrame([(37.5, 127.0)], "latitude double, longitude double")
    cells = spark.createDataFrame([("wydm9wydm9wyd", 13)], "cell string, len int")
    with pytest.raises(ValueError):
        cells_of_positions(places, cells)
    with pytest.raises(ValueError):
        KeyedAppendTable(spark, str(tmp_path), "k").append(spark.createDataFrame([(None, 1)], "k string, v int"))


def test_rerun_of_an_old_day_leaves_the_latest_copy(spark, tmp_path):
    latest = VersionedTable(spark, str(tmp_path / "latest"))
    for day in (4, 5, 4):
        rows = spark.createDataFrame([(dt.date(2027, 1, day), "a")], "snapshot_date date, room_id string")
        write_snapshot(rows, str(tmp_path / "days"), latest)
    assert latest.read().first().snapshot_date == dt.date(2027, 1, 5)
