"""Recommendations for many searches at once, and syncs over several days."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomflow.operators import recommend as rec
from roomflow.operators.ranking import rank_by
from roomflow.plans import feed_a, replay
from roomflow.plans.merge_and_dashboards import merged_listings
from roomflow.session import checkpointed

SEARCHES = [rec.Criteria(), rec.Criteria(text="강남", rent_max=rec.RENT_SLIDER_END, deposit_max=rec.DEPOSIT_SLIDER_END),
            rec.Criteria(text="", required=(), exclude_floors=False, area_max=25),
            rec.Criteria(text="관악구", required=("market", "hospital"), rent_max=45), rec.Criteria(text="nowhere")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_search_gets_the_list_it_gets_alone(spark, data_root, folder):
    merged = checkpointed(merged_listings(spark, f"{data_root}/{folder}"))
    schema = ("renter long, text string, area_min double, area_max double, deposit_max long, rent_max long, "
              "required array<string>, exclude_floors boolean")
    rows = []
    for i, c in enumerate(SEARCHES * 2):
        values = dataclasses.asdict(c)
        rows.append((i, c.text, float(c.area_min), float(c.area_max), *(values[k] for k in ("deposit_max", "rent_max")),
                     list(c.required), c.exclude_floors))
    found: dict = {i: [] for i in range(len(rows))}
    for r in rec.recommend_for_all(merged, spark.createDataFrame(rows, schema), "renter").collect():
        found[r.renter].append(tuple(r)[1:])
    for i, c in enumerate(SEARCHES):
        alone = rec.recommend(rec.score_recommendations(rec.search_listings(merged, c)))
        want = [tuple(r) for r in alone.drop("title", "address").orderBy("position").collect()]
        assert sorted(found[i]) == sorted(found[i + len(SEARCHES)]) == want
    assert found[0] and not found[4]


def test_ranks_over_thousands_of_ranges(spark):
    rows = spark.range(6000).select((F.col("id") * 7919 % 3000).alias("v"))
    found = rank_by(rows, "v", "rank", ranges=5000)
    assert Counter(r["rank"] - 2 * r.v for r in found.collect()) == {1: 6000}


def test_running_a_middle_day_again_changes_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = replay.replay_feed_a_days(spark, data_dir)
    before = Counter(map(tuple, first.collect()))
    days = sorted({r[-1] for r in before})
    assert len(days) == 4
    alone = Counter(map(tuple, feed_a.daily_sync_labels(spark, data_dir).collect()))
    assert Counter(r[:-1] for r in before.elements() if r[-1] == days[0]) == alone
    syncs = replay.feed_a_days(spark, data_dir)
    tables = Counter(map(tuple, syncs.listings_by_day.read().collect()))
    t = replay.Inputs(spark, data_dir)
    syncs.run(days[1], *(x.where(F.col("run_date") == F.lit(days[1])) for x in (t.later_sweeps, t.later_payloads)))
    assert Counter(map(tuple, syncs.labels_of(days).collect())) == before
    assert Counter(map(tuple, syncs.listings_by_day.read().collect())) == tables


def test_a_room_can_be_sold_stored_anew_and_sold_again(spark, data_root, tmp_path):
    """Sweeps without fetches keep the table, so a room leaves the sweep, returns and leaves again."""
    t = replay.Inputs(spark, f"{data_root}/sf0.001")
    room = t.stored_rooms.dropDuplicates(["room_id"]).limit(1)
    room = checkpointed(room.withColumn("update_at", F.lit("2027-01-01").cast("timestamp_ntz")))
    number = int(room.first().room_id)
    syncs = replay.DailySync(str(tmp_path), room, t.sold_status.limit(0), t.agent_profiles, t.places)
    sweep = lambda ids: spark.createDataFrame([(ids,)], "item_ids array<long>")
    days = [dt.date(2027, 1, 5), dt.date(2027, 1, 6), dt.date(2027, 2, 20), dt.date(2027, 2, 21)]
    for day, ids in zip(days, ([], [number], [number], [])):
        syncs.run(day, sweep(ids), t.room_payloads.limit(0))
    # Labelled before, it is not labelled as stale on the third day.
    assert [(r.label_date, r.status) for r in syncs.labels_of(days).orderBy("label_date").collect()] == \
        [(days[0], 0), (days[3], 0)]
