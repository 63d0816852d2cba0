"""Laws: de-duplication is idempotent, a repeated sync changes nothing, and results do
not depend on how the data is partitioned."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from roomflow.operators.merge import dedup_listings
from roomflow.plans import feed_a, merge_and_dashboards as dash, recommend
from roomflow.sources.tables import Inputs


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedup_is_idempotent(spark, mid_dir):
    merged = dash.merged_listings(spark, mid_dir)
    assert _same(dedup_listings(merged), merged)


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=9))
def test_results_do_not_depend_on_partitioning(spark, mid_dir, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        results = [job(spark, mid_dir).collect() for job in
                   (dash.fully_served_by_district, feed_a.nearby_facilities,
                    recommend.score_recommendations)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    baseline = [job(spark, mid_dir).collect() for job in
                (dash.fully_served_by_district, feed_a.nearby_facilities,
                 recommend.score_recommendations)]
    for got, want in zip(results, baseline):
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))
